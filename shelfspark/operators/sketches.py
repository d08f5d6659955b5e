"""How many games changed in any span of years, from sketches stored per genre and year.

A sketch of distinct ids takes a few kilobytes whatever it has seen, and sketches unite.  So new
rows of the catalog feed are folded into the stored table without reading old ones, and a span
of years is answered by uniting its sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.warehouse import Warehouse

#: Stored table: ``genre_id`` (null: games of any genre or none), ``year`` and ``games``, the sketch.
TABLE = "changed_games"
#: Sketches have 2**14 registers: a standard error of 0.8 %, in 16 KB at most.
REGISTER_BITS = 14


def changed_games(feed: DataFrame) -> DataFrame:
    """One sketch per genre id and year (UTC) of the games that the feed has a state of."""
    year = F.year(F.to_utc_timestamp("updated", F.current_timezone())).cast("long").alias("year")
    none = F.array(F.lit(None).cast("long"))
    genres = F.array_union(none, F.coalesce("genres.id", none))
    changed = feed.where("updated IS NOT NULL AND game_id IS NOT NULL").select(year, F.explode(genres).alias("genre_id"), "game_id")
    return changed.groupBy("genre_id", "year").agg(F.hll_sketch_agg("game_id", REGISTER_BITS).alias("games"))


def add_changes(wh: Warehouse, feed: DataFrame) -> None:
    """Fold new rows of the feed into the stored sketches; rows that were added before change nothing."""
    sketches = changed_games(feed)
    if wh.exists(TABLE):
        both = wh.table(TABLE).unionByName(sketches)
        sketches = both.groupBy("genre_id", "year").agg(F.hll_union_agg("games").alias("games"))
    wh.create(TABLE, sketches)


def changed_in_spans(wh: Warehouse) -> DataFrame:
    """Estimated games per genre id and span of years, for all spans between years that the feed has rows in."""
    sketches = wh.table(TABLE)
    found = sketches.where("genre_id IS NULL").select("year").collect()  # a row for each calendar year
    years = F.array(*(F.lit(row["year"]) for row in found)).cast("array<bigint>")
    spans = sketches.where("genre_id IS NOT NULL").select(
        "genre_id", "year", "games", F.explode(F.filter(years, lambda y: y <= F.col("year"))).alias("first_year")
    )
    spans = spans.withColumn("last_year", F.explode(F.filter(years, lambda y: y >= F.col("year"))))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("games")).cast("double").alias("games_estimate")
    return spans.groupBy("genre_id", "first_year", "last_year").agg(estimate)
