"""How the catalog, its names and its landed pages changed over time, and yearly loads from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators import catalog as C
from shelfspark.operators import extract as X
from shelfspark.operators import normalize as N
from shelfspark.plans.landing import read_processed, records_by_year, write_year_tables
from shelfspark.plans.loads import load_tables_into
from shelfspark.session import scratch_path
from shelfspark.sources import pages as PG
from shelfspark.sources.paged_api import FILTERS, PAGE_SIZE
from shelfspark.sources.tables import read_catalog_feed, read_page_files
from shelfspark.sources.warehouse import Warehouse


def superseded_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed files of which every record came again in a later file of the same year.

    Reprocessing can skip them: the newest record of every game is in another file.
    """
    envelopes = PG.page_envelopes(read_page_files(spark, root)).where("year IS NOT NULL")
    files = envelopes.where("results IS NOT NULL").select("file_path", "landed_at", F.size("results").cast("long").alias("records"))
    records = PG.page_records(envelopes).select("year", "file_path", "game_id").distinct().join(files.distinct(), "file_path")
    landed = F.struct("landed_at", "file_path")
    latest = records.where("game_id IS NOT NULL").groupBy("year", "game_id").agg(F.max(landed).alias("latest"))
    outdated = F.coalesce(F.col("latest") > landed, F.lit(False))
    found = records.join(latest, ["year", "game_id"], "left").groupBy("file_path", "year", "landed_at", "records")
    return found.agg(F.bool_and(outdated).alias("superseded")).where("superseded").drop("superseded").select(
        "file_path", F.col("year").cast("long").alias("year"), "landed_at", "records"
    )


def pages_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record against the catalog's state when its page landed, to find outdated or altered ones."""
    envelopes = PG.page_envelopes(read_page_files(spark, root)).where("year IS NOT NULL")
    records = PG.page_records(envelopes, carried=["landed_at"]).select("file_path", "pos", "game_id", "landed_at", *C.RECORD_COLUMNS)
    path = scratch_path(spark, "landed_records")  # sorting reads its input twice, and bodies should be parsed once
    records.write.parquet(path)
    return C.records_as_of(spark.read.schema(records.schema).parquet(path), read_catalog_feed(spark, root))


def popularity_history(spark: SparkSession, root: str, first: int = 2020, last: int = 2025) -> DataFrame:
    """Per month and genre: games with a popularity figure, its total, and what the total gained on the month before.

    A game counts with its newest state before the month's end.  Only changes of state
    are summed, a gain where one begins and a loss where it ends, and running totals over
    a genre's months give the figures.
    """
    start, end = first * 12 - 1, last * 12 + 11  # months counted from year 0; one more in front to compare with
    utc = F.to_utc_timestamp("updated", F.current_timezone())
    month = F.greatest(F.year(utc) * 12 + F.month(utc) - 1, F.lit(start)).alias("month")
    order = F.struct("updated", "_file", "_row")
    ids = F.array_distinct(F.filter(F.transform("genres", lambda genre: genre["id"]), lambda i: i.isNotNull()))
    state = F.max_by(F.struct("added", ids.alias("ids")), order).alias("state")
    states = read_catalog_feed(spark, root).groupBy("game_id", month).agg(state).where(F.col("month") <= end)
    until = F.lead("month").over(Window.partitionBy("game_id").orderBy("month")).alias("until")
    states = states.select("month", until, "state.*").where("added IS NOT NULL")
    begun = states.select(F.explode("ids").alias("genre_id"), "month", F.lit(1).alias("games"), "added")
    ended = states.where("until IS NOT NULL").select(
        F.explode("ids").alias("genre_id"), F.col("until").alias("month"), F.lit(-1).alias("games"), (-F.col("added")).alias("added")
    )
    changes = begun.unionByName(ended).groupBy("genre_id", "month").agg(F.sum("games").alias("games"), F.sum("added").alias("added"))
    months = changes.select("genre_id").distinct().select("genre_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("month"))
    by_month = Window.partitionBy("genre_id").orderBy("month")
    totals = months.join(changes, ["genre_id", "month"], "left").select(
        "genre_id",
        "month",
        F.coalesce(F.sum("games").over(by_month), F.lit(0)).alias("games_count"),
        F.coalesce(F.sum("added").over(by_month), F.lit(0)).alias("total_added"),
    )
    gained = F.col("total_added") - F.lag("total_added").over(by_month)
    found = totals.withColumn("gained", gained).where((F.col("month") > start) & (F.col("games_count") > 0))
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return found.select(day.alias("month"), "genre_id", "games_count", "total_added", "gained")


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name a genre or platform id has had across the yearly loads, with the first and last load that left it so.

    The dimensions themselves keep only the newest name.
    """
    records_of = records_by_year(spark, root)
    years = list(records_of)
    schema = "dimension string, id long, name string, year long"
    names = spark.createDataFrame([], schema)
    for year, records in records_of.items():
        for dimension, built in (("genre", N.build_genres(records)), ("platform", N.build_platforms(records))):
            rows = built.toDF("id", "name").where("id IS NOT NULL")
            names = names.unionByName(
                rows.select(F.lit(dimension).alias("dimension"), "id", "name", F.lit(year).cast("long").alias("year"))
            )
    by_load = Window.partitionBy("dimension", "id").orderBy("year")
    same = F.col("name").eqNullSafe(F.lag("name").over(by_load)) & F.lag("year").over(by_load).isNotNull()
    changed = names.withColumn("same", same).where("NOT same")
    before = F.create_map(*(F.lit(int(x)) for pair in zip(years[1:], years) for x in pair)) if len(years) > 1 else F.create_map()
    following = F.lead("year").over(by_load)
    last = F.when(following.isNotNull(), before[following.cast("int")]).otherwise(F.lit(years[-1] if years else None))
    return changed.select(
        "dimension", "id", "name", F.col("year").alias("first_year"), last.cast("long").alias("last_year")
    )


def extract_requests(spark: SparkSession, root: str, year: int = 2024, cap: int = X.RANGE_CAP) -> DataFrame:
    """Every request that a year's extract sends: count probes of the ranges it examines, then their pages."""
    start, end = f"{year}-01-01", f"{year}-12-31"
    games = X.requested_games(read_catalog_feed(spark, root))
    probes = X.probed_ranges(spark, games, start, end, cap)
    kept = X.safe_ranges(spark, games, start, end, cap)
    pages = kept.select(
        "range_start", "range_end", "records", F.explode(F.sequence(F.lit(1), F.ceil(F.col("records") / PAGE_SIZE).cast("int"))).alias("page")
    )
    on_page = F.least(F.lit(PAGE_SIZE), F.col("records") - (F.col("page") - 1) * PAGE_SIZE)
    sent = probes.select(
        F.lit("count").alias("kind"), "range_start", "range_end", F.lit(1).alias("page"), F.lit(1).alias("page_size"), "records"
    ).unionByName(
        pages.select(
            F.lit("page").alias("kind"), "range_start", "range_end", "page", F.lit(PAGE_SIZE).alias("page_size"), on_page.alias("records")
        )
    )
    return sent.select(
        "kind", "range_start", "range_end", F.col("page").cast("long").alias("page"), F.col("page_size").cast("long").alias("page_size"),
        *(F.lit(FILTERS[name]).alias(name) for name in ("ordering", "platforms", "stores")), F.col("records").cast("long").alias("records"),
    )


def load_stored_year(spark: SparkSession, processed: str, year: int, warehouse: str) -> None:
    """Load one year's processed tables from storage into the warehouse in a folder, new or existing."""
    load_tables_into(Warehouse(spark, warehouse), read_processed(spark, processed, year), year)


def load_stored_years(spark: SparkSession, root: str, processed: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Store each year's processed tables, load them year by year into one lasting warehouse, and count what it holds.

    Every load, and the count, opens the warehouse anew by its folder, as separate runs do.
    """
    processed, warehouse = processed or scratch_path(spark, "processed"), warehouse or scratch_path(spark, "warehouse")
    for year, records in records_by_year(spark, root).items():
        tables = N.build_tables(records)
        write_year_tables(tables, processed, year)
        load_stored_year(spark.newSession(), processed, year, warehouse)
    held = Warehouse(spark, warehouse)
    found = spark.createDataFrame([], "table_name string, year long, rows long, ids long")
    for table, key in (
        ("loaded_games", "game_id"), ("loaded_game_genre", "game_id"), ("loaded_game_platform", "game_id"),
        ("genre_dim", "genre_id"), ("platform_dim", "platform_id"),
    ):
        if held.exists(table):
            rows = held.table(table)
            year = F.col("year") if "year" in rows.columns else F.lit(None)
            counts = rows.groupBy(year.cast("long").alias("year")).agg(F.count("*").alias("rows"), F.count_distinct(key).alias("ids"))
            found = found.unionByName(counts.select(F.lit(table).alias("table_name"), "year", "rows", "ids"))
    return found
