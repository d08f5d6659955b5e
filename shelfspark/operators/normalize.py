"""Normalize page records into the five warehouse tables.

Input is the output of ``page_records``: one row per record with ``file_path``
and ``pos``.  File path (byte order), then position, is the order "first" and
"last" refer to.  A repeated game keeps its first record in the fact, the last
name seen wins in the dimensions, and the bridges take the union of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import first_per_key
from shelfspark.schemas import GAME_COLUMNS

RECORD_ORDER = ["file_path", "pos"]


def build_games(records: DataFrame) -> DataFrame:
    """One row per game id (records without an id form one null group): its first record."""
    return first_per_key(records, ["game_id"], RECORD_ORDER, GAME_COLUMNS)


def _elements(records: DataFrame, array_col: str, last_only: bool) -> DataFrame:
    if last_only:
        arr = F.col(array_col)
        return records.where(F.size(arr) > 0).select(
            *RECORD_ORDER, (F.size(arr) - 1).alias("epos"), F.element_at(arr, -1).alias("e")
        )
    return records.select(*RECORD_ORDER, F.posexplode(array_col).alias("epos", "e"))


def _dimension(records: DataFrame, array_col: str, key: str, last_only: bool) -> DataFrame:
    elems = _elements(records, array_col, last_only)
    order = F.struct("file_path", "pos", "epos")
    return elems.groupBy(F.col("e.id").alias(key)).agg(F.max_by(F.col("e.name"), order).alias("name"))


def build_genres(records: DataFrame, last_only: bool = False) -> DataFrame:
    """One row per genre id from every ``genres`` element; the last name seen wins, even null.

    ``last_only=True`` reads only each record's last element, the narrower rule
    some older loads used.
    """
    return _dimension(records, "genres", "genre_id", last_only)


def build_platforms(records: DataFrame, last_only: bool = False) -> DataFrame:
    """One row per platform id from every ``platforms`` element; the last name seen wins."""
    return _dimension(records, "platforms", "platform_id", last_only)


def build_game_genre(records: DataFrame) -> DataFrame:
    """Distinct (game, genre) links from all records, repeats of a game included."""
    return records.select("game_id", F.explode("genres").alias("e")).select(
        "game_id", F.col("e.id").alias("genre_id")
    ).distinct()


def build_game_platform(records: DataFrame) -> DataFrame:
    """Distinct (game, platform) links; an element without a platform id gives a null id."""
    return records.select("game_id", F.explode("platforms").alias("e")).select(
        "game_id", F.col("e.id").alias("platform_id")
    ).distinct()


def stamp_year(df: DataFrame, year: int) -> DataFrame:
    """Add the load year as a 64-bit integer column."""
    return df.withColumn("year", F.lit(year).cast("long"))


def build_tables(records: DataFrame) -> dict[str, DataFrame]:
    """The five normalized tables of one batch of records (no year stamp)."""
    return {
        "games": build_games(records),
        "genres": build_genres(records),
        "platforms": build_platforms(records),
        "game_genre": build_game_genre(records),
        "game_platform": build_game_platform(records),
    }
