"""Merge corrected and new game records into yearly tables, game by game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.ordering import last_per_key
from shelfspark.schemas import GAME_COLUMNS

KEY = ["year", "game_id"]


def newest_records(records: DataFrame) -> DataFrame:
    """The newest record of each year and game: latest landed, then greatest file path, then last position.

    ``records`` is the output of ``page_records`` with ``landed_at``.  Records without a year folder or an id are left out.
    """
    usable = records.where("year IS NOT NULL AND game_id IS NOT NULL")
    order = ["landed_at", "file_path", "pos"]
    values = [c for c in GAME_COLUMNS if c != "game_id"]
    return last_per_key(usable, KEY, order, [*KEY, *values, "genres", "platforms", *order])


def merged_games(games: DataFrame, newest: DataFrame) -> DataFrame:
    """Fact rows after the merge: a newest record replaces its game's whole row of that year, or is added."""
    return games.join(newest.select(*KEY), KEY, "left_anti").select(*games.columns).unionByName(newest.select(*games.columns))


def merged_links(links: DataFrame, newest: DataFrame, array: str, key: str) -> DataFrame:
    """Bridge rows after the merge: the games that have a newest record link to its distinct ids, a null one included."""
    own = newest.select(*KEY, F.explode(F.array_distinct(F.transform(array, lambda e: e["id"]))).alias(key))
    return links.join(newest.select(*KEY), KEY, "left_anti").select(*links.columns).unionByName(own.select(*links.columns))


def latest_names(newest: DataFrame, array: str, key: str) -> DataFrame:
    """The name that the latest record gives each id; null ids are left out."""
    elements = newest.select("landed_at", "file_path", "pos", F.posexplode(array).alias("epos", "e")).where("e.id IS NOT NULL")
    order = F.struct("landed_at", "file_path", "pos", "epos")
    return elements.groupBy(F.col("e.id").alias(key)).agg(F.max_by("e.name", order).alias("name"))
