"""Mart and staging jobs over a folder of warehouse tables.

Each function takes the session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import marts as M
from shelfspark.sources.tables import read_warehouse


def staging_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return M.staging(read_warehouse(spark, root))


def stg_games(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the fact: ``released`` strictly cast to ``released_date``, load year dropped, every row kept."""
    return staging_views(spark, root)["stg_games"]


def stg_genres(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the genre dimension with ``name`` renamed ``genre_name``."""
    return staging_views(spark, root)["stg_genres"]


def stg_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the platform dimension with ``name`` renamed ``platform_name``."""
    return staging_views(spark, root)["stg_platforms"]


def stg_game_genre(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the game-genre bridge without the load year, no dedup."""
    return staging_views(spark, root)["stg_game_genre"]


def stg_game_platform(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the game-platform bridge without the load year, no dedup."""
    return staging_views(spark, root)["stg_game_platform"]


def games_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Games per release year (1 January of it), rows without a valid release date left out."""
    return M.games_by_year(stg_games(spark, root))


def games_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre name across all load years."""
    v = staging_views(spark, root)
    return M.games_by_genre(v["stg_game_genre"], v["stg_genres"])


def genre_avg_rating(spark: SparkSession, root: str) -> DataFrame:
    """Per genre name: rated games and their mean rating over joined rows, to 2 decimals."""
    v = staging_views(spark, root)
    return M.genre_avg_rating(v["stg_game_genre"], v["stg_genres"], v["stg_games"])


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per genre name: games with a popularity figure, its mean to 2 decimals and its total."""
    v = staging_views(spark, root)
    return M.genre_popularity(v["stg_game_genre"], v["stg_genres"], v["stg_games"])


def genre_platform_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre name and major platform name."""
    v = staging_views(spark, root)
    return M.genre_platform_distribution(v["stg_game_genre"], v["stg_genres"], v["stg_game_platform"], v["stg_platforms"])
