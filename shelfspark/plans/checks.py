"""Quality reports over the warehouse tables and their staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import quality as Q
from shelfspark.operators.marts import staging
from shelfspark.sources.tables import read_warehouse

#: Load years the yearly extract covers.
LOAD_YEARS = [2020, 2021, 2022, 2023, 2024, 2025]

#: The seven not-null tests of the staging layer, as (view, column).
NOT_NULL_TESTS = [
    ("stg_games", "game_id"),
    ("stg_genres", "genre_id"),
    ("stg_platforms", "platform_id"),
    ("stg_game_genre", "game_id"),
    ("stg_game_genre", "genre_id"),
    ("stg_game_platform", "game_id"),
    ("stg_game_platform", "platform_id"),
]
#: The three unique tests of the staging layer, as (view, column).
UNIQUE_TESTS = [("stg_games", "game_id"), ("stg_genres", "genre_id"), ("stg_platforms", "platform_id")]

#: Key of each year-scoped warehouse table.
TABLE_KEYS = {
    "loaded_games": ["game_id"],
    "loaded_game_genre": ["game_id", "genre_id"],
    "loaded_game_platform": ["game_id", "platform_id"],
}


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """Rows per warehouse table and load year, so a year missing from one table stands out."""
    wh = read_warehouse(spark, root)
    yearly = {k: wh[k] for k in TABLE_KEYS}
    dims = {"genre_dim": wh["genre_dim"], "platform_dim": wh["platform_dim"]}
    return Q.rows_per_year(yearly, LOAD_YEARS, dims)


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows on each year-scoped table's key within each load year."""
    wh = read_warehouse(spark, root)
    frames = [
        Q.surplus_rows(wh[name], keys, ["year"]).select(F.lit(name).alias("table_name"), "year", "surplus")
        for name, keys in TABLE_KEYS.items()
    ]
    return Q._union(frames)


def not_null_report(views: dict[str, DataFrame]) -> DataFrame:
    by_view: dict[str, list[str]] = {}
    for view, col in NOT_NULL_TESTS:
        by_view.setdefault(view, []).append(col)
    frames = [
        Q.null_counts(views[view], cols).select(F.lit(view).alias("view_name"), "column_name", "nulls")
        for view, cols in by_view.items()
    ]
    return Q._union(frames)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the seven staging key columns, over all rows."""
    return not_null_report(staging(read_warehouse(spark, root)))


def repeated_report(views: dict[str, DataFrame]) -> DataFrame:
    frames = [
        Q.repeated_values(views[view], col).select(F.lit(view).alias("view_name"), "value", "occurrences")
        for view, col in UNIQUE_TESTS
    ]
    return Q._union(frames)


def check_unique_values(spark: SparkSession, root: str) -> DataFrame:
    """Non-null staging key values that repeat across all years."""
    return repeated_report(staging(read_warehouse(spark, root)))


def staging_test_report(views: dict[str, DataFrame]) -> DataFrame:
    """The ten staging tests, one row each with its failure count."""
    nulls = not_null_report(views).select(
        "view_name", "column_name", F.lit("not_null").alias("test"), F.col("nulls").alias("failures")
    )
    spark = next(iter(views.values())).sparkSession
    tests = spark.createDataFrame(
        [(v, c) for v, c in UNIQUE_TESTS], "view_name string, column_name string"
    )
    repeated = (
        Q._union(
            [
                Q.repeated_values(views[view], col).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(view).alias("view_name"), F.lit(col).alias("column_name"), "failures"
                )
                for view, col in UNIQUE_TESTS
            ]
        )
    )
    unique = tests.join(repeated, ["view_name", "column_name"], "left").select(
        "view_name", "column_name", F.lit("unique").alias("test"), F.coalesce("failures", F.lit(0)).alias("failures")
    )
    return nulls.unionByName(unique)


def staging_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the ten staging tests and report failures per test."""
    return staging_test_report(staging(read_warehouse(spark, root)))


def check_orphan_links(spark: SparkSession, root: str) -> DataFrame:
    """Bridge links whose game is missing from the same year's fact or whose id is missing from its dimension."""
    wh = read_warehouse(spark, root)
    genre = Q.orphan_links(wh["loaded_game_genre"], wh["loaded_games"], wh["genre_dim"], "genre_id")
    platform = Q.orphan_links(wh["loaded_game_platform"], wh["loaded_games"], wh["platform_dim"], "platform_id")
    return genre.select(F.lit("loaded_game_genre").alias("bridge"), "*").unionByName(
        platform.select(F.lit("loaded_game_platform").alias("bridge"), "*")
    )


def check_release_dates(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose release text is present but not a valid strict date."""
    games = read_warehouse(spark, root)["loaded_games"]
    return Q.invalid_dates(games, "released").select("game_id", "year", "released")


def profile_games(spark: SparkSession, root: str) -> DataFrame:
    """Null count and exact distinct count of every fact column."""
    return Q.column_profile(read_warehouse(spark, root)["loaded_games"])


# DuckDB SQL over the warehouse tables, stating what each report returns.

CHECK_UNIQUE_KEY_SQL = """
SELECT 'loaded_games' AS table_name, year, count(*) - count(DISTINCT (game_id,)) AS surplus FROM loaded_games GROUP BY year
UNION ALL
SELECT 'loaded_game_genre', year, count(*) - count(DISTINCT (game_id, genre_id)) FROM loaded_game_genre GROUP BY year
UNION ALL
SELECT 'loaded_game_platform', year, count(*) - count(DISTINCT (game_id, platform_id)) FROM loaded_game_platform GROUP BY year
"""

CHECK_NOT_NULL_SQL = """
SELECT 'stg_games' AS view_name, 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS nulls FROM loaded_games
UNION ALL SELECT 'stg_genres', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM genre_dim
UNION ALL SELECT 'stg_platforms', 'platform_id', count(*) FILTER (WHERE platform_id IS NULL) FROM platform_dim
UNION ALL SELECT 'stg_game_genre', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM loaded_game_genre
UNION ALL SELECT 'stg_game_genre', 'genre_id', count(*) FILTER (WHERE genre_id IS NULL) FROM loaded_game_genre
UNION ALL SELECT 'stg_game_platform', 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM loaded_game_platform
UNION ALL SELECT 'stg_game_platform', 'platform_id', count(*) FILTER (WHERE platform_id IS NULL) FROM loaded_game_platform
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'stg_games' AS view_name, game_id AS value, count(*) AS occurrences FROM loaded_games
WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_genres', genre_id, count(*) FROM genre_dim WHERE genre_id IS NOT NULL GROUP BY genre_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_platforms', platform_id, count(*) FROM platform_dim WHERE platform_id IS NOT NULL GROUP BY platform_id HAVING count(*) > 1
"""

CHECK_RELEASE_DATES_SQL = """
SELECT game_id, year, released FROM loaded_games
WHERE released IS NOT NULL
  AND NOT (regexp_full_match(released, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
           AND try_strptime(released, '%Y-%m-%d') IS NOT NULL)
"""

CHECK_ORPHAN_LINKS_SQL = """
SELECT 'loaded_game_genre' AS bridge, b.year, count(*) AS links,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loaded_games g WHERE g.game_id = b.game_id AND g.year = b.year)) AS missing_game,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM genre_dim d WHERE d.genre_id = b.genre_id)) AS missing_dim
FROM loaded_game_genre b GROUP BY b.year
UNION ALL
SELECT 'loaded_game_platform', b.year, count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM loaded_games g WHERE g.game_id = b.game_id AND g.year = b.year)),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM platform_dim d WHERE d.platform_id = b.platform_id))
FROM loaded_game_platform b GROUP BY b.year
"""

CHECK_NOT_EMPTY_SQL = """
WITH years AS (SELECT CAST(unnest(range(2020, 2026)) AS BIGINT) AS year),
t AS (SELECT unnest(['loaded_games', 'loaded_game_genre', 'loaded_game_platform']) AS table_name),
counts AS (
  SELECT 'loaded_games' AS table_name, year, count(*) AS n FROM loaded_games GROUP BY year
  UNION ALL SELECT 'loaded_game_genre', year, count(*) FROM loaded_game_genre GROUP BY year
  UNION ALL SELECT 'loaded_game_platform', year, count(*) FROM loaded_game_platform GROUP BY year)
SELECT t.table_name, years.year, coalesce(c.n, 0) AS rows, coalesce(c.n, 0) = 0 AS empty
FROM t CROSS JOIN years LEFT JOIN counts c ON c.table_name = t.table_name AND c.year = years.year
UNION ALL SELECT 'genre_dim', NULL, count(*), count(*) = 0 FROM genre_dim
UNION ALL SELECT 'platform_dim', NULL, count(*), count(*) = 0 FROM platform_dim
"""

PROFILE_GAMES_SQL = """
SELECT 'game_id' AS column_name, count(*) FILTER (WHERE game_id IS NULL) AS nulls, count(DISTINCT game_id) AS distinct_values FROM loaded_games
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(DISTINCT name) FROM loaded_games
UNION ALL SELECT 'released', count(*) FILTER (WHERE released IS NULL), count(DISTINCT released) FROM loaded_games
UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL), count(DISTINCT rating) FROM loaded_games
UNION ALL SELECT 'ratings_count', count(*) FILTER (WHERE ratings_count IS NULL), count(DISTINCT ratings_count) FROM loaded_games
UNION ALL SELECT 'added', count(*) FILTER (WHERE added IS NULL), count(DISTINCT added) FROM loaded_games
UNION ALL SELECT 'playtime', count(*) FILTER (WHERE playtime IS NULL), count(DISTINCT playtime) FROM loaded_games
UNION ALL SELECT 'metacritic', count(*) FILTER (WHERE metacritic IS NULL), count(DISTINCT metacritic) FROM loaded_games
UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL), count(DISTINCT year) FROM loaded_games
"""

STAGING_TESTS_SQL = """
SELECT 'stg_games' AS view_name, 'game_id' AS column_name, 'not_null' AS test, count(*) FILTER (WHERE game_id IS NULL) AS failures FROM loaded_games
UNION ALL SELECT 'stg_genres', 'genre_id', 'not_null', count(*) FILTER (WHERE genre_id IS NULL) FROM genre_dim
UNION ALL SELECT 'stg_platforms', 'platform_id', 'not_null', count(*) FILTER (WHERE platform_id IS NULL) FROM platform_dim
UNION ALL SELECT 'stg_game_genre', 'game_id', 'not_null', count(*) FILTER (WHERE game_id IS NULL) FROM loaded_game_genre
UNION ALL SELECT 'stg_game_genre', 'genre_id', 'not_null', count(*) FILTER (WHERE genre_id IS NULL) FROM loaded_game_genre
UNION ALL SELECT 'stg_game_platform', 'game_id', 'not_null', count(*) FILTER (WHERE game_id IS NULL) FROM loaded_game_platform
UNION ALL SELECT 'stg_game_platform', 'platform_id', 'not_null', count(*) FILTER (WHERE platform_id IS NULL) FROM loaded_game_platform
UNION ALL SELECT 'stg_games', 'game_id', 'unique', (SELECT count(*) FROM (SELECT game_id FROM loaded_games WHERE game_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_genres', 'genre_id', 'unique', (SELECT count(*) FROM (SELECT genre_id FROM genre_dim WHERE genre_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'stg_platforms', 'platform_id', 'unique', (SELECT count(*) FROM (SELECT platform_id FROM platform_dim WHERE platform_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
"""
