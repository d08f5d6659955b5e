"""Dashboard questions over the warehouse: trends, leaders, distributions, approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import insights as I
from shelfspark.operators import marts as M
from shelfspark.operators.marts import GAMES_BY_YEAR_SQL, GENRE_POPULARITY_SQL
from shelfspark.plans.marts import staging_views
from shelfspark.sources.tables import read_warehouse


def release_trend(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change in yearly releases and each year's ratio to the earliest year."""
    return I.release_trend(M.games_by_year(staging_views(spark, root)["stg_games"]))


def top_genres_by_volume(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most distinct games, ties by name."""
    v = staging_views(spark, root)
    return I.top_genres_by_volume(M.games_by_genre(v["stg_game_genre"], v["stg_genres"]), k)


def top_genres_by_engagement(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with the highest total popularity, ties by name."""
    v = staging_views(spark, root)
    return I.top_genres_by_engagement(M.genre_popularity(v["stg_game_genre"], v["stg_genres"], v["stg_games"]), k)


def _distribution(v: dict[str, DataFrame]) -> DataFrame:
    return M.genre_platform_distribution(v["stg_game_genre"], v["stg_genres"], v["stg_game_platform"], v["stg_platforms"])


def platform_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Platforms ranked within each genre and genres within each platform by distinct games."""
    return I.platform_leaders(_distribution(staging_views(spark, root)))


def genre_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre name and release year."""
    v = staging_views(spark, root)
    return I.genre_year_trend(v["stg_game_genre"], v["stg_genres"], v["stg_games"])


def platform_release_trend(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per platform name and release year, all platforms."""
    v = staging_views(spark, root)
    return I.platform_release_trend(v["stg_game_platform"], v["stg_platforms"], v["stg_games"])


def genre_platform_year_cube(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games for every combination of genre, platform and release year, with all subtotals."""
    return I.genre_platform_year_cube(staging_views(spark, root))


def top_games_per_genre(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most-added games in each genre, from each game's latest load year."""
    wh = read_warehouse(spark, root)
    v = M.staging(wh)
    return I.top_games_per_genre(v["stg_game_genre"], v["stg_genres"], wh["loaded_games"], k)


def platform_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per platform name: games with a popularity figure, its mean to 2 decimals and its total."""
    v = staging_views(spark, root)
    return I.platform_popularity(v["stg_game_platform"], v["stg_platforms"], v["stg_games"])


def genre_score_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the Pearson correlation of critic scores and user ratings."""
    v = staging_views(spark, root)
    return I.genre_score_correlation(v["stg_game_genre"], v["stg_genres"], v["stg_games"])


def genre_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre name and half-point rating bucket."""
    v = staging_views(spark, root)
    return I.genre_rating_histogram(v["stg_game_genre"], v["stg_genres"], v["stg_games"])


def genre_platform_share(spark: SparkSession, root: str) -> DataFrame:
    """Each genre's share of its games available on each major platform."""
    v = staging_views(spark, root)
    return I.genre_platform_share(_distribution(v), M.games_by_genre(v["stg_game_genre"], v["stg_genres"]))


def release_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line through 2020-2025 yearly releases and its 2026 value."""
    return I.release_forecast(M.games_by_year(staging_views(spark, root)["stg_games"]))


def approx_games_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre name by sketch, within a few percent."""
    v = staging_views(spark, root)
    return I.approx_games_by_genre(I.raw_genre_rows(v["stg_game_genre"], v["stg_genres"]))


def approx_genre_platform_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per genre and major platform name by sketch, within a few percent."""
    v = staging_views(spark, root)
    return I.approx_genre_platform_distribution(v["stg_game_genre"], v["stg_genres"], v["stg_game_platform"], v["stg_platforms"])


def approx_added_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of popularity per genre name, exact counts."""
    v = staging_views(spark, root)
    return I.approx_added_quantiles(I.raw_genre_rows(v["stg_game_genre"], v["stg_genres"]), v["stg_games"])


# DuckDB SQL over the warehouse tables, stating what each answer returns.

_LINKS = """
links AS (SELECT DISTINCT gg.game_id, d.name AS genre_name
          FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
          WHERE gg.game_id IS NOT NULL)
"""

GENRE_YEAR_TREND_SQL = f"""
WITH {_LINKS},
dates AS (SELECT game_id, CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                              THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS d FROM loaded_games)
SELECT l.genre_name, CAST(year(d.d) AS BIGINT) AS release_year, count(DISTINCT l.game_id) AS games_count
FROM links l JOIN dates d ON l.game_id = d.game_id WHERE d.d IS NOT NULL GROUP BY 1, 2
"""

PLATFORM_RELEASE_TREND_SQL = """
WITH links AS (SELECT DISTINCT gp.game_id, d.name AS platform_name
               FROM loaded_game_platform gp JOIN platform_dim d ON gp.platform_id = d.platform_id),
dates AS (SELECT game_id, CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                              THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS d FROM loaded_games)
SELECT l.platform_name, CAST(year(d.d) AS BIGINT) AS release_year, count(DISTINCT l.game_id) AS games_count
FROM links l JOIN dates d ON l.game_id = d.game_id WHERE d.d IS NOT NULL GROUP BY 1, 2
"""

GENRE_RATING_HISTOGRAM_SQL = f"""
WITH {_LINKS}
SELECT l.genre_name, floor(g.rating * 2) / 2 AS bucket, count(DISTINCT g.game_id) AS games_count
FROM links l JOIN loaded_games g ON l.game_id = g.game_id WHERE g.rating IS NOT NULL GROUP BY 1, 2
"""

TOP_GAMES_PER_GENRE_SQL = f"""
WITH {_LINKS},
latest AS (SELECT game_id, arg_max_null(name, year) AS name, arg_max_null(added, year) AS added
           FROM loaded_games WHERE game_id IS NOT NULL GROUP BY game_id),
ranked AS (SELECT l.genre_name, g.game_id, g.name, g.added,
                  row_number() OVER (PARTITION BY l.genre_name ORDER BY g.added DESC, g.game_id) AS rank
           FROM links l JOIN latest g ON l.game_id = g.game_id WHERE g.added IS NOT NULL)
SELECT genre_name, rank, game_id, name, added FROM ranked WHERE rank <= 3
"""

TOP_GENRES_BY_VOLUME_SQL = f"""
WITH {_LINKS}, m AS (SELECT genre_name, count(*) AS games_count FROM links GROUP BY 1)
SELECT row_number() OVER (ORDER BY games_count DESC, genre_name ASC NULLS LAST) AS rank, genre_name, games_count
FROM m ORDER BY rank LIMIT 5
"""

PLATFORM_LEADERS_SQL = """
WITH d AS (
  SELECT gd.name AS genre_name, pd.name AS platform_name, count(DISTINCT gg.game_id) AS games_count
  FROM loaded_game_genre gg JOIN genre_dim gd ON gg.genre_id = gd.genre_id
  JOIN loaded_game_platform gp ON gg.game_id = gp.game_id
  JOIN platform_dim pd ON gp.platform_id = pd.platform_id
  WHERE gp.platform_id IN (4, 7, 186, 187) GROUP BY 1, 2)
SELECT genre_name, platform_name, games_count,
       rank() OVER (PARTITION BY genre_name ORDER BY games_count DESC) AS platform_rank,
       rank() OVER (PARTITION BY platform_name ORDER BY games_count DESC) AS genre_rank
FROM d
"""

GENRE_SCORE_CORRELATION_SQL = """
SELECT d.name AS genre_name, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND var_pop(g.metacritic) > 0 AND var_pop(g.rating) > 0
            THEN corr(g.metacritic, g.rating) END AS correlation
FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
JOIN loaded_games g ON gg.game_id = g.game_id
WHERE g.metacritic IS NOT NULL AND g.rating IS NOT NULL AND g.rating > 0
GROUP BY d.name
"""

GENRE_PLATFORM_SHARE_SQL = """
WITH d AS (
  SELECT gd.name AS genre_name, pd.name AS platform_name, count(DISTINCT gg.game_id) AS games_count
  FROM loaded_game_genre gg JOIN genre_dim gd ON gg.genre_id = gd.genre_id
  JOIN loaded_game_platform gp ON gg.game_id = gp.game_id
  JOIN platform_dim pd ON gp.platform_id = pd.platform_id
  WHERE gp.platform_id IN (4, 7, 186, 187) GROUP BY 1, 2),
t AS (SELECT d.name AS genre_name, count(DISTINCT gg.game_id) AS genre_games
      FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id GROUP BY 1)
SELECT d.genre_name, d.platform_name, d.games_count, t.genre_games, d.games_count / t.genre_games AS share
FROM d LEFT JOIN t ON d.genre_name IS NOT DISTINCT FROM t.genre_name
"""

RELEASE_TREND_SQL = f"""
WITH y AS ({GAMES_BY_YEAR_SQL}),
p AS (SELECT release_year, games_count,
             lag(release_year) OVER (ORDER BY release_year) AS prev_year,
             lag(games_count) OVER (ORDER BY release_year) AS prev_count,
             first_value(games_count) OVER (ORDER BY release_year) AS first_count FROM y)
SELECT release_year, games_count,
       CASE WHEN prev_year = release_year - INTERVAL 1 YEAR THEN games_count - prev_count END AS yoy_change,
       CASE WHEN prev_year = release_year - INTERVAL 1 YEAR THEN 100.0 * (games_count - prev_count) / prev_count END AS yoy_pct,
       games_count / first_count AS ratio_to_first
FROM p
"""

RELEASE_FORECAST_SQL = f"""
WITH y AS ({GAMES_BY_YEAR_SQL}),
pts AS (SELECT CAST(year(release_year) AS DOUBLE) AS x, CAST(games_count AS DOUBLE) AS y FROM y
        WHERE year(release_year) BETWEEN 2020 AND 2025)
SELECT count(*) AS n_years,
       CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) + regr_slope(y, x) * 2026 END AS forecast_2026
FROM pts
"""

TOP_GENRES_BY_ENGAGEMENT_SQL = f"""
WITH p AS ({GENRE_POPULARITY_SQL})
SELECT row_number() OVER (ORDER BY total_added DESC, genre_name ASC NULLS LAST) AS rank,
       genre_name, total_added, avg_added
FROM p ORDER BY rank LIMIT 5
"""

PLATFORM_POPULARITY_SQL = """
SELECT d.name AS platform_name, count(DISTINCT g.game_id) AS games_count,
       round(avg(g.added), 2) AS avg_added, CAST(sum(g.added) AS BIGINT) AS total_added
FROM loaded_game_platform gp JOIN platform_dim d ON gp.platform_id = d.platform_id
JOIN loaded_games g ON gp.game_id = g.game_id
WHERE g.added IS NOT NULL
GROUP BY d.name
"""
