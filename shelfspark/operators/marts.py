"""Staging views and the five catalog marts.

Staging renames and casts the warehouse tables without dropping or merging
rows.  The marts answer the catalog's questions: releases per year, games per
genre, ratings and popularity per genre, and genre-by-platform coverage.

Dimensions are joined by id and groups are formed on the dimension's name as
stored, so two ids sharing a name merge.  Bridges and the fact are joined on
``game_id`` across all load years.  Before any join of two large sides, each
side is aggregated to one row per join key (a link's multiplicity, a game's
sum and count), so the join moves one row per game instead of every raw row,
and the distinct-game counts come out of the aggregate exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import strict_date, year_start
from shelfspark.functions.numbers import ratio_half_up

#: Platform ids of the four major platforms the distribution mart covers.
MAJOR_PLATFORMS = (4, 7, 186, 187)



# ---------------------------------------------------------------- staging

def stg_games(loaded_games: DataFrame) -> DataFrame:
    """The fact with ``released`` strictly cast to ``released_date`` and the load year dropped."""
    return loaded_games.select(
        "game_id",
        "name",
        strict_date("released").alias("released_date"),
        "rating",
        "ratings_count",
        "playtime",
        "added",
        "metacritic",
    )


def stg_genres(genre_dim: DataFrame) -> DataFrame:
    return genre_dim.select("genre_id", F.col("name").alias("genre_name"))


def stg_platforms(platform_dim: DataFrame) -> DataFrame:
    return platform_dim.select("platform_id", F.col("name").alias("platform_name"))


def stg_game_genre(loaded_game_genre: DataFrame) -> DataFrame:
    return loaded_game_genre.select("game_id", "genre_id")


def stg_game_platform(loaded_game_platform: DataFrame) -> DataFrame:
    return loaded_game_platform.select("game_id", "platform_id")


def staging(warehouse: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five staging views over the warehouse tables, by view name."""
    return {
        "stg_games": stg_games(warehouse["loaded_games"]),
        "stg_genres": stg_genres(warehouse["genre_dim"]),
        "stg_platforms": stg_platforms(warehouse["platform_dim"]),
        "stg_game_genre": stg_game_genre(warehouse["loaded_game_genre"]),
        "stg_game_platform": stg_game_platform(warehouse["loaded_game_platform"]),
    }


# ---------------------------------------------------------------- shared joins

def genre_links(stg_game_genre: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """``(game_id, genre_name, links)``: how many bridge × dimension rows tie a game to a name.

    The aggregate combines on the map side before its shuffle, so even a game
    holding a large share of all links sends only one row per name onward.
    """
    dim = stg_genres.where(F.col("genre_id").isNotNull())
    return (
        stg_game_genre.where(F.col("game_id").isNotNull())
        .join(dim, "genre_id")
        .groupBy("game_id", "genre_name")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def platform_links(stg_game_platform: DataFrame, stg_platforms: DataFrame, platform_ids=None) -> DataFrame:
    """``(game_id, platform_name, links)`` for the given platform ids (all when None)."""
    bridge = stg_game_platform.where(F.col("game_id").isNotNull() & F.col("platform_id").isNotNull())
    dim = stg_platforms.where(F.col("platform_id").isNotNull())
    if platform_ids is not None:
        bridge = bridge.where(F.col("platform_id").isin(*platform_ids))
        dim = dim.where(F.col("platform_id").isin(*platform_ids))
    return bridge.join(dim, "platform_id").groupBy("game_id", "platform_name").agg(F.count(F.lit(1)).alias("links"))


def game_totals(stg_games: DataFrame, measure: str) -> DataFrame:
    """Per game id: sum and count of a non-null measure over its fact rows."""
    return (
        stg_games.where(F.col("game_id").isNotNull() & F.col(measure).isNotNull())
        .groupBy("game_id")
        .agg(F.sum(measure).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    )


# ---------------------------------------------------------------- marts

def games_by_year(stg_games: DataFrame) -> DataFrame:
    """Rows per release year (1 January of the year); missing or invalid dates left out."""
    return (
        stg_games.where(F.col("released_date").isNotNull())
        .groupBy(year_start("released_date").alias("release_year"))
        .agg(F.count(F.lit(1)).alias("games_count"))
    )


def games_by_genre(stg_game_genre: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Distinct games per genre name, across all load years."""
    return genre_links(stg_game_genre, stg_genres).groupBy("genre_name").agg(F.count(F.lit(1)).alias("games_count"))


def genre_avg_rating(stg_game_genre: DataFrame, stg_genres: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Rated games per genre name and their mean rating over joined rows, to 2 decimals (0 counts)."""
    joined = genre_links(stg_game_genre, stg_genres).join(game_totals(stg_games, "rating"), "game_id")
    return joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.round(F.sum(F.col("links") * F.col("_sum")) / F.sum(F.col("links") * F.col("_rows")), 2).alias("avg_rating"),
    )


def genre_popularity(stg_game_genre: DataFrame, stg_genres: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Per genre name: games with ``added``, its mean to 2 decimals and its exact total over joined rows."""
    joined = genre_links(stg_game_genre, stg_genres).join(game_totals(stg_games, "added"), "game_id")
    agg = joined.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.sum(F.col("links") * F.col("_sum")).alias("total_added"),
        F.sum(F.col("links") * F.col("_rows")).alias("_n"),
    )
    return agg.select(
        "genre_name", "games_count", ratio_half_up(F.col("total_added"), F.col("_n")).alias("avg_added"), "total_added"
    )


def genre_platform_distribution(
    stg_game_genre: DataFrame, stg_genres: DataFrame, stg_game_platform: DataFrame, stg_platforms: DataFrame
) -> DataFrame:
    """Distinct games per genre name and major platform name; empty pairs have no row."""
    genres = genre_links(stg_game_genre, stg_genres).select("game_id", "genre_name")
    platforms = platform_links(stg_game_platform, stg_platforms, MAJOR_PLATFORMS).select("game_id", "platform_name")
    return genres.join(platforms, "game_id").groupBy("genre_name", "platform_name").agg(
        F.count(F.lit(1)).alias("games_count")
    )


def build_all(views: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All five marts from the staging views, by mart name."""
    g, gg = views["stg_genres"], views["stg_game_genre"]
    return {
        "games_by_year": games_by_year(views["stg_games"]),
        "games_by_genre": games_by_genre(gg, g),
        "genre_avg_rating": genre_avg_rating(gg, g, views["stg_games"]),
        "genre_popularity": genre_popularity(gg, g, views["stg_games"]),
        "genre_platform_distribution": genre_platform_distribution(
            gg, g, views["stg_game_platform"], views["stg_platforms"]
        ),
    }


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB SQL over the warehouse tables, stating what each mart returns.  Tests
# run it beside the DataFrame version and compare the rows.

STG_GAMES_SQL = """
SELECT game_id, name,
       CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date,
       rating, ratings_count, playtime, added, metacritic
FROM loaded_games
"""

GAMES_BY_YEAR_SQL = f"""
WITH stg_games AS ({STG_GAMES_SQL})
SELECT CAST(date_trunc('year', released_date) AS DATE) AS release_year, count(*) AS games_count
FROM stg_games WHERE released_date IS NOT NULL GROUP BY 1
"""

GAMES_BY_GENRE_SQL = """
SELECT d.name AS genre_name, count(DISTINCT gg.game_id) AS games_count
FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
GROUP BY d.name
"""

GENRE_AVG_RATING_SQL = """
SELECT d.name AS genre_name, count(DISTINCT g.game_id) AS games_count, round(avg(g.rating), 2) AS avg_rating
FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
JOIN loaded_games g ON gg.game_id = g.game_id
WHERE g.rating IS NOT NULL
GROUP BY d.name
"""

GENRE_POPULARITY_SQL = """
SELECT d.name AS genre_name, count(DISTINCT g.game_id) AS games_count,
       round(avg(g.added), 2) AS avg_added, CAST(sum(g.added) AS BIGINT) AS total_added
FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
JOIN loaded_games g ON gg.game_id = g.game_id
WHERE g.added IS NOT NULL
GROUP BY d.name
"""

GENRE_PLATFORM_DISTRIBUTION_SQL = """
SELECT d.name AS genre_name, p.name AS platform_name, count(DISTINCT gg.game_id) AS games_count
FROM loaded_game_genre gg JOIN genre_dim d ON gg.genre_id = d.genre_id
JOIN loaded_game_platform gp ON gg.game_id = gp.game_id
JOIN platform_dim p ON gp.platform_id = p.platform_id
WHERE gp.platform_id IN (4, 7, 186, 187)
GROUP BY d.name, p.name
"""
