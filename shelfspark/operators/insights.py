"""Questions answered from the marts and staging views.

Trends, leaders, top-k lists, distributions and fast approximate counts.
Wherever a question needs the fact and a bridge together, each side is first
reduced to one row per game (its distinct release years, buckets or summed
statistics), so the join moves one row per game rather than every raw row.
Windows without a partition key run only over marts whose size is bounded by
the number of years or genre names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.numbers import ratio_half_up
from shelfspark.operators.marts import MAJOR_PLATFORMS, game_totals, genre_links, platform_links
from shelfspark.operators.ordering import last_per_key, top_k_per_group


def _name_order(metric: str) -> list[Column]:
    return [F.col(metric).desc(), F.col("genre_name").asc_nulls_last()]


def release_trend(games_by_year: DataFrame) -> DataFrame:
    """Year-over-year change and ratio to the earliest year, one row per yearly row."""
    w = Window.orderBy("release_year")
    prev_year = F.lag("release_year").over(w)
    prev_count = F.lag("games_count").over(w)
    first_count = F.first("games_count").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_prev = games_by_year.select(
        "release_year",
        "games_count",
        F.when(F.add_months(prev_year, 12) == F.col("release_year"), prev_count).alias("_prev"),
        first_count.alias("_first"),
    )
    return with_prev.select(
        "release_year",
        "games_count",
        (F.col("games_count") - F.col("_prev")).alias("yoy_change"),
        F.try_divide((F.col("games_count") - F.col("_prev")) * 100.0, F.col("_prev")).alias("yoy_pct"),
        F.try_divide(F.col("games_count").cast("double"), F.col("_first")).alias("ratio_to_first"),
    )


def top_rows(df: DataFrame, metric: str, k: int, columns: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``metric``, ties by genre name (nulls last), ranked 1..k."""
    order = _name_order(metric)
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *columns)


def top_genres_by_volume(games_by_genre: DataFrame, k: int = 5) -> DataFrame:
    return top_rows(games_by_genre, "games_count", k, ["genre_name", "games_count"])


def top_genres_by_engagement(genre_popularity: DataFrame, k: int = 5, metric: str = "total_added") -> DataFrame:
    """The ``k`` genres with the highest total (or, with ``metric="avg_added"``, mean) popularity."""
    if metric not in ("total_added", "avg_added"):
        raise ValueError(f"metric must be total_added or avg_added, not {metric!r}")
    return top_rows(genre_popularity, metric, k, ["genre_name", "total_added", "avg_added"])


def platform_leaders(distribution: DataFrame) -> DataFrame:
    """Rank platforms within each genre and genres within each platform (ties share a rank)."""
    by_genre = Window.partitionBy("genre_name").orderBy(F.col("games_count").desc())
    by_platform = Window.partitionBy("platform_name").orderBy(F.col("games_count").desc())
    return distribution.select(
        "genre_name",
        "platform_name",
        "games_count",
        F.rank().over(by_genre).cast("long").alias("platform_rank"),
        F.rank().over(by_platform).cast("long").alias("genre_rank"),
    )


def game_release_years(stg_games: DataFrame) -> DataFrame:
    """Distinct ``(game_id, release_year)`` over fact rows with a valid release date."""
    return (
        stg_games.where(F.col("game_id").isNotNull() & F.col("released_date").isNotNull())
        .select("game_id", F.year("released_date").cast("long").alias("release_year"))
        .distinct()
    )


def genre_year_trend(stg_game_genre: DataFrame, stg_genres: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Distinct games per genre name and release year."""
    links = genre_links(stg_game_genre, stg_genres).select("game_id", "genre_name")
    return links.join(game_release_years(stg_games), "game_id").groupBy("genre_name", "release_year").agg(
        F.count(F.lit(1)).alias("games_count")
    )


def genre_platform_year_cube(views: dict[str, DataFrame]) -> DataFrame:
    """Distinct games for every choice of a genre name or all, a platform name or all, and a release year or all.

    A game's links and years meet in one row first.  That row names each choice the game belongs to
    once, so subtotals count it once too, and the counts combine before their only shuffle.
    """
    ids = [views[name].select("game_id") for name in ("stg_games", "stg_game_genre", "stg_game_platform")]
    parts = {
        "genre_name": genre_links(views["stg_game_genre"], views["stg_genres"]),
        "platform_name": platform_links(views["stg_game_platform"], views["stg_platforms"]),
        "release_year": game_release_years(views["stg_games"]),
    }
    rows = ids[0].union(ids[1]).union(ids[2]).where("game_id IS NOT NULL").distinct()
    for name, part in parts.items():
        own = part.select("game_id", F.struct(name).alias(name))
        rows = rows.unionByName(own, allowMissingColumns=True)
    games = rows.groupBy("game_id").agg(*(F.collect_set(name).alias(name) for name in parts))
    flags = {"genre_name": "all_genres", "platform_name": "all_platforms", "release_year": "all_years"}

    def choices(name: str, flag: str) -> Column:
        """The game's own values, and all."""
        own = F.transform(name, lambda e: F.struct(e[name].alias(name), F.lit(False).alias(flag)))
        return F.inline(F.concat(own, F.array(F.struct(F.lit(None).alias(name), F.lit(True).alias(flag)))))

    for name, flag in flags.items():
        games = games.select(*(c for c in games.columns if c != name), choices(name, flag))
    return games.groupBy(*flags, *flags.values()).agg(F.count(F.lit(1)).alias("games_count"))


def platform_release_trend(stg_game_platform: DataFrame, stg_platforms: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Distinct games per platform name and release year, all platforms."""
    links = platform_links(stg_game_platform, stg_platforms).select("game_id", "platform_name")
    return links.join(game_release_years(stg_games), "game_id").groupBy("platform_name", "release_year").agg(
        F.count(F.lit(1)).alias("games_count")
    )


def top_games_per_genre(
    stg_game_genre: DataFrame, stg_genres: DataFrame, loaded_games: DataFrame, k: int = 3
) -> DataFrame:
    """The ``k`` most-added games per genre name, using each game's latest load year."""
    latest = last_per_key(
        loaded_games.where(F.col("game_id").isNotNull()), ["game_id"], ["year"], ["game_id", "name", "added"]
    ).where(F.col("added").isNotNull())
    links = genre_links(stg_game_genre, stg_genres).select("game_id", "genre_name")
    ranked = top_k_per_group(
        links.join(latest, "game_id"), ["genre_name"], [F.col("added").desc(), F.col("game_id").asc()], k
    )
    return ranked.select("genre_name", "rank", "game_id", "name", "added")


def platform_popularity(stg_game_platform: DataFrame, stg_platforms: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Per platform name (all platforms): games with ``added``, its mean to 2 decimals and its exact total.

    The platform counterpart of the genre popularity mart: each (game,
    platform name) pair counts ``added`` once per link tying them, over every
    fact row of the game.
    """
    links = platform_links(stg_game_platform, stg_platforms)
    joined = links.join(game_totals(stg_games, "added"), "game_id")
    agg = joined.groupBy("platform_name").agg(
        F.count(F.lit(1)).alias("games_count"),
        F.sum(F.col("links") * F.col("_sum")).alias("total_added"),
        F.sum(F.col("links") * F.col("_rows")).alias("_n"),
    )
    return agg.select(
        "platform_name", "games_count", ratio_half_up(F.col("total_added"), F.col("_n")).alias("avg_added"), "total_added"
    )


def genre_score_correlation(stg_game_genre: DataFrame, stg_genres: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Pearson correlation of critic score and user rating per genre name, over joined rows.

    Each (game, genre name) pair is joined to the game's rated fact rows and
    repeated once per link tying them, so the statistic runs over exactly the
    joined rows; Spark's ``corr`` and ``var_pop`` are numerically stable and
    combine partially before the shuffle.  Null when fewer than 3 pairs or
    either side has no variance.
    """
    y = F.col("rating")
    facts = stg_games.where(
        F.col("game_id").isNotNull() & F.col("metacritic").isNotNull() & y.isNotNull() & (y > 0)
    ).select("game_id", F.col("metacritic").cast("double").alias("x"), y.alias("y"))
    links = genre_links(stg_game_genre, stg_genres)
    rows = links.join(facts, "game_id").select("genre_name", "x", "y", F.explode(F.sequence(F.lit(1), F.col("links"))).alias("_copy"))
    agg = rows.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    ok = (F.col("pairs") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("genre_name", "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def genre_rating_histogram(stg_game_genre: DataFrame, stg_genres: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Distinct games per genre name and half-point rating bucket."""
    buckets = (
        stg_games.where(F.col("game_id").isNotNull() & F.col("rating").isNotNull())
        .select("game_id", (F.floor(F.col("rating") * 2) / 2).cast("double").alias("bucket"))
        .distinct()
    )
    links = genre_links(stg_game_genre, stg_genres).select("game_id", "genre_name")
    return links.join(buckets, "game_id").groupBy("genre_name", "bucket").agg(F.count(F.lit(1)).alias("games_count"))


def genre_platform_share(distribution: DataFrame, games_by_genre: DataFrame) -> DataFrame:
    """Each genre's share of games on each major platform (shares may sum above 1)."""
    totals = games_by_genre.select(F.col("genre_name").alias("_g"), F.col("games_count").alias("genre_games"))
    joined = distribution.join(totals, distribution["genre_name"].eqNullSafe(totals["_g"]), "left")
    return joined.select(
        "genre_name",
        "platform_name",
        "games_count",
        "genre_games",
        F.try_divide(F.col("games_count").cast("double"), F.col("genre_games")).alias("share"),
    )


def release_forecast(games_by_year: DataFrame, first_year: int = 2020, last_year: int = 2025, target: int = 2026) -> DataFrame:
    """Least-squares line through yearly release counts and its value at ``target``."""
    pts = games_by_year.select(
        F.year("release_year").cast("double").alias("x"), F.col("games_count").cast("double").alias("y")
    ).where(F.col("x").between(first_year, last_year))
    agg = pts.agg(
        F.count(F.lit(1)).alias("n_years"), F.regr_slope("y", "x").alias("_s"), F.regr_intercept("y", "x").alias("_i")
    )
    ok = F.col("n_years") >= 2
    return agg.select(
        "n_years",
        F.when(ok, F.col("_s")).alias("slope"),
        F.when(ok, F.col("_i")).alias("intercept"),
        F.when(ok, F.col("_i") + F.col("_s") * target).alias(f"forecast_{target}"),
    )


# ---------------------------------------------------------------- approximate

#: Relative standard deviation of the distinct-count sketches (errors stay well under 5%).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def raw_genre_rows(stg_game_genre: DataFrame, stg_genres: DataFrame) -> DataFrame:
    """Every bridge row joined with its dimension rows: ``(game_id, genre_id, genre_name)``, no dedup."""
    dim = stg_genres.where(F.col("genre_id").isNotNull())
    return stg_game_genre.where(F.col("game_id").isNotNull()).join(dim, "genre_id")


def approx_games_by_genre(genre_rows: DataFrame) -> DataFrame:
    """Approximate distinct games per genre name from raw (game_id, genre_name) link rows."""
    return genre_rows.groupBy("genre_name").agg(
        F.approx_count_distinct("game_id", DISTINCT_RSD).cast("double").alias("games_estimate")
    )


def approx_genre_platform_distribution(
    stg_game_genre: DataFrame, stg_genres: DataFrame, stg_game_platform: DataFrame, stg_platforms: DataFrame
) -> DataFrame:
    """Approximate distinct games per genre name and major platform name.

    Both sides are first reduced to distinct (game, name) pairs, so the
    many-to-many join per game is bounded by its names, not by its raw links;
    the per-group sketch then needs no exact distinct shuffle.
    """
    genres = genre_links(stg_game_genre, stg_genres).select("game_id", "genre_name")
    platforms = platform_links(stg_game_platform, stg_platforms, MAJOR_PLATFORMS).select("game_id", "platform_name")
    return (
        genres.join(platforms, "game_id")
        .groupBy("genre_name", "platform_name")
        .agg(F.approx_count_distinct("game_id", DISTINCT_RSD).cast("double").alias("games_estimate"))
    )


def approx_added_quantiles(genre_rows: DataFrame, stg_games: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ``added`` per genre name, exact row count."""
    facts = stg_games.where(F.col("game_id").isNotNull() & F.col("added").isNotNull()).select("game_id", "added")
    q = F.percentile_approx("added", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        genre_rows.select("game_id", "genre_name")
        .join(facts, "game_id")
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "genre_name",
            "n",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )
