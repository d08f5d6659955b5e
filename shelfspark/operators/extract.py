"""Plan an extract over the catalog: select, count, split, paginate and cap.

The catalog service answers "games released in a date range, on a major
platform, sold in a wanted store, newest first, 40 per page".  These operators
compute the same answers over the catalog feed with Spark, so an extract can be
planned (and checked) from the data itself:

* ``requested_games``: the games a request would return, one per game.
* ``range_counts``: records per date range, 0 for an empty range.
* ``safe_ranges``: halve a year until each range holds at most ``cap`` records.
* ``paginate`` / ``limit_pages``: the pages each range is served as, and the
  first N pages of a whole run.

Ranges are tiny (one row per range, a few hundred per year) and built from
parameters; everything that grows with the catalog stays distributed.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import strict_date
from shelfspark.operators.catalog import current_values
from shelfspark.operators.marts import MAJOR_PLATFORMS
from shelfspark.operators.ordering import number_within

#: Store ids the extract asks for.
WANTED_STORES = (1, 2, 3, 6, 11)
#: Records per page the catalog service returns.
PAGE_SIZE = 40
#: Most records one date range may hold before it is halved.
RANGE_CAP = 9000


def requested_games(feed: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Games in their current state that a request would return, with ``released_date``.

    Keeps a game when its strict release date exists, some platform element
    has a major platform id and some store element has a wanted store id.
    Date bounds are applied by the caller (``between`` on ``released_date``).
    """
    extra = extra_columns or []
    cur = current_values(feed, sorted({"name", "released", "platforms", "stores", *extra}))
    has_platform = F.exists("platforms", lambda p: p["platform"]["id"].isin(*MAJOR_PLATFORMS))
    has_store = F.exists("stores", lambda s: s["store"]["id"].isin(*WANTED_STORES))
    return (
        cur.withColumn("released_date", strict_date("released"))
        .where(F.col("released_date").isNotNull() & F.coalesce(has_platform, F.lit(False)) & F.coalesce(has_store, F.lit(False)))
    )


def in_range(games: DataFrame, lo: str, hi: str) -> DataFrame:
    return games.where(F.col("released_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def ranges_frame(spark: SparkSession, ranges: list[tuple[str, str]]) -> DataFrame:
    """Inclusive date ranges as ``range_start``, ``range_end`` date columns."""
    return spark.createDataFrame(ranges, "range_start string, range_end string").select(
        F.col("range_start").cast("date").alias("range_start"), F.col("range_end").cast("date").alias("range_end")
    )


def range_days(ranges: DataFrame) -> DataFrame:
    """Every day of every range, as ``(range_start, range_end, day)``."""
    return ranges.select("*", F.explode(F.sequence("range_start", "range_end")).alias("day"))


def daily_counts(games: DataFrame) -> DataFrame:
    """Games per release day (at most one row per calendar day)."""
    return games.groupBy(F.col("released_date").alias("day")).agg(F.count(F.lit(1)).alias("records"))


def range_counts(games: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records per range, 0 for a range without games.

    Ranges are expanded to their days and joined to the per-day counts on the
    day, an equi-join over two tables bounded by the calendar.
    """
    days = range_days(ranges)
    counts = daily_counts(games)
    return (
        days.join(counts, "day", "left")
        .groupBy("range_start", "range_end")
        .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"))
    )


def split_tree(start: date, end: date) -> list[tuple[int, str, str, int]]:
    """Every range the halving could visit: ``(node, start, end, depth)``.

    The split of ``[start, end]`` depends only on its two dates: with ``d`` days
    between them, the halves are ``[start, start + d // 2]`` and the rest.  A
    year has fewer than 800 such ranges.
    """
    nodes = []
    stack = [(start, end, 0)]
    while stack:
        lo, hi, depth = stack.pop()
        nodes.append((len(nodes), lo.isoformat(), hi.isoformat(), depth))
        if lo < hi:
            mid = lo + timedelta(days=(hi - lo).days // 2)
            stack.append((mid + timedelta(days=1), hi, depth + 1))
            stack.append((lo, mid, depth + 1))
    return nodes


def sized_ranges(spark: SparkSession, games: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Every range the halving could visit with its records, and the days of each."""
    nodes = spark.createDataFrame(
        split_tree(date.fromisoformat(start), date.fromisoformat(end)),
        "node long, range_start string, range_end string, depth int",
    ).select(
        "node", F.col("range_start").cast("date").alias("range_start"), F.col("range_end").cast("date").alias("range_end"), "depth"
    )
    node_days = range_days(nodes)
    counts = daily_counts(in_range(games, start, end))
    sized = (
        node_days.join(counts, "day", "left")
        .groupBy("node", "range_start", "range_end", "depth")
        .agg(F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"))
    )
    return sized, node_days


def probed_ranges(spark: SparkSession, games: DataFrame, start: str, end: str, cap: int = RANGE_CAP) -> DataFrame:
    """The ranges that the halving examines, with their records: all that lie in no larger range within ``cap``."""
    sized, node_days = sized_ranges(spark, games, start, end)
    settled = sized.where(F.col("records") <= cap).select("node", F.col("depth").alias("_settled"))
    first = node_days.join(settled, "node").groupBy("day").agg(F.min("_settled").alias("_first"))
    firsts = node_days.select("node", "day").join(first, "day").groupBy("node").agg(F.min("_first").alias("_first"))
    examined = sized.join(firsts, "node", "left").where("_first IS NULL OR depth <= _first")
    return examined.select("range_start", "range_end", "records")


def safe_ranges(spark: SparkSession, games: DataFrame, start: str, end: str, cap: int = RANGE_CAP) -> DataFrame:
    """Halve ``[start, end]`` until each range holds at most ``cap`` records.

    Empty ranges are dropped; a single day over the cap is kept and flagged
    ``oversized``.  Each day picks the shallowest range on its split path that
    is small enough or one day long; the distinct picks are the answer.
    """
    sized, node_days = sized_ranges(spark, games, start, end)
    single = F.col("range_start") == F.col("range_end")
    settled = sized.where((F.col("records") <= cap) | single)
    picks = (
        node_days.select("node", "day")
        .join(settled, "node")
        .groupBy("day")
        .agg(F.min_by(F.struct("range_start", "range_end", "records"), F.col("depth")).alias("r"))
        .select("r.*")
        .distinct()
    )
    return picks.where(F.col("records") > 0).select(
        "range_start", "range_end", "records", ((F.col("range_start") == F.col("range_end")) & (F.col("records") > cap)).alias("oversized")
    )


def assign_ranges(games: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach each game to the range holding its release day (ranges must be disjoint)."""
    days = range_days(ranges).withColumnRenamed("day", "released_date")
    return games.join(F.broadcast(days), "released_date")


def paginate(games_in_ranges: DataFrame, page_size: int = PAGE_SIZE, record_col: str | None = None) -> DataFrame:
    """Cut each range into pages, newest release first, then by game id.

    The game at 1-based rank r sits on page ``(r - 1) div page_size + 1``.
    Ranks come from ``number_within``, so an oversized range is numbered in
    slices rather than in one task.  One row per range and page with
    ``records`` and ``game_ids`` in page order; ``record_col`` (a struct
    column) adds an ordered ``results`` array of it for page bodies.
    """
    ranked = number_within(
        games_in_ranges,
        ["range_start", "range_end"],
        [F.col("released_date").desc(), F.col("game_id").asc()],
        name="_rank",
    )
    paged = ranked.withColumn("page", (F.floor((F.col("_rank") - 1) / page_size) + 1).cast("long"))
    items = [F.col("_rank").alias("r"), F.col("game_id").alias("id")]
    if record_col:
        items.append(F.col(record_col).alias("rec"))
    grouped = paged.groupBy("range_start", "range_end", "page").agg(
        F.sort_array(F.collect_list(F.struct(*items))).alias("_items")
    )
    out = grouped.select(
        "range_start",
        "range_end",
        "page",
        F.size("_items").cast("long").alias("records"),
        F.transform("_items", lambda i: i["id"]).alias("game_ids"),
        *([F.transform("_items", lambda i: i["rec"]).alias("results")] if record_col else []),
    )
    return out


def limit_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """The first ``max_pages`` pages of a run: oldest range first, pages in order.

    Each range gets a quota from the page counts of the ranges before it, one row
    per range, so the pages themselves are only filtered.
    """
    last = pages.groupBy("range_start").agg(F.max("page").alias("_last"))
    before = F.sum("_last").over(Window.orderBy("range_start")) - F.col("_last")
    quotas = last.select("range_start", (F.lit(max_pages) - before).alias("_quota")).where("_quota > 0")
    return pages.join(F.broadcast(quotas), "range_start").where("page <= _quota").select(*pages.columns)


def page_record(updated_format: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """A game's current state as the service serves it in ``results`` (id first, ``updated`` as UTC text)."""
    return F.struct(
        F.col("game_id").alias("id"),
        "name",
        "released",
        "rating",
        "ratings_count",
        "added",
        "playtime",
        "metacritic",
        F.date_format(F.to_utc_timestamp("updated", F.current_timezone()), updated_format).alias("updated"),
        "genres",
        "platforms",
        "stores",
    )


RECORD_SOURCE_COLUMNS = [
    "name", "released", "rating", "ratings_count", "added", "playtime", "metacritic", "updated", "genres", "platforms", "stores",
]


def page_files(pages: DataFrame, year: int, stem: str = "games", page_size: int = PAGE_SIZE) -> DataFrame:
    """Page rows (with ``results``) as landing files: ``file_path`` and JSON ``body``.

    The body is ``{count, next, previous, results}``: ``count`` is the range's
    record total, ``next`` names the following page (null on the last page),
    nulls are kept and text is written unescaped.
    """
    day = "yyyyMMdd"
    # one row per range: bounded by the calendar, so it is broadcast back
    totals = pages.groupBy("range_start", "range_end").agg(
        F.sum("records").alias("_count"), F.max("page").alias("_last")
    )
    dates = F.concat(F.date_format("range_start", "yyyy-MM-dd"), F.lit(","), F.date_format("range_end", "yyyy-MM-dd"))
    next_url = F.when(
        F.col("page") < F.col("_last"),
        F.concat(F.lit("games?dates="), dates, F.lit("&page="), (F.col("page") + 1).cast("string"), F.lit(f"&page_size={page_size}")),
    )
    path = F.concat(
        F.lit(f"year={int(year):04d}/{stem}_"),
        F.date_format("range_start", day),
        F.lit("_"),
        F.date_format("range_end", day),
        F.lit("_"),
        F.format_string("%03d", F.col("page")),
        F.lit(".json"),
    )
    body = F.to_json(
        F.struct(
            F.col("_count").alias("count"),
            next_url.alias("next"),
            F.lit(None).cast("string").alias("previous"),
            F.col("results").alias("results"),
        ),
        {"ignoreNullFields": "false"},
    )
    return pages.join(F.broadcast(totals), ["range_start", "range_end"]).select(
        path.alias("file_path"), body.alias("body"), "range_start", "range_end", "page", "records"
    )
