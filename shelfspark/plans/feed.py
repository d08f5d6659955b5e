"""Jobs over the catalog service's record feed (``catalog_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import month_ranges, utc_timestamp
from shelfspark.operators import catalog as C
from shelfspark.operators import duplicates as D
from shelfspark.operators import extract as X
from shelfspark.plans.landing import LATE_PAGE_YEARS_SQL, UNION_ALL_SQL
from shelfspark.session import shared_dir
from shelfspark.sources import pages as PG
from shelfspark.sources.tables import read_catalog_feed, read_page_files, read_table

KEEP_COLUMNS = ["game_id", "name", "released", "rating", "added", "updated"]


def catalog_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each game's newest state, whatever order rows arrived in, with its number of distinct states."""
    cols = ["game_id", "name", "released", "rating", "ratings_count", "added", "metacritic", "updated"]
    return C.current_state(read_catalog_feed(spark, root), cols)


def catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """What changed between consecutive states of each game."""
    return C.state_changes(read_catalog_feed(spark, root))


def stale_loaded_games(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse fact rows that differ from the catalog's current state, or whose game is gone."""
    current = C.current_values(read_catalog_feed(spark, root), ["rating", "added", "released"])
    return C.stale_rows(read_table(spark, root, "loaded_games"), current)


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """Each game's first row in table order, as first served."""
    return C.keep_first_row(read_catalog_feed(spark, root), KEEP_COLUMNS)


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Each game's last row in table order, nulls included."""
    return C.keep_last_row(read_catalog_feed(spark, root), KEEP_COLUMNS)


def collapse_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One row per genre id from every genre element: the greatest non-null name."""
    elems = C.genre_elements(read_catalog_feed(spark, root))
    return elems.groupBy("genre_id").agg(F.max("name").alias("name"))


def genre_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Genre ids the catalog serves under more than one exact name."""
    return C.name_variants(C.genre_elements(read_catalog_feed(spark, root)), "genre_id")


def duplicate_games(spark: SparkSession, root: str) -> DataFrame:
    """Games that the catalog seems to hold under two ids, by release date and nearly equal titles."""
    return D.duplicate_games(C.current_values(read_catalog_feed(spark, root), ["name", "released"]))


def filter_catalog(spark: SparkSession, root: str, lo: str = "2024-01-01", hi: str = "2024-12-31") -> DataFrame:
    """Games the extract asks for: released in ``[lo, hi]``, on a major platform, in a wanted store."""
    games = X.in_range(X.requested_games(read_catalog_feed(spark, root)), lo, hi)
    return games.select("game_id", "released_date", "name")


def range_counts(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Requested games per calendar month of ``year``, 0 for an empty month."""
    ranges = X.ranges_frame(spark, month_ranges(year))
    return X.range_counts(X.requested_games(read_catalog_feed(spark, root)), ranges)


def safe_ranges(spark: SparkSession, root: str, year: int = 2024, cap: int = X.RANGE_CAP) -> DataFrame:
    """The year split into ranges of at most ``cap`` requested games."""
    games = X.requested_games(read_catalog_feed(spark, root))
    return X.safe_ranges(spark, games, f"{year}-01-01", f"{year}-12-31", cap)


def planned_pages(spark: SparkSession, root: str, year: int = 2024, cap: int = X.RANGE_CAP, with_records: bool = False) -> DataFrame:
    """Pages of ``year``'s extract; ``with_records`` adds each page's ``results``."""
    extra = X.RECORD_SOURCE_COLUMNS if with_records else None
    lo, hi = f"{year}-01-01", f"{year}-12-31"
    games = X.in_range(X.requested_games(read_catalog_feed(spark, root), extra), lo, hi)
    games = games.withColumn("record", X.page_record()) if with_records else games
    games = games.select("game_id", "released_date", *(["record"] if with_records else []))
    # the year's games feed both the range plan and the pages: compute them once
    shared_dir(spark)
    games = games.checkpoint(eager=True)
    ranges = X.safe_ranges(spark, games, lo, hi, cap).select("range_start", "range_end")
    return X.paginate(X.assign_ranges(games, ranges), X.PAGE_SIZE, "record" if with_records else None)


def paginate(spark: SparkSession, root: str, year: int = 2024, cap: int = X.RANGE_CAP) -> DataFrame:
    """Each safe range of ``year`` cut into pages of 40, newest release first."""
    return planned_pages(spark, root, year, cap)


def limit_pages(spark: SparkSession, root: str, year: int = 2024, cap: int = X.RANGE_CAP, max_pages: int = 50) -> DataFrame:
    """The first ``max_pages`` pages of the year's extract."""
    return X.limit_pages(planned_pages(spark, root, year, cap), max_pages)


def updated_between(feed: DataFrame, lo: str, hi: str) -> DataFrame:
    """Feed rows with ``lo <= updated < hi`` (UTC bounds)."""
    return feed.where((F.col("updated") >= utc_timestamp(lo)) & (F.col("updated") < utc_timestamp(hi)))


# DuckDB SQL over the feed, stating what each job returns.  ``catalog_versions``
# is read with its file row number, which DuckDB exposes as ``file_row_number``.

CATALOG_CURRENT_STATE_SQL = """
WITH t AS (SELECT * FROM catalog_versions),
d AS (SELECT game_id, name, released, rating, ratings_count, added, playtime, metacritic, updated,
             genres, platforms, stores, max(rn) AS rn
      FROM (SELECT *, row_number() OVER () AS rn FROM t) GROUP BY ALL)
SELECT game_id,
       arg_max_null(name, (updated, rn)) AS name, arg_max_null(released, (updated, rn)) AS released,
       arg_max_null(rating, (updated, rn)) AS rating, arg_max_null(ratings_count, (updated, rn)) AS ratings_count,
       arg_max_null(added, (updated, rn)) AS added, arg_max_null(metacritic, (updated, rn)) AS metacritic,
       max(updated) AS updated, count(*) AS n_states
FROM d GROUP BY game_id
"""

# Table order: DuckDB numbers the rows of a single-file scan in file order.
_ORDERED = "SELECT *, row_number() OVER () AS rn FROM catalog_versions"
DEDUP_KEEP_FIRST_SQL = f"""
WITH t AS ({_ORDERED})
SELECT game_id, arg_min_null(name, rn) AS name, arg_min_null(released, rn) AS released,
       arg_min_null(rating, rn) AS rating, arg_min_null(added, rn) AS added, arg_min_null(updated, rn) AS updated
FROM t GROUP BY game_id
"""
DEDUP_KEEP_LAST_SQL = DEDUP_KEEP_FIRST_SQL.replace("arg_min_null", "arg_max_null")
_CURRENT = f"""
cur AS (SELECT game_id, arg_max_null(rating, (updated, rn)) AS rating, arg_max_null(added, (updated, rn)) AS added,
               arg_max_null(released, (updated, rn)) AS released,
               arg_max_null(name, (updated, rn)) AS name,
               arg_max_null(platforms, (updated, rn)) AS platforms, arg_max_null(stores, (updated, rn)) AS stores
        FROM ({_ORDERED}) GROUP BY game_id)
"""
STALE_LOADED_GAMES_SQL = f"""
WITH {_CURRENT}
SELECT g.game_id, g.year,
       CASE WHEN c.game_id IS NULL THEN 'missing' ELSE 'changed' END AS status,
       g.rating AS loaded_rating, c.rating AS current_rating, g.added AS loaded_added, c.added AS current_added,
       g.released AS loaded_released, c.released AS current_released
FROM loaded_games g LEFT JOIN cur c ON g.game_id = c.game_id
WHERE g.game_id IS NOT NULL
  AND (c.game_id IS NULL OR g.rating IS DISTINCT FROM c.rating OR g.added IS DISTINCT FROM c.added
       OR g.released IS DISTINCT FROM c.released)
"""
FILTER_CATALOG_SQL = f"""
WITH {_CURRENT},
d AS (SELECT game_id, name, platforms, stores,
             CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date FROM cur)
SELECT game_id, released_date, name FROM d
WHERE released_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND len(list_filter(platforms, lambda p: p.platform.id IN (4, 7, 186, 187))) > 0
  AND len(list_filter(stores, lambda s: s.store.id IN (1, 2, 3, 6, 11))) > 0
"""

COLLAPSE_BY_KEY_SQL = """
SELECT g.id AS genre_id, max(g.name) AS name
FROM (SELECT unnest(genres) AS g FROM catalog_versions) GROUP BY g.id
"""

GENRE_NAME_VARIANTS_SQL = """
WITH e AS (SELECT g.id AS genre_id, g.name AS name, updated
           FROM (SELECT unnest(genres) AS g, updated FROM catalog_versions) WHERE g.id IS NOT NULL),
p AS (SELECT genre_id, name, count(*) AS elements, max(updated) AS last_seen FROM e GROUP BY genre_id, name)
SELECT * FROM p WHERE genre_id IN (SELECT genre_id FROM p GROUP BY genre_id HAVING count(*) >= 2)
"""


def year_reload_plan(spark: SparkSession, root: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Which load years need a reload: fact rows stale against the catalog, or pages landed after ``cutoff``.

    One row per load year present in the fact or holding late page files:
    ``fact_rows``, ``changed`` and ``missing`` (as ``stale_loaded_games``
    counts them), ``late_files`` (as ``late_page_years`` counts them) and
    ``reload_due`` when any of the three is non-zero.
    """
    games = read_table(spark, root, "loaded_games")
    current = C.current_values(read_catalog_feed(spark, root), ["rating", "added", "released"])
    stale = C.stale_rows(games, current).groupBy("year").agg(
        F.count_if(F.col("status") == "changed").alias("changed"),
        F.count_if(F.col("status") == "missing").alias("missing"),
    )
    sizes = games.groupBy("year").agg(F.count(F.lit(1)).alias("fact_rows"))
    late = PG.late_files(read_page_files(spark, root), utc_timestamp(cutoff)).select("year", "late_files")
    plan = sizes.join(stale, "year", "full").join(late, "year", "full")
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fact_rows", "changed", "missing", "late_files")]
    out = plan.select("year", *filled)
    return out.withColumn("reload_due", (F.col("changed") + F.col("missing") + F.col("late_files")) > 0)


def year_coverage(spark: SparkSession, root: str, years: list[int] | None = None) -> DataFrame:
    """Per year: games the catalog would serve, games in that year's landed pages, games loaded for it.

    ``requested``: current-state games released in the year on a major platform
    in a wanted store; ``landed``: distinct ids in the year folder's valid page
    records; ``loaded``: distinct ids in the fact's load year.
    ``missing_from_pages`` counts requested games no page holds, and
    ``landed_share`` is landed requested games over requested games.  Each
    side is reduced to distinct (year, game) keys before the outer join.
    """
    years = years or [2020, 2021, 2022, 2023, 2024, 2025]
    requested = (
        X.requested_games(read_catalog_feed(spark, root))
        .select(F.year("released_date").cast("long").alias("year"), "game_id")
        .where(F.col("year").isin(*years))
        .distinct()
        .withColumn("_r", F.lit(True))
    )
    landed = (
        PG.page_records(PG.page_envelopes(read_page_files(spark, root)))
        .where(F.col("year").isin(*years) & F.col("game_id").isNotNull())
        .select("year", "game_id")
        .distinct()
        .withColumn("_l", F.lit(True))
    )
    loaded = (
        read_table(spark, root, "loaded_games")
        .where(F.col("year").isin(*years) & F.col("game_id").isNotNull())
        .select("year", "game_id")
        .distinct()
        .withColumn("_w", F.lit(True))
    )
    both = requested.join(landed, ["year", "game_id"], "full").join(loaded, ["year", "game_id"], "full")
    agg = both.groupBy("year").agg(
        F.count_if(F.col("_r")).alias("requested"),
        F.count_if(F.col("_l")).alias("landed"),
        F.count_if(F.col("_w")).alias("loaded"),
        F.count_if(F.col("_r") & F.col("_l").isNull()).alias("missing_from_pages"),
        F.count_if(F.col("_r") & F.col("_l")).alias("_landed_requested"),
    )
    return agg.select(
        "year", "requested", "landed", "loaded", "missing_from_pages",
        F.try_divide(F.col("_landed_requested").cast("double"), F.col("requested")).alias("landed_share"),
    )

RANGE_COUNTS_SQL = f"""
WITH {_CURRENT},
d AS (SELECT platforms, stores,
             CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date FROM cur),
k AS (SELECT released_date FROM d
      WHERE released_date IS NOT NULL
        AND len(list_filter(platforms, lambda p: p.platform.id IN (4, 7, 186, 187))) > 0
        AND len(list_filter(stores, lambda s: s.store.id IN (1, 2, 3, 6, 11))) > 0),
m AS (SELECT CAST(make_date(2024, x, 1) AS DATE) AS range_start,
             CAST(last_day(make_date(2024, x, 1)) AS DATE) AS range_end FROM range(1, 13) t(x))
SELECT m.range_start, m.range_end, count(k.released_date) AS records
FROM m LEFT JOIN k ON k.released_date BETWEEN m.range_start AND m.range_end
GROUP BY 1, 2
"""

# The halving as a recursive statement over the same current states.
SAFE_RANGES_SQL = f"""
WITH RECURSIVE {_CURRENT},
d AS (SELECT platforms, stores,
             CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date FROM cur),
k AS (SELECT released_date FROM d
      WHERE released_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
        AND len(list_filter(platforms, lambda p: p.platform.id IN (4, 7, 186, 187))) > 0
        AND len(list_filter(stores, lambda s: s.store.id IN (1, 2, 3, 6, 11))) > 0),
tree(lo, hi, n) AS (
  SELECT DATE '2024-01-01', DATE '2024-12-31',
         (SELECT count(*) FROM k WHERE released_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
  UNION ALL
  SELECT h.lo, h.hi, (SELECT count(*) FROM k WHERE released_date BETWEEN h.lo AND h.hi)
  FROM tree t,
       LATERAL (SELECT t.lo AS lo, CAST(t.lo + CAST((t.hi - t.lo) // 2 AS INTEGER) AS DATE) AS hi
                UNION ALL
                SELECT CAST(t.lo + CAST((t.hi - t.lo) // 2 AS INTEGER) + 1 AS DATE), t.hi) h
  WHERE t.n > 9000 AND t.lo < t.hi)
SELECT lo AS range_start, hi AS range_end, n AS records, (lo = hi AND n > 9000) AS oversized
FROM tree WHERE n > 0 AND (n <= 9000 OR lo = hi)
"""

# Pages of the ranges above: rank per range, newest release first.
PAGINATE_SQL = SAFE_RANGES_SQL.replace(
"""SELECT lo AS range_start, hi AS range_end, n AS records, (lo = hi AND n > 9000) AS oversized
FROM tree WHERE n > 0 AND (n <= 9000 OR lo = hi)""",
""", kept AS (SELECT lo, hi FROM tree WHERE n > 0 AND (n <= 9000 OR lo = hi)),
g AS (SELECT c.game_id, k2.released_date FROM cur c
      JOIN (SELECT game_id, CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                                 THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date,
                   platforms, stores FROM cur) k2 USING (game_id)
      WHERE k2.released_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
        AND len(list_filter(k2.platforms, lambda p: p.platform.id IN (4, 7, 186, 187))) > 0
        AND len(list_filter(k2.stores, lambda s: s.store.id IN (1, 2, 3, 6, 11))) > 0),
ranked AS (SELECT kept.lo, kept.hi, g.game_id,
                  row_number() OVER (PARTITION BY kept.lo ORDER BY g.released_date DESC, g.game_id) AS r
           FROM kept JOIN g ON g.released_date BETWEEN kept.lo AND kept.hi)
SELECT lo AS range_start, hi AS range_end, CAST((r - 1) // 40 + 1 AS BIGINT) AS page, count(*) AS records,
       list(game_id ORDER BY r) AS game_ids
FROM ranked GROUP BY 1, 2, 3""")
LIMIT_PAGES_SQL = f"""
SELECT * FROM ({PAGINATE_SQL}) ORDER BY range_start, page LIMIT 50
"""

# Consecutive distinct states per game, repeats ordered by their first position.
CATALOG_DIFF_SQL = """
WITH t AS (SELECT *, row_number() OVER () AS rn FROM catalog_versions),
s AS (SELECT game_id, name, released, rating, ratings_count, added, playtime, metacritic, updated,
             genres, platforms, stores, min(rn) AS rn
      FROM t GROUP BY ALL),
p AS (SELECT *,
             lag(updated) OVER w AS prev_updated, lag(name) OVER w AS p_name, lag(released) OVER w AS p_released,
             lag(rating) OVER w AS p_rating, lag(ratings_count) OVER w AS p_ratings_count, lag(added) OVER w AS p_added,
             lag(playtime) OVER w AS p_playtime, lag(metacritic) OVER w AS p_metacritic, lag(genres) OVER w AS p_genres,
             lag(platforms) OVER w AS p_platforms, lag(stores) OVER w AS p_stores,
             row_number() OVER w AS k
      FROM s WINDOW w AS (PARTITION BY game_id ORDER BY updated, rn)),
c AS (SELECT game_id, updated, prev_updated,
             list_filter([
               CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
               CASE WHEN released IS DISTINCT FROM p_released THEN 'released' END,
               CASE WHEN rating IS DISTINCT FROM p_rating THEN 'rating' END,
               CASE WHEN ratings_count IS DISTINCT FROM p_ratings_count THEN 'ratings_count' END,
               CASE WHEN added IS DISTINCT FROM p_added THEN 'added' END,
               CASE WHEN playtime IS DISTINCT FROM p_playtime THEN 'playtime' END,
               CASE WHEN metacritic IS DISTINCT FROM p_metacritic THEN 'metacritic' END,
               CASE WHEN genres IS DISTINCT FROM p_genres THEN 'genres' END,
               CASE WHEN platforms IS DISTINCT FROM p_platforms THEN 'platforms' END,
               CASE WHEN stores IS DISTINCT FROM p_stores THEN 'stores' END], lambda x: x IS NOT NULL) AS changed
      FROM p WHERE k > 1)
SELECT game_id, updated, prev_updated, changed FROM c WHERE len(changed) > 0
"""

# Years due for a reload, stated over the stale rows above and the late files.
YEAR_RELOAD_PLAN_SQL = f"""
WITH s AS ({STALE_LOADED_GAMES_SQL}),
st AS (SELECT year, count(*) FILTER (WHERE status = 'changed') AS changed, count(*) FILTER (WHERE status = 'missing') AS missing
       FROM s GROUP BY year),
sz AS (SELECT year, count(*) AS fact_rows FROM loaded_games GROUP BY year),
lt AS (SELECT year, late_files FROM ({LATE_PAGE_YEARS_SQL})),
y AS (SELECT year FROM sz UNION SELECT year FROM st UNION SELECT year FROM lt)
SELECT y.year, coalesce(sz.fact_rows, 0) AS fact_rows, coalesce(st.changed, 0) AS changed,
       coalesce(st.missing, 0) AS missing, coalesce(lt.late_files, 0) AS late_files,
       coalesce(st.changed, 0) + coalesce(st.missing, 0) + coalesce(lt.late_files, 0) > 0 AS reload_due
FROM y LEFT JOIN sz USING (year) LEFT JOIN st USING (year) LEFT JOIN lt USING (year)
"""

# Coverage per year, stated over the current states, the page records and the fact.
YEAR_COVERAGE_SQL = f"""
WITH {_CURRENT},
d AS (SELECT game_id, platforms, stores,
             CASE WHEN regexp_full_match(released, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  THEN CAST(try_strptime(released, '%Y-%m-%d') AS DATE) END AS released_date FROM cur),
req AS (SELECT DISTINCT CAST(year(released_date) AS BIGINT) AS year, game_id FROM d
        WHERE released_date IS NOT NULL AND year(released_date) BETWEEN 2020 AND 2025
          AND len(list_filter(platforms, lambda p: p.platform.id IN (4, 7, 186, 187))) > 0
          AND len(list_filter(stores, lambda s: s.store.id IN (1, 2, 3, 6, 11))) > 0),
lan AS (SELECT DISTINCT year, game_id FROM ({UNION_ALL_SQL}) WHERE game_id IS NOT NULL AND year BETWEEN 2020 AND 2025),
lod AS (SELECT DISTINCT year, game_id FROM loaded_games WHERE game_id IS NOT NULL AND year BETWEEN 2020 AND 2025),
y AS (SELECT year FROM req UNION SELECT year FROM lan UNION SELECT year FROM lod)
SELECT y.year,
       (SELECT count(*) FROM req WHERE req.year = y.year) AS requested,
       (SELECT count(*) FROM lan WHERE lan.year = y.year) AS landed,
       (SELECT count(*) FROM lod WHERE lod.year = y.year) AS loaded,
       (SELECT count(*) FROM req WHERE req.year = y.year
          AND NOT EXISTS (SELECT 1 FROM lan WHERE lan.year = req.year AND lan.game_id = req.game_id)) AS missing_from_pages,
       (SELECT count(*) FROM req WHERE req.year = y.year
          AND EXISTS (SELECT 1 FROM lan WHERE lan.year = req.year AND lan.game_id = req.game_id))
         / nullif((SELECT count(*) FROM req WHERE req.year = y.year), 0) AS landed_share
FROM y
"""
