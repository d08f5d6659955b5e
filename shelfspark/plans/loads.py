"""Loads into the warehouse and the stored marts.

Each job works on a warehouse (``Warehouse``).  The ``(spark, root)`` entry
points import the earlier load's tables from ``root`` into a fresh warehouse
under the shared folder, run the load there and read the result back, so the
source folder is never written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import marts as M
from shelfspark.operators import normalize as N
from shelfspark.operators import summaries as S
from shelfspark.operators import topups as U
from shelfspark.operators.catalog import genre_elements, platform_elements
from shelfspark.plans.checks import STAGING_TESTS_SQL, staging_test_report
from shelfspark.plans.feed import updated_between
from shelfspark.plans.landing import (
    BUILD_GAME_GENRE_SQL,
    BUILD_GAME_PLATFORM_SQL,
    BUILD_GAMES_SQL,
    BUILD_GENRES_SQL,
    BUILD_PLATFORMS_SQL,
    year_records,
)
from shelfspark.schemas import WAREHOUSE
from shelfspark.session import scratch_path
from shelfspark.sources import pages as PG
from shelfspark.sources.tables import read_catalog_feed, read_table, read_warehouse, table_path
from shelfspark.sources.warehouse import YEARLY_TABLES, Warehouse

MART_NAMES = ["games_by_year", "games_by_genre", "genre_avg_rating", "genre_popularity", "genre_platform_distribution"]
#: Marts stored clustered by these columns (rows of one genre sit together).
MART_CLUSTERING = {
    "games_by_genre": ["genre_name"],
    "genre_avg_rating": ["genre_name"],
    "genre_popularity": ["genre_name"],
    "genre_platform_distribution": ["genre_name", "platform_name"],
}
#: Marts stored partitioned by a column.
MART_PARTITIONING = {"games_by_year": "release_year"}


def fresh_warehouse(spark: SparkSession, root: str | None = None, tables: list[str] | None = None) -> Warehouse:
    """A new warehouse under the shared folder, optionally seeded from ``root``'s tables."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    if root is not None:
        snapshot = read_warehouse(spark, root)
        wh.seed({t: snapshot[t] for t in (tables or list(snapshot))})
    return wh


def attached_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse whose tables are the given files themselves, for jobs that only read them."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    for table in WAREHOUSE:
        wh.attach(table, table_path(root, table))
    return wh


# ---------------------------------------------------------------- single loads

def load_append(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Append one year's built games to the fact (created when absent); existing rows stay."""
    wh = fresh_warehouse(spark, root, ["loaded_games"])
    wh.append("loaded_games", N.stamp_year(N.build_games(year_records(spark, root, year)), year))
    return wh.table("loaded_games")


def load_truncate(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Replace the genre dimension's whole contents with one year's built genres."""
    wh = fresh_warehouse(spark, root, ["genre_dim"])
    wh.replace("genre_dim", N.build_genres(year_records(spark, root, year)))
    return wh.table("genre_dim")


def delete_partition(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Delete one load year from the fact; a missing table is not an error."""
    wh = fresh_warehouse(spark, root, ["loaded_games"])
    wh.delete_partition("loaded_games", year)
    return wh.table("loaded_games")


def reload_partition(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Replace one load year of the fact with freshly built games; other years untouched."""
    wh = fresh_warehouse(spark, root, ["loaded_games"])
    wh.reload_partition("loaded_games", year, N.build_games(year_records(spark, root, year)))
    return wh.table("loaded_games")


def create_dimension(spark: SparkSession, root: str) -> DataFrame:
    """First load of the genre dimension from the distinct genre elements of the catalog."""
    wh = fresh_warehouse(spark)
    wh.create_dimension("genre_dim", genre_elements(read_catalog_feed(spark, root)), "genre_id", ["name"])
    return wh.table("genre_dim")


def merge_dimension(spark: SparkSession, root: str, lo: str = "2026-01-01", hi: str = "2027-01-01") -> DataFrame:
    """Upsert the platform dimension with the platforms of catalog rows updated in ``[lo, hi)``."""
    wh = fresh_warehouse(spark, root, ["platform_dim"])
    source = platform_elements(updated_between(read_catalog_feed(spark, root), lo, hi))
    wh.merge_dimension("platform_dim", source, "platform_id", ["name"])
    return wh.table("platform_dim")


# ---------------------------------------------------------------- yearly load

def load_year_into(wh: Warehouse, records: DataFrame, year: int) -> DataFrame:
    """Refresh ``year`` of the fact and bridges from built records and upsert both dimensions."""
    return load_tables_into(wh, N.build_tables(records), year)


def load_tables_into(wh: Warehouse, tables: dict[str, DataFrame], year: int) -> DataFrame:
    """Refresh ``year`` of the fact and bridges from five built tables and upsert both dimensions.

    The tables switch together; a load that fails leaves all five as they were.
    Returns rows per table and year present after the load.
    """
    with wh.together():
        wh.reload_partition("loaded_games", year, tables["games"])
        wh.reload_partition("loaded_game_genre", year, tables["game_genre"])
        wh.reload_partition("loaded_game_platform", year, tables["game_platform"])
        wh.merge_dimension("genre_dim", tables["genres"], "genre_id", ["name"])
        wh.merge_dimension("platform_dim", tables["platforms"], "platform_id", ["name"])
    return wh.row_counts(["loaded_games", "loaded_game_genre", "loaded_game_platform", "genre_dim", "platform_dim"])


def load_year(spark: SparkSession, root: str, year: int = 2024, warehouse: str | None = None) -> DataFrame:
    """Refresh one year of the warehouse from that year's pages; rows per table and year after the load.

    ``warehouse`` is the folder of an existing warehouse, or of a new one, to load into.
    Without it, the load works on a copy of the tables in ``root``.
    """
    wh = Warehouse(spark, warehouse) if warehouse else fresh_warehouse(spark, root)
    records = year_records(spark, root, year).persist()
    try:
        counts = load_year_into(wh, records, year)
    finally:
        records.unpersist()
    return counts


#: The id that each warehouse table counts.
TABLE_IDS = {
    "loaded_games": "game_id",
    "loaded_game_genre": "game_id",
    "loaded_game_platform": "game_id",
    "genre_dim": "genre_id",
    "platform_dim": "platform_id",
}


def version_counts(wh: Warehouse) -> DataFrame:
    """What every version of the warehouse holds: ``version``, ``table_name``, ``year``, ``rows`` and distinct ``ids``.

    Versions share the files that a load left alone, so each folder is counted once, however many versions name it.
    """
    versions = wh.versions()
    counts = None
    for table, key in TABLE_IDS.items():
        folders = [row[0] for row in versions.where(F.col("table") == table).select("folder").distinct().collect()]
        if not folders:
            continue
        files = wh.spark.read.schema(f"{key} long").parquet(*(f"{wh.root}/{folder}" for folder in folders))
        folder = F.regexp_extract("_metadata.file_path", rf"({table}/files-[0-9a-f]+(/year=[0-9]+)?)/[^/]+$", 1)
        own = files.groupBy(folder.alias("folder")).agg(F.count("*").alias("rows"), F.count_distinct(key).alias("ids"))
        counts = own if counts is None else counts.unionByName(own)
    return versions.join(counts, "folder").select("version", F.col("table").alias("table_name"), "year", "rows", "ids")


def apply_topups(wh: Warehouse, page_files: DataFrame, side_location: str | None = None) -> DataFrame:
    """Merge page files of corrected and new records into an existing warehouse, game by game.

    The newest record of a year and game replaces that game's whole row of the year and its links in both
    bridges; other rows stay.  Names of genres and platforms are upserted.  Only the years in the files are
    rewritten, all five tables switch together, and applying the same files again changes nothing.
    Unreadable files and records without an id are written to ``side_location``.  Returns the fact's rows with their links counted.
    """
    spark = wh.spark
    envelopes = PG.page_envelopes(page_files)
    PG.quarantine(envelopes).write.parquet(side_location or scratch_path(spark, "quarantine"))
    path = scratch_path(spark, "newest_records")
    U.newest_records(PG.page_records(envelopes, carried=["landed_at"])).write.parquet(path)
    newest = spark.read.parquet(path)
    years = [row[0] for row in newest.select("year").distinct().collect()]
    held = F.col("year").isin(years)
    with wh.together():
        wh.replace_years("loaded_games", U.merged_games(wh.table("loaded_games").where(held), newest), years)
        for name in ("genre", "platform"):
            bridge, key = f"loaded_game_{name}", f"{name}_id"
            links = U.merged_links(wh.table(bridge).where(held), newest, f"{name}s", key)
            wh.replace_years(bridge, links, years)
            wh.merge_dimension(f"{name}_dim", U.latest_names(newest, f"{name}s", key), key, ["name"])
    return games_with_links(wh)


def games_with_links(wh: Warehouse) -> DataFrame:
    """The fact's rows, and how many ``genres`` and ``platforms`` the bridges hold for their game and year."""
    games = wh.table("loaded_games")
    for name in ("genre", "platform"):
        links = wh.table(f"loaded_game_{name}").groupBy("game_id", "year").agg(F.count("*").alias(f"{name}s"))
        games = games.join(links, ["game_id", "year"], "left").withColumn(f"{name}s", F.coalesce(f"{name}s", F.lit(0)))
    return games


# ---------------------------------------------------------------- views and marts

def staging_view_sql(wh: Warehouse) -> dict[str, str]:
    """Spark SQL of the five staging views over the warehouse tables."""
    n = wh.name
    return {
        "stg_games": (
            "SELECT game_id, name, CASE WHEN released RLIKE '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$' "
            "THEN try_to_date(released, 'yyyy-M-d') END AS released_date, rating, ratings_count, playtime, added, metacritic "
            f"FROM {n('loaded_games')}"
        ),
        "stg_genres": f"SELECT genre_id, name AS genre_name FROM {n('genre_dim')}",
        "stg_platforms": f"SELECT platform_id, name AS platform_name FROM {n('platform_dim')}",
        "stg_game_genre": f"SELECT game_id, genre_id FROM {n('loaded_game_genre')}",
        "stg_game_platform": f"SELECT game_id, platform_id FROM {n('loaded_game_platform')}",
    }


def register_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the staging views as named views of the warehouse; they store no data."""
    views = {}
    for view, sql in staging_view_sql(wh).items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(view)} AS {sql}")
        views[view] = wh.spark.table(wh.name(view))
    return views


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """Register the five staging views and count the rows read through each."""
    wh = attached_warehouse(spark, root)
    views = register_views(wh)
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows") for v, df in views.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def store_mart(wh: Warehouse, name: str, df: DataFrame) -> None:
    """Store a mart table in full, partitioned or clustered as the mart asks."""
    writer_df = df
    if name in MART_CLUSTERING:
        cols = MART_CLUSTERING[name]
        writer_df = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in cols]).sortWithinPartitions(*cols)
    wh.create(name, writer_df, MART_PARTITIONING.get(name))


def materialize_marts(wh: Warehouse, views: dict[str, DataFrame]) -> None:
    """Store all marts; they switch together."""
    with wh.together():
        for name, df in M.build_all(views).items():
            store_mart(wh, name, df)


def update_marts(wh: Warehouse, year: int) -> None:
    """Bring the stored marts up to date after a load of ``year``, from that year and the stored summaries of the others.

    Of other years only those that share a game with ``year`` are read, and of these the columns
    that ratings and popularity need.  The first call summarizes every year.  Summaries and marts switch together.
    """
    games, genres, platforms = (wh.table(t) for t in YEARLY_TABLES)
    first = not wh.exists("mart_members")
    own = F.lit(True) if first else F.col("year") == year
    other = F.col("load_year") != year

    def summarized(name: str, fresh: DataFrame, kept: Column) -> DataFrame:
        """Store a summary: fresh rows, and those that the load left true."""
        return wh.create(name, fresh if first else fresh.unionByName(wh.table(name).where(kept)))

    with wh.together():
        members = summarized("mart_members", S.members(games.where(own), genres.where(own), platforms.where(own)), other)
        releases = summarized("mart_releases", S.releases(games.where(own)), other)
        if first:
            fresh = S.scores(games, genres)
        else:
            sharing = F.col("year").isin(S.sharing_years(members, year))
            fresh = S.scores(games.where(own), genres.where(own | sharing)).unionByName(S.scores(games.where(sharing), genres.where(own)))
        scores = summarized("mart_scores", fresh, (F.col("fact_year") != year) & (F.col("link_year") != year))
        for name, mart in S.marts(members, releases, scores, wh.table("genre_dim"), wh.table("platform_dim")).items():
            store_mart(wh, name, mart)


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the five marts as stored tables and count the rows read back from each."""
    wh = attached_warehouse(spark, root)
    materialize_marts(wh, register_views(wh))
    frames = [wh.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in MART_NAMES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Store the yearly mart partitioned by ``release_year`` and read it back (as a date)."""
    wh = fresh_warehouse(spark)
    mart = M.games_by_year(M.stg_games(read_table(spark, root, "loaded_games")))
    store_mart(wh, "games_by_year", mart)
    return wh.table("games_by_year").select("release_year", "games_count")


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Store the genre-by-platform mart clustered by genre and platform name and read it back."""
    wh = fresh_warehouse(spark)
    v = M.staging(read_warehouse(spark, root))
    mart = M.genre_platform_distribution(v["stg_game_genre"], v["stg_genres"], v["stg_game_platform"], v["stg_platforms"])
    store_mart(wh, "genre_platform_distribution", mart)
    return wh.table("genre_platform_distribution")


def build_marts_in(wh: Warehouse) -> DataFrame:
    """Views, the ten staging tests, then the five marts only when every test passes."""
    spark = wh.spark
    views = register_views(wh)
    report = staging_test_report(views).select(
        F.lit("test").alias("kind"),
        F.concat_ws(".", "view_name", "column_name", "test").alias("name"),
        F.col("failures").cast("long").alias("value"),
    )
    rows = [tuple(r) for r in report.collect()]
    if any(v != 0 for _, _, v in rows):
        return spark.createDataFrame(rows, "kind string, name string, value long")
    materialize_marts(wh, views)
    for name in MART_NAMES:
        rows.append(("mart", name, wh.table(name).count()))
    return spark.createDataFrame(rows, "kind string, name string, value long")


def build_marts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Expose staging views, run the staging tests and rebuild the marts only when all pass.

    ``warehouse`` is the folder of an existing warehouse, whose tables are read and which keeps
    the marts.  Without it, the tables in ``root`` are read.
    """
    return build_marts_in(Warehouse(spark, warehouse) if warehouse else attached_warehouse(spark, root))



# DuckDB SQL over the warehouse tables, stating what the view and table jobs return.

MATERIALIZE_VIEW_SQL = """
SELECT 'stg_games' AS view_name, count(*) AS rows FROM loaded_games
UNION ALL SELECT 'stg_genres', count(*) FROM genre_dim
UNION ALL SELECT 'stg_platforms', count(*) FROM platform_dim
UNION ALL SELECT 'stg_game_genre', count(*) FROM loaded_game_genre
UNION ALL SELECT 'stg_game_platform', count(*) FROM loaded_game_platform
"""

MATERIALIZE_TABLE_SQL = f"""
SELECT 'games_by_year' AS table_name, (SELECT count(*) FROM ({M.GAMES_BY_YEAR_SQL})) AS rows
UNION ALL SELECT 'games_by_genre', (SELECT count(*) FROM ({M.GAMES_BY_GENRE_SQL}))
UNION ALL SELECT 'genre_avg_rating', (SELECT count(*) FROM ({M.GENRE_AVG_RATING_SQL}))
UNION ALL SELECT 'genre_popularity', (SELECT count(*) FROM ({M.GENRE_POPULARITY_SQL}))
UNION ALL SELECT 'genre_platform_distribution', (SELECT count(*) FROM ({M.GENRE_PLATFORM_DISTRIBUTION_SQL}))
"""


# DuckDB SQL over the given tables, stating what each single load leaves in its table.

_GAME_COLS = "game_id, name, released, rating, ratings_count, added, playtime, metacritic"

DELETE_PARTITION_SQL = f"SELECT {_GAME_COLS}, year FROM loaded_games WHERE year <> 2024"

RELOAD_PARTITION_SQL = f"""
SELECT {_GAME_COLS}, year FROM loaded_games WHERE year <> 2024
UNION ALL
SELECT {_GAME_COLS}, CAST(2024 AS BIGINT) AS year FROM ({BUILD_GAMES_SQL})
"""

LOAD_APPEND_SQL = f"""
SELECT {_GAME_COLS}, year FROM loaded_games
UNION ALL
SELECT {_GAME_COLS}, CAST(2024 AS BIGINT) AS year FROM ({BUILD_GAMES_SQL})
"""

LOAD_TRUNCATE_SQL = BUILD_GENRES_SQL

CREATE_DIMENSION_SQL = """
SELECT DISTINCT g.id AS genre_id, g.name AS name FROM (SELECT unnest(genres) AS g FROM catalog_versions)
"""

MERGE_DIMENSION_SQL = """
WITH src AS (
  SELECT p.platform.id AS platform_id, max(p.platform.name) AS name
  FROM (SELECT unnest(platforms) AS p FROM catalog_versions
        WHERE updated >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND updated < TIMESTAMPTZ '2027-01-01 00:00:00+00')
  GROUP BY 1)
SELECT t.platform_id, CASE WHEN s.platform_id IS NOT NULL THEN s.name ELSE t.name END AS name
FROM platform_dim t LEFT JOIN src s ON t.platform_id = s.platform_id
UNION ALL
SELECT s.platform_id, s.name FROM src s
WHERE s.platform_id IS NULL OR s.platform_id NOT IN (SELECT platform_id FROM platform_dim WHERE platform_id IS NOT NULL)
"""

BUILD_MARTS_SQL = f"""
WITH tests AS (
  SELECT 'test' AS kind, view_name || '.' || column_name || '.' || test AS name, failures AS value
  FROM ({STAGING_TESTS_SQL})),
ok AS (SELECT bool_and(value = 0) AS passed FROM tests),
marts AS (
  SELECT 'mart' AS kind, 'games_by_year' AS name, (SELECT count(*) FROM ({M.GAMES_BY_YEAR_SQL})) AS value
  UNION ALL SELECT 'mart', 'games_by_genre', (SELECT count(*) FROM ({M.GAMES_BY_GENRE_SQL}))
  UNION ALL SELECT 'mart', 'genre_avg_rating', (SELECT count(*) FROM ({M.GENRE_AVG_RATING_SQL}))
  UNION ALL SELECT 'mart', 'genre_popularity', (SELECT count(*) FROM ({M.GENRE_POPULARITY_SQL}))
  UNION ALL SELECT 'mart', 'genre_platform_distribution', (SELECT count(*) FROM ({M.GENRE_PLATFORM_DISTRIBUTION_SQL})))
SELECT kind, name, CAST(value AS BIGINT) AS value FROM tests
UNION ALL SELECT kind, name, CAST(value AS BIGINT) FROM marts WHERE (SELECT passed FROM ok)
"""

LOAD_YEAR_SQL = f"""
WITH g AS (SELECT * FROM ({BUILD_GENRES_SQL})),
p AS (SELECT * FROM ({BUILD_PLATFORMS_SQL})),
genre_after AS (
  SELECT t.genre_id FROM genre_dim t
  UNION ALL SELECT genre_id FROM g WHERE genre_id IS NULL OR genre_id NOT IN (SELECT genre_id FROM genre_dim WHERE genre_id IS NOT NULL)),
platform_after AS (
  SELECT t.platform_id FROM platform_dim t
  UNION ALL SELECT platform_id FROM p WHERE platform_id IS NULL OR platform_id NOT IN (SELECT platform_id FROM platform_dim WHERE platform_id IS NOT NULL))
SELECT 'loaded_games' AS table_name, year, count(*) AS rows FROM loaded_games WHERE year <> 2024 GROUP BY year
UNION ALL SELECT 'loaded_games', 2024, count(*) FROM ({BUILD_GAMES_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'loaded_game_genre', year, count(*) FROM loaded_game_genre WHERE year <> 2024 GROUP BY year
UNION ALL SELECT 'loaded_game_genre', 2024, count(*) FROM ({BUILD_GAME_GENRE_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'loaded_game_platform', year, count(*) FROM loaded_game_platform WHERE year <> 2024 GROUP BY year
UNION ALL SELECT 'loaded_game_platform', 2024, count(*) FROM ({BUILD_GAME_PLATFORM_SQL}) HAVING count(*) > 0
UNION ALL SELECT 'genre_dim', NULL, count(*) FROM genre_after
UNION ALL SELECT 'platform_dim', NULL, count(*) FROM platform_after
"""
