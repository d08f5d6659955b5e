"""Jobs over landed page files: reading, checks, normalization and processing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import utc_timestamp
from shelfspark.operators import normalize as N
from shelfspark.operators import quality as Q
from shelfspark.operators.drift import record_fields
from shelfspark.session import scratch_path
from shelfspark.sources import pages as PG
from shelfspark.sources.tables import read_page_files, read_table, table_path

#: Tables one processed year yields, with the keys their uniqueness is checked on.
PROCESSED_KEYS = {
    "games": ["game_id"],
    "genres": ["genre_id"],
    "platforms": ["platform_id"],
    "game_genre": ["game_id", "genre_id"],
    "game_platform": ["game_id", "platform_id"],
}
#: Tables that carry the load year.
YEAR_STAMPED = ("games", "game_genre", "game_platform")


def year_records(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Page records of one year folder (valid pages only, repeats kept)."""
    return PG.page_records(PG.page_envelopes(read_page_files(spark, root), year))


def records_by_year(spark: SparkSession, root: str) -> dict[int, DataFrame]:
    """Page records of each year that has any, in year order.

    All bodies are parsed once and their records stored by year, so that loading one year after the other reads no body again.
    """
    path = scratch_path(spark, "records")
    records = PG.page_records(PG.page_envelopes(read_page_files(spark, root))).where(F.col("year").isNotNull())
    records.write.partitionBy("year").parquet(path)
    stored = spark.read.schema(records.schema).parquet(path)
    years = sorted(row["year"] for row in stored.select("year").distinct().collect())
    return {year: stored.where(F.col("year") == year) for year in years}


def read_raw_pages(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Each ``.json`` page of ``year``: validity, envelope ``count``/``next`` and number of results."""
    return PG.page_summary(PG.page_envelopes(read_page_files(spark, root), year))


def check_page_shape(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.json`` page (all years) whose body does not parse or whose results is not a list."""
    return PG.shape_problems(PG.page_envelopes(read_page_files(spark, root)))


def unnest_results(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Records of ``year``'s valid pages with file and position."""
    return year_records(spark, root, year).select("file_path", "pos", *N.GAME_COLUMNS)


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Page records of every year folder together, repeats and nulls kept."""
    recs = PG.page_records(PG.page_envelopes(read_page_files(spark, root)))
    return recs.where(F.col("year").isNotNull()).select("year", "file_path", "pos", "game_id")


def quarantine_bad_pages(spark: SparkSession, root: str, side_location: str | None = None) -> DataFrame:
    """Set unreadable files and id-less records aside, and return what was set aside.

    What is set aside is written to ``side_location`` with its text: a file's body or a
    record's JSON.  ``process_year`` with ``skip_unreadable`` processes the other pages.
    """
    side = side_location or scratch_path(spark, "quarantine")
    PG.quarantine(PG.page_envelopes(read_page_files(spark, root))).write.mode("overwrite").parquet(side)
    return spark.read.parquet(side).select("file_path", "pos", "reason")


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the records in both page feeds, with its types and when each was first and last seen."""
    return record_fields(read_page_files(spark, root).unionByName(read_table(spark, root, "topup_pages")))


def redact_page_urls(spark: SparkSession, root: str, in_place: bool = False) -> DataFrame:
    """Page files with every ``key`` URL parameter value replaced by ``REDACTED``.

    The redacted table is written to a new folder and its rows are counted.  With
    ``in_place`` it then takes the place of the stored table, which moves to a name
    beside it ending in ``.before-redaction-<tag>``: delete that once the new table is
    in use, as it still holds the keys.  A failed run leaves the stored table as it was.
    """
    pages, stored = read_page_files(spark, root), table_path(root, "page_files")
    tag = uuid.uuid4().hex[:10]
    target = f"{stored}.redacted-{tag}" if in_place else scratch_path(spark, "redacted_pages")
    pages.select("file_path", "landed_at", PG.redact_keys("body").alias("body")).write.parquet(target)
    if in_place:
        before, after = pages.count(), spark.read.parquet(target).count()
        if before != after:
            raise RuntimeError(f"{before} stored page files, but {after} redacted ones")
        move(spark, stored, f"{stored}.before-redaction-{tag}")
        move(spark, target, stored)
        target = stored
    return spark.read.parquet(target).select("file_path", "body")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder in whatever store its path names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise RuntimeError(f"could not move {source} to {target}")


def late_page_years(spark: SparkSession, root: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Year folders that received ``.json`` files after the last processing time (UTC)."""
    return PG.late_files(read_page_files(spark, root), utc_timestamp(cutoff))


def build_games(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One year's games: one row per game id (ids missing form one group), its first record by file path, then position."""
    return N.build_games(year_records(spark, root, year))


def build_genres(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One year's genre dimension from every genre element; the last name seen for an id wins, even when null."""
    return N.build_genres(year_records(spark, root, year))


def build_platforms(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One year's platform dimension from every platform element; the last name seen for an id wins."""
    return N.build_platforms(year_records(spark, root, year))


def build_game_genre(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One year's distinct game-genre links from all records, repeated records of a game included."""
    return N.build_game_genre(year_records(spark, root, year))


def build_game_platform(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """One year's distinct game-platform links; an element without a platform id links to a null id."""
    return N.build_game_platform(year_records(spark, root, year))


# ---------------------------------------------------------------- process one year

def year_stats(envelopes: DataFrame, records: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One small report for a year's build: ``(kind, item, value)``.

    ``rows`` of the records, of each built table and of the bad files, and
    ``surplus`` rows on each table's key.  A table's row count and surplus
    come from one aggregation (rows per key, then their sum and number), and
    all parts are unioned into one job, so a single action answers every check.
    """
    def count(df: DataFrame, item: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit("rows").alias("kind"), F.lit(item).alias("item"), "value")

    parts = [count(records, "records"), count(PG.shape_problems(envelopes), "bad_files")]
    for name, keys in PROCESSED_KEYS.items():
        per_key = tables[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        totals = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("groups"))
        parts.append(
            totals.select(
                F.explode(F.array(
                    F.struct(F.lit("rows").alias("kind"), F.lit(name).alias("item"), F.col("rows").alias("value")),
                    F.struct(F.lit("surplus").alias("kind"), F.lit(name).alias("item"), (F.col("rows") - F.col("groups")).alias("value")),
                )).alias("s")
            ).select("s.*")
        )
    return Q._union(parts).withColumn("value", F.col("value").cast("long"))


def gate_from_stats(stats: list[tuple]) -> list[tuple]:
    """The gate's rows ``(check_name, target, failures)`` from collected ``year_stats``."""
    rows = {(k, i): v for k, i, v in stats}
    out = [("shape", "pages", rows[("rows", "bad_files")])]
    for item in ["records", *PROCESSED_KEYS]:
        out.append(("not_empty", item, 1 if rows[("rows", item)] == 0 else 0))
    for item in PROCESSED_KEYS:
        out.append(("unique_key", item, rows.get(("surplus", item), 0) or 0))
    return out


def build_year(page_files: DataFrame, year: int):
    """Envelopes, records and the five built tables of one year folder (records not yet cached)."""
    envelopes = PG.page_envelopes(page_files, year)
    records = PG.page_records(envelopes)
    return envelopes, records


def gate_report(page_files: DataFrame, year: int) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """The year's build checks as a DataFrame ``(check_name, target, failures)``.

    Returns the report, the five built tables and the records they share.
    """
    envelopes, records = build_year(page_files, year)
    records = records.persist()
    try:
        tables = N.build_tables(records)
        stats = [tuple(r) for r in year_stats(envelopes, records, tables).collect()]
    finally:
        records.unpersist()
    report = page_files.sparkSession.createDataFrame(gate_from_stats(stats), "check_name string, target string, failures long")
    return report, tables, records


def quality_gate(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Run one year's build checks together; ``passed`` is false when any check fails."""
    report, _, _ = gate_report(read_page_files(spark, root), year)
    passed = Q.gate(report)
    return report.withColumn("passed", F.lit(passed))


def write_year_tables(tables: dict[str, DataFrame], out_root: str, year: int) -> None:
    """Write the five tables to ``<out_root>/<table>/year=<year>``, replacing only that folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/{name}/year={int(year)}")


def read_year_table(spark: SparkSession, out_root: str, name: str, year: int) -> DataFrame:
    """One processed table's ``year`` folder, with ``year`` read back as a 64-bit integer."""
    base = f"{out_root.rstrip('/')}/{name}"
    df = spark.read.option("basePath", base).parquet(f"{base}/year={int(year)}")
    return df.withColumn("year", F.col("year").cast("long"))


def write_processed(spark: SparkSession, root: str, year: int = 2024, out_root: str | None = None) -> DataFrame:
    """Write one year's five built tables under ``<out_root>/<table>/year=<year>`` and count them back."""
    out = out_root or scratch_path(spark, "processed")
    records = year_records(spark, root, year).persist()
    try:
        tables = N.build_tables(records)
        write_year_tables(tables, out, year)
    finally:
        records.unpersist()
    frames = [
        read_year_table(spark, out, n, year).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in tables
    ]
    return Q._union(frames)


def process_pages(
    spark: SparkSession, pages: DataFrame, year: int, out_root: str, raise_on_failure: bool = False
) -> DataFrame:
    """Turn one year's page files (a ``file_path``/``landed_at``/``body`` frame) into five validated tables.

    The records are persisted once and feed all five tables and their checks;
    every count and key check is answered by one job.  When every check
    passes, the tables are written under ``<out_root>/<table>/year=<year>``
    (games and bridges stamped with the year); otherwise nothing is written,
    or ``raise_on_failure`` raises listing every failing check.  Output: one
    row per item (records, the five tables, bad_files) with its row count and
    whether the tables were written.
    """
    envelopes, records = build_year(pages, year)
    records = records.persist()
    try:
        tables = N.build_tables(records)
        stats = [tuple(r) for r in year_stats(envelopes, records, tables).collect()]
        gate = gate_from_stats(stats)
        written = all(f == 0 for _, _, f in gate)
        if not written and raise_on_failure:
            failing = [g for g in gate if g[2] != 0]
            raise Q.QualityGateError(f"{len(failing)} check(s) failed for {year}: {failing}")
        if written:
            stamped = {n: (N.stamp_year(df, year) if n in YEAR_STAMPED else df) for n, df in tables.items()}
            write_year_tables({n: df.drop("year") for n, df in stamped.items()}, out_root, year)
    finally:
        records.unpersist()
    order = ["records", *PROCESSED_KEYS, "bad_files"]
    rows_of = {item: int(v) for kind, item, v in stats if kind == "rows"}
    counts = [(item, rows_of[item], bool(written)) for item in order]
    return spark.createDataFrame(counts, "item string, rows long, written boolean")


def process_year(
    spark: SparkSession, root: str, year: int = 2024, out_root: str | None = None, raise_on_failure: bool = False,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Turn one year's page files into five validated tables, writing nothing when a check fails.

    ``skip_unreadable`` leaves out the files that ``quarantine_bad_pages`` sets aside.
    """
    out = out_root or scratch_path(spark, "processed")
    pages = read_page_files(spark, root)
    return process_pages(spark, PG.readable(pages) if skip_unreadable else pages, year, out, raise_on_failure)


def read_processed(spark: SparkSession, out_root: str, year: int) -> dict[str, DataFrame]:
    """The five tables one processed year left under ``out_root`` (games and bridges with ``year``)."""
    tables = {}
    for name in PROCESSED_KEYS:
        df = read_year_table(spark, out_root, name, year)
        tables[name] = df if name in YEAR_STAMPED else df.drop("year")
    return tables


# DuckDB SQL over the page files, stating what each job returns.

LATE_PAGE_YEARS_SQL = """
SELECT CAST(substr(file_path, 6, 4) AS BIGINT) AS year, count(*) AS late_files,
       min(landed_at) AS first_late, max(landed_at) AS last_late
FROM page_files
WHERE suffix(file_path, '.json') AND regexp_matches(file_path, '^year=[0-9]{4}/')
  AND landed_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY 1
"""

# Year 2024's page records and their elements, shared by the statements below.
_RECORDS_2024 = """
f AS (SELECT file_path, body FROM page_files
      WHERE suffix(file_path, '.json') AND starts_with(file_path, 'year=2024/')
        AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
r AS (SELECT file_path, pos, json_extract(body, '$.results[' || pos || ']') AS rec
      FROM (SELECT file_path, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM f))
"""
UNNEST_RESULTS_SQL = f"""
WITH {_RECORDS_2024}
SELECT file_path, pos, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS game_id,
       json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.released') AS released,
       TRY_CAST(json_extract(rec, '$.rating') AS DOUBLE) AS rating,
       TRY_CAST(json_extract(rec, '$.ratings_count') AS BIGINT) AS ratings_count,
       TRY_CAST(json_extract(rec, '$.added') AS BIGINT) AS added,
       TRY_CAST(json_extract(rec, '$.playtime') AS BIGINT) AS playtime,
       TRY_CAST(json_extract(rec, '$.metacritic') AS BIGINT) AS metacritic
FROM r
"""
BUILD_GAMES_SQL = f"""
WITH u AS ({UNNEST_RESULTS_SQL})
SELECT game_id, arg_min_null(name, (file_path, pos)) AS name, arg_min_null(released, (file_path, pos)) AS released,
       arg_min_null(rating, (file_path, pos)) AS rating, arg_min_null(ratings_count, (file_path, pos)) AS ratings_count,
       arg_min_null(added, (file_path, pos)) AS added, arg_min_null(playtime, (file_path, pos)) AS playtime,
       arg_min_null(metacritic, (file_path, pos)) AS metacritic
FROM u GROUP BY game_id
"""
_GENRE_ELEMENTS = f"""
WITH {_RECORDS_2024},
e AS (SELECT file_path, pos, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS game_id, epos,
             json_extract(rec, '$.genres[' || epos || ']') AS g
      FROM (SELECT *, unnest(range(CAST(coalesce(CASE WHEN json_type(rec, '$.genres') = 'ARRAY' THEN json_array_length(rec, '$.genres') END, 0) AS BIGINT))) AS epos FROM r))
"""
BUILD_GENRES_SQL = _GENRE_ELEMENTS + """
SELECT TRY_CAST(json_extract(g, '$.id') AS BIGINT) AS genre_id, arg_max_null(json_extract_string(g, '$.name'), (file_path, pos, epos)) AS name
FROM e GROUP BY 1
"""
BUILD_GAME_GENRE_SQL = _GENRE_ELEMENTS + """
SELECT DISTINCT game_id, TRY_CAST(json_extract(g, '$.id') AS BIGINT) AS genre_id FROM e
"""
_PLATFORM_ELEMENTS = f"""
WITH {_RECORDS_2024},
e AS (SELECT file_path, pos, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS game_id, epos,
             json_extract(rec, '$.platforms[' || epos || '].platform') AS p
      FROM (SELECT *, unnest(range(CAST(coalesce(CASE WHEN json_type(rec, '$.platforms') = 'ARRAY' THEN json_array_length(rec, '$.platforms') END, 0) AS BIGINT))) AS epos FROM r))
"""
BUILD_PLATFORMS_SQL = _PLATFORM_ELEMENTS + """
SELECT TRY_CAST(json_extract(p, '$.id') AS BIGINT) AS platform_id, arg_max_null(json_extract_string(p, '$.name'), (file_path, pos, epos)) AS name
FROM e GROUP BY 1
"""
BUILD_GAME_PLATFORM_SQL = _PLATFORM_ELEMENTS + """
SELECT DISTINCT game_id, TRY_CAST(json_extract(p, '$.id') AS BIGINT) AS platform_id FROM e
"""
READ_RAW_PAGES_SQL = """
WITH f AS (SELECT file_path, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
           FROM page_files WHERE suffix(file_path, '.json') AND starts_with(file_path, 'year=2024/'))
SELECT file_path, doc IS NOT NULL AS valid_json,
       TRY_CAST(json_extract(doc, '$.count') AS BIGINT) AS count,
       CASE WHEN json_type(doc, '$.next') = 'VARCHAR' THEN json_extract_string(doc, '$.next') END AS next,
       CASE WHEN doc IS NULL THEN NULL
            WHEN json_type(doc, '$.results') = 'ARRAY' THEN CAST(json_array_length(doc, '$.results') AS BIGINT)
            WHEN json_type(doc, '$.results') IS NULL THEN 0 END AS n_results
FROM f
"""
CHECK_PAGE_SHAPE_SQL = """
WITH f AS (SELECT file_path, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
           FROM page_files WHERE suffix(file_path, '.json')),
k AS (SELECT file_path, doc IS NOT NULL AND json_type(doc) = 'OBJECT' AS ok,
             CASE WHEN doc IS NOT NULL AND json_type(doc) = 'OBJECT' THEN json_type(doc, '$.results') END AS results_type
      FROM f)
SELECT file_path, CASE WHEN NOT ok THEN 'unparseable' ELSE 'results_not_array' END AS problem
FROM k WHERE NOT ok OR (results_type IS NOT NULL AND results_type <> 'ARRAY')
"""
UNION_ALL_SQL = """
WITH f AS (SELECT file_path, body FROM page_files
           WHERE suffix(file_path, '.json') AND regexp_matches(file_path, '^year=[0-9]{4}/')
             AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'),
r AS (SELECT file_path, pos, json_extract(body, '$.results[' || pos || ']') AS rec
      FROM (SELECT file_path, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM f))
SELECT CAST(substr(file_path, 6, 4) AS BIGINT) AS year, file_path, pos, TRY_CAST(json_extract(rec, '$.id') AS BIGINT) AS game_id FROM r
"""

WRITE_PROCESSED_SQL = f"""
SELECT 'games' AS table_name, (SELECT count(*) FROM ({BUILD_GAMES_SQL})) AS rows
UNION ALL SELECT 'genres', (SELECT count(*) FROM ({BUILD_GENRES_SQL}))
UNION ALL SELECT 'platforms', (SELECT count(*) FROM ({BUILD_PLATFORMS_SQL}))
UNION ALL SELECT 'game_genre', (SELECT count(*) FROM ({BUILD_GAME_GENRE_SQL}))
UNION ALL SELECT 'game_platform', (SELECT count(*) FROM ({BUILD_GAME_PLATFORM_SQL}))
"""

REDACT_PAGE_URLS_SQL = """
SELECT file_path, regexp_replace(body, '([?&]key=)[^&" ]*', '\\1REDACTED', 'g') AS body FROM page_files
"""

QUARANTINE_BAD_PAGES_SQL = """
WITH f AS (SELECT file_path, CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS doc
           FROM page_files WHERE suffix(file_path, '.json')),
k AS (SELECT file_path, doc, json_type(doc, '$.results') AS rt FROM f),
r AS (SELECT file_path, pos, json_extract(doc, '$.results[' || pos || ']') AS rec
      FROM (SELECT file_path, doc, unnest(range(CAST(json_array_length(doc, '$.results') AS BIGINT))) AS pos
            FROM k WHERE rt = 'ARRAY'))
SELECT file_path, CAST(NULL AS BIGINT) AS pos, 'unparseable' AS reason FROM k WHERE doc IS NULL
UNION ALL SELECT file_path, NULL, 'results_not_array' FROM k WHERE doc IS NOT NULL AND rt IS NOT NULL AND rt <> 'ARRAY'
UNION ALL SELECT file_path, pos, CASE WHEN json_type(rec) <> 'OBJECT' THEN 'not_an_object' ELSE 'no_id' END FROM r
WHERE json_type(rec) <> 'OBJECT' OR TRY_CAST(json_extract(rec, '$.id') AS BIGINT) IS NULL
"""

# The year's build report, stated over the statements above.
_SHAPE_2024 = CHECK_PAGE_SHAPE_SQL.replace(
    "FROM page_files WHERE suffix(file_path, '.json')",
    "FROM page_files WHERE suffix(file_path, '.json') AND starts_with(file_path, 'year=2024/')",
)
_YEAR_ITEMS = f"""
items AS (
  SELECT 'records' AS item, (SELECT count(*) FROM ({UNNEST_RESULTS_SQL})) AS rows
  UNION ALL SELECT 'games', (SELECT count(*) FROM ({BUILD_GAMES_SQL}))
  UNION ALL SELECT 'genres', (SELECT count(*) FROM ({BUILD_GENRES_SQL}))
  UNION ALL SELECT 'platforms', (SELECT count(*) FROM ({BUILD_PLATFORMS_SQL}))
  UNION ALL SELECT 'game_genre', (SELECT count(*) FROM ({BUILD_GAME_GENRE_SQL}))
  UNION ALL SELECT 'game_platform', (SELECT count(*) FROM ({BUILD_GAME_PLATFORM_SQL}))
  UNION ALL SELECT 'bad_files', (SELECT count(*) FROM ({_SHAPE_2024})))
"""

PROCESS_YEAR_SQL = f"""
WITH {_YEAR_ITEMS}
SELECT item, rows,
       (SELECT bool_and(CASE WHEN item = 'bad_files' THEN rows = 0 ELSE rows > 0 END) FROM items) AS written
FROM items
"""

QUALITY_GATE_SQL = f"""
WITH {_YEAR_ITEMS},
checks AS (
  SELECT 'shape' AS check_name, 'pages' AS target, rows AS failures FROM items WHERE item = 'bad_files'
  UNION ALL SELECT 'not_empty', item, CASE WHEN rows = 0 THEN 1 ELSE 0 END FROM items WHERE item <> 'bad_files'
  UNION ALL SELECT 'unique_key', 'games', (SELECT count(*) - count(DISTINCT (game_id,)) FROM ({BUILD_GAMES_SQL}))
  UNION ALL SELECT 'unique_key', 'genres', (SELECT count(*) - count(DISTINCT (genre_id,)) FROM ({BUILD_GENRES_SQL}))
  UNION ALL SELECT 'unique_key', 'platforms', (SELECT count(*) - count(DISTINCT (platform_id,)) FROM ({BUILD_PLATFORMS_SQL}))
  UNION ALL SELECT 'unique_key', 'game_genre', (SELECT count(*) - count(DISTINCT (game_id, genre_id)) FROM ({BUILD_GAME_GENRE_SQL}))
  UNION ALL SELECT 'unique_key', 'game_platform',
                   (SELECT count(*) - count(DISTINCT (game_id, platform_id)) FROM ({BUILD_GAME_PLATFORM_SQL})))
SELECT check_name, target, CAST(failures AS BIGINT) AS failures,
       (SELECT bool_and(failures = 0) FROM checks) AS passed
FROM checks
"""
