"""End-to-end yearly jobs: extract, process, load, build marts; refresh and backfill.

``extract_year`` plans count-bounded ranges over the catalog, pages them
newest first, applies the page cap and lands one JSON file per page.
``refresh_year`` runs the four stages for one year in one session and stops at
the first failing stage.  ``backfill_years`` refreshes a span of years in
order and records each finished year in a progress table, so a rerun after a
stop resumes at the first unfinished year.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import pages as P
from shelfspark.operators import extract as X
from shelfspark.operators.ordering import last_per_key
from shelfspark.plans.feed import PAGINATE_SQL, planned_pages
from shelfspark.plans.landing import process_pages, read_processed
from shelfspark.plans.loads import build_marts_in, fresh_warehouse, load_tables_into
from shelfspark.session import scratch_path
from shelfspark.sources import paged_api as API
from shelfspark.sources import pages as PG
from shelfspark.sources.landing_writer import write_landing_files
from shelfspark.sources.tables import read_page_files, read_warehouse
from shelfspark.sources.warehouse import Warehouse

YEARS = [2020, 2021, 2022, 2023, 2024, 2025]


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a landing folder read back: path, envelope count, whether a next page exists, result ids."""
    env = PG.page_envelopes(PG.read_landing_folder(spark, folder))
    ids = F.transform("results", lambda r: P.field(r, "$.id", "bigint"))
    return env.select(
        "file_path",
        P.field(F.col("doc"), "$.count", "bigint").alias("count"),
        P.field(F.col("doc"), "$.next", "string").isNotNull().alias("has_next"),
        ids.alias("ids"),
    )


def land_pages(
    spark: SparkSession, root: str, folder: str, year: int, stem: str = "games", cap: int = X.RANGE_CAP,
    max_pages: int | None = None,
) -> None:
    """Land a year's pages; a cap leaves pages out, but each keeps its range's true total and next link."""
    files = X.page_files(planned_pages(spark, root, year, cap, with_records=True), year, stem)
    if max_pages is not None:
        files = X.limit_pages(files, max_pages)
    write_landing_files(spark, files, folder)


def write_raw_pages(spark: SparkSession, root: str, year: int = 2024, stem: str = "games", cap: int = X.RANGE_CAP, out: str | None = None) -> DataFrame:
    """Land every planned page of ``year`` as one JSON file each and read the files back."""
    folder = out or scratch_path(spark, "landing")
    land_pages(spark, root, folder, year, stem, cap)
    return landed_pages(spark, folder)


def extract_year(
    spark: SparkSession, root: str, year: int = 2024, max_pages: int | None = None, stem: str = "games",
    cap: int = X.RANGE_CAP, out: str | None = None,
) -> DataFrame:
    """Plan, page, cap and land one year's extract; the landed files read back."""
    folder = out or scratch_path(spark, "landing")
    land_pages(spark, root, folder, year, stem, cap, max_pages)
    return landed_pages(spark, folder)


def land_fetched_pages(spark: SparkSession, fetched: DataFrame, folder: str, year: int, stem: str = "games") -> DataFrame:
    """Land pages fetched from the catalog service (``sources.paged_api.read_pages``) as page files.

    Each page answered with 200 becomes ``year=<year>/<stem>_<start>_<end>_<page>.json``
    holding its (key-redacted) body; a closing 404 lands nothing.  Returns the
    landed files read back.
    """
    def day(c: str):
        return F.regexp_replace(F.col(c), "-", "")

    path = F.concat(
        F.lit(f"year={int(year):04d}/{stem}_"), day("range_start"), F.lit("_"), day("range_end"), F.lit("_"),
        F.format_string("%03d", F.col("page")), F.lit(".json"),
    )
    ok = fetched.where(F.col("status") == 200).select(path.alias("file_path"), "body")
    write_landing_files(spark, ok, folder)
    return landed_pages(spark, folder)


def extract_year_from_service(
    spark: SparkSession, year: int, transport, folder: str, cap: int = X.RANGE_CAP, max_pages: int | None = None,
    stem: str = "games", max_partitions: int | None = None, sleep=None,
) -> DataFrame:
    """Extract one year from the catalog service itself and land its pages.

    Ranges are planned by count probes, the run-wide page cap becomes a page
    quota per range (oldest range first), ranges are fetched in parallel
    through the retry rules, and every page lands as one file.  Returns the
    landed files read back.  A failed request stops the run after the pages fetched
    so far have landed.
    """
    wait = sleep or time.sleep
    planned = API.plan_ranges_by_probing(spark, f"{year}-01-01", f"{year}-12-31", transport, cap, wait, max_partitions)
    fetched = API.read_pages(spark, API.page_quotas(planned, max_pages), transport, wait, max_partitions=max_partitions)
    store = scratch_path(spark, "fetched")
    fetched.write.parquet(store)  # so that no request is sent twice
    fetched = spark.read.parquet(store)
    landed = land_fetched_pages(spark, fetched, folder, year, stem)
    API.raise_failures([r["error"] for r in fetched.where("error IS NOT NULL").select("error").collect()])
    return landed


def current_pages(existing: DataFrame, folder: str | None, year: int | None = None) -> DataFrame:
    """Landed pages as a table: earlier files plus a landing folder, the newest file per path winning.

    With ``year``, only that year folder is read from the landing folder.
    """
    if folder is None:
        return existing
    spark = existing.sparkSession
    fresh = PG.read_landing_folder(spark, f"{folder.rstrip('/')}/year={year:04d}" if year is not None else folder)
    both = existing.select("file_path", "landed_at", "body").unionByName(fresh)
    return last_per_key(both, ["file_path"], ["landed_at"], ["file_path", "landed_at", "body"])


def refresh_year_in(
    spark: SparkSession, root: str, wh: Warehouse, landing: str, year: int, max_pages: int | None = None
) -> list[tuple]:
    """Extract, process and load one year; returns (year, stage, status, detail) rows up to the first failure."""
    rows = []
    land_pages(spark, root, landing, year, max_pages=max_pages)
    in_year = F.col("file_path").startswith(f"year={year:04d}/")
    landed = PG.landed_paths(spark, landing).where(in_year).count()
    rows.append((year, "extract", "ok", int(landed)))

    pages = current_pages(read_page_files(spark, root).where(in_year), landing if landed else None, year)
    processed = scratch_path(spark, "processed")
    report = {r.item: (r.rows, r.written) for r in process_pages(spark, pages, year, processed).collect()}
    if not report["records"][1]:
        failures = sum(1 for item, (n, _) in report.items() if (item == "bad_files" and n) or (item != "bad_files" and n == 0))
        rows.append((year, "process", "failed", failures))
        return rows
    rows.append((year, "process", "ok", report["records"][0]))

    # the load reads the written tables back: the processed year is the lineage cut between the stages
    loaded = load_tables_into(wh, read_processed(spark, processed, year), year).agg(F.sum("rows")).first()[0]
    rows.append((year, "load", "ok", int(loaded or 0)))
    return rows


def marts_stage(wh: Warehouse, year: int | None) -> tuple:
    """Build the marts: how many were built, or how many staging tests failed."""
    report = [(row["kind"], row["value"]) for row in build_marts_in(wh).collect()]
    failed = sum(1 for kind, value in report if kind == "test" and value)
    if failed:
        return (year, "build_marts", "failed", failed)
    return (year, "build_marts", "ok", sum(1 for kind, _ in report if kind == "mart"))


STAGES_SCHEMA = "year long, stage string, status string, detail long"


def refresh_year(
    spark: SparkSession, root: str, year: int = 2024, max_pages: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Extract, process, load and build marts for one year, stopping at the first failing stage.

    ``warehouse`` is the folder of a warehouse to load into, which keeps the tables and
    marts; a new one starts with the tables in ``root``.  Without it, nothing lasts.
    """
    wh = Warehouse(spark, warehouse).seed(read_warehouse(spark, root)) if warehouse else fresh_warehouse(spark, root)
    rows = refresh_year_in(spark, root, wh, scratch_path(spark, "landing"), year, max_pages)
    if rows[-1][2] == "ok":
        rows.append(marts_stage(wh, year))
    return spark.createDataFrame(rows, STAGES_SCHEMA)


def backfill_years(
    spark: SparkSession, root: str, years: list[int] | None = None, warehouse: str | None = None,
) -> DataFrame:
    """Extract, process and load each year in order, then build the marts once over all of them.

    ``warehouse`` is a folder.  It keeps the tables, the landed pages and the list of
    finished years, so a rerun with the same folder, in any later session, goes on at
    the first year not completed.  A new folder starts with the tables in ``root``;
    without one, each call works in a folder of its own.
    """
    folder = (warehouse or scratch_path(spark, "warehouse")).rstrip("/")
    wh = Warehouse(spark, folder).seed(read_warehouse(spark, root))
    progress, rows = f"{folder}/_finished_years", []
    try:
        done = {r[0] for r in spark.read.parquet(progress).select("year").collect()}
    except AnalysisException:
        done = set()
    for year in years or YEARS:
        if year in done:
            rows.append((year, "refresh", "skipped", 0))
            continue
        rows += refresh_year_in(spark, root, wh, f"{folder}/_landing", year)
        if rows[-1][2] != "ok":
            return spark.createDataFrame(rows, STAGES_SCHEMA)
        spark.createDataFrame([(year,)], "year long").write.mode("append").parquet(progress)
    return spark.createDataFrame([*rows, marts_stage(wh, None)], STAGES_SCHEMA)


# DuckDB SQL over the catalog, stating the files a year's extract lands (no page cap).

WRITE_RAW_PAGES_SQL = f"""
WITH pg AS ({PAGINATE_SQL})
SELECT 'year=2024/games_' || strftime(range_start, '%Y%m%d') || '_' || strftime(range_end, '%Y%m%d') || '_'
           || printf('%03d', page) || '.json' AS file_path,
       sum(records) OVER (PARTITION BY range_start) AS count,
       page < max(page) OVER (PARTITION BY range_start) AS has_next,
       game_ids AS ids
FROM pg
"""

EXTRACT_YEAR_SQL = WRITE_RAW_PAGES_SQL
