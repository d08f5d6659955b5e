"""Landed page files: reading, shape checks, record extraction and redaction.

A landing folder holds ``year=YYYY/<stem>_<start>_<end>_<page>.json`` files,
each one JSON page, plus notes and half-written ``.json.tmp`` files that must
be skipped.  The same content is available as a table with one row per file
(``file_path``, ``landed_at``, ``body``); ``read_landing_folder`` turns a real
folder into that shape, so every job below works on either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions import pages as P


def landed_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths (relative to ``root``) of the ``.json`` files in a landing folder, without reading them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root.rstrip("/") + "/")
    )
    return files.select(F.regexp_replace("path", r"^.*?/(year=[0-9]{4}/[^/]+)$", "$1").alias("file_path"))


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """A landing folder as ``file_path`` (relative to ``root``), ``landed_at``, ``body``."""
    base = root.rstrip("/") + "/"
    raw = spark.read.option("recursiveFileLookup", "true").text(base, wholetext=True)
    full = F.col("_metadata.file_path")
    rel = F.regexp_replace(full, r"^.*?/(year=[0-9]{4}/[^/]+)$", "$1")
    return raw.select(
        rel.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def page_envelopes(page_files: DataFrame, year: int | None = None) -> DataFrame:
    """One row per ``.json`` file (of ``year`` when given) with its parse state.

    Adds ``year`` (from the folder), ``doc`` (the VARIANT, null when the body
    is not one JSON object), ``valid_json``, ``results_present`` and
    ``results`` (the array, null unless ``results`` is an array).
    """
    files = page_files.where(P.is_json_file(F.col("file_path")))
    if year is not None:
        files = files.where(F.col("file_path").startswith(f"year={year:04d}/"))
    doc = P.parse_body(F.col("body"))
    return (
        files.withColumn("year", P.year_folder(F.col("file_path")))
        .withColumn("doc", doc)
        .withColumn("valid_json", F.col("doc").isNotNull())
        .withColumn("results_present", F.coalesce(P.results_present(F.col("doc")), F.lit(False)))
        .withColumn("results", P.results_array(F.col("doc")))
    )


def page_summary(envelopes: DataFrame) -> DataFrame:
    """Each page's envelope: validity, ``count``, ``next`` and the number of results.

    ``n_results`` is 0 when ``results`` is absent and null when it is present but
    not an array or when the body does not parse.
    """
    n = (
        F.when(~F.col("valid_json"), F.lit(None))
        .when(F.col("results").isNotNull(), F.size("results"))
        .when(~F.col("results_present"), F.lit(0))
    )
    return envelopes.select(
        "file_path",
        "valid_json",
        P.field(F.col("doc"), "$.count", "bigint").alias("count"),
        P.field(F.col("doc"), "$.next", "string").alias("next"),
        n.cast("long").alias("n_results"),
    )


def _shape_problem() -> Column:
    return F.when(~F.col("valid_json"), F.lit("unparseable")).when(
        F.col("results_present") & F.col("results").isNull(), F.lit("results_not_array")
    )


def shape_problems(envelopes: DataFrame) -> DataFrame:
    """Files whose body does not parse, or whose ``results`` is present but not an array."""
    return envelopes.select("file_path", _shape_problem().alias("problem")).where(F.col("problem").isNotNull())


def readable(page_files: DataFrame) -> DataFrame:
    """The page files without those that would be quarantined whole."""
    bad = shape_problems(page_envelopes(page_files)).select("file_path")
    return page_files.join(bad, "file_path", "left_anti")


def page_records(envelopes: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Flatten each valid page's ``results`` into ordered records.

    One row per array element with ``file_path``, ``pos`` (0-based), the eight
    scalar fields and ``genres`` and ``platforms`` as ``array<struct<id, name>>``.
    Elements that are not JSON objects give all-null fields.  ``carried`` names columns of
    the file that its records keep.
    Repeated games are kept.
    """
    rec = F.col("rec")
    exploded = envelopes.where(F.col("results").isNotNull()).select(
        "year", "file_path", *carried, F.posexplode("results").alias("pos", "rec")
    )
    return exploded.select(
        "year",
        "file_path",
        *carried,
        F.col("pos").cast("long").alias("pos"),
        *P.record_columns(rec),
        P.genre_elements(rec).alias("genres"),
        P.platform_elements(rec).alias("platforms"),
    )


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Files that cannot be read and records that lack an id, with the reason and their ``content``.

    Whole files have ``pos`` null ('unparseable', 'results_not_array');
    records carry their position ('not_an_object', 'no_id').
    """
    placed = F.transform("results", lambda rec, pos: F.struct(pos.cast("long").alias("pos"), rec.alias("rec")))
    without_id = F.filter(placed, lambda item: P.field(item["rec"], "$.id", "bigint").isNull())
    whole_file = F.array(F.struct(F.lit(None).cast("long").alias("pos"), F.lit(None).cast("variant").alias("rec")))
    files = envelopes.select("file_path", "body", _shape_problem().alias("problem"), "results")
    # one pass over the files, as parsing their bodies takes most of the time
    found = files.select("file_path", "body", "problem", F.explode(F.when(F.col("problem").isNotNull(), whole_file).otherwise(without_id)).alias("item"))
    rec = F.col("item.rec")
    return found.select(
        "file_path",
        "item.pos",
        F.coalesce("problem", F.when(P.is_object(rec), F.lit("no_id")).otherwise(F.lit("not_an_object"))).alias("reason"),
        F.when(F.col("problem").isNotNull(), F.col("body")).otherwise(F.to_json(rec)).alias("content"),
    )


#: A query-string value of a parameter named ``key``: it runs to the first '&', '"', blank or end.
KEY_PARAMETER_PATTERN = r'([?&]key=)[^&" ]*'


def redact_keys(body_col: str = "body") -> Column:
    """Replace every ``key`` query-parameter value with ``REDACTED``; idempotent."""
    return F.regexp_replace(F.col(body_col), KEY_PARAMETER_PATTERN, "$1REDACTED")


def late_files(page_files: DataFrame, cutoff) -> DataFrame:
    """Year folders that received ``.json`` files after ``cutoff`` (a timestamp column)."""
    files = page_files.where(
        P.is_json_file(F.col("file_path")) & F.col("file_path").rlike(r"^year=[0-9]{4}/") & (F.col("landed_at") > cutoff)
    )
    return (
        files.groupBy(P.year_folder(F.col("file_path")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("late_files"),
            F.min("landed_at").alias("first_late"),
            F.max("landed_at").alias("last_late"),
        )
    )
