"""Readers for the catalog's stored tables.

Each table lives as Parquet at ``<root>/<name>.parquet`` (a file or a folder of
files).  Readers pass the explicit schema, so Parquet column pruning and filter
pushdown reach the scan, and they never infer types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.SOURCES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_catalog_feed(spark: SparkSession, root: str) -> DataFrame:
    """The catalog service's record feed, with its table order attached.

    ``_file`` and ``_row`` (file path, then row position inside the file) give
    the order the rows were stored in.  Spark keeps no row order of its own, so
    every "first" or "last in table order" rule orders by these two columns.
    """
    return read_table(spark, root, "catalog_versions").select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def read_page_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "page_files")


def read_api_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_requests")


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five warehouse tables as an earlier load left them."""
    return {name: read_table(spark, root, name) for name in schemas.WAREHOUSE}
