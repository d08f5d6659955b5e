"""Streaming jobs: the result after all input equals the batch answer, across a stop and restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_table
from shelfspark.streaming.changelog import ChangelogSink, current

from .conftest import plan_text


def _arrive(spark, df, order, folder, parts):
    staged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("_b", F.spark_partition_id())
    staged.write.mode("overwrite").partitionBy("_b").parquet(f"{folder}/_staged")
    for b in range(parts):
        yield b, spark.read.parquet(f"{folder}/_staged/_b={b}")


def test_changelog_is_shuffled_before_it_is_sorted(spark):
    root = scratch_path(spark, "test-changelog")
    sink = ChangelogSink(root, ["id"])
    for batch_id, rows in enumerate(([(1, "a"), (None, "b"), (3, "c")], [(1, "d"), (None, None)])):
        sink(spark.createDataFrame(rows, "id long, name string"), batch_id)
    newest = current(spark, root, ["id"])
    assert {tuple(r) for r in newest.collect()} == {(1, "d"), (None, None), (3, "c")}
    tree = plan_text(newest).split("\n\n")[0]  # the scan is its last line
    assert "Sort" in tree and tree.rindex("Exchange") > tree.rindex("Sort")
