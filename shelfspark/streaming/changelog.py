"""A changelog sink for stateful streams.

A streaming aggregation in ``update`` mode emits, per micro-batch, only the
keys whose value changed.  ``ChangelogSink`` writes each batch's rows to its
own ``batch_id=<n>`` folder, replacing that folder if the batch is replayed
after a failure, so a restart never doubles or loses a batch.

The current table is the newest row per key (``current``).  So that readers
never scan the whole history, the sink folds everything up to batch ``n``
into a snapshot (``_snapshots/upto=<n>``) every ``compact_every`` batches;
``current`` then reads the newest snapshot plus the batches after it, and
partition pruning skips the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOTS = "_snapshots"


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch to ``<root>/batch_id=<n>``."""

    def __init__(self, root: str, keys: Sequence[str] | None = None, compact_every: int | None = None):
        self.root = root.rstrip("/")
        self.keys = list(keys or [])
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={int(batch_id)}")
        if self.compact_every and self.keys and batch_id > 0 and batch_id % self.compact_every == 0:
            snapshot(batch.sparkSession, self.root, self.keys, int(batch_id))


def _latest_snapshot(spark: SparkSession, root: str) -> int | None:
    try:
        found = spark.read.parquet(f"{root}/{SNAPSHOTS}").select(F.max("upto")).first()[0]
    except AnalysisException:
        return None
    return None if found is None else int(found)


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest snapshot (as batch ``upto``) and of every batch after it."""
    root = root.rstrip("/")
    upto = _latest_snapshot(spark, root)
    batches = spark.read.option("basePath", root).parquet(f"{root}/batch_id=*")
    if upto is None:
        return batches
    snap = spark.read.parquet(f"{root}/{SNAPSHOTS}").where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
    return snap.unionByName(batches.where(F.col("batch_id") > upto))


def current(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across the snapshot and the batches after it."""
    return _newest(read_changelog(spark, root), keys)


def _newest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of each key's last batch.

    A key has few rows, one per batch, so whole rows are shuffled before they are sorted: one
    sorted file after the other would need memory for all that a compressed file holds.
    """
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.repartition(*keys).groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def snapshot(spark: SparkSession, root: str, keys: Sequence[str], upto: int) -> None:
    """Fold the log up to batch ``upto`` into ``_snapshots/upto=<upto>``."""
    root = root.rstrip("/")
    folded = _newest(read_changelog(spark, root).where(F.col("batch_id") <= upto), keys)
    folded.write.mode("overwrite").parquet(f"{root}/{SNAPSHOTS}/upto={upto}")
