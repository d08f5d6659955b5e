"""Order-dependent building blocks that stay balanced when one key is huge.

Spark keeps no row order, so every rule that speaks of "first", "last",
"previous" or "top k" orders by explicit columns.  Each helper here avoids
sending a whole key group to one task:

* ``first_per_key`` / ``last_per_key`` are aggregates (``min_by`` / ``max_by``),
  so partial aggregation shrinks a hot key on the map side before the shuffle.
* ``top_k_per_group`` filters ``row_number() <= k``; Catalyst inserts a partial
  window group limit below the shuffle, so each map task forwards at most k
  rows per group.
* ``number_within``, ``previous_within`` and ``latest_within`` range-partition on the full
  (group, order) key, so a hot group is cut into bounded slices; the slices
  are stored, each is numbered or lagged on its own, and a small
  per-slice summary (one row per partition, a proven size bound) carries
  counts and the previous row across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import scratch_path

_PART = "_slice"
_POS = "_slice_pos"
_LOCAL = "_slice_rank"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of its row with the smallest ``order``."""
    picked = F.min_by(F.struct(*columns), F.struct(*_cols(order))).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns if c not in keys])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of its row with the largest ``order``, nulls included."""
    picked = F.max_by(F.struct(*columns), F.struct(*_cols(order))).alias("_picked")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_picked.{c}").alias(c) for c in columns if c not in keys])


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    ``order`` must be a total order within a group so the result is repeatable.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= k)


def _slices(df: DataFrame, group: Sequence[str], order: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition on (group, order) and tag each row's slice and position.

    Range bounds come from a sample, so two executions of the same plan may cut
    differently.  The tagged rows are therefore written to the shared
    folder, by column: every later branch (slice summary and rows) reads the same slices,
    and a lost executor re-reads them instead of re-cutting.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = (
        df.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    path = scratch_path(df.sparkSession, "slices")
    tagged.write.parquet(path)
    return df.sparkSession.read.schema(tagged.schema).parquet(path)


def _local_rank(sliced: DataFrame, group: Sequence[str]) -> Window:
    return Window.partitionBy(_PART, *group).orderBy(_POS)


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group by ``order``.

    ``order`` must be total within a group.  Works for any group size: no
    group is ever handled whole by one task.
    """
    sliced = _slices(df, group, order, num_partitions)
    local = sliced.withColumn(_LOCAL, F.row_number().over(_local_rank(sliced, group)))
    key = F.struct(*[F.col(g) for g in group])
    summary = local.groupBy(_PART).agg(
        F.min_by(key, _POS).alias("_first"),
        F.max_by(F.struct(key.alias("g"), F.col(_LOCAL).alias("n")), _POS).alias("_last"),
    )
    by_part = Window.orderBy(_PART)
    carry = (
        summary.withColumn(
            "_cum",
            F.sum("_last.n").over(
                Window.partitionBy("_last.g").orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn("_prev_g", F.lag("_last.g").over(by_part))
        .withColumn("_prev_cum", F.lag("_cum").over(by_part))
        .where(F.col("_prev_g").eqNullSafe(F.col("_first")))
        .select(F.col(_PART).alias("_c_part"), F.col("_first").alias("_c_key"), F.col("_prev_cum").alias("_carry"))
    )
    joined = local.join(
        F.broadcast(carry), (F.col(_PART) == F.col("_c_part")) & key.eqNullSafe(F.col("_c_key")), "left"
    )
    return joined.withColumn(name, (F.col(_LOCAL) + F.coalesce(F.col("_carry"), F.lit(0))).cast("long")).drop(
        _PART, _POS, _LOCAL, "_c_part", "_c_key", "_carry"
    )


def previous_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    columns: Sequence[str],
    prefix: str = "prev_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the previous row of the group.

    Also adds ``has_previous``.  ``order`` must be total within a group.  A hot
    group is cut into range slices; the first row of a slice takes its previous
    row from the one-row-per-slice summary.
    """
    sliced = _slices(df, group, order, num_partitions)
    w = _local_rank(sliced, group)
    local = sliced.withColumn(_LOCAL, F.row_number().over(w))
    for c in columns:
        local = local.withColumn(prefix + c, F.lag(c).over(w))
    key = F.struct(*[F.col(g) for g in group])
    summary = local.groupBy(_PART).agg(
        F.min_by(key, _POS).alias("_first"),
        F.max_by(F.struct(key.alias("g"), F.struct(*columns).alias("v")), _POS).alias("_last"),
    )
    by_part = Window.orderBy(_PART)
    carry = (
        summary.withColumn("_prev", F.lag("_last").over(by_part))
        .where(F.col("_prev.g").eqNullSafe(F.col("_first")))
        .select(F.col(_PART).alias("_c_part"), F.col("_first").alias("_c_key"), F.col("_prev.v").alias("_c_v"))
    )
    joined = local.join(
        F.broadcast(carry),
        (F.col(_PART) == F.col("_c_part")) & key.eqNullSafe(F.col("_c_key")) & (F.col(_LOCAL) == 1),
        "left",
    )
    from_carry = F.col("_c_part").isNotNull()
    out = joined
    for c in columns:
        out = out.withColumn(prefix + c, F.when(from_carry, F.col(f"_c_v.{c}")).otherwise(F.col(prefix + c)))
    out = out.withColumn("has_previous", (F.col(_LOCAL) > 1) | from_carry)
    return out.drop(_PART, _POS, _LOCAL, "_c_part", "_c_key", "_c_v")


def latest_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the group up to and including each row, null before the first.

    Rows that look something up and rows that hold it, told apart by a null ``value``, make an as-of join when
    they share a table.  A hot group is cut into range slices; a slice that starts inside a group
    takes the value from the one-row-per-slice summary.
    """
    sliced = _slices(df, group, order, num_partitions)
    upto = Window.unboundedPreceding, Window.currentRow
    local = sliced.withColumn(name, F.last(value, ignorenulls=True).over(_local_rank(sliced, group).rowsBetween(*upto)))
    key = F.struct(*[F.col(g) for g in group])
    summary = local.groupBy(_PART).agg(
        F.min_by(key, _POS).alias("_first"), F.max_by(F.struct(key.alias("g"), F.col(name).alias("v")), _POS).alias("_last")
    )
    same_end = Window.partitionBy("_last.g").orderBy(_PART).rowsBetween(*upto)
    by_part = Window.orderBy(_PART)
    carry = (
        summary.withColumn("_value", F.last("_last.v", ignorenulls=True).over(same_end))
        .withColumn("_prev", F.lag(F.struct("_last.g", "_value")).over(by_part))
        .where(F.col("_prev.g").eqNullSafe(F.col("_first")))
        .select(F.col(_PART).alias("_c_part"), F.col("_first").alias("_c_key"), F.col("_prev._value").alias("_carry"))
    )
    joined = local.join(F.broadcast(carry), (F.col(_PART) == F.col("_c_part")) & key.eqNullSafe(F.col("_c_key")), "left")
    return joined.withColumn(name, F.coalesce(name, "_carry")).drop(_PART, _POS, "_c_part", "_c_key", "_carry")
