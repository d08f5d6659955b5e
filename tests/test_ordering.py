"""Order-dependent helpers: results must not depend on how a hot key is sliced."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfspark.operators.ordering import (
    first_per_key,
    last_per_key,
    number_within,
    previous_within,
    top_k_per_group,
)


def _skewed_rows(n=3000, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # one key holds a third of all rows; a null key and small keys share the rest
        key = 0 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(1, 50))
        out.append((key, rng.randint(0, 20), i, f"v{i}"))
    return out


def _brute_rank(data):
    groups = {}
    for k, o, tie, v in data:
        groups.setdefault(k, []).append((o, tie, v))
    rank, prev = {}, {}
    for k, items in groups.items():
        items.sort()
        for i, (o, tie, v) in enumerate(items):
            rank[tie] = i + 1
            prev[tie] = items[i - 1][2] if i else None
    return rank, prev


def test_number_and_previous_within_hot_key(spark):
    data = _skewed_rows()
    df = spark.createDataFrame(data, "k long, o long, tie long, v string")
    rank, prev = _brute_rank(data)
    order = [F.col("o").asc(), F.col("tie").asc()]
    got = {r.tie: r.seq for r in number_within(df, ["k"], order, num_partitions=7).collect()}
    assert got == rank
    lagged = previous_within(df, ["k"], order, ["v"], num_partitions=7).collect()
    assert {r.tie: r.prev_v for r in lagged} == prev
    assert {r.tie: r.has_previous for r in lagged} == {t: rank[t] > 1 for t in rank}


def test_number_within_single_partition_and_many(spark):
    data = _skewed_rows(500, seed=3)
    df = spark.createDataFrame(data, "k long, o long, tie long, v string")
    rank, _ = _brute_rank(data)
    order = [F.col("o").asc(), F.col("tie").asc()]
    for n in (1, 3, 40):
        assert {r.tie: r.seq for r in number_within(df, ["k"], order, num_partitions=n).collect()} == rank


def test_first_last_and_top_k(spark):
    data = _skewed_rows(900, seed=11)
    df = spark.createDataFrame(data, "k long, o long, tie long, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o", "tie"], ["k", "v"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o", "tie"], ["k", "v"]).collect()}
    groups = {}
    for k, o, tie, v in data:
        groups.setdefault(k, []).append((o, tie, v))
    assert first == {k: min(items)[2] for k, items in groups.items()}
    assert last == {k: max(items)[2] for k, items in groups.items()}
    top = top_k_per_group(df, ["k"], [F.col("o").desc(), F.col("tie").asc()], 3).collect()
    want = {}
    for k, items in groups.items():
        ranked = sorted(items, key=lambda x: (-x[0], x[1]))[:3]
        for i, (o, tie, v) in enumerate(ranked):
            want[(k, i + 1)] = tie
    assert {(r.k, r["rank"]): r.tie for r in top} == want


def test_top_k_plan_limits_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 5).alias("g"), F.col("id"))
    plan = top_k_per_group(df, ["g"], [F.col("id").desc()], 2)
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        plan.explain()
    assert "WindowGroupLimit" in buf.getvalue()


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), min_size=1, max_size=60),
    parts=st.integers(1, 9),
)
def test_number_within_any_layout(spark, rows, parts):
    data = [(k, o, i) for i, (k, o) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, o long, tie long")
    order = [F.col("o").asc(), F.col("tie").asc()]
    want = {}
    for k in {r[0] for r in data}:
        for rank, (o, tie) in enumerate(sorted((r[1], r[2]) for r in data if r[0] == k), start=1):
            want[tie] = rank
    got = {r.tie: r.seq for r in number_within(df, ["k"], order, num_partitions=parts).collect()}
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), min_size=1, max_size=60),
    parts=st.integers(1, 9),
)
def test_previous_within_any_layout(spark, rows, parts):
    data = [(k, o, i, f"v{i}") for i, (k, o) in enumerate(rows)]
    df = spark.createDataFrame(data, "k long, o long, tie long, v string")
    want = {}
    for k in {r[0] for r in data}:
        ordered = sorted((r[1], r[2], r[3]) for r in data if r[0] == k)
        for i, (o, tie, v) in enumerate(ordered):
            want[tie] = ordered[i - 1][2] if i else None
    lagged = previous_within(df, ["k"], [F.col("o").asc(), F.col("tie").asc()], ["v"], num_partitions=parts).collect()
    assert {r.tie: r.prev_v for r in lagged} == want
