"""Nearest neighbours and clusters against brute force, on vectors that the tests make up."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from shelfspark.llm.clusters import cluster_vectors
from shelfspark.llm.neighbours import chi_square_quantile, nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score string, rank int, cluster int"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", 9, 9) for i, v in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors around a few centers, 40 equal ones, and ones that take no part."""
    draw = np.random.default_rng(4)
    centers = draw.normal(size=(12, 16))
    rows = [(i, (centers[i % 12] + draw.normal(size=16) * 0.5).tolist()) for i in range(1500)]
    rows += [(i, rows[7][1]) for i in range(1500, 1540)]
    rows += [rows[20], (None, rows[3][1]), (2000, None), (2020, [0.0] * 16), (2040, [math.nan] * 16)]
    return [*rows, (2060, [math.inf] * 16), (2080, [None] * 16), (2100, []), (2120, rows[5][1][:9])]


def _takes_part(i, v):
    return i is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_neighbours_equal_a_full_search(spark, vectors):
    good = {i: np.pad(v, (0, 16 - len(v))) for i, v in vectors if _takes_part(i, v)}
    ids, rows = np.array(list(good)), np.array(list(good.values()))
    frame = _frame(spark, vectors)
    found = {}
    for row in nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), 10, cell_size=50).collect():
        found.setdefault(row["query_id"], {})[row["rank"]] = (row["vec_id"], row["score"])
    assert set(found) == {i for i in good if i % 20 == 0}
    hits = 0
    for i, own in found.items():
        scores = (rows * good[i]).sum(1)
        scores[ids == i] = -np.inf
        best = np.lexsort((ids, -scores))[:10]
        assert sorted(own) == list(range(1, 11))
        assert [own[k] for k in sorted(own)] == sorted(own.values(), key=lambda pair: (-pair[1], pair[0]))
        assert all(score == pytest.approx(good[j] @ good[i], abs=1e-12) for j, score in own.values())
        hits += len({j for j, _ in own.values()} & set(ids[best].tolist()))
    assert hits >= 0.95 * 10 * len(found)


def test_few_neighbours_and_empty_tables(spark, vectors):
    few = _frame(spark, [vectors[0], vectors[1], vectors[1], vectors[2]])
    rows = nearest_neighbours(few, few, 5).collect()
    assert sorted((r["query_id"], r["vec_id"]) for r in rows) == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert nearest_neighbours(few.limit(0), few).count() == nearest_neighbours(few, few.limit(0)).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.5073, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2), abs=1e-6)


def test_clusters_equal_plain_rounds_in_whole_numbers(spark, vectors):
    kept = [(i, v) for i, v in vectors if v and len(v) == 16 and all(x is not None and math.isfinite(x) for x in v)]
    whole = np.floor(np.array([v for _, v in kept]) * 64).astype(np.int64)
    names = ["" if i is None else i for i, _ in kept]
    order = sorted(range(len(kept)), key=lambda j: (hashlib.sha256(f"1:{names[j]}".encode()).hexdigest(), whole[j].tolist()))
    centroids = whole[order[:16]]
    for last in (False, False, False, True):
        distances = ((whole[:, None] - centroids) ** 2).sum(2)
        nearest = distances.argmin(1)
        if not last:
            means = [whole[nearest == k].sum(0) // max(1, (nearest == k).sum()) for k in range(16)]
            centroids = np.array([means[k] if (nearest == k).any() else centroids[k] for k in range(16)])
    least = distances.min(1)
    expected = [
        (str(i), int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), centroids[k].tolist())
        for (i, _), k, d in zip(kept, nearest, least, strict=True)
    ]
    rows = cluster_vectors(_frame(spark, vectors), dims=16).collect()
    assert sorted((str(r["vec_id"]), *tuple(r)[1:]) for r in rows) == sorted(expected)


def test_clusters_of_few_vectors_and_none(spark, vectors):
    few = _frame(spark, [vectors[0], vectors[1], vectors[1]])
    rows = cluster_vectors(few, dims=16).collect()
    assert len(rows) == 3 and {r["distance"] for r in rows} == {0}
    assert cluster_vectors(few.limit(0), dims=16).count() == 0
