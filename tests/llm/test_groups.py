"""Near-duplicate texts and vectors, and connected components, against brute force."""

from __future__ import annotations

import random

import numpy as np

from shelfspark.llm.components import components
from shelfspark.llm.minhash import near_duplicates
from shelfspark.llm.vectors import Subspace, near_vectors


def smallest_reachable(ids, links):
    """The smallest id that each id reaches."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200)]
    links += [(draw.randrange(300, 360), draw.randrange(300, 360)) for _ in range(40)]
    want = smallest_reachable({x for link in links for x in link}, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = {row["id"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: want[i] for i in linked}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(8):  # copies of one text with few or many words changed
        base = draw.choices(words, k=draw.choice([6, 30, 120]))
        for _ in range(9):
            part = list(base)
            for _ in range(draw.randrange(0, max(2, len(part) // 12))):
                part[draw.randrange(len(part))] = draw.choice(words)
            texts.append(" ".join(part))
    texts += [texts[0].upper(), "", None, " \t\n", "one", "one", "One two", "one  two\n"]
    docs = list(enumerate(texts))
    sets = {}
    for doc, text in docs:
        own = (text or "").lower().split()
        sets[doc] = {tuple(own[i : i + 2]) for i in range(max(1, len(own) - 1))} if own else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumnRenamed("x", "size")
    got = near_duplicates(frame, words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        doc: (len(sets[doc]), want[doc], want[doc] == doc) for doc in sets
    }
    odd = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert [r["kept"] for r in near_duplicates(odd).collect()] == [True] * 4
    assert near_duplicates(frame.limit(0)).count() == 0


def test_short_near_duplicates_whose_registers_differ_much(spark):
    """Four of five shingles are shared, but they fill few buckets."""
    texts = []
    for k in (10366, 14026, 21673):
        words = [f"{letter}{k}" for letter in "abcdef"]
        texts += [" ".join(words), " ".join(words[:5])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_near_vectors(spark):
    draw = np.random.default_rng(6)
    rows = draw.standard_normal((60, 12))
    rows = np.concatenate([rows, rows[:30] + 0.06 * draw.standard_normal((30, 12)), rows[:5], 3 * rows[5:9]])
    vectors = [(i, [float(np.float32(x)) for x in row]) for i, row in enumerate(rows)]
    unit = np.array([row for _, row in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    least = smallest_reachable(range(len(unit)), np.argwhere(near).tolist())
    want = {i: (int(near[i].sum()), least[i], least[i] == i) for i in range(len(unit))}
    bad = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    vectors += [(1000 + i, row) for i, row in enumerate(bad)]
    want |= {1000 + i: (0, 1000 + i, True) for i in range(len(bad))}
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = near_vectors(frame).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want
    assert near_vectors(frame.limit(0)).count() == 0
    assert near_vectors(frame.where("vec_id >= 1000")).count() == len(bad)


def test_near_vectors_of_several_lengths_and_in_double_precision(spark):
    rows = [[1.0, 0.0, 0.0]] * 2 + [[1.0, 0.01, 0.0], [0.0, 1.0, 0.0], [1.0, 0.0], [1.0, 0.01], [0.0, 1.0], [3.0], [4.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7)}
    close = [(0, [1.0, 0.0]), (1, [1.0, 1e-5])]  # a cosine of 1 - 5e-11
    frame = spark.createDataFrame(close, "vec_id long, embedding array<double>")
    assert [r["n_links"] for r in near_vectors(frame, 1 - 4e-11).collect()] == [0, 0]
    assert [r["n_links"] for r in near_vectors(frame, 1 - 6e-11).collect()] == [1, 1]


def test_near_vectors_in_many_boxes(spark):
    draw = np.random.default_rng(8)
    rows = draw.standard_normal((900, 16))
    rows = np.concatenate([rows, rows[:500] + 0.05 * draw.standard_normal((500, 16)), rows[0] + 0.03 * draw.standard_normal((300, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    least = smallest_reachable(range(len(unit)), np.argwhere(np.triu(near)).tolist())
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame, chunk=150).collect()}
    assert got == {i: (int(near[i].sum()), least[i]) for i in range(len(unit))}


def test_vectors_are_sent_to_few_boxes_however_many_there_are():
    draw = np.random.default_rng(9)
    rows = draw.standard_normal((2000, 64))  # no axis is wider than the others, so cells tell few pairs apart
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for count in (50_000, 800_000):
        own, visiting, boxes = Subspace(rows, count, 0.95).boxes(rows, np.arange(len(rows)))
        assert len(own) == len(rows) and len(visiting) <= 8 * len(rows)
        assert len(set(zip(visiting.tolist(), boxes.tolist(), strict=True))) == len(visiting)
