"""Removal of repeated strings and passages against brute force, on small invented texts."""

from __future__ import annotations

import random
from functools import wraps

import numpy as np
import pytest

from shelfspark.llm import bwt, passages, substrings
from shelfspark.llm.phrases import located_phrases, remove_repeated_words
from shelfspark.llm.substrings import remove_repeated_bytes, without_repeats


def brute_force(docs, split, size):
    """Units that no earlier window covers, per document id."""
    seen, kept = set(), {}
    for doc, text in sorted(docs):
        units = split(text or "")
        drop = [False] * len(units)
        for i in range(len(units) - size + 1):
            window = tuple(units[i : i + size])
            if window in seen:
                drop[i : i + size] = [True] * size
            seen.add(window)
        kept[doc] = [unit for unit, gone in zip(units, drop, strict=True) if not gone]
    return kept


def invented_docs(seed):
    """Texts that share passages in different surroundings, with copies, nulls and repetition."""
    draw = random.Random(seed)
    words = [f"wörd{i}" if i % 7 == 0 else f"w{i}" for i in range(60)]
    shared = [" ".join(draw.choices(words, k=draw.randrange(5, 60))) for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = [" ".join(draw.choices(words, k=draw.randrange(0, 40))) for _ in range(3)]
        texts.append(draw.choice([" ", "\n", " \t"]).join([parts[0], draw.choice(shared), parts[1], draw.choice(shared)]))
    texts += [texts[0], texts[0], "", None, "short", "a b " * 120, "x" * 700]
    return list(enumerate(texts))


@pytest.mark.parametrize("frequent", [1000, 0])
def test_repeated_bytes_and_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    docs = invented_docs(frequent)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    want = brute_force(docs, lambda text: list(text.encode()), 40)
    got = {row["doc_id"]: list(row["kept"]) for row in remove_repeated_bytes(frame, 40, 16).collect()}
    assert got == want
    want = brute_force(docs, lambda text: text.encode().split(), 8)
    got = {row["doc_id"]: bytes(row["kept"]).split() for row in remove_repeated_words(frame, 8, 3).collect()}
    assert got == want


def test_odd_rows(spark):
    """Null ids, repeated rows, and columns named like internal ones."""
    text = "the same words again and again " * 9
    rows = [(None, text, 1), (4, text, 2), (4, text, 3), ((1 << 60) + 1, text, 4), (5, None, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, version int")
    removed = {row["doc_id"]: row["n_removed"] for row in remove_repeated_bytes(frame).collect()}
    assert removed[None] < len(text) and removed[4] == removed[(1 << 60) + 1] == len(text) and removed[5] == 0
    kept = without_repeats(frame)
    assert kept.columns == frame.columns
    assert sorted(row["version"] for row in kept.collect()) == [1, 5]
    assert remove_repeated_bytes(frame.limit(0)).count() == remove_repeated_words(frame.limit(0)).count() == 0


def test_cutting_texts_ends_with_the_release_of_memory(spark, monkeypatch):
    ended = spark.sparkContext.accumulator(0)

    def noted(task):
        @wraps(task)
        def run(batches):
            yield from task(batches)
            ended.add(1)

        return run

    monkeypatch.setattr(substrings, "releasing", noted, raising=False)
    frame = spark.createDataFrame([(1, "a" * 300)], "doc_id long, text string")
    for cut in (without_repeats, remove_repeated_bytes):
        before = ended.value
        assert cut(frame).count() == 1 and cut(frame).collect()
        assert ended.value > before


def test_cut_texts_hold_no_half_characters(spark):
    rows = [(1, "é" * 80), (2, "xé" + "é" * 80 + "ü")]
    texts = [row["text"] for row in without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 21, 9).collect()]
    assert all("�" not in text for text in texts)


@pytest.mark.parametrize("resolver", [bwt.repeated_windows, located_phrases])
def test_resolvers_agree_with_a_set_of_seen_windows(monkeypatch, resolver):
    monkeypatch.setattr(bwt, "SHARD_BYTES", 60)
    draw, size = random.Random(4), 5
    base = [draw.choice("abc") for _ in range(60)]
    for _ in range(20):
        pieces = []
        for _ in range(30):
            start = draw.randrange(40)
            part = base[start : start + draw.randrange(size, 20)]
            part[draw.randrange(len(part))] = draw.choice("abcd")
            pieces.append(part)
        glue = b" " if resolver is located_phrases else b""
        texts = [glue.join(c.encode() for c in part) for part in pieces]
        counts = np.array([len(part) - size + 1 for part in pieces])
        first, want = {}, []
        for i, part in enumerate(pieces):
            windows = [tuple(part[k : k + size]) for k in range(counts[i])]
            want.append([first.setdefault(window, i) < i for window in windows])
        assert [list(x) for x in resolver(texts, counts, size)] == want


def one_passage_in_many_texts():
    """Over 8 MiB of texts that start alike, and how many of its bytes each shares with an earlier one."""
    draw = random.Random(3)
    passage = "".join(draw.choices("abcdefgh ", k=100))
    texts, seen, shared = [], set(), []
    for _ in range(90_000):
        text = passage + "".join(draw.choices("klmnopqrstuvwxyz", k=20))
        starts = [text[100:end] for end in range(100, 121)]
        shared.append(max((100 + len(start) for start in starts if start in seen), default=0))
        seen.update(starts)
        texts.append(text)
    return texts, shared


def test_one_passage_in_very_many_texts(spark):
    texts, shared = one_passage_in_many_texts()
    again = bwt.repeated_windows([text.encode() for text in texts], np.full(len(texts), 21), 100)
    assert [int(x.sum()) for x in again] == [max(0, n - 99) for n in shared]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {row["doc_id"]: row["n_removed"] for row in remove_repeated_bytes(frame).select("doc_id", "n_removed").collect()}
    assert got == dict(enumerate(shared))
