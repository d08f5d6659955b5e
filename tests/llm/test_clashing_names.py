"""Columns of the user that are named like an operator's own come back unchanged."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.llm.mixing import mix_sources, mixed_documents
from shelfspark.llm.quality import score_quality
from shelfspark.llm.substrings import without_repeats

NAMES = ["shard", "draw", "copy", "left", "size", "target", "taken", "good", "_doc", "_version", "_repeated", "doc", "rest", "user_columns", "a.b"]


def _documents(spark):
    texts = [(k, f"s{k % 3}", " ".join(f"w{k}x{j}" for j in range(40))) for k in range(30)] + [(30, None, None), (31, "s1", "")]
    docs = spark.createDataFrame(texts, "doc_id long, source string, text string")
    return docs.select(*(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in NAMES), "*")


def _unchanged(rows, names=NAMES):
    return all(row[name] == f"{name} {row['doc_id']}" for row in rows for name in names)


def test_mix(spark):
    docs = _documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == 32 and _unchanged(rows, [name for name in NAMES if name not in ("size", "target", "taken")])
    mixed = mixed_documents(docs)
    rows = mixed.collect()
    assert mixed.columns == docs.columns and rows and _unchanged(rows)


def test_repeats(spark):
    docs = _documents(spark)
    kept = without_repeats(docs)
    rows = kept.collect()
    assert kept.columns == docs.columns and len(rows) == 32 and _unchanged(rows)


def test_quality(spark):
    docs = _documents(spark).withColumnsRenamed({"source": "host", "copy": "path"})
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, good int")
    assert score_quality(docs, labels).count() == 32
