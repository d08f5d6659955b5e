"""Remove byte strings that the corpus holds earlier, found by merging suffix orders."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bwt import repeated_windows
from shelfspark.llm.components import packed, unpacked
from shelfspark.llm.passages import Window, between, removed, repeated_spans
from shelfspark.llm.texts import releasing
from shelfspark.sources.tables import read_table

WINDOW_BYTES = 100
ANCHOR_BYTES = 50


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES, gram: int = ANCHOR_BYTES) -> DataFrame:
    """Cut every byte that lies in a string of ``size`` bytes that also starts earlier.

    Texts are read as UTF-8 and nulls as empty; strings never cross documents and
    are judged on the input.  Copies of a run of text are settled when they meet;
    what else shares an anchor goes through merged Burrows-Wheeler transforms.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes).  One row per input row: an empty
    table gives an empty result, a short text is kept whole, and repeated rows with
    equal id and text count as one document.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeated in batches:
            rows = []
            for text, windows in zip(texts, repeated, strict=True):
                data = b"" if text is None else text.encode()
                spans = removed(windows, size)
                kept = b"".join(data[a:b] for a, b in between(spans, len(data)))
                rows.append((len(data), len(data) - len(kept), len(spans), kept))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cut = F.pandas_udf(releasing(cut), "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    found = repeated_spans(docs.select("doc_id", "text"), Window(size, gram, words=False), repeated_windows)
    return found.select("doc_id", cut("text", "_repeated").alias("cut")).select("doc_id", "cut.*")


def without_repeats(docs: DataFrame, size: int = WINDOW_BYTES, gram: int = ANCHOR_BYTES) -> DataFrame:
    """The documents with repeated strings cut from ``text``, and half characters at the cuts.

    Documents of which nothing is left are dropped, except those that were null or
    empty before.  Other columns stay as they are.
    """

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, repeated in batches:
            rows = []
            for text, windows in zip(texts, repeated, strict=True):
                if windows is not None and len(windows):
                    data = text.encode()
                    parts = between(removed(windows, size), len(data))
                    text = "".join(data[a:b].decode("utf-8", "ignore") for a, b in parts)
                rows.append(text)
            yield pd.Series(rows, dtype=object)

    found = repeated_spans(packed(docs, "doc_id", "text"), Window(size, gram, words=False), repeated_windows)
    kept = found.withColumn("text", F.pandas_udf(releasing(cut), "string")("text", "_repeated")).where("_repeated IS NULL OR length(text) > 0")
    return kept.select(*unpacked(docs.columns, "doc_id", "text"))


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated strings leaves of every document, as digests."""
    return remove_repeated_bytes(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )
