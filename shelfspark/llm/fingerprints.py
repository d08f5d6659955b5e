"""Fingerprints of documents that add up over their paragraphs.

A fingerprint is a vector of 32-bit lanes.  Each paragraph is hashed to such a vector,
and a document's is their sum modulo 2**32, so the order of paragraphs does not
matter, and inserting or deleting one adds or subtracts its vector.  The first lanes
hold the paragraph's 256-bit hash and tell whether two documents have the same paragraphs.
The others count its shingles with random signs: distances between sums estimate how
much text two documents share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.passages import NO_ID
from shelfspark.sources.tables import read_table

EXACT_LANES = 8
SHARED_LANES = 128
SHINGLE_WORDS = 3
#: Text that is fingerprinted at once, unless one document has more.
COMPARED_BYTES = 1 << 20


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of lanes per text.  Paragraphs end at line feeds; a null or empty text has none."""
    data, offsets = T.flat(column)
    found = np.zeros((len(column), EXACT_LANES + SHARED_LANES), np.uint32)
    for i, j in T.slices(offsets, 1 << 18):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        if not len(part):
            continue
        breaks = np.flatnonzero(part == 0x0A)
        filled = np.flatnonzero(own[:-1] < own[1:])
        begins = np.sort(np.concatenate([own[:-1][filled], (breaks + 1)[~np.isin(breaks + 1, own)]]))
        owner = np.searchsorted(own, begins, "right") - 1
        ends = np.append(begins[1:], len(part))
        ends -= (ends > begins) & (part[ends - 1] == 0x0A) & ~np.isin(ends, own)
        hasher = T.Hasher(T.BYTE_VALUES[part])
        view, bounds = memoryview(part), zip(begins.tolist(), ends.tolist(), strict=True)
        exact = b"".join(blake2b(view[a:b], digest_size=4 * EXACT_LANES).digest() for a, b in bounds)
        firsts = np.searchsorted(owner, filled)
        found[i + filled, :EXACT_LANES] = np.add.reduceat(np.frombuffer(exact, "<u4").reshape(-1, EXACT_LANES), firsts, axis=0)

        starts, stops, _ = T.word_spans(part, own)
        paragraph = np.searchsorted(begins, starts, "right")
        places = np.arange(len(starts))
        last = np.minimum(places + SHINGLE_WORDS, np.searchsorted(paragraph, paragraph, "right"))
        shingles = T.Hasher(hasher.spans(starts, stops)).spans(places, last)
        document = np.searchsorted(own, starts, "right") - 1
        lane = document * SHARED_LANES + (shingles % np.uint64(SHARED_LANES)).astype(np.int64)
        sign = (shingles >> np.uint64(63)).astype(np.float64) * 2 - 1
        sums = np.bincount(lane, sign, (j - i) * SHARED_LANES).astype(np.int64)
        found[i:j, EXACT_LANES:] = sums.astype(np.uint32).reshape(j - i, SHARED_LANES)
    return found


def likeness(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Estimated share of text that rows of fingerprints have in common: 1 for equal ones, 0 for unrelated ones."""
    a, b = (x[:, EXACT_LANES:].view(np.int32).astype(np.float64) for x in (one, two))
    apart, both = ((a - b) ** 2).sum(1), (a**2).sum(1) + (b**2).sum(1)
    equal = (one == two).all(1)
    return np.where(equal, 1.0, np.clip(1 - apart / np.maximum(both, 1), 0, 1) * (both > 0))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_order(docs: DataFrame) -> DataFrame:
    """Deal documents out by descending id, so that each one's successor follows it in the same partition.

    Adds ``bucket`` and ``follower``.  The last row of each bucket is a copy of the next
    bucket's first document; the last bucket gets the very first.  Only the bounds of
    the buckets, as many as there are partitions, pass the driver.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    steps = [k / buckets for k in range(1, buckets)] or [0.5]
    bounds = np.unique(np.array(docs.agg(F.percentile_approx("doc", steps, 10 * buckets)).first()[0] or [0]))

    @F.pandas_udf("int")
    def bucket(doc: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, doc.to_numpy()))

    tops = {row["bucket"]: row["top"] for row in docs.groupBy(bucket("doc").alias("bucket")).agg(F.max("doc").alias("top")).collect()}
    used = sorted(tops)
    before = docs.sparkSession.createDataFrame(
        [(tops[k], used[i - 1]) for i, k in enumerate(used)], "top long, earlier int"
    )
    placed = docs.join(F.broadcast(before), F.col("doc") == F.col("top"), "left").withColumn("own", bucket("doc"))
    own = F.struct(F.col("own").alias("bucket"), F.lit(False).alias("follower"))
    copy = F.struct(F.col("earlier").alias("bucket"), F.lit(True).alias("follower"))
    copies = F.when(F.col("top").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return (
        placed.select("doc", "text", F.inline(copies))
        .repartition(buckets, "bucket")
        .sortWithinPartitions("bucket", "follower", F.desc("doc"), F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its edited version and the next document, by descending id.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the edited text), ``fingerprint`` and
    ``edited_fingerprint`` in hexadecimal, and the likeness of the fingerprint to the
    edited text's (``near_edited``) and to the next document's (``near_next``).  After
    the last document comes the first; a null id sorts last, rows with equal ids by a
    hash of their text.  A null text counts as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for i, j in T.slices(T.flat(batch.column("text"))[1], COMPARED_BYTES):
                part = batch.slice(i, j - i)
                rows = waiting + list(zip(*(c.to_pylist() for c in part.columns), strict=True))
                waiting = rows[-1:]
                yield from _compared(rows)

    schema = (
        "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    ordered = in_order(docs).select("bucket", "follower", "doc", F.coalesce("text", F.lit("")).alias("text"))
    return ordered.mapInArrow(compare, schema)


def _compared(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    """Results for every row but the last, which only follows, and but the followers."""
    own = [k for k, row in enumerate(rows[:-1]) if not row[1]]
    if not own:
        return
    changed = [edited(rows[k][3], rows[k + 1][3]) for k in own]
    prints = fingerprints(pa.array([row[3] for row in rows]))
    after, one, two = fingerprints(pa.array(changed)), prints[own], prints[[k + 1 for k in own]]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([None if rows[k][2] == NO_ID else rows[k][2] for k in own], pa.int64()),
            pa.array([len(rows[k][3]) for k in own], pa.int64()),
            pa.array(changed),
            pa.array([row.tobytes().hex() for row in one]),
            pa.array([row.tobytes().hex() for row in after]),
            pa.array(likeness(one, after)),
            pa.array(likeness(one, two)),
        ],
        ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version that shares half its text."""
    return compare_with_edits(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_chars", "sha2(edited, 256) AS edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )
