"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A text's shingles are dealt into buckets by hash.  A bucket's register keeps the
smallest hash as a count of leading zeros and ten mantissa bits; an empty bucket
copies another by a fixed order of probes.  Bands of registers propose candidates,
the share of equal registers, corrected for chance, drops the unlikely ones, and the
full sets decide.

Equal sets are folded into one first.  Every band bucket then compares with the others
the document that shares most buckets, which in a group of near copies is close to
their common origin.  Only documents that this leaves in different groups are compared
with each other, so a large group costs about one comparison per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import components, stored
from shelfspark.sources.tables import read_table

REGISTERS = 256
BAND = 6
BANDS = REGISTERS // BAND
MANTISSA_BITS = 10
#: Chance that two unrelated registers are equal: leading zeros agree, and so do all mantissa bits.
COLLISION = 1 / 3 / (1 << MANTISSA_BITS)
#: A pair is verified unless its estimate lies this far below the threshold, five standard deviations.
SLACK = 0.13
#: Sets smaller than this fill too few buckets for an estimate: the full sets decide at once.
FEW = 20
#: Documents compared with one leader in one group of rows.
CHUNK = 500

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PROBES = np.random.default_rng(11).integers(0, REGISTERS, (32 * REGISTERS, REGISTERS), np.uint8)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct hashed shingles, sorted; all its words as one if there are fewer."""
    data, offsets = T.flat(column)
    for i, j in T.slices(offsets, 1 << 18):
        part = _LOWER[data[offsets[i] : offsets[j]]]
        starts, ends, firsts = T.word_spans(part, offsets[i : j + 1] - offsets[i])
        hasher = T.Hasher(T.word_hashes(part, starts, ends))
        places = np.arange(len(starts))
        hashes = hasher.spans(places, np.minimum(places + words, len(starts)))
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if 0 < b - a < words:
                yield hasher.spans(np.array([a]), np.array([b]))
            else:
                yield np.unique(hashes[a : max(a, b - words + 1)])


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set: leading zeros and mantissa of each bucket's smallest hash."""
    bucket = (shingles >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    part, power = np.frexp(((shingles[first] << np.uint64(8)) | np.uint64(1)).astype(np.float64))
    mantissa = np.minimum((part * 2 - 1) * (1 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1)
    sketch, filled = np.zeros(REGISTERS, np.uint16), np.zeros(REGISTERS, bool)
    sketch[bucket[first]] = np.minimum(64 - power, 63) * (1 << MANTISSA_BITS) + mantissa.astype(np.int64)
    filled[bucket[first]] = True
    empty, source = np.flatnonzero(~filled), np.arange(REGISTERS)
    for k in range(0, len(_PROBES), 64):
        if not len(empty):
            break
        probes = _PROBES[k : k + 64, empty]
        hits = filled[probes]
        found = hits.any(0)
        source[empty[found]] = probes[hits.argmax(0), np.arange(len(empty))][found]
        empty = empty[~found]
    source[empty] = bucket[first[0]]
    return sketch[source]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of their union."""
    union = len(np.union1d(a, b))
    return 100 * (len(a) + len(b) - union) >= percent * union


def jaccard_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers per row, less what chance makes equal."""
    return ((a == b).mean(1) - COLLISION) / (1 - COLLISION)


def plausible(estimate: np.ndarray, one: np.ndarray, two: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs the full sets have to decide, from the estimate and the sizes of both sets."""
    small, large = np.minimum(one, two), np.maximum(one, two)
    return (estimate >= percent / 100 - SLACK) | ((small < FEW) & (100 * small >= percent * large))


def bands(sketches: np.ndarray) -> np.ndarray:
    """A key for each band of registers of each sketch."""
    parts = T.mix(sketches[:, : BANDS * BAND].astype(np.uint64) + np.uint64(1)).reshape(-1, BANDS, BAND)
    return T.mix((parts * T.powers(T.BASE, BAND)).sum(2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document its set size, an identity of the set and the registers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, shingles in zip(batch.column("doc").to_pylist(), shingle_sets(batch.column("text"), words), strict=True):
                if not len(shingles):
                    rows.append((doc, 0, 0, 0, None))
                    continue
                own = registers(shingles)
                identity = [int(T.mix(shingles + np.uint64(k)).sum().view(np.int64)) for k in (1, 2)]
                rows.append((doc, len(shingles), *identity, own.tobytes()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["doc", "size", "one", "two", "sketch"]
            )

    kinds = [pa.int64()] * 4 + [pa.binary()]
    schema = "doc bigint, size bigint, one bigint, two bigint, sketch binary"
    return docs.mapInArrow(T.releasing(sketch), schema)


def likely(pairs: DataFrame, folded: DataFrame, percent: int) -> DataFrame:
    """The pairs whose registers do not rule the threshold out."""

    def estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            one, two = (
                np.frombuffer(b"".join(frame[c]), np.uint16).reshape(-1, REGISTERS) for c in ("sketch_a", "sketch_b")
            )
            sizes = frame["size_a"].to_numpy(), frame["size_b"].to_numpy()
            yield frame.loc[plausible(jaccard_estimate(one, two), *sizes, percent), ["a", "b"]]

    for end in ("a", "b"):
        own = folded.select(F.col("doc").alias(end), *(F.col(c).alias(f"{c}_{end}") for c in ("size", "sketch")))
        pairs = pairs.join(own, end)
    return pairs.mapInPandas(T.releasing(estimate), "a bigint, b bigint")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union.

    A leader ``a`` travels once per ``CHUNK`` partners, so a leader of very many is
    spread over as many tasks.
    """
    chunks = pairs.groupBy("a").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    dealt = pairs.join(chunks, "a").select("a", F.pmod(F.xxhash64("b"), "chunks").alias("chunk"), F.col("b").alias("doc"))
    leaders = chunks.select(
        "a", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.col("a").alias("doc")
    )
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        dealt.unionByName(leaders)
        .join(docs, "doc")
        .repartition(buckets, "a", "chunk")
        .sortWithinPartitions("a", "chunk", F.col("doc") != F.col("a"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for batch in batches:
            found = []
            ends = zip(batch.column("a").to_pylist(), batch.column("doc").to_pylist(), strict=True)
            for (a, doc), shingles in zip(ends, shingle_sets(batch.column("text"), words), strict=True):
                if doc == a:
                    leader, own = a, shingles
                    continue
                if leader == a and similar(own, shingles, percent):
                    found.append((a, doc))
            one, two = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"])

    return rows.select("a", "doc", "text").mapInArrow(T.releasing(compare), "a bigint, b bigint")


def meetings(folded: DataFrame) -> DataFrame:
    """Documents that share a band bucket, under the bucket's ``center``.

    The center is the one of them that shares most buckets.  Documents of many common
    buckets have few centers, so they meet a few times, not once per bucket.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(T.flat(batch.column("sketch"))[0], np.uint16).reshape(-1, REGISTERS)
            doc = np.repeat(batch.column("doc").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(bands(sketch).ravel()), pa.array(doc)], ["band", "doc"])

    filed = folded.select("doc", "sketch").mapInArrow(T.releasing(file), "band bigint, doc bigint").repartition("band")
    shared = filed.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    filed = stored(filed.join(shared, "band"), "bands")
    company = filed.groupBy("doc").agg(F.sum("members").alias("company"))
    center = F.max(F.struct("company", F.negative("doc").alias("doc")))
    centers = filed.join(company, "doc").groupBy("band").agg(center.alias("center"))
    return filed.join(centers, "band").selectExpr("-center.doc AS center", "doc").distinct()


class _Met:
    """The documents of one chunk around a center that have come so far."""

    def __init__(self, words: int, percent: int):
        self.words, self.percent = words, percent
        self.docs: list[int] = []
        self.components: list[int] = []
        self.sizes: list[int] = []
        self.texts: list[str | None] = []
        self.sets: dict[int, np.ndarray] = {}
        self.sketches = np.empty((CHUNK, REGISTERS), np.uint16)

    def add(self, doc: int, component: int, size: int, text: str | None, sketch: np.ndarray) -> None:
        if len(self.docs) == len(self.sketches):
            self.sketches = np.concatenate([self.sketches, np.empty_like(self.sketches)])
        self.sketches[len(self.docs)] = sketch
        self.docs.append(doc)
        self.components.append(component)
        self.sizes.append(size)
        self.texts.append(text)

    def shingles(self, k: int) -> np.ndarray:
        if k not in self.sets:
            self.sets[k] = next(shingle_sets(pa.array([self.texts[k]], pa.string()), self.words))
        return self.sets[k]

    def links(self, component: int, size: int, text: str | None, sketch: np.ndarray) -> list[int]:
        """One similar document of each other group, the likeliest tried first."""
        others = np.flatnonzero(np.array(self.components) != component)
        estimate = jaccard_estimate(self.sketches[others], sketch)
        likely = plausible(estimate, np.array(self.sizes)[others], np.int64(size), self.percent)
        order = np.argsort(-estimate, kind="stable")
        found, own = {}, None
        for k in others[order[likely[order]]].tolist():
            if self.components[k] not in found:
                own = next(shingle_sets(pa.array([text], pa.string()), self.words)) if own is None else own
                if similar(own, self.shingles(k), self.percent):
                    found[self.components[k]] = self.docs[k]
        return list(found.values())


def _across(placed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents that meet around a center but are in different groups.

    Pairs are compared inside the tasks and never become rows unless they link two
    groups.  A large meeting is cut into chunks: each meets itself and every later one.
    """
    sizes = placed.groupBy("center").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
    chunk = F.explode(F.sequence(F.col("own"), F.col("chunks") - 1)).alias("chunk")
    dealt = placed.join(sizes, "center").withColumn("own", F.pmod(F.xxhash64("doc"), "chunks"))
    dealt = dealt.select("center", "doc", "component", "own", chunk).join(texts, "doc")
    buckets = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(buckets, "center", "chunk").sortWithinPartitions("center", "chunk", F.desc("own"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, met = None, _Met(words, percent)
        for batch in batches:
            sketches = np.frombuffer(T.flat(batch.column("sketch"))[0], np.uint16).reshape(-1, REGISTERS)
            columns = (batch.column(k).to_pylist() for k in ("center", "chunk", "own", "doc", "component", "size", "text"))
            found = []
            for center, chunk, own, doc, component, size, text, sketch in zip(*columns, sketches, strict=True):
                if here != (center, chunk):
                    here, met = (center, chunk), _Met(words, percent)
                if met.docs:
                    found += [(doc, other) for other in met.links(component, size, text, sketch)]
                if own == chunk:  # the chunk's own rows come first, the others only visit
                    met.add(doc, component, size, text, sketch)
            one, two = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["a", "b"])

    return dealt.mapInArrow(T.releasing(compare), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles share ``percent`` of their union, directly or by steps.

    A to Z are lower-cased.  Returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its group) and ``kept`` (whether that is its
    own).  A text without words, null or empty, has no shingles and no partner; one
    with fewer than ``words`` words has all of them as one shingle.  A row without an id
    has no partner and is kept.  Rows that repeat an id are one document, with the
    groups that any of its texts has.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), "text")
    known = stored(sketches(docs.select(F.col("doc_id").cast("long").alias("doc"), "text"), words), "sketches")
    sets = known.where("size > 0 AND doc IS NOT NULL")
    firsts = stored(sets.groupBy("one", "two", "size").agg(F.min("doc").alias("first")), "sets")
    copies = sets.select("one", "two", "size", "doc").join(firsts, ["one", "two", "size"])
    copies = copies.where("doc <> first").selectExpr("doc AS a", "first AS b")
    folded = sets.join(firsts.select(F.col("first").alias("doc"), "one", "two", "size"), ["doc", "one", "two", "size"])

    met = stored(meetings(folded), "meetings")
    suspects = met.select("doc").distinct().join(folded.select("doc", "size", "sketch"), "doc").join(texts, "doc")
    suspects = stored(suspects, "suspects")
    starred = met.where("doc <> center").selectExpr("center AS a", "doc AS b")
    likely_pairs = likely(starred, suspects, percent)
    links = stored(verified(likely_pairs, suspects.select("doc", "text"), words, percent), "links")
    groups = components(links).withColumnRenamed("id", "doc")
    placed = met.join(groups, "doc", "left").select("center", "doc", F.coalesce("component", "doc").alias("component"))
    split = placed.groupBy("center").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(split.where("low < high").select("center"), "center")
    links = links.unionByName(_across(placed, suspects, words, percent)).unionByName(copies)

    groups = components(links).withColumnRenamed("id", "doc")
    component = F.coalesce("component", "doc")
    return known.join(groups, "doc", "left").select(
        F.col("doc").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"),
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=2, percent=80)
