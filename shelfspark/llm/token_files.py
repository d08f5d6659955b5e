"""Token ids in compact files: canonical length-limited Huffman codes in independent blocks.

Ids are counted over the whole corpus, codes of at most 16 bits follow from the
counts, and documents are written by ascending id, each a block that decodes on its own.
A block notes the bit offset of every ``CHECKPOINT``-th id, so a reader can start there,
and decodes all stretches side by side with one table lookup an id.

The files are Parquet: a row holds a block.  Spark's committer publishes them, so a task
that is lost and run again leaves nothing behind.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.passages import NO_ID
from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_table

MOST_BITS = 16
CHECKPOINT = 128
TEXT_BYTES = 1 << 22
SLICE = 1 << 20
#: Bytes of words and of their ids that a worker keeps for later texts; each of the two objects takes some 50 more.
KEPT_BYTES = 3 << 23
#: Words that are encoded as one text, and texts given to the tokenizer at once.
JOINED = 64
ENCODED = 200
#: Documents looked at for each part of the files, to make the parts about equal.
LOOKED_AT = 50

_LOWER = bytes(range(256)).lower()
_BLANK, _LETTER, _MARK = 1, 2, 3
#: The kind of each lower-cased byte; 0 for all others.
_KINDS = bytearray(256)
for _kind, _members in (
    (_BLANK, np.flatnonzero(T.BLANK)), (_LETTER, range(97, 123)), (_MARK, b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')
):
    for _byte in _members:
        _KINDS[_byte] = _kind


class WordEncoder:
    """A tokenizer that lower-cases and drops white space, asked once per distinct word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.kept = 0
        self.mark = self._ids([" | "])[0]

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(text.ids, np.uint32) for text in found]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: many in one text with a bar after each, unless a word holds a bar itself."""
        plain = [word for word in words if b"|" not in word]
        alone = [word for word in words if b"|" in word]
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        for i in range(0, len(groups), ENCODED):
            some = groups[i : i + ENCODED]
            for group, ids in zip(some, self._ids([(b" | ".join(group) + b" |").decode() for group in some]), strict=True):
                ends = np.flatnonzero(ids == self.mark[0]) * 4
                if len(ends) != len(group):
                    alone += group
                    continue
                packed = ids.tobytes()
                starts = [0, *(ends[:-1] + 4).tolist()]
                self.known.update(zip(group, (packed[a:b] for a, b in zip(starts, ends.tolist(), strict=True)), strict=True))
        for i in range(0, len(alone), ENCODED):
            some = alone[i : i + ENCODED]
            self.known.update(zip(some, (ids.tobytes() for ids in self._ids([w.decode() for w in some])), strict=True))
        self.kept += sum(map(len, words)) + sum(map(len, map(self.known.__getitem__, words)))

    def encode(self, data: np.ndarray, offsets: np.ndarray, end: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For slices ``i`` to ``j`` of the texts: their ids back to back, each text's followed by ``end``."""
        data = data.tobytes().translate(_LOWER)
        kinds, cut = np.frombuffer(data.translate(_KINDS), np.uint8), np.zeros(len(data) + 1, bool)
        left, right = kinds[:-1], kinds[1:]
        # The tokenizer never joins across blanks, nor a letter with a following mark other than an apostrophe.
        cut[1:-1] = ((left == _BLANK) & (right != _BLANK)) | ((left == _LETTER) & (right == _MARK))
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        firsts = np.searchsorted(bounds, offsets)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = [word.rstrip() for word in words.dictionary.to_numpy(zero_copy_only=False)]
        if self.kept > KEPT_BYTES:
            self.known, self.kept = {}, 0
        self._learn(list(dict.fromkeys(word for word in distinct if word not in self.known)))
        rows = [self.known[word] for word in distinct]
        ids = np.frombuffer(b"".join(rows), np.uint32)
        sizes = np.fromiter(map(len, rows), np.int64, len(rows)) // 4
        starts, codes = np.cumsum(sizes) - sizes, words.indices.to_numpy()
        for i, j in T.slices(offsets, SLICE):
            own = codes[firsts[i] : firsts[j]]
            ends = np.concatenate([[0], np.cumsum(sizes[own])])
            row = ids[np.arange(ends[-1]) + np.repeat(starts[own] - ends[:-1], sizes[own])]
            stops = ends[firsts[i : j + 1] - firsts[i]]
            yield i, j, np.insert(row, stops[1:], end), stops + np.arange(len(stops))


@lru_cache(2)
def word_encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int = 2) -> DataFrame:
    """Ids of each text by a tokenizer file, with ``end_id`` after it: ``doc``, ``version``, ``ids``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            data, offsets = T.flat(batch.column("text"))
            for k, m in T.slices(offsets, TEXT_BYTES):
                part = data[offsets[k] : offsets[m]], offsets[k : m + 1] - offsets[k]
                for i, j, ids, bounds in encoder.encode(*part, end_id):
                    buffers = [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)]
                    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), j - i, buffers)
                    own = batch.slice(k + i, j - i)
                    yield pa.RecordBatch.from_arrays(
                        [own.column("doc"), own.column("version"), packed.cast(pa.binary())], ["doc", "version", "ids"]
                    )

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc")
    keyed = docs.select(doc, F.xxhash64("text").alias("version"), "text")
    return keyed.mapInArrow(encode, "doc bigint, version bigint, ids binary")


def code_lengths(counts: np.ndarray, most: int = MOST_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code of at most ``most`` bits, by package-merge; 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    kinds, merged = [], weights
    for _ in range(most - 1):
        kinds.append(None)
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        kinds[-1], merged = order < len(weights), both[order]
    taken = 2 * len(used) - 2
    for single in reversed(kinds):  # the items taken on a level are the lightest ids and packages
        own = int(single[:taken].sum())
        lengths[used[:own]] += 1
        taken = 2 * (taken - own)
    lengths[used[:taken]] += 1
    return lengths


class Codebook:
    """Canonical codes: shorter first, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        sizes = self.lengths[order]
        spans = 1 << (MOST_BITS - sizes)
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = firsts >> (MOST_BITS - sizes)
        #: For every 16 bits that can come next, the id they start with and the length of its code.
        self.table = np.zeros(1 << MOST_BITS, np.int64)
        self.table[: spans.sum()] = np.repeat(order << 5 | sizes, spans)

    def pack(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bits of the documents between ``bounds``, each from a new byte on.

        Returns the bytes, the bounds of the documents in them, and the bit that each id
        starts at within its document.
        """
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        stops = np.concatenate([[0], np.cumsum((np.diff(ends[bounds]) + 7) >> 3)])
        within = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        begins = within + np.repeat(stops[:-1] * 8, np.diff(bounds))
        bits = self.codes[ids] << (48 - (begins & 31) - self.lengths[ids])  # codes share 32-bit words, or span two
        words = np.bincount(begins >> 5, bits >> 16, (stops[-1] >> 2) + 2).astype(np.int64)
        over = np.flatnonzero(bits & 0xFFFF)
        words += np.bincount((begins[over] >> 5) + 1, (bits[over] & 0xFFFF) << 16, len(words)).astype(np.int64)
        return words.astype(">u4").view(np.uint8)[: stops[-1]], stops, within

    def unpack(self, packed: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of all stretches, which start at bits ``at`` and hold up to ``CHECKPOINT`` ids each."""
        data = np.concatenate([packed, np.zeros(3, np.uint8)]).astype(np.int32)
        ids = np.zeros((len(at), CHECKPOINT), np.uint32)
        for k in range(int(counts.max(initial=0))):
            byte = np.minimum(at >> 3, len(packed))  # a stretch that has ended may run on
            window = (data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]) >> (8 - (at & 7))
            found = self.table[window & 0xFFFF]
            ids[:, k] = found >> 5
            at = at + (found & 31)
        return ids[np.arange(CHECKPOINT) < counts[:, None]]


def part_bounds(tokens: DataFrame, parts: int) -> list[tuple[int, int]]:
    """The first document of every part but the first, so that ``parts`` parts in ascending order are about equal."""
    keys = tokens.select("doc", "version")
    found = sorted(map(tuple, keys.sample(min(1.0, LOOKED_AT * parts / max(1, keys.count())), seed=1).collect()))
    return [found[k * len(found) // parts] for k in range(1, parts)] if found else []


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokens`` (doc, version, ids) by ascending document to ``path``, the code lengths beside the blocks."""
    spark = tokens.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            own = np.bincount(T.flat(batch.column("ids"))[0].view(np.uint32))
            counts = np.pad(counts, (0, max(0, len(own) - len(counts))))
            counts[: len(own)] += own
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tolist(),)], "lengths array<int>").write.parquet(f"{path}/code")
    book, bounds_of_parts = Codebook(lengths), part_bounds(tokens, buckets)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.flat(batch.column("ids"))
            ids, offsets = data.view(np.uint32), offsets // 4
            for i, j in T.slices(offsets, SLICE // 4):
                bounds = offsets[i : j + 1] - offsets[i]
                packed, stops, begins = book.pack(ids[offsets[i] : offsets[j]], bounds)
                marked = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))) % CHECKPOINT == 0
                marks = np.concatenate([[0], np.cumsum(marked)])[bounds].astype(np.int32)
                keys = batch.select(["doc", "version"]).slice(i, j - i).columns
                columns = [
                    pa.array([bisect_right(bounds_of_parts, key) for key in zip(*(k.to_pylist() for k in keys), strict=True)], pa.int32()),
                    *keys,
                    pa.array(np.diff(bounds)),
                    pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), j - i, [None, pa.py_buffer(stops), pa.py_buffer(packed)]
                    ).cast(pa.binary()),
                    pa.ListArray.from_arrays(marks, begins[marked]),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["place", "doc", "version", "size", "packed", "checkpoints"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            ends = start + np.cumsum(batch.column("size").to_numpy())
            yield batch.append_column("start", pa.array(ends - batch.column("size").to_numpy()))
            start = int(ends[-1]) if len(ends) else start

    schema = "doc bigint, version bigint, size bigint, packed binary, checkpoints array<bigint>"
    # Packed once: a partitioning by range would pack all documents a first time to find its bounds.
    ordered = tokens.mapInArrow(pack, f"place int, {schema}").repartitionById(buckets, "place").drop("place")
    ordered = ordered.sortWithinPartitions("doc", "version").withColumn("part", F.spark_partition_id())
    ordered.mapInArrow(place, f"{schema}, part int, start bigint").drop("version").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start`` (ids before it in the files' order) and ``ids``.

    The offset of each part is a running sum over one row per part.
    """
    book = Codebook(np.array(spark.read.parquet(f"{path}/code").first()["lengths"]))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(batch.column("size").to_numpy())])
            for i, j in T.slices(bounds, SLICE // 4):
                rows = batch.slice(i, j - i)
                packed, stops = T.flat(rows.column("packed"))
                lists, own = rows.column("checkpoints"), bounds[i : j + 1] - bounds[i]
                marks = lists.value_lengths().to_numpy().astype(np.int64)
                at = lists.flatten().to_numpy() + np.repeat(stops[:-1] * 8, marks)
                last = np.cumsum(marks) - 1
                counts = np.full(len(at), CHECKPOINT)
                counts[last[marks > 0]] = ((np.diff(own) - 1) % CHECKPOINT + 1)[marks > 0]
                ids = book.unpack(packed, at, counts).astype("<u4")
                buffers = [None, pa.py_buffer(own * 4), pa.py_buffer(ids)]
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), j - i, buffers).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("part"), rows.column("doc"), rows.column("start"), ids], ["part", "doc", "start", "ids"]
                )

    decoded = blocks.mapInArrow(decode, "part int, doc bigint, start bigint, ids binary")
    return decoded.join(F.broadcast(parts), "part").select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), (F.col("start") + F.col("before")).alias("start"), "ids"
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize every document, write the ids to files, and describe what the files hold."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenize(read_table(spark, sf_dir, "documents"), tokenizer).write.parquet(f"{path}/ids")
    write_token_files(spark.read.parquet(f"{path}/ids"), path)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "octet_length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
