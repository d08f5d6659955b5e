"""Byte-level BPE by replaying all merges over the distinct pieces of a corpus slice.

The distinct pieces of a slice lie in one linked sequence of tokens.  An inverted
index maps each merge to the places where it applies.  Merges run in rank order,
each on all its places at once, and look only at the neighbours they touch.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfspark.llm import texts as T
from shelfspark.sources.tables import read_table

#: Public split pattern of the vocabulary's rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""".replace(
    r"\s", r"\p{White_Space}"
).replace(r"\S", r"\P{White_Space}")

#: Text whose pieces are merged together, and text whose ids are laid out together.
MERGED_BYTES = 1 << 22
SLICE = 1 << 20


class Vocabulary:
    """Token bytes by id, and every pair of tokens that makes a token."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        self.split = regex.compile(SPLIT)
        merges = {
            (self.ranks[token[:i]] << 32) + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], np.int64)
        #: Tokens that can take part in a merge of lower rank than their own.
        parts = np.concatenate([self.pairs >> 32, self.pairs & 0xFFFFFFFF])
        self.reopening = set(parts[parts > np.tile(self.merged, 2)].tolist())

    def merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or -1."""
        pair = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (right >= 0), self.merged[at], -1)

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces back to back, and the offset of each piece."""
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        n = int(bounds[-1])
        ids = np.append(self.bytes[np.frombuffer(b"".join(pieces), np.uint8)], -1)  # place n stands for no neighbour
        owner = np.repeat(np.arange(len(pieces)), sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[bounds[1:] - 1] = before[bounds[:-1]] = n
        makes = np.append(self.merge_of(ids[:-1], ids[after[:-1]]), -1)
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def file(places: np.ndarray) -> None:
            places = places[makes[places] >= 0]
            places = places[np.argsort(makes[places], kind="stable")]
            merge = makes[places]
            cuts = np.flatnonzero(merge[1:] != merge[:-1]) + 1
            for k, group in zip(merge[[0, *cuts]].tolist() if len(merge) else [], np.split(places, cuts), strict=False):
                if k not in index:
                    index[k] = []
                    heapq.heappush(queue, k)
                index[k].append(group)

        file(np.arange(n))
        while queue:
            merge = heapq.heappop(queue)
            here = np.unique(np.concatenate(index.pop(merge)))
            here = here[makes[here] == merge]  # others lost a neighbour to an earlier merge
            if merge in self.reopening:  # one place a piece, since a merge of lower rank may come up
                first = np.concatenate([[True], owner[here][1:] != owner[here][:-1]])[: len(here)]
                later, here = here[~first], here[first]
                if len(later):
                    file(later)
            elif len(here) > 1:  # of overlapping places every other one merges, from the left
                chained = np.concatenate([[False], after[here[:-1]] == here[1:]])
                run = np.arange(len(here))
                run -= np.maximum.accumulate(np.where(chained, 0, run))
                here = here[run % 2 == 0]
            gone = after[here]
            ids[here], ids[gone], makes[gone] = merge, -1, -1
            after[here] = after[gone]
            before[after[gone]] = here
            touched = np.unique(np.concatenate([here, before[here]]))
            touched = touched[touched < n]
            makes[touched] = self.merge_of(ids[touched], ids[after[touched]])
            file(touched)
        kept = ids[:-1] >= 0
        return ids[:-1][kept].astype(np.uint32), np.concatenate([[0], np.cumsum(kept)])[bounds]

    def split_units(self, units: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The pieces of all units back to back, the units' order there, and the bounds of their pieces.

        The pattern cuts before a blank that follows a printable character, so units
        that meet there are split in one pass.
        """
        alone = [not unit.startswith(b" ") or not 0x20 < unit[-1] < 0x7F for unit in units]
        order = np.argsort(alone, kind="stable")
        joined = len(units) - sum(alone)
        texts = [b"".join(units[i] for i in order[:joined]), *(units[i] for i in order[joined:])]
        pieces = pa.concat_arrays([pa.array(self.split.findall(text.decode()), pa.string()) for text in texts])
        ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        sizes = np.array([len(units[i]) for i in order])
        last = np.searchsorted(ends, np.cumsum(sizes)) + 1
        return pieces, order, np.concatenate([[0], last])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For slices ``i`` to ``j`` of the texts: their ids back to back, and the offset of each text."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        firsts = np.searchsorted(bounds, offsets)
        units = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        ).dictionary_encode()
        if not len(units):
            yield 0, len(offsets) - 1, np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
            return
        pieces, order, pieces_of = self.split_units(units.dictionary.to_pylist())
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.cast(pa.binary()).to_pylist()
        whole = np.array([self.ranks.get(piece, -1) for piece in distinct], np.int64)
        ids, bounds = self.replay([b"" if k >= 0 else piece for piece, k in zip(distinct, whole.tolist(), strict=True)])
        ids = np.concatenate([ids, whole.astype(np.uint32)])  # a piece that is a token needs no merges
        starts = np.where(whole < 0, bounds[:-1], bounds[-1] + np.arange(len(whole)))
        ids, bounds = _take(ids, starts, np.where(whole < 0, np.diff(bounds), 1), pieces.indices.to_numpy())
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        codes, bounds = place[units.indices.to_numpy()], bounds[pieces_of]
        for i, j in T.slices(offsets, SLICE):
            own = codes[firsts[i] : firsts[j]]
            row, ends = _take(ids, bounds[:-1], np.diff(bounds), own)
            yield i, j, row, ends[firsts[i : j + 1] - firsts[i]]


def _take(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of different lengths back to back, and the offset of each."""
    sizes = sizes[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.arange(ends[-1]) + np.repeat(starts[rows] - ends[:-1], sizes)], ends


@lru_cache(2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token ids of each text by the merges of a rank file, without special tokens.

    Returns ``doc_id``, ``n_tokens`` and ``ids``: unsigned 32-bit little-endian
    integers back to back.  A null or empty text has none.  Rows are independent, so
    repeated rows and ids give repeated results.  The rank file is read on the
    driver and sent to the tasks; its size is that of the vocabulary.
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(ranks.value)
        for batch in batches:
            data, offsets = T.flat(batch.column("text"))
            for k, m in T.slices(offsets, MERGED_BYTES):
                rows = own.encode(data[offsets[k] : offsets[m]], offsets[k : m + 1] - offsets[k])
                for i, j, ids, bounds in rows:
                    packed = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), j - i, [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))]
                    )
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[k + i : k + j], pa.array(np.diff(bounds)), packed.cast(pa.binary())],
                        ["doc_id", "n_tokens", "ids"],
                    )

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        T.releasing(encode), "doc_id bigint, n_tokens bigint, ids binary"
    )


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that the tokens in ``ids`` stand for.  Null ids decode to nothing."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(vocabulary(ranks.value).tokens, pa.large_binary())
        for batch in batches:
            data, offsets = T.flat(batch.column("ids"))
            taken = tokens.take(pa.array(data.view("<u4")))
            _, ends, buffer = taken.buffers()
            bounds = np.frombuffer(ends, np.int64)[offsets // 4]
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(bounds), buffer]
            )
            yield batch.append_column("decoded", texts.cast(pa.binary()))

    return encoded.mapInArrow(T.releasing(decode), StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), path)
    return decode_ids(encoded, path).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
