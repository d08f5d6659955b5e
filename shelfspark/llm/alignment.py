"""Align the tokens that two tokenizers make of the same texts.

The first is a byte-level BPE, the second a sentence-piece model that puts a blank before
each text; the first gets that blank as well.  Bytes at which tokens of both end cut a text
into groups.  Two tokens are linked where their bytes overlap.

Neither tokenizer joins across a blank after a printable character, so a text falls into
*units* there, and each distinct unit of a slice of texts is encoded and aligned once.  A table
maps every id of the first tokenizer to the second's id of the same bytes.  Groups of one such
pair are counted in vectors as long as the vocabulary; only the links of other groups are
shuffled as pairs.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import stored
from shelfspark.sources.tables import read_table

#: Text whose distinct units are encoded together, units that are joined, and joined strings given to a tokenizer at once.
SLICE = 1 << 21
JOINED = 64
ENCODED = 200
#: Slices that lie in one file, a few megabytes each.
SLICES_PER_FILE = 4
#: Pairs whose counts are sent to every task, about 16 bytes each; the counts of rarer ones are joined.
KEPT_PAIRS = 1 << 20
#: Pairs that a task holds while it counts.
HELD_PAIRS = 1 << 18
#: Last bytes but one of white space outside ASCII.
_WIDE_BLANK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others, in order, as characters from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, and for each the bytes of its tokens."""

    first = second = None

    def __init__(self, definition: str, model: bytes):
        self.files = definition, model
        self.load()
        self.blank = self.second.piece_to_id("▁")
        letters = _byte_characters()
        vocabulary = self.first.get_vocab()
        one = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            if all(letter in letters for letter in token):
                one[k] = bytes(letters[letter] for letter in token)
        two = [self._piece(k) for k in range(self.second.get_piece_size())]
        self.bytes = [pa.array(tokens, pa.large_binary()) for tokens in (one, two)]
        self.sizes = [np.array([len(token) for token in tokens], np.int64) for tokens in (one, two)]
        for data, offsets in map(T.flat, self.bytes):
            blanks = np.flatnonzero((data[1:] == 0x20) & _printable(data)[:-1]) + 1
            if not np.isin(blanks, offsets).all():
                raise ValueError("a vocabulary has tokens with a blank after a printable character")
        ids = {token: k for k, token in reversed(list(enumerate(two))) if token and not self.second.is_byte(k)}
        #: For every id of the first tokenizer the second's id of the same bytes, or -1.
        self.same = np.array([ids.get(token, -1) for token in one], np.int64)
        marked = [f"{k}{mark}" for k in range(len(one)) for mark in ",|"]
        #: Each id as text with the sign that follows it: inside its side of a group, or at the end of it.
        self.written = pa.array(marked + [f"{k}{mark}" for k in range(len(two)) for mark in ",;"], pa.large_string())

    def load(self) -> TokenizerPair:
        """Make the encoders, unless they are there."""
        if self.first is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
            from sentencepiece import SentencePieceProcessor
            from tokenizers import Tokenizer

            self.first = Tokenizer.from_str(self.files[0])
            self.first.encode_special_tokens = True
            self.second = SentencePieceProcessor(model_proto=self.files[1])
        return self

    def tables(self) -> TokenizerPair:
        """Free the encoders and the words they remember; what remains describes the vocabularies."""
        self.first = self.second = None
        return self

    def _piece(self, k: int) -> bytes:
        piece = self.second.id_to_piece(k)
        if self.second.is_byte(k):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.second.is_control(k) or self.second.is_unknown(k) else piece.replace("▁", " ").encode()

    def encode(self, units: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of the units by each tokenizer and the bounds of each unit; no ids where the bytes differ from the unit's.

        Units are encoded joined, as many as a text could hold in a row; where that spells other bytes, one by one.
        """
        data, offsets = T.flat(units)
        opens = np.concatenate([[True], ~_printable(data)[offsets[1:-1] - 1]])[: len(units)]
        opens[::JOINED] = True
        firsts = np.append(np.flatnonzero(opens), len(units))
        sides, good = self._tokens(_binary(data, offsets[firsts]))
        good = np.repeat(good, np.diff(firsts))
        ends = np.cumsum(np.diff(offsets) * good)
        bounds = [np.searchsorted(np.cumsum(sizes[ids]), ends, "right") for sizes, (ids, _) in zip(self.sizes, sides, strict=True)]
        sides = [(ids, np.concatenate([[0], own])) for (ids, _), own in zip(sides, bounds, strict=True)]
        alone = np.flatnonzero(~good)
        if not len(alone):
            return sides
        order = np.argsort(np.concatenate([np.flatnonzero(good), alone]), kind="stable")
        singles, _ = self._tokens(units.take(pa.array(alone)))
        merged = []
        for (ids, own), (more, others) in zip(sides, singles, strict=True):
            sizes = np.concatenate([np.diff(own)[good], np.diff(others)])
            starts = (np.cumsum(sizes) - sizes)[order]
            ends = np.concatenate([[0], np.cumsum(sizes[order])])
            place = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes[order])
            merged.append((np.concatenate([ids, more])[place], ends))
        return merged

    def _tokens(self, strings: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Ids and bounds of strings that start with a blank, by each tokenizer, and which strings both spell."""
        ids, ends = [array("q"), array("q")], [array("q", [0]), array("q", [0])]
        for k in range(0, len(strings), ENCODED):
            some = strings[k : k + ENCODED].cast(pa.large_string()).to_pylist()
            one = (found.ids for found in self.first.encode_batch_fast(some, add_special_tokens=False))
            two = (found or [self.blank] for found in self.second.encode([text[1:] for text in some], num_threads=1))
            for flat, bounds, rows in zip(ids, ends, (one, two), strict=True):
                for row in rows:
                    flat.extend(row)
                    bounds.append(len(flat))
        sides = [(np.array(flat, np.int64), np.array(bounds)) for flat, bounds in zip(ids, ends, strict=True)]
        good = np.ones(len(strings), bool)
        for side, sizes, tokens in zip(sides, self.sizes, self.bytes, strict=True):
            good &= self._spells(strings, *side, sizes, tokens)
        return [_rows(*side, good) for side in sides], good

    @staticmethod
    def _spells(units: pa.Array, ids: np.ndarray, bounds: np.ndarray, sizes: np.ndarray, tokens: pa.Array) -> np.ndarray:
        """Whether the tokens of each unit have its bytes."""
        data, offsets = T.flat(units)
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[bounds]
        good = np.diff(ends) == np.diff(offsets)
        good[np.searchsorted(bounds, np.flatnonzero(sizes[ids] == 0), "right") - 1] = False
        spelled = T.flat(tokens.take(pa.array(_rows(ids, bounds, good)[0])))[0]
        inside = np.repeat(good, np.diff(offsets))
        wrong = np.flatnonzero(inside)[spelled != data[inside]]
        good[np.searchsorted(offsets, wrong, "right") - 1] = False
        return good


def _rows(flat: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Empty the rows that are not ``kept``."""
    sizes = np.diff(bounds)
    return flat[np.repeat(kept, sizes)], np.concatenate([[0], np.cumsum(sizes * kept)])


@lru_cache(1)
def tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


class Alignment:
    """Groups and links of units that lie back to back: ``one`` and ``two`` are their ids and bounds."""

    def __init__(self, pair: TokenizerPair, one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]):
        self.pair, self.one, self.two = pair, one, two
        self.ends = [np.cumsum(sizes[ids]) for sizes, (ids, _) in zip(pair.sizes, (one, two), strict=True)]
        every = np.sort(np.concatenate(self.ends), kind="stable")  # merges the two sorted runs
        every = every[np.diff(every, prepend=0) > 0]  # two tokens overlap in one stretch between neighbouring ends
        at = [np.searchsorted(ends, every) for ends in self.ends]
        shared = (self.ends[0][at[0]] == every) & (self.ends[1][at[1]] == every)
        a, b = one[0][at[0]], two[0][at[1]]
        self.links = a << 32 | b
        self.unit = np.repeat(np.arange(len(one[1]) - 1), np.diff(one[1]))[at[0]]
        #: Links of groups that hold one token of each tokenizer, with the same bytes by the table.
        self.plain = shared & np.concatenate([[True], shared[:-1]])[: len(shared)] & (pair.same[a] == b)
        self.cuts = every[shared]
        self.groups = self._per_unit(shared)

    def _per_unit(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each link over every unit."""
        return np.bincount(self.unit, values, len(self.one[1]) - 1).astype(np.int64)

    def counts(self) -> np.ndarray:
        """Per unit: tokens of both tokenizers, groups and links."""
        links = np.bincount(self.unit, minlength=len(self.one[1]) - 1)
        return np.stack([np.diff(self.one[1]), np.diff(self.two[1]), self.groups, links])

    def written(self) -> pa.Array:
        """The groups of each unit as text, a semicolon after each."""
        upto = [np.searchsorted(ends, self.cuts, "right") for ends in self.ends]  # tokens up to the end of each group
        group = [np.searchsorted(self.cuts, ends) for ends in self.ends]
        place = np.empty(sum(map(len, self.ends)), np.int64)
        last = [self.cuts[k] == ends for k, ends in zip(group, self.ends, strict=True)]
        place[np.arange(len(self.ends[0])) + np.concatenate([[0], upto[1]])[group[0]]] = 2 * self.one[0] + last[0]
        offset = 2 * len(self.pair.sizes[0])
        place[np.arange(len(self.ends[1])) + upto[0][group[1]]] = offset + 2 * self.two[0] + last[1]
        texts = self.pair.written.take(pa.array(place))
        data, offsets = T.flat(texts)
        return _binary(data, offsets[self.one[1] + self.two[1]])


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    )


def _printable(data: np.ndarray) -> np.ndarray:
    """Whether each byte ends a character that is surely no white space."""
    found = (data > 0x20) & (data < 0x7F)
    found[1:] |= (data[1:] >= 0x80) & ~_WIDE_BLANK[data[:-1]]
    return found


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The units of texts, and the index of each text's first one."""
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == 0x20) & _printable(data[:-1])
    cut[offsets] = True
    bounds = np.flatnonzero(cut) if len(data) else np.zeros(1, np.int64)
    return _binary(data, bounds).dictionary_encode(), np.searchsorted(bounds, offsets)


#: Columns of a slice that hold 32-bit integers back to back.
_PACKED = ["firsts", "units", "one", "one_bounds", "two", "two_bounds"]


def encode_slices(docs: DataFrame, definition, model) -> DataFrame:
    """Slices of texts: their distinct units by both tokenizers, and the units of each text.

    Texts whose tokens don't spell them have no units.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(definition.value, model.value).load()
        for batch in batches:
            data, offsets = T.flat(batch.column("text"))
            for i, j in T.slices(offsets, SLICE):
                units, firsts = _units(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                one, two = pair.encode(units.dictionary)
                codes = units.indices.to_numpy()
                bad = np.concatenate([[0], np.cumsum(np.diff(one[1])[codes] == 0)])
                codes, firsts = _rows(codes, firsts, np.diff(bad[firsts]) == 0)
                docs = pa.ListArray.from_arrays([0, j - i], batch.column("doc_id")[i:j])
                packed = [pa.array([numbers.astype(np.int32).tobytes()]) for numbers in (firsts, codes, *one, *two)]
                yield pa.RecordBatch.from_arrays([docs, *packed], ["docs", *_PACKED])

    blank = F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("")  # without nulls, tasks need no copy of a batch
    schema = "docs array<bigint>, " + ", ".join(f"{name} binary" for name in _PACKED)
    return docs.select(F.col("doc_id").cast("long"), blank.alias("text")).mapInArrow(encode, schema)


def _aligned(batches: Iterator[pa.RecordBatch], pair: TokenizerPair) -> Iterator[tuple[pa.RecordBatch, Alignment, np.ndarray, np.ndarray]]:
    """Each stored slice with its alignment, the units of its texts, and the bounds of these."""
    for batch in batches:
        for k in range(batch.num_rows):
            own = {name: np.frombuffer(batch.column(name)[k].as_buffer(), np.int32).astype(np.int64) for name in _PACKED}
            both = [(own[side], own[f"{side}_bounds"]) for side in ("one", "two")]
            yield batch.slice(k, 1), Alignment(pair, *both), own["units"], own["firsts"]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, counts, len(found)).astype(np.int64)


def count_links(slices: DataFrame, definition, model) -> DataFrame:
    """How many links the corpus has of each pair of ids: ``pair`` (first id times 2**32, plus the second) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(definition.value, model.value).tables()
        plain, others, held = np.zeros(len(pair.same), np.int64), [], 0
        for _, found, units, _ in _aligned(batches, pair):
            times = np.bincount(units, minlength=len(found.groups))[found.unit]
            own = found.links[found.plain] >> 32
            plain += np.bincount(own, times[found.plain], len(plain)).astype(np.int64)
            others.append(_summed(found.links[~found.plain], times[~found.plain]))
            held += len(others[-1][0])
            if held > HELD_PAIRS:
                yield _counted(*_summed(*map(np.concatenate, zip(*others, strict=True))), False)
                others, held = [], 0
        if others:
            yield _counted(*_summed(*map(np.concatenate, zip(*others, strict=True))), False)
        used = np.flatnonzero(plain)
        yield _counted(used << 32 | pair.same[used], plain[used], True)

    counted = stored(slices.mapInArrow(count, "pair bigint, n bigint, plain boolean"), "links").where("n > 0")
    vector = counted.where("plain").groupBy("pair").agg(F.sum("n").alias("n"))  # a row for each id at most
    pairs = counted.where("NOT plain").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.unionByName(vector).groupBy("pair").agg(F.sum("n").alias("n"))


def _counted(pairs: np.ndarray, counts: np.ndarray, plain: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(pairs), pa.array(counts), pa.array(np.full(len(pairs), plain))], ["pair", "n", "plain"]
    )


def _least_kept(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach."""
    power = F.floor(F.log2("n")).alias("power")
    total = 0
    for k, pairs in sorted(counts.groupBy(power).count().collect(), reverse=True):
        total += pairs
        if total > most:
            return 2 ** (k + 1)
    return 1


def align_texts(docs: DataFrame, byte_path: str, piece_path: str, kept_pairs: int = KEPT_PAIRS) -> DataFrame:
    """Align each text's tokens by the tokenizer file ``byte_path`` with those by the model ``piece_path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns per row ``doc_id``,
    ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, and ``groups``: the ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``.  The count of a pair of ids is the number of links the corpus has of
    it.  ``n_best`` is how many of the text's links have the highest count of their second id,
    and ``count_sum`` the sum of the counts of all its links.

    A text has no tokens, zeros and empty ``groups`` if it is null or empty, or if the tokens of
    either tokenizer don't spell it, as when a model rewrites characters.  Special tokens in a text are
    ordinary text.  A vocabulary is refused if it has tokens with a blank after a printable character.  Repeated rows and ids give a row each and count each time.  An empty table gives
    an empty one.  ``kept_pairs`` bounds the counts that are sent to every task.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_path, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    with open(piece_path, "rb") as file:
        model = context.broadcast(file.read())
    slices = encode_slices(docs, definition, model).withColumn("slice", F.monotonically_increasing_id())
    slices = stored(slices, "token_slices", SLICES_PER_FILE)
    counts = stored(count_links(slices, definition, model), "pair_counts")
    second = F.col("pair").bitwiseAND((1 << 32) - 1).alias("second")
    tops = counts.groupBy(second).agg(F.max("n").alias("top"))  # a row for each id at most
    listed = tops.toPandas()
    top = np.zeros(int(listed["second"].max()) + 1 if len(listed) else 1, np.int64)
    top[listed["second"].astype(np.int64)] = listed["top"]
    least = _least_kept(counts, kept_pairs)
    kept = counts.where(F.col("n") >= least).toPandas().astype(np.int64).sort_values("pair")
    known = context.broadcast((kept["pair"].to_numpy(), kept["n"].to_numpy(), top))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(definition.value, model.value).tables()
        pairs, numbers, top = known.value
        for row, found, units, firsts in _aligned(batches, pair):
            n = np.zeros(len(found.links), np.int64)
            if len(pairs):
                at = np.minimum(np.searchsorted(pairs, found.links), len(pairs) - 1)
                n = np.where(pairs[at] == found.links, numbers[at], 0)
            best = (n > 0) & (n == top[found.links & 0xFFFFFFFF])
            # sums of counts in whole numbers, as they may pass what a double holds exactly
            bounds = np.searchsorted(found.unit, np.arange(len(found.groups) + 1))
            sums = np.diff(np.concatenate([[0], np.cumsum(n)])[bounds])
            values = np.concatenate([found.counts(), found._per_unit(best)[None], sums[None]])[:, units]
            totals = np.diff(np.pad(np.cumsum(values, 1), ((0, 0), (1, 0)))[:, firsts], axis=1)
            text, ends = T.flat(found.written().take(pa.array(units)))
            ends = ends[firsts]
            text = np.delete(text, ends[1:][np.diff(ends) > 0] - 1)  # the last semicolon
            ends = ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
            at = np.arange(len(firsts) - 1)
            keys = [np.full(len(at), row.column("slice")[0].as_py()), at]
            groups = _binary(text, ends).cast(pa.large_string()).cast(pa.string())
            columns = [*map(pa.array, keys), row.column("docs")[0].values, *map(pa.array, totals), groups]
            yield pa.RecordBatch.from_arrays(columns, ["slice", "at", *names])

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    numbers = ", ".join(f"{name} bigint" for name in ("slice", "at", *names[:-1]))
    described = slices.mapInArrow(describe, f"{numbers}, groups string")
    if least == 1:
        return described.select(*names)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(definition.value, model.value).tables()
        pairs = known.value[0]
        for row, found, units, firsts in _aligned(batches, pair):
            at = np.flatnonzero(~np.isin(found.links, pairs))
            bounds = np.searchsorted(found.unit[at], np.arange(len(found.groups) + 1))
            each = np.diff(bounds)[units]
            doc = np.repeat(np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), each)
            link = at[np.arange(each.sum()) + np.repeat(bounds[units] - np.cumsum(each) + each, each)]
            own = pd.DataFrame({"at": doc, "pair": found.links[link]}).value_counts().reset_index(name="times")
            own.insert(0, "slice", row.column("slice")[0].as_py())
            yield pa.RecordBatch.from_pandas(own, preserve_index=False)

    links = slices.mapInArrow(rare, "slice bigint, at bigint, pair bigint, times bigint")
    rest = counts.where(F.col("n") < least).withColumn("second", second).join(F.broadcast(tops), "second")
    more = links.join(rest, "pair").groupBy("slice", "at").agg(
        F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("times")).alias("more_sum"),
    )
    joined = described.join(more, ["slice", "at"], "left")
    best = F.col("n_best") + F.coalesce("more_best", F.lit(0))
    total = F.col("count_sum") + F.coalesce("more_sum", F.lit(0))
    return joined.withColumn("n_best", best).withColumn("count_sum", total).select(*names)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of every document by two public vocabularies, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align_texts(read_table(spark, sf_dir, "documents"), *paths).withColumn("groups_sha256", digest).drop("groups")
