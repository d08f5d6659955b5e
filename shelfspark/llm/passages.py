"""Find windows of text that occur earlier in the corpus, without comparing all pairs.

A window is a fixed number of consecutive units (bytes or words) of one text.
Every window is filed under the anchor that its own content selects, so equal
windows meet under one key and windows whose anchor is unique drop out at once.
Consecutive windows with one anchor travel together as a *run*.

1. ``runs``: each task finds the runs of its texts.  Of identical runs it keeps
   the earliest and settles the others as repeated, so a passage shared by a third
   of the corpus sends one entry per task.
2. ``settle``: the entries of an anchor meet.  Identical runs are settled again; the
   earliest of each goes on if the anchor also occurs in a different run.
3. ``pieces`` and ``compare``: the texts of those runs meet by anchor, and a resolver
   decides which of their windows occur in an earlier piece.  Runs of a frequent
   anchor are cut finer and filed under the content that a few windows share, those of
   a very frequent one under each whole window, so no key holds much different text.

"Earlier" orders by document id, null first, then by start.  Rows with equal id and
equal text count as one document; rows with equal id and other text are ordered by
a hash of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.session import scratch_path

Resolver = Callable[[list[bytes], np.ndarray, int], list[np.ndarray]]

SLICE = 1 << 18
#: Buckets of anchors for each partition; one bucket is held at a time.
FINER = 4
#: Text whose runs a task holds and folds at once.
FOLDED_BYTES = 1 << 23
#: An anchor with more distinct runs than this is cut finer, ``FINE`` windows a piece.
FREQUENT = 1000
FINE = 8
#: An anchor with more distinct runs than this is cut into single windows.
VERY_FREQUENT = 10_000
#: Pieces that a task holds and folds at once.
FOLDED_PIECES = 100_000
#: Text that a resolver gets at once, unless one anchor has more.
UNIT_BYTES = 1 << 19

RUN = [("anchor", "uint64"), ("body", "uint64"), ("doc", "int64"), ("version", "int64")]
PLACE = [("start", "int64"), ("count", "int64"), ("offset", "int64")]


@dataclass(frozen=True)
class Window:
    """``size`` units a window, anchors of ``gram`` units; units are words or bytes."""

    size: int
    gram: int
    words: bool


#: Stands for a null document id, so that it sorts first and joins.
NO_ID = -(1 << 63)


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with two more columns that identify and order them."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select("*", doc.alias("_doc"), F.xxhash64("text").alias("_version"))


def _units(data: np.ndarray, offsets: np.ndarray, words: bool):
    """Values and text offsets in units, and the byte span of each unit (None for bytes)."""
    if not words:
        return T.BYTE_VALUES[data], offsets, None, None
    starts, ends, firsts = T.word_spans(data, offsets)
    return T.word_hashes(data, starts, ends), firsts, starts, ends


def _first_copies(run: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts identical runs together, earliest first, and which open such a group."""
    identity = run["anchor"] + run["body"] * np.uint64(3)
    order = np.lexsort((run["start"], run["version"], run["doc"], identity))
    opens = np.ones(len(order), bool)
    if len(order):
        anchor, body = run["anchor"][order], run["body"][order]
        opens[1:] = (anchor[1:] != anchor[:-1]) | (body[1:] != body[:-1])
    return order, opens


def _merged(doc: np.ndarray, version: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """Join runs of windows that follow each other in one document."""
    order = np.lexsort((start, version, doc))
    doc, version, start, count = doc[order], version[order], start[order], count[order]
    opens = np.ones(len(doc), bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (version[1:] != version[:-1]) | (start[1:] != start[:-1] + count[:-1])
    first = np.flatnonzero(opens)
    return [doc[first], version[first], start[first], np.add.reduceat(count, first) if len(first) else count]


def _batch_runs(batch: pa.RecordBatch, window: Window) -> dict[str, np.ndarray]:
    data, offsets = T.flat(batch.column("text"))
    doc = batch.column("doc").to_numpy(zero_copy_only=False)
    version = batch.column("version").to_numpy(zero_copy_only=False)
    found: dict[str, list[np.ndarray]] = {name: [np.empty(0, kind)] for name, kind in RUN + PLACE}
    for i, j in T.slices(offsets, SLICE):
        a, b = offsets[i], offsets[j]
        values, firsts, _, _ = _units(data[a:b], offsets[i : j + 1] - a, window.words)
        hasher, anchor, at, first, last = T.anchor_runs(values, firsts, window.size, window.gram)
        owner = np.searchsorted(firsts, first, "right") - 1
        body = hasher.spans(first, last + window.size) + (at - first).astype(np.uint64)
        for name, part in zip(
            found,
            (anchor, body, doc[i + owner], version[i + owner], first - firsts[owner], last - first + 1, at - first),
            strict=True,
        ):
            found[name].append(part)
    return {name: np.concatenate(parts) for name, parts in found.items()}


_ENTRY = ", ".join(f"{name} array<bigint>" for name, _ in RUN + PLACE)


def runs(docs: DataFrame, window: Window, buckets: int) -> DataFrame:
    """Per task and bucket of anchors, the task's distinct runs as arrays; settled ones apart."""

    def entries(buckets: np.ndarray, bounds: np.ndarray, settled: bool, columns: list[np.ndarray]) -> pa.RecordBatch:
        """One row for each bucket, with its part of the columns."""
        lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(column.view(np.int64))) for column in columns]
        keys = [pa.array(buckets, pa.int32()), pa.array(np.full(len(buckets), settled))]
        return pa.RecordBatch.from_arrays([*keys, *lists], ["bucket", "settled", *(name for name, _ in RUN + PLACE)])

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, j in T.slices(T.flat(batch.column("text"))[1], FOLDED_BYTES):
            yield batch.slice(i, j - i)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole)):
            run = _batch_runs(batch, window)
            order, opens = _first_copies(run)
            again = order[~opens]
            if len(again):
                spans = _merged(*(run[name][again] for name in ("doc", "version", "start", "count")))
                none = np.zeros(len(spans[0]), np.int64)
                yield entries(spans[0][:1] % buckets, np.array([0, len(none)]), True, [none, none, *spans, none])
            order = order[opens]
            bucket = (T.mix(run["anchor"][order]) % np.uint64(buckets)).astype(np.int64)
            dealt = np.argsort(bucket, kind="stable")
            order, bucket = order[dealt], bucket[dealt]
            firsts = np.array([a for a, _ in _groups(bucket)], np.int64)
            yield entries(bucket[firsts], np.append(firsts, len(bucket)), False, [run[name][order] for name, _ in RUN + PLACE])

    schema = f"bucket int, settled boolean, {_ENTRY}"
    return docs.select("doc", "version", "text").mapInArrow(T.releasing(find), schema)


def _groups(key: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    if not len(key):
        return []
    cuts = np.flatnonzero(key[1:] != key[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(key)], strict=True))


def settle(entries: DataFrame, buckets: int) -> DataFrame:
    """Runs that occur earlier (``settled``), and first copies whose anchor has other runs too.

    A task holds the runs of one bucket of anchors at a time.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def columns(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
            return {name: rows.column(name).flatten().to_numpy().view(kind).copy() for name, kind in RUN + PLACE}

        here, found = None, []
        for batch in batches:
            done = columns(batch.filter(batch.column("settled")))
            yield _places(done, np.ones(len(done["doc"]), bool), None)
            batch = batch.filter(pc.invert(batch.column("settled")))
            bucket = batch.column("bucket").to_numpy()
            for a, b in _groups(bucket):
                if bucket[a] != here:
                    yield from decide(found)
                    here, found = bucket[a], []
                found.append(columns(batch.slice(a, b - a)))
        yield from decide(found)

    def decide(found: list[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        if not found:
            return
        run = {name: np.concatenate([row[name] for row in found]) for name, _ in RUN + PLACE}
        order, opens = _first_copies(run)
        again = order[~opens]
        yield _places({name: run[name][again] for name in run}, np.ones(len(again), bool), None)
        first = order[opens]
        first = first[np.argsort(run["anchor"][first], kind="stable")]
        anchor = run["anchor"][first]
        bounds = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]])) if len(anchor) else [0]
        sizes = np.repeat(np.diff(bounds), np.diff(bounds))
        first, sizes = first[sizes > 1], sizes[sizes > 1]
        yield _places({name: run[name][first] for name in run}, np.zeros(len(first), bool), _fineness(sizes))

    schema = "doc bigint, version bigint, start bigint, count bigint, offset bigint, anchor bigint, settled boolean, fine int"
    return entries.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(T.releasing(meet), schema)


def _fineness(sizes: np.ndarray) -> np.ndarray:
    """Windows per piece for anchors of so many distinct runs; 0 leaves a run whole."""
    return np.where(sizes > VERY_FREQUENT, 1, np.where(sizes > FREQUENT, FINE, 0)).astype(np.int32)


def _places(run: dict[str, np.ndarray], settled: np.ndarray, fine: np.ndarray | None) -> pa.RecordBatch:
    columns = {name: run[name] for name in ("doc", "version", "start", "count", "offset")}
    columns["anchor"] = run["anchor"].view(np.int64)
    columns["settled"] = settled
    columns["fine"] = np.zeros(len(settled), np.int32) if fine is None else fine
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _reader(text: bytes, words: bool) -> Callable[[int, int], bytes]:
    """Units ``i`` to ``j`` of a text; words come back with one space between them."""
    if not words:
        return lambda i, j: text[i:j]
    found = text.split()
    return lambda i, j: b" ".join(found[i:j])


def _fine(start: int, count: int, offset: int, size: int, fine: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a run at fixed distances from its anchor: first window, windows, and the units all of them share.

    The shared units lie at the same place from the anchor in every document, so
    equal windows are cut alike.
    """
    anchor = start + offset
    while count:
        step = (anchor - start) // fine
        n = min(count, anchor - start - step * fine + 1)
        last = anchor - step * fine
        yield start, n, last, last - fine + 1 + size
        start, count = start + n, count - n


_SPAN = "doc bigint, version bigint, start bigint, count bigint"


def pieces(docs: DataFrame, places: DataFrame, window: Window) -> DataFrame:
    """The texts of the runs that go on, filed by anchor or, if that is frequent, by what a few windows share.

    Of the equal fine pieces it holds, a task sends the earliest; the others come back without text: they are settled.
    """
    columns = ["key", "doc", "version", "start", "count", "piece"]
    own = (
        places.where("NOT settled")
        .groupBy("doc", "version")
        .agg(F.collect_list(F.struct("start", "count", "offset", "anchor", "fine")).alias("runs"))
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows: list[tuple] = []
            sent: dict[tuple[int, bytes], int] = {}
            frame = frame.sort_values(["doc", "version"])
            for doc, version, text, runs in frame.itertuples(index=False):
                if len(rows) >= FOLDED_PIECES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, sent = [], {}
                read = _reader(text.encode(), window.words)
                for run in sorted(runs, key=lambda run: run["start"]):
                    start, count = run["start"], run["count"]
                    if not run["fine"]:
                        piece = read(start, start + count - 1 + window.size)
                        rows.append((run["anchor"], doc, version, start, count, piece))
                        continue
                    for first, n, a, b in _fine(start, count, run["offset"], window.size, run["fine"]):
                        key = xxhash.xxh3_64_intdigest(read(a, b)) - (1 << 63)
                        piece = read(first, first + n - 1 + window.size)
                        if sent.setdefault((key, piece), len(rows)) < len(rows):
                            key, piece = version, None
                        rows.append((key, doc, version, first, n, piece))
            yield pd.DataFrame(rows, columns=columns)

    joined = docs.join(own, ["doc", "version"]).select("doc", "version", "text", "runs")
    return joined.mapInPandas(T.releasing(cut), f"key bigint, {_SPAN}, piece binary")


def compare(found: DataFrame, window: Window, resolver: Resolver, buckets: int) -> DataFrame:
    """Windows of the pieces that an earlier piece holds as well.

    Equal pieces of different tasks are folded first, so the resolver gets each text of a key once.
    """

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame(columns=["key", "doc", "version", "start", "count", "piece"]), *frames])
        settled = frame["piece"].isna()
        yield frame.loc[settled, ["doc", "version", "start", "count"]]
        frame = frame[~settled].sort_values(["key", "doc", "version", "start"])
        again = frame.duplicated(["key", "piece"])
        yield frame.loc[again, ["doc", "version", "start", "count"]]
        frame = frame[~again]
        frame = frame[frame.duplicated("key", keep=False)]
        key = frame["key"].to_numpy()
        sizes = np.concatenate([[0], np.cumsum(frame["piece"].str.len().to_numpy(np.int64))])
        begin = 0
        for _, end in _groups(key):
            if sizes[end] - sizes[begin] >= UNIT_BYTES or end == len(key):
                unit = frame.iloc[begin:end]
                yield _repeated(unit, resolver(list(unit["piece"]), unit["count"].to_numpy(np.int64), window.size))
                begin = end

    return found.repartition(buckets, "key").mapInPandas(T.releasing(meet), _SPAN)


def _repeated(unit: pd.DataFrame, again: list[np.ndarray]) -> pd.DataFrame:
    """The spans of repeated windows in each piece."""
    counts = np.array([len(x) for x in again])
    flags = np.concatenate(again)
    within = np.arange(len(flags)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = np.concatenate([[False], flags[:-1]]) & (within > 0)
    after = np.concatenate([flags[1:], [False]]) & (within < np.repeat(counts, counts) - 1)
    owner = np.repeat(np.arange(len(unit)), counts)
    first, last = np.flatnonzero(flags & ~before), np.flatnonzero(flags & ~after)
    own = unit.iloc[owner[first]]
    return pd.DataFrame(
        {
            "doc": own["doc"].to_numpy(np.int64),
            "version": own["version"].to_numpy(np.int64),
            "start": own["start"].to_numpy(np.int64) + within[first],
            "count": last - first + 1,
        }
    )


def repeated_spans(docs: DataFrame, window: Window, resolver: Resolver) -> DataFrame:
    """Add ``_repeated`` to each document: the windows of its text that occur earlier, as (start, count).

    The table of runs is written to the shared folder, so a lost executor costs its own tasks only.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = keyed(docs)
    texts = keys.select(F.col("_doc").alias("doc"), F.col("_version").alias("version"), "text")
    path = scratch_path(spark, "passages")
    settle(runs(texts, window, buckets * FINER), buckets).write.parquet(path)
    places = spark.read.parquet(path)
    spans = places.where("settled").select("doc", "version", "start", "count")
    spans = spans.unionByName(compare(pieces(texts, places, window), window, resolver, buckets))
    spans = spans.groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
    spans = spans.agg(F.collect_list(F.struct("start", "count")).alias("_repeated"))
    return keys.join(spans, ["_doc", "_version"], "left").select(*docs.columns, "_repeated")


def removed(repeated: np.ndarray | None, size: int) -> list[tuple[int, int]]:
    """Maximal runs of units that the repeated windows of ``size`` units cover."""
    if repeated is None or not len(repeated):
        return []
    starts, counts = (np.array([window[k] for window in repeated]) for k in ("start", "count"))
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(starts + counts[order] - 1 + size)
    opens = np.concatenate([[True], starts[1:] > ends[:-1]])
    closes = np.append(opens[1:], True)
    return list(zip(starts[opens].tolist(), ends[closes].tolist(), strict=True))


def between(spans: list[tuple[int, int]], size: int) -> list[tuple[int, int]]:
    """What the removed spans leave of ``size`` units."""
    return list(zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), size], strict=True))
