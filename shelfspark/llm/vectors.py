"""Near-duplicate vectors by a range join in a low-dimensional subspace.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart, and no farther apart in any
subspace.  So vectors are compared by their coordinates on a few main axes first; full
cosines in double precision decide on what remains.

The subspace is cut into cells, by the signs of the widest coordinates around their median, and
large cells into chunks.  A vector is filed in one such *box* and visits others within its
range, which it finds by summing the squared distances to the medians it would have to
cross.  Of two boxes only one is visited by the other's vectors.  A vector is sent to few boxes
however many vectors there are, until all boxes are full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import components, stored
from shelfspark.sources.tables import read_table

#: Axes of the subspace.
AXES = 32
#: Vectors that fit the axes and the medians, about.
SAMPLE = 5000
#: Vectors that a cell has at least, and cells that a vector may reach, on average.
CELL = 4000
REACHED = 8
#: Vectors that a box has at most, about.
CHUNK = 200_000
#: Visiting and filed vectors that are compared at once.
VISITING = 512
FILED = 4096


class Subspace:
    """The main axes of a sample, and the boxes of vectors along them."""

    def __init__(self, sample: np.ndarray, count: int, cosine: float, chunk: int = CHUNK):
        self.axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :AXES]
        turned = sample @ self.axes
        self.medians = np.median(turned, axis=0)
        self.cosine = cosine
        self.reach = (2 - 2 * cosine) * (1 + 1e-9) + 1e-12  # room for rounding
        self.bits = 0
        while self.bits < len(self.medians) and CELL << self.bits + 1 <= count:
            self.bits += 1
            if len(self.searched(turned)[0]) > REACHED * len(turned):
                self.bits -= 1
                break
        sizes = np.bincount(self.cells(turned)[0], minlength=1 << self.bits) * (count / len(sample))
        self.chunks = np.maximum(1, np.ceil(sizes / chunk)).astype(np.int64)
        self.firsts = np.cumsum(self.chunks) - self.chunks

    def cells(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own cell, and the squared distance to the median on each axis that cuts cells."""
        gap = turned[:, : self.bits] - self.medians[: self.bits]
        return (gap > 0) @ (1 << np.arange(self.bits)), gap**2

    def searched(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows, and for each a cell within its range, until all such cells are listed."""
        own, gaps = self.cells(turned)
        rows, cells, spent = np.arange(len(own)), own, np.zeros(len(own))
        for axis in range(gaps.shape[1]):  # cross the axis or don't, within the budget
            cost = spent + gaps[rows, axis]
            within = cost <= self.reach
            rows = np.concatenate([rows, rows[within]])
            cells = np.concatenate([cells, cells[within] ^ (1 << axis)])
            spent = np.concatenate([spent, cost[within]])
        return rows, cells

    def boxes(self, vectors: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The box that each unit vector is filed in, then rows and the boxes that they visit."""
        turned = vectors @ self.axes
        cells = self.cells(turned)[0]
        own = self.firsts[cells] + (T.mix(keys.astype(np.uint64)) % self.chunks[cells].astype(np.uint64)).astype(np.int64)
        rows, cells = self.searched(turned)
        times = self.chunks[cells]
        rows = np.repeat(rows, times)
        boxes = np.arange(len(rows)) + np.repeat(self.firsts[cells] - np.cumsum(times) + times, times)
        # of two boxes one visits the other, and every box about half of the others
        visits = (boxes != own[rows]) & ((boxes > own[rows]) ^ ((boxes + own[rows]) % 2 == 1))
        return own, rows[visits], boxes[visits]

    def lifted(self, vectors: np.ndarray, visiting: bool) -> np.ndarray:
        """Rows whose products are minus half the squared distances in the subspace, in single precision."""
        part = vectors @ self.axes
        half, one = -(part**2).sum(1, keepdims=True) / 2, np.ones((len(part), 1))
        return np.hstack([part, half, one] if visiting else [part, one, half]).astype(np.float32)


def unit_rows(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    return _unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spanning_links(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the marked pairs of ``near`` connect."""
    labels, others = np.minimum(rows, np.where(near, columns, rows[:, None]).min(1)), columns
    while True:
        others = np.minimum(others, np.where(near, labels[:, None], others).min(0))
        lower = np.minimum(labels, np.where(near, others, labels[:, None]).min(1))
        if (lower == labels).all():
            break
        labels = lower
    ids, least = np.concatenate([rows, columns]), np.concatenate([labels, others])
    return ids[ids != least], least[ids != least]


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that can link: ``key``, ``id`` (the smallest), ``weight`` (rows) and ``embedding``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.abs(x))
    good = vectors.where(finite & (length > 0) & F.col("vec_id").isNotNull())
    distinct = good.groupBy("embedding").agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("weight"))
    return distinct.withColumn("key", F.monotonically_increasing_id())


def _linked(distinct: DataFrame, count: int, cosine: float, chunk: int) -> DataFrame:
    """Links among ``count`` distinct vectors of one length: ids ``a``, ``b`` that connect them, and ``links`` per ``key``."""
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / count)
    sample = distinct.where(part | (F.lit(count) < SAMPLE)).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        sample = distinct.limit(1).select("embedding").toArrow()["embedding"].combine_chunks()
    space = Subspace(unit_rows(sample), count, cosine, chunk)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rows, boxes = space.boxes(unit_rows(batch.column("embedding")), batch.column("key").to_numpy())
            for filed, at, box in ((True, np.arange(len(own)), own), (False, rows, boxes)):
                for i in range(0, len(at), 10_000):
                    taken = batch.take(pa.array(at[i : i + 10_000]))
                    columns = [pa.array(box[i : i + 10_000]), pa.array(np.full(len(taken), filed)), *taken.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["box", "filed", *batch.schema.names])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, arriving, filed = None, [], []
        for box, is_filed, rows in chain(_stretches(batches), [(None, False, None)]):
            if arriving and (box != here or not is_filed):  # the box has all its vectors
                filed, arriving = [block for some in arriving for block in _blocks(space, some, FILED, False)], []
                for block in filed:
                    for i in range(0, len(block[0]), VISITING):
                        some = [column[i : i + VISITING] for column in block[:4]]
                        yield from _links(space, [*some, space.lifted(_unit(some[3]), True)], filed, True)
            if box != here:
                here, filed = box, []
            if is_filed:
                arriving.append(rows)
            elif filed:
                for block in _blocks(space, rows, VISITING, True):
                    yield from _links(space, block, filed, False)

    kind = distinct.schema["embedding"].dataType.simpleString()
    schema = f"box bigint, filed boolean, key bigint, id bigint, weight bigint, embedding {kind}"
    dealt = distinct.select("key", "id", "weight", "embedding").mapInArrow(deal, schema)
    dealt = dealt.repartitionById(int(space.chunks.sum()), F.col("box").cast("int")).sortWithinPartitions("box", F.desc("filed"))
    return stored(dealt.mapInArrow(search, "key bigint, links bigint, a bigint, b bigint"), "links")


def near_vectors(vectors: DataFrame, cosine: float = 0.95, chunk: int = CHUNK) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what links connect.

    ``vectors`` has ``vec_id`` and ``embedding``.  Returns per row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable) and ``kept`` (whether that is its own).  Only vectors of one length
    link.  A vector that is null, zero, or holds a null or non-finite component links
    with nothing, and neither does a row without an id.  Of different vectors under one id
    each has its own links, and they share a group.  A task holds about ``chunk`` vectors at most.
    """
    vectors = vectors.select("vec_id", "embedding")
    distinct = stored(_usable(vectors), "vectors")
    length = F.size("embedding").alias("length")
    found = vectors.sparkSession.createDataFrame([], "key bigint, links bigint, a bigint, b bigint")
    for n, count in distinct.groupBy(length).count().where("count > 1").collect():
        found = found.unionByName(_linked(distinct.where(F.size("embedding") == n), count, cosine, chunk))
    links = found.where("key IS NOT NULL").groupBy("key").agg(F.sum("links").alias("links"))
    rows = stored(vectors.join(distinct, "embedding", "left").select("vec_id", "key", "id", "weight"), "rows")
    copies = rows.selectExpr("vec_id AS a", "id AS b").where("a <> b").distinct()
    groups = components(found.where("b IS NOT NULL").select("a", "b").unionByName(copies))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    n_links = F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    return (
        rows.drop("id")
        .join(links, "key", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.when(F.col("vec_id").isNull(), 0).otherwise(n_links).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Rows of one box that are all filed in it or all visit it."""
    for batch in batches:
        box, filed = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("box", "filed"))
        cuts = np.flatnonzero((box[1:] != box[:-1]) | (filed[1:] != filed[:-1])) + 1
        for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), len(box)], strict=True):
            if i < j:
                yield int(box[i]), bool(filed[i]), batch.slice(i, j - i)


def _blocks(space: Subspace, rows: pa.RecordBatch, size: int, visiting: bool) -> Iterator[list[np.ndarray]]:
    """Keys, ids, weights, vectors and their place in the subspace, for ``size`` rows at a time."""
    for i in range(0, rows.num_rows, size):
        some = rows.slice(i, size)
        vectors = some.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(some.num_rows, -1)
        yield [*(some.column(name).to_numpy() for name in ("key", "id", "weight")), vectors, space.lifted(_unit(vectors), visiting)]


def _links(space: Subspace, one: list[np.ndarray], filed: list[list[np.ndarray]], inside: bool) -> Iterator[pa.RecordBatch]:
    """How many rows each vector links to between ``one`` and ``filed``, and links that connect them.

    ``inside`` a box, ``one`` is part of ``filed``, and only its own links are counted.
    """
    for two in filed:
        rough = one[4] @ two[4].T
        limit = np.float32(-space.reach / 2 - 1e-5)
        if rough.max() < limit:
            continue
        near = rough >= limit
        some, others = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        near = _unit(one[3][some]) @ _unit(two[3][others]).T >= space.cosine
        near &= one[1][some][:, None] != two[1][others]
        linked, partners = near.any(1), near.any(0)
        if linked.any():
            near, some, others = near[np.ix_(linked, partners)], some[linked], others[partners]
            yield _found(one[0][some], near @ two[2][others])
            if not inside:
                yield _found(two[0][others], one[2][some] @ near)
            yield _found(None, None, *spanning_links(near, one[1][some], two[1][others]))


def _found(keys: np.ndarray | None, links: np.ndarray | None, a: np.ndarray | None = None, b: np.ndarray | None = None) -> pa.RecordBatch:
    size = len(a if keys is None else keys)
    columns = [pa.nulls(size, pa.int64()) if column is None else pa.array(column) for column in (keys, links, a, b)]
    return pa.RecordBatch.from_arrays(columns, ["key", "links", "a", "b"])


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
