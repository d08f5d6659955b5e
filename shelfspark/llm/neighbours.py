"""Nearest neighbours by inner product, searched in the order of a few random projections.

One more component makes all vectors equally long, so the largest inner product is the
smallest distance.  Normally distributed projections are stable: the squared distance of
two projected vectors, divided by that of the vectors themselves, follows a chi-square
distribution with as many degrees of freedom as there are projections.

A kd-tree cuts the projected space into cells.  A query visits cells from the nearest
on and verifies the vectors in them by their full inner products.  It stops once the next
cell is so far that a neighbour better than the last one kept would lie nearer with a
probability of ``CONFIDENCE``.  All queries advance together, a few cells a pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import stored
from shelfspark.sources.tables import read_table

PROJECTIONS = 8
CONFIDENCE = 0.95
#: Vectors that place the cuts of the tree, about.  All vectors are indexed.
SAMPLE = 20_000
#: Aim for the vectors of a cell; twice as many are searched together at most, and by so many queries at once.
CELL = 4000
SEARCHED_BY = 256
#: Cells that a query has visited after each pass, as far as the test asks for them; the last pass visits the rest.
PASSES = (1, 8, None)


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with probability ``share``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        half = (low + high) / 4
        above = math.exp(-half) * sum(half**i / math.factorial(i) for i in range(degrees // 2))
        low, high = (2 * half, high) if 1 - above < share else (low, 2 * half)
    return high


class Tree:
    """Cells of a projected space: halves at the median of the widest axis, halved again ``depth`` times."""

    def __init__(self, sample: np.ndarray, depth: int):
        axes = sample.shape[1]
        self.depth = depth
        self.axis, self.cut = np.zeros(2**depth, np.int64), np.zeros(2**depth)
        self.low, self.high = np.full((2 ** (depth + 1), axes), -np.inf), np.full((2 ** (depth + 1), axes), np.inf)
        parts = {1: sample}
        for node in range(1, 2**depth):
            part = parts.pop(node)
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            for child in (2 * node, 2 * node + 1):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = cut
            above = part[:, axis] > cut
            parts[2 * node], parts[2 * node + 1] = part[~above], part[above]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        node = np.ones(len(rows), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (rows[np.arange(len(rows)), self.axis[node]] > self.cut[node])
        return node - 2**self.depth

    def squares(self, rows: np.ndarray) -> np.ndarray:
        """Squared distance from every row to every cell."""
        total = np.zeros((len(rows), 2**self.depth))
        low, high = self.low[2**self.depth :], self.high[2**self.depth :]
        for axis in range(rows.shape[1]):
            at = rows[:, axis, None]
            total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
        return total


def padded_rows(column: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` components in double precision; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    rows = np.zeros((len(sizes), dims))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rows[owner, np.arange(len(values)) - (np.cumsum(sizes) - sizes)[owner]] = values
    return rows


def best_products(
    queries: np.ndarray, own: np.ndarray, floor: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of largest product with each query, if at least its ``floor``: query, row and product.

    Rows with the query's own id are left out, and equal products go to smaller ids.  A fast
    product finds the candidates; one that adds in a fixed order, so that equal rows score equally, decides.
    """
    rough = queries @ rows.T
    rough[own[:, None] == ids] = -np.inf
    least = floor
    if len(ids) > k:
        least = np.maximum(least, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    room = 1e-11 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    query, row = np.nonzero((rough >= (least - room)[:, None]) & (rough > -np.inf))
    score = (queries[query] * rows[row]).sum(1)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], score[place < k]


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: ``id`` and ``embedding``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    good = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    return vectors.where(good).select(F.col("vec_id").cast("long").alias("id"), "embedding")


def _candidates(vectors: DataFrame, k: int) -> DataFrame:
    """Usable rows, each once; of equal vectors those with the ``k`` + 1 smallest ids, as no list can hold more."""
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("id"))
    return _usable(vectors).withColumn("rank", rank).where(F.col("rank") <= k + 1).select("id", "embedding").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Pieces of sorted batches that have one ``place`` and one ``filed``."""
    for batch in batches:
        place = batch.column("place").to_numpy(zero_copy_only=False)
        filed = batch.column("filed").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((place[1:] != place[:-1]) | (filed[1:] != filed[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(place)], strict=True):
            if a < b:
                yield int(place[a]), bool(filed[a]), batch.slice(a, b - a)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, cell_size: int = CELL) -> DataFrame:
    """For each query the ``k`` vectors of largest inner product found, other than those with its own id.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller id; fewer than ``k``
    if there are no more.  Rows take no part if their vector is null, zero or holds a null or
    non-finite component, or if they have no id.  Repeated rows count once; different
    vectors under one id count each, also as queries.  A vector shorter than others counts as if
    it ended in zeros.  Empty tables give an empty result.  ``cell_size`` is the aim for the
    vectors of a cell, and changes the cost more than the result.
    """
    spark = vectors.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    rows = stored(_candidates(vectors, k), "candidates")
    asked = _usable(queries).distinct().withColumn("version", F.xxhash64("embedding"))
    asked = stored(asked.withColumn("embedding", F.col("embedding").cast(kind)), "queries")
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, dims, longest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(square)).first()
    dims = max(dims or 1, asked.agg(F.max(F.size("embedding"))).first()[0] or 1)
    longest = longest or 0.0
    turn = np.random.default_rng(11).normal(size=(dims + 1, PROJECTIONS))

    def projected(column: pa.Array) -> np.ndarray:
        whole = padded_rows(column, dims)
        return np.column_stack([whole, np.sqrt(np.maximum(longest - (whole**2).sum(1), 0))]) @ turn

    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= (1 << 30) * min(1.0, SAMPLE / max(1, count))
    sample = rows.where(part).select("embedding").toArrow()["embedding"].combine_chunks()
    depth = int(math.log2(max(1, min(count / cell_size, len(sample) / 8))))
    tree = Tree(projected(sample), depth)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(tree.cells(projected(batch.column("embedding"))))], ["cell"])

    # A large cell has several places, each with a part of its vectors; there are at most SAMPLE / 8 cells.
    chunks = np.zeros(2**depth, np.int64)
    for cell, size in rows.select("embedding").mapInArrow(cells, "cell bigint").groupBy("cell").count().collect():
        chunks[cell] = -(-size // (2 * cell_size))
    bases = np.cumsum(chunks) - chunks

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, ids = tree.cells(projected(batch.column("embedding"))), batch.column("id").to_numpy()
            place = bases[cell] + (T.mix(ids.astype(np.uint64)) % chunks[cell].astype(np.uint64)).astype(np.int64)
            yield batch.append_column("place", pa.array(place))

    filed = rows.mapInArrow(file, f"id bigint, embedding {kind}, place bigint").selectExpr(
        "place", "true AS filed", "id", "0L AS version", "CAST(NULL AS double) AS least", "embedding"
    )
    reach = chi_square_quantile(CONFIDENCE, PROJECTIONS)

    def visits(first: int, last: int | None) -> DataFrame:
        """Queries at the places of their ``first`` to ``last`` nearest cells, as far as the test asks for them."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
                whole = padded_rows(batch.column("embedding"), dims)
                least = batch.column("least").fill_null(-np.inf).to_numpy()
                away = tree.squares(whole @ turn[:-1])
                order = np.argsort(away, axis=1, kind="stable")[:, first:last]
                last_kept = longest + (whole**2).sum(1) - 2 * least  # its squared distance
                row, place = np.nonzero(np.take_along_axis(away, order, 1) <= (last_kept * reach)[:, None])
                cell = order[row, place]
                each = chunks[cell]
                places = np.repeat(bases[cell] - np.cumsum(each) + each, each) + np.arange(each.sum())
                for i in range(0, len(places), 10_000):
                    taken = batch.take(pa.array(np.repeat(row, each)[i : i + 10_000]))
                    yield taken.append_column("place", pa.array(places[i : i + 10_000]))

        known = asked.withColumn("least", F.lit(None).cast("double"))
        if best is not None:
            last_kept = best.where(F.col("rank") == k).selectExpr("query_id AS id", "version", "score AS least")
            known = asked.join(last_kept, ["id", "version"], "left")
        known = known.select("id", "version", "least", "embedding")
        dealt = known.mapInArrow(deal, f"id bigint, version bigint, least double, embedding {kind}, place bigint")
        return stored(dealt.selectExpr("place", "false AS filed", "id", "version", "least", "embedding"), "visits")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, parts, own, ids = None, [], None, None
        for place, is_filed, piece in _groups(batches):
            if place != here:
                here, parts, own = place, [], None
            if is_filed:
                parts.append(piece)
                continue
            if own is None and parts:
                table = pa.Table.from_batches(parts).combine_chunks()
                own, ids = padded_rows(table["embedding"].combine_chunks(), dims), table["id"].to_numpy()
            if own is None:
                continue
            for i in range(0, piece.num_rows, SEARCHED_BY):
                asking = piece.slice(i, SEARCHED_BY)
                names = asking.column("id").to_numpy()
                least = asking.column("least").fill_null(-np.inf).to_numpy()
                query, row, score = best_products(padded_rows(asking.column("embedding"), dims), names, least, own, ids, k)
                version = asking.column("version").to_numpy()[query]
                columns = [pa.array(names[query]), pa.array(version), pa.array(ids[row]), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "version", "vec_id", "score"])

    best = None
    order = Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    for first, last in zip((0, *PASSES), PASSES, strict=False):
        visiting = visits(first, last)
        if best is not None and visiting.isEmpty():
            break
        both = filed.unionByName(visiting).repartition(buckets, "place").sortWithinPartitions("place", F.desc("filed"))
        found = both.mapInArrow(search, "query_id bigint, version bigint, vec_id bigint, score double")
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "neighbours")
        if last is None or last >= 2**depth:
            break
    return best.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
