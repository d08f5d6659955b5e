"""Connected components of a graph that is spread over the cluster, and helpers for frames of any columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import scratch_path


def stored(frame: DataFrame, purpose: str, rows_per_file: int = 0) -> DataFrame:
    """Write a frame to the shared folder and read it back: its plan ends there.

    ``rows_per_file`` keeps files of very large rows short, since a task that writes or reads one holds a hundred of them.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one struct, ``user_columns``, so that an operator's own columns can't clash with them."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("user_columns"))


def unpacked(columns: list[str], *used: str) -> list[Column]:
    """The ``columns`` that ``packed`` was given, in their order."""
    return [F.col(name) if name in used else F.col(f"user_columns.`{name}`") for name in columns]


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id``, ``component``.

    ``links`` has pairs ``a``, ``b``.  Each round hangs every id's larger neighbours,
    then every id's smaller ones, under its smallest neighbour, until all trees are
    stars.  The rounds needed grow with the logarithm of the longest path.  A round
    groups by the larger end or joins a minimum per id, so no task holds all
    neighbours of an id.
    """
    edges = links.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a <> b").distinct()
    edges = stored(edges, "links")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "least AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        hung = small.where("b <> least").selectExpr("b AS a", "least AS b")
        hung = hung.unionByName(least.selectExpr("a", "least AS b")).distinct()
        edges = stored(hung, "links")
        after = _fingerprint(edges)
        if after == before:
            roots = edges.selectExpr("b AS id", "b AS component").distinct()
            return edges.selectExpr("a AS id", "b AS component").unionByName(roots)
        before = after


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    return tuple(edges.selectExpr("count(*)", "bit_xor(xxhash64(a, b))", "bit_xor(xxhash64(b, a, 1))").first())
