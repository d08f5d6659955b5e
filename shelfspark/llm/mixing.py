"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.components import packed, unpacked
from shelfspark.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: A document is taken at most this often.
REPEATS = 3
BLOCK_WORDS = 100
#: Aim for the words of a shard; a large source has more shards, not larger ones.
SHARD_WORDS = 1_000_000


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats for each entry by the highest quotients votes / (2 * seats + 1); ties go to the first."""
    votes = np.asarray(votes, float)
    won = np.zeros(len(votes), np.int64)
    total, sure = votes.sum(), seats - len(votes) / 2
    if not seats or total <= 0:
        return won
    if sure > 0:  # at this divisor rounding cannot hand out too many
        won = np.floor(votes * (sure / total) + 0.5).astype(np.int64)
    queue = [(-v / (2 * k + 1), i) for i, (v, k) in enumerate(zip(votes.tolist(), won.tolist(), strict=True))]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        i = queue[0][1]
        won[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * won[i] + 1), i))
    return won


#: Columns of the documents that decide the mix.
USED = ("doc_id", "source", "text")


def targets(sizes: np.ndarray, weights: np.ndarray, repeats: int = REPEATS) -> np.ndarray:
    """Share all words by weight; what exceeds ``repeats`` times a source's size goes to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    found, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        rest = sizes.sum() - found[~open_].sum()
        share = rest * weights / weights[open_].sum()
        full = open_ & (share > repeats * sizes)
        if not full.any():
            found[open_] = share[open_]
            break
        found[full] = repeats * sizes[full]
        open_ &= ~full
    return found


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    Sources in code-point order, null last, weigh ``weights`` in turn.  Each source gets
    blocks of ``BLOCK_WORDS`` words by apportionment of the targets, and so do its
    shards by their sizes.  A shard's documents, in an order seeded by ``seed``, are
    taken whole as often as its blocks allow, then block by block from the front.

    Adds ``size`` (words), ``source_size``, ``target`` and ``taken`` (words, repeats
    counted), in place of columns of those names.  A null or empty text has size 0 and
    is never taken.  Repeated rows are documents of their own.  One row per source
    passes the driver, as the weights are given per source.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "taken")
    sized = packed(docs, *USED).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    sources = sources.iloc[sorted(range(len(sources)), key=lambda i: (sources.source[i] is None, sources.source[i] or ""))]
    sizes = sources["source_size"].to_numpy(float)
    target = targets(sizes, np.resize(weights, len(sources)))
    blocks = apportion(target, round(target.sum() / BLOCK_WORDS))
    shards = np.maximum(1, np.ceil(sizes / SHARD_WORDS))
    known = spark.createDataFrame(
        [
            (i, name, int(size), float(goal), int(n), int(k))
            for i, (name, size, goal, n, k) in enumerate(
                zip(sources["source"], sizes, target, blocks, shards, strict=True)
            )
        ],
        "source_no int, source_name string, source_size long, target double, blocks long, shards long",
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    placed = (
        sized.join(F.broadcast(known), sized["source"].eqNullSafe(known["source_name"]))
        .withColumns({"draw": draw, "shard": F.pmod(draw, "shards")})
        .drop("source_name", "shards")
    )

    def share(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        return shards.assign(quota=apportion(shards["size"], shards["blocks"].iloc[0]))[["source_no", "shard", "size", "quota"]]

    quotas = (
        placed.groupBy("source_no", "shard", "blocks")
        .agg(F.sum("size").alias("size"))
        .groupBy("source_no")
        .applyInPandas(share, "source_no int, shard long, size long, quota long")
        .withColumn("words", F.least(F.col("quota") * BLOCK_WORDS, F.col("size") * REPEATS))
        .selectExpr("source_no", "shard", "words div greatest(size, 1) AS whole", "words % greatest(size, 1) AS rest")
    )
    return (
        placed.join(quotas, ["source_no", "shard"])
        .withColumn("before", F.expr("sum(size) OVER (PARTITION BY source_no, shard ORDER BY draw, doc_id ROWS UNBOUNDED PRECEDING) - size"))
        .withColumn("taken", F.expr("whole * size + greatest(0, least(size, rest - before))"))
        .select(*unpacked(docs.columns, *USED), "size", "source_size", "target", "taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 1) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut to the words that remain."""
    mixed = mix_sources(packed(docs, *USED), weights, seed).where("taken > 0")
    copies = mixed.withColumn("copy", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
    left = copies.withColumn("left", F.expr("least(size, taken - copy * size)").cast("int"))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("left"))
    text = F.when(F.col("left") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("text"))
    return left.withColumn("text", text).select(*unpacked(docs.columns, *USED))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the mix of all sources takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
