"""Document quality from text evidence and the record of its site, by hierarchical empirical Bayes.

A logistic model scores the text.  Sites are judged by the mean score of their documents:
a host's share of good documents is shrunk toward the corpus, a path's toward its host,
the more so the fewer documents it has.  A document's final odds are those of its text,
moved by how far its path stands from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.components import stored
from shelfspark.sources.tables import read_table

#: Labelled documents that the text model learns from, about, at most.
LABELLED = 8000
BUCKETS = 1 << 16
#: Words must stand out this much (chi squared) to enter the model, and at most so many do.
STANDS_OUT = 12.0
MOST_WORDS = 500
#: Documents' worth of trust in the level above a path and above a host.
HOST_PRIOR, PATH_PRIOR = 200.0, 50.0

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 0x20
_KIND = np.zeros((256, 3))
_KIND[[i for i in range(33, 127) if not chr(i).isalnum()], 0] = 1
_KIND[48:58, 1] = 1
_KIND[65:91, 2] = 1


def features(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text a few measures of its form, and the distinct buckets of its words."""
    data, offsets = T.flat(column)
    form, words = np.zeros((len(column), 6)), []
    for i, j in T.slices(offsets, 1 << 18):
        part, own = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        plain = _LETTERS[part]
        starts, ends, firsts = T.word_spans(plain, own)
        hashes = T.word_hashes(plain, starts, ends)
        raw = T.word_spans(part, own)[2]
        for k in range(i, j):
            text, found = part[own[k - i] : own[k - i + 1]], hashes[firsts[k - i] : firsts[k - i + 1]]
            size, distinct = max(1, len(text)), np.unique(found)
            n_raw = max(1, raw[k - i + 1] - raw[k - i])
            kinds = np.bincount(text, minlength=256) @ _KIND / size
            form[k] = [*kinds, len(distinct) / max(1, len(found)) ** 0.8, np.log1p(len(found)), len(found) / n_raw]
            words.append(np.unique(distinct % np.uint64(BUCKETS)).astype(np.int64))
    return form, words


@dataclass
class TextModel:
    """Logistic weights of the measures and of the words that stand out."""

    means: np.ndarray
    scales: np.ndarray
    places: np.ndarray  # column of each word bucket, or -1
    weights: np.ndarray

    def matrix(self, form: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        width = form.shape[1]
        rows = np.zeros((len(form), 2 * width + 1 + int(self.places.max(initial=-1)) + 1))
        scaled = np.clip((form - self.means) / self.scales, -6, 6)
        rows[:, 0], rows[:, 1 : width + 1], rows[:, width + 1 : 2 * width + 1] = 1, scaled, scaled**2 / 6
        for row, own in zip(rows, words, strict=True):
            at = self.places[own]
            row[2 * width + 1 + at[at >= 0]] = 1
        return rows

    def score(self, form: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.matrix(form, words) @ self.weights, -12, 12)))


def fit(form: np.ndarray, words: list[np.ndarray], labels: np.ndarray) -> TextModel:
    """Choose words by chi squared, then fit by Newton's method with a ridge."""
    found = np.concatenate(words).astype(np.int64)
    weight = np.repeat(labels, [len(w) for w in words])
    seen, good = (np.bincount(found, w, BUCKETS) for w in (np.ones(len(found)), weight))
    share = labels.mean()
    spread = np.maximum(seen * share * (1 - share) * (1 - seen / len(labels)), 1e-9)
    chi = np.where(seen >= 3, (good - seen * share) ** 2 / spread, 0)
    chosen = np.argsort(-chi, kind="stable")[:MOST_WORDS]
    chosen = chosen[chi[chosen] > STANDS_OUT]
    places = np.full(BUCKETS, -1)
    places[chosen] = np.arange(len(chosen))
    model = TextModel(form.mean(0), form.std(0) + 1e-6, places, np.zeros(0))
    rows = model.matrix(form, words)
    weights, ridge = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -12, 12)))
        slope = rows.T @ (labels - p) - ridge @ weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    model.weights = weights
    return model


def _log_odds(share: Column) -> Column:
    share = F.least(F.greatest(share, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(share / (1 - share))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge whether each text is good, from its wording and the record of its ``host`` and ``path``.

    ``docs`` has ``doc_id``, ``text``, ``host`` and ``path``; ``labels`` has ``doc_id`` and ``good``
    (0 or 1) for some of them.  Returns ``doc_id``, ``evidence`` (the text's own probability),
    ``host_share`` and ``path_share`` (shrunk shares of good documents), ``score`` and ``kept``
    (score of at least ``threshold``).  Null hosts and paths are sites of their own.  A text without
    words scores 0.  Without labels of both kinds every other text gets 0.5.
    """
    spark = docs.sparkSession
    labels = labels.where("doc_id IS NOT NULL AND good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good"))
    total = labels.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (1 << 20) * min(1.0, LABELLED / max(1, total))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            form, words = features(batch.column("text"))
            columns = [batch.column("good"), pa.array(list(form)), pa.array(words, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["good", "form", "words"])

    sample = docs.select("doc_id", "text").join(labels.where(part), "doc_id").select(F.col("good").cast("int"), "text")
    sample = sample.mapInArrow(describe, "good int, form array<double>, words array<bigint>").toPandas()
    model = None
    if sample["good"].nunique() == 2:
        sample = sample.iloc[np.lexsort((sample["words"].str.len(), sample["form"].map(lambda x: x[4]), sample["good"]))]
        model = fit(np.stack(sample["form"]), list(sample["words"]), sample["good"].to_numpy(float))

    @F.pandas_udf("double")
    def evidence(text: pd.Series) -> pd.Series:
        form, words = features(pa.array(text, pa.string()))
        found = model.score(form, words) if model else np.full(len(form), 0.5)
        return pd.Series(np.where([len(w) > 0 for w in words], found, 0.0))

    scored = docs.select("doc_id", "host", "path", evidence("text").alias("evidence"))
    scored = stored(scored, "evidence")
    paths = scored.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    overall = hosts.agg(F.sum("host_good") / F.sum("host_n")).first()[0] or 0.5
    hosts = hosts.withColumn("host_share", (F.col("host_good") + HOST_PRIOR * overall) / (F.col("host_n") + HOST_PRIOR))
    hosts = hosts.withColumnRenamed("host", "its_host")
    sites = (
        paths.join(hosts, F.col("host").eqNullSafe(F.col("its_host")))
        .withColumn("path_share", (F.col("good") + PATH_PRIOR * F.col("host_share")) / (F.col("n") + PATH_PRIOR))
        .select("its_host", F.col("path").alias("its_path"), "host_share", "path_share")
    )
    joined = scored.join(sites, F.col("host").eqNullSafe(F.col("its_host")) & F.col("path").eqNullSafe(F.col("its_path")))
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("path_share")) - _log_odds(F.lit(float(overall)))
    score = F.when(F.col("evidence") == 0, 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return joined.select("doc_id", "evidence", "host_share", "path_share", score.alias("score")).withColumn(
        "kept", F.col("score") >= threshold
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document; good ones are labelled of quality and not toxic.  Its source is the host, its language the path."""
    docs = read_table(spark, sf_dir, "documents").selectExpr("doc_id", "text", "source AS host", "lang AS path")
    labels = read_table(spark, sf_dir, "labels").selectExpr("doc_id", "int(quality = 1 AND toxic = 0) AS good")
    return score_quality(docs, labels)
