"""Language of each text by a bidirectional gated recurrent network over its bytes.

The network reads chunks of a text in both directions and gives every byte a
probability per language; a document's probabilities are the mean over its bytes.
It is trained with numpy by backpropagation through time on a bounded sample of
labelled passages, then sent to the tasks, which read every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelfspark.llm import texts as T
from shelfspark.sources.tables import read_table

CHUNK = 128
HIDDEN = 8
#: Labelled passages that training uses per language at most, about, and characters of each.
PASSAGES = 400
PASSAGE_CHARS = 1000
STEPS = 250
BATCH = 128
UNKNOWN = "und"


@dataclass
class Network:
    """Weights of both directions; gates are update, reset and candidate."""

    inputs: np.ndarray  # (2, 256, 3 * hidden), a row per byte value
    states: np.ndarray  # (2, hidden, 3 * hidden)
    outputs: np.ndarray  # (2, hidden, languages)
    bias: np.ndarray  # (languages,)

    @classmethod
    def new(cls, languages: int, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed).standard_normal
        return cls(
            (0.3 * draw((2, 256, 3 * HIDDEN))).astype(np.float32),
            (draw((2, HIDDEN, 3 * HIDDEN)) / np.sqrt(HIDDEN)).astype(np.float32),
            (0.1 * draw((2, HIDDEN, languages))).astype(np.float32),
            np.zeros(languages, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    def step(self, state: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, ...]:
        """One byte in each direction: the new state and what training needs of the gates."""
        fed = np.stack([self.inputs[0][chars[0]], self.inputs[1][chars[1]]])
        held = state @ self.states
        gates = fed[..., : 2 * HIDDEN] + held[..., : 2 * HIDDEN]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        inner = held[..., 2 * HIDDEN :]
        candidate = np.tanh(fed[..., 2 * HIDDEN :] + reset * inner)
        return candidate + update * (state - candidate), update, reset, inner, candidate

    def scores(self, chunks: np.ndarray) -> np.ndarray:
        """Probability of each language at every byte of ``chunks`` (chunk, byte, language)."""
        both = np.stack([chunks.T, chunks.T[::-1]])
        length, n = both.shape[1:]
        state = np.zeros((2, n, HIDDEN), np.float32)
        logits = np.zeros((length, n, len(self.bias)), np.float32) + self.bias
        for t in range(length):
            state = self.step(state, both[:, t])[0]
            out = state @ self.outputs
            logits[t] += out[0]
            logits[length - 1 - t] += out[1]
        return _softmax(logits).transpose(1, 0, 2)

    def gradients(self, chunks: np.ndarray, filled: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross entropy over all filled bytes."""
        both = np.stack([chunks.T, chunks.T[::-1]])
        length, n = both.shape[1:]
        states, kept = [np.zeros((2, n, HIDDEN), np.float32)], []
        for t in range(length):
            state, *gates = self.step(states[-1], both[:, t])
            states.append(state)
            kept.append(gates)
        seen = np.stack(states[1:])
        error = _softmax(seen[:, 0] @ self.outputs[0] + seen[::-1, 1] @ self.outputs[1] + self.bias)
        error[:, np.arange(n), language] -= 1
        error *= filled.T[..., None] / filled.sum()
        turned = np.stack([error, error[::-1]], 1)
        d_inputs, d_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        d_outputs = np.einsum("tdbh,tdbl->dhl", seen, turned)
        carried = np.zeros_like(states[0])
        fed = np.empty((length, 2, n, 3 * HIDDEN), np.float32)
        for t in reversed(range(length)):
            update, reset, inner, candidate = kept[t]
            carried = carried + turned[t] @ self.outputs.transpose(0, 2, 1)
            into = carried * (1 - update) * (1 - candidate**2)
            fed[t, ..., :HIDDEN] = carried * (states[t] - candidate) * update * (1 - update)
            fed[t, ..., HIDDEN : 2 * HIDDEN] = into * inner * reset * (1 - reset)
            fed[t, ..., 2 * HIDDEN :] = into
            held = fed[t].copy()
            held[..., 2 * HIDDEN :] *= reset
            d_states += states[t].transpose(0, 2, 1) @ held
            carried = carried * update + held @ self.states.transpose(0, 2, 1)
        for d in range(2):
            hot = np.argsort(both[d], axis=None, kind="stable")
            values, firsts = np.unique(both[d].ravel()[hot], return_index=True)
            d_inputs[d][values] = np.add.reduceat(fed[:, d].reshape(-1, 3 * HIDDEN)[hot], firsts)
        return [d_inputs, d_states, d_outputs, error.sum((0, 1))]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(-1, keepdims=True))
    return logits / logits.sum(-1, keepdims=True)


def train(passages: list[bytes], language: np.ndarray, languages: int, seed: int = 7) -> Network:
    """Fit a network by Adam on random chunks, each language drawn equally often."""
    network, rng = Network.new(languages, seed), np.random.default_rng(seed)
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    members = [np.flatnonzero(language == k) for k in range(languages)]
    for step in range(1, STEPS + 1):
        chosen = np.array([rng.choice(members[k % languages]) for k in range(BATCH)])
        chunks = np.zeros((BATCH, CHUNK), np.uint8)
        filled = np.zeros((BATCH, CHUNK), np.float32)
        for row, i in enumerate(chosen):
            at = rng.integers(max(1, len(passages[i]) - CHUNK // 2))
            part = np.frombuffer(passages[i][at : at + CHUNK], np.uint8)
            chunks[row, : len(part)] = part
            filled[row, : len(part)] = 1
        rate = 0.02 * min(1, 2 * (1 - step / (STEPS + 1)))
        for w, g, m, s in zip(
            network.weights(), network.gradients(chunks, filled, language[chosen]), mean, square, strict=True
        ):
            g = np.clip(g, -1, 1)
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return network


def labelled_sample(labelled: DataFrame) -> tuple[list[bytes], list[str]]:
    """About ``PASSAGES`` passages of each language, chosen by a hash of the text."""
    labelled = labelled.where("lang IS NOT NULL AND length(text) > 0").withColumn("hash", F.xxhash64("text"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, PASSAGES / n))))
    start = F.pmod("hash", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    rows = (
        labelled.where(F.pmod(F.shiftright("hash", 20), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
        .select("lang", F.substring("text", start, F.lit(PASSAGE_CHARS)).alias("text"))
        .orderBy("lang", "text")
        .collect()
    )
    return [row["text"].encode() for row in rows], [row["lang"] for row in rows]


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every whole text, learning from ``labelled`` (text, lang).

    Adds ``lang_pred``, one of the learned values, and ``score``, its mean
    probability over the text's bytes, in place of columns of those names.  A null text, or one without a letter, gives
    ``und`` and 0, and so does every text if no row is labelled.  Other columns pass
    through unchanged; repeated rows get equal predictions.
    """
    docs = docs.drop("lang_pred", "score")
    passages, names = labelled_sample(labelled)
    languages = sorted(set(names))
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = train(passages, np.array([languages.index(name) for name in names]), len(languages))
    values, text = pa.array(languages), docs.columns.index("text")
    schema = StructType(
        [*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.flat(batch.column(text))
            sizes = np.diff(offsets)
            pooled = np.zeros((len(sizes), len(languages)))
            owner = np.repeat(np.arange(len(sizes)), -(-sizes // CHUNK))
            within = np.arange(len(owner)) - np.searchsorted(owner, owner)
            starts, ends = offsets[owner] + within * CHUNK, offsets[owner + 1]
            for k in range(0, len(owner), 1024):
                places = starts[k : k + 1024, None] + np.arange(CHUNK)
                filled = places < ends[k : k + 1024, None]
                chunks = np.where(filled, data[np.minimum(places, len(data) - 1)], 0)
                sums = np.einsum("btl,bt->bl", network.scores(chunks), filled.astype(np.float32))
                np.add.at(pooled, owner[k : k + 1024], sums)
            pooled /= np.maximum(sizes, 1)[:, None]
            best = pooled.argmax(1)
            score = np.minimum(pooled[np.arange(len(best)), best], 1.0)
            known = batch.columns[-1].to_numpy(zero_copy_only=False)
            names = pc.if_else(pa.array(known), values.take(pa.array(best)), UNKNOWN)
            columns = [*batch.columns[:-1], names, pa.array(np.where(known, score, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in schema])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("*", has_letter).mapInArrow(T.releasing(predict), schema)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by a checksum of the id, that training never sees.
    """
    docs = read_table(spark, sf_dir, "documents")
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4
    found = identify_language(docs.select("doc_id", "text"), docs.where(quarter != 2).select("text", "lang"))
    return found.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
