"""Remove word passages that the corpus holds earlier, located by phrase automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import texts as T
from shelfspark.llm.passages import Window, between, removed, repeated_spans
from shelfspark.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 10


def located_phrases(pieces: list[bytes], counts: np.ndarray, size: int) -> list[np.ndarray]:
    """For each piece, which of its first ``count`` windows an earlier piece of the list holds as well.

    Windows whose hash recurs are compiled into one automaton over word numbers;
    streaming all pieces through it, in order, locates every exact occurrence.
    """
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(word, len(numbers)) for word in piece.split(b" ")] for piece in pieces]
    ends = np.cumsum([len(row) for row in words])
    values = np.concatenate([np.array(row, np.uint64) for row in words])
    hashes = T.Hasher(T.mix(values + np.uint64(1))).grams(size)
    starts = np.concatenate([np.arange(n) + end - len(row) for row, end, n in zip(words, ends, counts, strict=True)])
    _, first, found = np.unique(hashes[starts], return_index=True, return_counts=True)
    again = [np.zeros(n, bool) for n in counts]
    recurring = starts[first[found > 1]]
    if not len(recurring):
        return again
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for k, start in enumerate(recurring.tolist()):
        automaton.add_word(tuple(values[start : start + size].tolist()), k)
    automaton.make_automaton()
    holder = [-1] * len(recurring)
    for i, row in enumerate(words):
        for end, phrase in automaton.iter(tuple(row)):
            if holder[phrase] < 0:
                holder[phrase] = i
            elif holder[phrase] != i:
                again[i][end - size + 1] = True
    return again


def remove_repeated_words(docs: DataFrame, size: int = WINDOW_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """Cut every word that lies in a passage of ``size`` words that also starts earlier.

    Words are taken unchanged; null texts have none, passages never cross documents
    and are judged on the input.  Copies of a run of text are settled when they meet;
    what else shares an anchor is located by phrase automata.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words
    with one space between them).  One row per input row: an empty table gives an
    empty result, a text of fewer words than a passage keeps them all, and repeated
    rows with equal id and text count as one document.
    """

    @F.pandas_udf("n_words bigint, n_removed bigint, kept binary")
    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, windows in zip(texts, repeated, strict=True):
            words = [] if text is None else text.encode().split()
            kept = [word for a, b in between(removed(windows, size), len(words)) for word in words[a:b]]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    found = repeated_spans(docs.select("doc_id", "text"), Window(size, gram, words=True), located_phrases)
    return found.select("doc_id", cut("text", "_repeated").alias("cut")).select("doc_id", "cut.*")


def deduplicated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as digests."""
    return remove_repeated_words(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )
