"""Token ids against the public tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm import bpe, token_files
from shelfspark.llm.texts import flat, releasing

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def texts():
    """Invented strings of letters, marks and unusual blanks, with very long and empty ones."""
    draw = random.Random(1)
    signs = "ab THe'sdl10²½  \u0085\x1c\t\n\r\x0b​　éÉñΣς中文😀́.,!?-<|>"
    found = ["".join(draw.choices(signs, k=draw.randrange(50))) for _ in range(1500)]
    return [*found, None, "", "a" * 4000, "ab" * 3000, " " * 2000 + "x", "<|endoftext|> it's"]


def test_byte_level_ids_and_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = bpe.Vocabulary(file.read()).ranks
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.decode_ids(bpe.encode_texts(frame, path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert bpe.encode_texts(frame.limit(0), path).count() == 0


def test_token_files_hold_the_library_ids_in_order(spark, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    frame = spark.createDataFrame([(1000 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    token_files.write_token_files(token_files.tokenize(frame, path), str(tmp_path / "tokens"))
    start = 0
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[1000 - row["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert row["start"] == start and np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_a_word_is_encoded_once_whatever_follows_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        encoder = token_files.WordEncoder(file.read())
    data, offsets = flat(pa.array(["word Word, word\n word", "word"]))
    assert len(list(encoder.encode(data, offsets, 2))) == 1
    assert sorted(encoder.known) == [b",", b"word"]


def test_documents_are_packed_once(spark, tmp_path):
    """The ids are read to count them and to pack them, and never to place the documents."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def ids(doc):
        read.add(1)
        return np.array([doc, 2], "<u4").tobytes()

    tokens = spark.range(500).select(F.col("id").alias("doc"), F.lit(0).cast("long").alias("version"), ids("id").alias("ids"))
    token_files.write_token_files(tokens, str(tmp_path / "tokens"))
    assert read.value == 1000
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    assert [(row["doc_id"], row["start"]) for row in rows] == [(i, 2 * i) for i in range(500)]


def test_code_lengths_are_a_full_prefix_code_within_the_limit():
    draw = np.random.default_rng(3)
    for counts in (draw.zipf(1.2, 300), 2 ** np.arange(40), np.array([5, 0, 0, 9]), np.array([0, 3])):
        lengths = token_files.code_lengths(counts)
        used = lengths[lengths > 0]
        assert ((counts > 0) == (lengths > 0)).all() and used.max() <= token_files.MOST_BITS
        assert len(used) == 1 or (2.0**-used).sum() == 1


def test_a_finished_task_holds_no_freed_memory():
    def held() -> int:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def task(batches):
        for size in batches:
            blocks = [bytes(size) for _ in range(200_000)]
            kept.append(blocks[-1])  # lies above all that is freed
            yield len(blocks)

    kept, before = [], held()
    assert list(releasing(task)(iter([1000]))) == [200_000]
    assert held() - before < 50_000_000
