"""Prepare a text corpus for training: language, near copies, repeated passages, mixture, tokens.

Each stage reads what the one before it wrote to the shared folder.  All but the last
return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe import encode_texts
from shelfspark.llm.components import stored
from shelfspark.llm.language import UNKNOWN, identify_language
from shelfspark.llm.minhash import near_duplicates
from shelfspark.llm.mixing import mixed_documents
from shelfspark.llm.substrings import without_repeats
from shelfspark.sources.tables import read_table

#: A text whose best language has less than this mean probability is in none of the known ones.
LEAST_SCORE = 0.4


def _measured(docs: DataFrame) -> DataFrame:
    """Keep ``n_chars`` true after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language; give unlabelled ones their language."""
    found = identify_language(docs, docs.select("text", "lang"))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of repeated rows."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that the corpus holds earlier."""
    return _measured(without_repeats(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as far as its weight allows; a document taken twice has two rows."""
    return _measured(mixed_documents(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mix with the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_strings", without_repeated_strings),
    ("source_mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir`` and return the encoded mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
