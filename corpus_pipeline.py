"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes what the one before it kept, and all but the last return the
columns of ``documents``. ``run`` applies them in order; an orchestrator can
also run ``STAGES`` one by one, since every stage only needs a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import exact_dedup, language, mixing, packing, simhash
from tessera.session import materialize, read_table, run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit no language clearly."""
    return language.in_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.without_near_copies(docs, shingle=3, radius=2)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents, with their token ids, in sequences of 4096 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mixture", source_mixture),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored below the session's shared folder."""
    docs, work = read_table(spark, folder, "documents"), run_dir(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), f"{work}/{number}-{name.replace(' ', '-')}")
    return docs
