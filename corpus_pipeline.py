"""From raw documents to packed training windows, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslens.llm import fertility, line_chunks, packing, simhash
from opslens.llm.jobs import read, vocabulary
from opslens.llm.texts import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return fertility.keep_good(docs, vocabulary("piece_bpe_32k.model"))


def drop_repeated_chunks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the multi-line chunks that an earlier one holds."""
    return line_chunks.remove_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, placed in training windows of 4096 tokens."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_chunks),
    ("near-duplicate removal", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each reads the stored result of the one before."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
