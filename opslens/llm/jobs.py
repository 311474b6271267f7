"""The text jobs over the tables in a folder, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.llm import (
    bpe, fertility, html_layout, infill, kneser_ney, languages, line_chunks, minhash, packing, simhash, token_counts, url_filter,
)

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words that, as a part of a host's name, give away link spam, gambling, drug sales and ad servers.
SPAM_NAMES = ("ads", "bets", "casino", "cheap", "free", "loans", "pills", "poker", "replica", "spam", "track", "tracker", "viagra")


def vocabulary(name: str) -> str:
    """Path of a public vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier document holds."""
    return line_chunks.remove_repeated_chunks(read(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of an edited version of it."""
    return minhash.compare_with_edits(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training windows of 4096."""
    return packing.pack(read(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_layout.extract_text(read(spark, folder, "pages"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every page's URL, from the rules above and the hosts whose names give spam away."""
    pages = read(spark, folder, "pages")
    hosts = pages.select(url_filter.host_and_path(F.col("url"))[0].alias("host")).distinct()
    spam = hosts.where(F.col("host").rlike(rf"(^|[.-])({'|'.join(SPAM_NAMES)})([.-]|$)"))
    return url_filter.judge_urls(pages, URL_RULES, spam)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, tokenizer measures and a verdict for every document."""
    return fertility.judge(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def counted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts.token_counts(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model that learns from four fifths of them."""
    return kneser_ney.score_texts(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rearranged for filling in its middle, and of the text restored from that."""
    moved = infill.fill_in_middle(read(spark, folder, "documents"))
    restored = infill.restore(moved.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles that learn from two thirds of them."""
    return languages.identify(read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
