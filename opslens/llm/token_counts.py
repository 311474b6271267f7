"""Token counts of whole texts, without shuffling a single word.

Lookups have two tiers.  Lengths of the corpus's most frequent words are worked out once and
broadcast as one small table; words it lacks are encoded by the worker that meets them and
kept in its cache.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.chunks import ChunkEncoder
from opslens.llm.texts import derive, id_and_text, kept_by_worker


def frequent_words(texts: DataFrame, most: int) -> list[str]:
    """About the ``most`` most frequent words of all texts.

    Each task sums its words up in a sketch of fixed size; sketches are merged in groups
    first, so that no task has to read those of all others.
    """
    words = texts.select(
        F.spark_partition_id().alias("part"), F.explode(F.split("text", "[ \n]")).alias("word")
    ).where("word != ''")
    merged = (
        words.groupBy(F.expr("part div 256").alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(word, {4 * most})").alias("sketch"))
        .groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))  # no row if there is no word
        .select(F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top"))
    )
    return [x["item"] for row in merged.collect() for x in row["top"]]


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, frequent: int = 10_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_path`` names a tokenizers file; only the driver reads it.  Counts are those of
    the library without added special tokens, padding or truncation; special strings inside a
    text count as the file says.  A null or empty text has 0 tokens.  Repeated rows give
    repeated results, an empty table an empty one, and a null id stays null.
    """
    texts = id_and_text(docs, id_col, text_col)
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = file.read()
    words = [f" {w}" for w in frequent_words(texts, frequent)]
    lengths = {w: sum(x) for w, x in zip(words, ChunkEncoder(vocabulary, len).encode(words), strict=True)}
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, lengths))

    def count(found: list[str]) -> list[tuple[int, bool]]:
        encoder = kept_by_worker(
            ("lengths", hash(sent.value[0]), len(sent.value[1])), lambda: ChunkEncoder(sent.value[0], len, sent.value[1])
        )
        tokens = [sum(x) for x in encoder.encode(found)]
        return [(n, n > limit) for n in tokens]

    return derive(texts.withColumn("n_bytes", F.octet_length("text").cast("long")), count, "n_tokens long, over_limit boolean")
