"""Removal of repeated multi-line chunks and paragraphs from a corpus.

Each text is cut into chunks of a few lines.  Where a chunk ends depends only on the hashes of
the lines around it, so a passage that many documents share is cut alike in all of them, even
if lines were added above it.  A line of 50 words or more, which is a paragraph without line
ends, is a chunk of its own.  A chunk that several documents hold stays in the one with the
smallest id and is removed from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A chunk ends after a line if the rolling hash of the last ``WINDOW`` lines is a multiple of ``DIVISOR``.
WINDOW, DIVISOR = 2, 2
LEAST_LINES, MOST_LINES = 2, 64
PARAGRAPH_WORDS = 50
MULTIPLIER, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def is_paragraph(line: str) -> bool:
    return line.count(" ") >= PARAGRAPH_WORDS - 1 and len(line.split()) >= PARAGRAPH_WORDS


def split_lines(text: str) -> list[str]:
    """Chunks of a text, each with the line ends it holds; joined, they give the text.

    Chunks have 2 to 64 lines, except for paragraphs, what stands before one, and the end of the text.
    """
    lines = text.split("\n")
    hashes = [xxhash.xxh3_64_intdigest(x.encode()) for x in lines]
    chunks, start, rolling = [], 0, 0
    gone = pow(MULTIPLIER, WINDOW, 1 << 64)
    for i, value in enumerate(hashes):
        rolling = (rolling * MULTIPLIER + value - (hashes[i - WINDOW] * gone if i >= WINDOW else 0)) & MASK
        size = i + 1 - start
        if is_paragraph(lines[i]):
            if size > 1:
                chunks.append("\n".join(lines[start:i]))
            chunks.append(lines[i])
            start = i + 1
        elif size >= LEAST_LINES and (rolling >> 32) % DIVISOR == 0 or size == MOST_LINES:
            chunks.append("\n".join(lines[start : i + 1]))
            start = i + 1
    if start < len(lines):
        chunks.append("\n".join(lines[start:]))
    return [x + "\n" for x in chunks[:-1]] + chunks[-1:]


def body_hash(chunk: str) -> int | None:
    """Hash of a chunk's lines as a signed long; None for short single lines and blank chunks, which always stay."""
    body = chunk.removesuffix("\n")
    if not body.strip() or "\n" not in body and not is_paragraph(body):
        return None
    return xxhash.xxh3_64_intdigest(body.encode()) - (1 << 63)


def _chunk_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Different multi-line chunks of each text; ``again`` tells that the text itself repeats one."""
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
            counts: dict[tuple[int, str], int] = {}
            for chunk in split_lines(text):
                if (hashed := body_hash(chunk)) is not None:
                    key = hashed, chunk.removesuffix("\n")
                    counts[key] = counts.get(key, 0) + 1
            rows += [(doc, hashed, chunk, n > 1) for (hashed, chunk), n in counts.items()]
        yield pd.DataFrame(rows, columns=["doc_id", "hash", "chunk", "again"])


def repeated_chunks(texts: DataFrame) -> DataFrame:
    """What to remove: ``doc_id`` and an array of (``hash``, ``keep_first``), for documents that lose something.

    Chunks are grouped by their hash and their text, which compares them byte by byte.  Hashes
    that two different chunks share are left alone.
    """
    chunks = texts.where("doc_id is not null and text is not null").mapInPandas(
        _chunk_rows, "doc_id long, hash long, chunk string, again boolean"
    )
    equal = chunks.groupBy("hash", "chunk").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.max("again").alias("again"))
    owners = (
        equal.groupBy("hash").agg(F.count("*").alias("chunks"), F.min("owner").alias("owner"), F.max("last").alias("last"), F.max("again").alias("again"))
        .where("chunks = 1 and (owner < last or again)").select("hash", "owner")
    )
    found = chunks.select("doc_id", "hash", "again").join(owners, "hash").where("doc_id != owner or again")
    return found.groupBy("doc_id").agg(
        F.collect_set(F.struct("hash", (F.col("doc_id") == F.col("owner")).alias("keep_first"))).alias("repeats")
    )


def _without(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    """Texts without their chunks in ``repeats``; a null text stays null."""
    out = []
    for text, found in zip(texts, repeats, strict=True):
        if text is None or found is None:
            out.append(None)
            continue
        keep = {x["hash"]: x["keep_first"] for x in found}
        kept = []
        for chunk in split_lines(text):
            hashed = body_hash(chunk)
            if hashed not in keep:
                kept.append(chunk)
            elif keep[hashed]:
                kept.append(chunk)
                keep[hashed] = False
        out.append("".join(kept).removesuffix("\n") if not text.endswith("\n") else "".join(kept))
    return pd.Series(out, dtype=object)


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated multi-line chunks removed from ``text_col``; all rows and columns stay.

    The first copy of a chunk stays: in the document of smallest id, at its first place there.
    A text of a single line changes only if that is a repeated paragraph.  Null texts stay null, rows without an id stay as they
    are, rows that share an id count as one document, and an empty table stays empty.
    """
    repeats = repeated_chunks(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("row")).join(repeats, "doc_id", "left")
    changed = F.pandas_udf(_without, "string")(F.when(F.col("repeats").isNotNull(), F.col("row")[text_col]), F.col("repeats"))
    rows = rows.withColumn("text", F.when(F.col("repeats").isNull(), F.col("row")[text_col]).otherwise(changed))
    return rows.select(*(F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
