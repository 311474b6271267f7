"""Document quality from how a public tokenizer copes with a text.

Ordinary prose needs few tokens per character, seldom falls back to single bytes, and spreads
its tokens widely.  Garbled, encoded or symbol-ridden text does not.  What is ordinary differs
between languages, and short texts stray further from the middle than long ones, so the accepted
band of each measure is learned per language and text length from all documents that pass the
plain checks.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.texts import derive, kept_by_worker, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
REPEAT_WINDOW = 8
#: Tokens whose spread is measured together; a language's spread levels off, so that of whole texts would fall with length.
BLOCK = 64
MEASURES = ("chars_per_token", "byte_share", "entropy")
#: Documents that a band is learned from at least, if the language has so many of one length.
LEAST_DOCS = 100
#: Bands that are sent to all workers, under 100 bytes each.
MOST_BROADCAST = 50_000
SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, entropy double"
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words occurring at least twice; ``window`` is a power of two.

    Runs get the same number exactly if they are equal: a run of 2n words is a pair of runs of n.
    """
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    width = 1
    while width < window:
        pairs = runs[:-width] * (int(runs.max()) + 1) + runs[width:]
        runs = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    if not len(starts):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return len(lines) - len(set(lines))


def block_entropy(ids: np.ndarray) -> float:
    """Mean entropy of the token distributions of all blocks of ``BLOCK`` tokens, as a share of its highest possible value.

    The last block ends with the text and may overlap the one before; a shorter text is one block.
    """
    size = min(len(ids), BLOCK)
    if size < 2:
        return 0.0
    blocks = ids[: len(ids) // size * size].reshape(-1, size)
    if len(ids) % size:
        blocks = np.vstack([blocks, ids[-size:]])
    blocks = np.sort(blocks, axis=1)
    first = np.ones(blocks.shape, bool)  # of equal tokens in a block
    first[:, 1:] = blocks[:, 1:] != blocks[:, :-1]
    counts = np.diff(np.append(np.flatnonzero(first), blocks.size))
    return 1 - float((counts * np.log2(counts)).sum()) / blocks.size / math.log2(size)


class _Pieces:
    """Token ids of single words under a sentencepiece vocabulary, remembered per worker."""

    def __init__(self, model: bytes, most: int = 10_000_000) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.model.IsByte(i) or self.model.IsUnknown(i) for i in range(len(self.model))])
        self.known: dict[bytes, bytes] = {}
        self.most, self.size = most, 0

    def ids(self, words: list[bytes]) -> np.ndarray:
        if new := list(set(words).difference(self.known)):
            if self.size > self.most:
                self.known, self.size = {}, 0
                new = list(set(words))
            found = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
            self.known.update(zip(new, (np.array(x, "<i4").tobytes() for x in found), strict=True))
            self.size += sum(map(len, new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i4")


def measure(docs: DataFrame, model_path: str) -> DataFrame:
    """Counts and tokenizer measures, as in ``SCHEMA``, in place of the ``text`` of ``docs``; other columns stay.

    ``entropy`` is the ``block_entropy`` of the text's tokens, which does not depend on its length.
    """
    with open(model_path, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(texts: list[str]) -> list[tuple]:
        pieces, rows = kept_by_worker(("pieces", hash(sent.value)), lambda: _Pieces(sent.value)), []
        for text in texts:
            words = text.encode().split()
            chars = len(text) - sum(map(text.count, SPACES))
            ids = pieces.ids(words)
            n = len(ids)
            rows.append((
                len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words),
                n, chars / max(n, 1), float(pieces.is_byte[ids].mean()) if n else 0.0, block_entropy(ids),
            ))
        return rows

    return derive(docs, task, SCHEMA)


def size_class() -> Column:
    """Texts of one class differ in their number of tokens by less than a factor of two."""
    return F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")


def language_bands(measured: DataFrame, reach: float) -> DataFrame:
    """Per language and size class, the accepted range of each measure: its quartiles, widened by ``reach`` times their distance.

    A class of under ``LEAST_DOCS`` documents takes the quartiles of the nearest class that has
    enough, or else of the whole language.  Where those come from longer texts, the range is
    widened by the root of the ratio of lengths, as chance widens it.
    """
    both = F.explode(F.array(size_class(), F.lit(None)))  # each document counts for its class and for the whole language
    learned = (
        measured.select("lang", *MEASURES, size_class().alias("tokens"), both.alias("size")).groupBy("lang", "size")
        .agg(
            F.count("*").alias("docs"), F.percentile_approx("tokens", 0.5).alias("middle"),
            *(F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in MEASURES),
        )
        .groupBy("lang").agg(F.collect_list(F.struct("size", "docs", "middle", *MEASURES)).alias("groups"))
        .select("lang", "groups", F.explode("groups.size").alias("size")).where("size is not null")
    )
    fit = F.filter("groups", lambda x: x["size"].isNull() | (x["docs"] >= LEAST_DOCS))
    ranked = F.transform(fit, lambda x: F.struct(x["size"].isNull(), F.abs(x["middle"] - F.col("size")), x.alias("group")))
    chosen = learned.select("lang", "size", F.array_min(ranked)["group"].alias("group"))
    wider = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), (F.col("group.middle") - F.col("size")) / 2))
    least = {"chars_per_token": 0.15, "byte_share": 0.02, "entropy": 0.03}  # half-width where all documents are alike
    bands = []
    for m in MEASURES:
        low, high = F.col("group")[m][0], F.col("group")[m][1]
        room = F.greatest((high - low) * reach, F.lit(least[m])) * wider
        bands += [(low - room).alias(f"{m}_low"), (high + room).alias(f"{m}_high")]
    return chosen.select(F.col("lang").alias("band_lang"), F.col("size").alias("band_size"), *bands)


def judge_rows(rows: DataFrame, model_path: str, reach: float) -> DataFrame:
    """``rows`` (text, lang and others) with measures, ``base_failed`` and ``kept`` in place of the text.

    Measures are stored before the bands are learned from them, so each text is read once.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = stored(measure(rows, model_path).withColumn("base_failed", failed), "fertility")
    bands = stored(language_bands(measured.where(~F.col("base_failed")), reach), "language-bands")
    if bands.count() <= MOST_BROADCAST:  # else languages are dirty, and an ordinary join spreads them
        bands = F.broadcast(bands)
    poor = (
        (F.col("chars_per_token") < F.col("chars_per_token_low"))
        | (F.col("byte_share") > F.col("byte_share_high")) | (F.col("entropy") < F.col("entropy_low"))
    )
    return measured.join(bands, (F.col("lang") == F.col("band_lang")) & (size_class() == F.col("band_size")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(poor, F.lit(False))
    )


def _text_and_language(text_col: str, lang_col: str) -> list[Column]:
    return [F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang")]


def judge(
    docs: DataFrame, model_path: str, reach: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """Judge every document: ``kept`` is false if a plain check fails or the tokenizer copes badly.

    The plain checks reject texts under 20 words and those with over 30 % of their words in
    repeated runs of 8.  The others are kept unless they need more tokens per character, more
    single-byte tokens, or use fewer different tokens than the band of their language and length
    allows; only the bad side of a band rejects.  A null text counts as empty and is rejected, documents
    without a language form a group of their own, repeated rows are judged each, a null id
    stays null, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), *_text_and_language(text_col, lang_col))
    return judge_rows(rows, model_path, reach).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES
    )


def keep_good(
    docs: DataFrame, model_path: str, reach: float = 2.0, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns; each row is judged by itself."""
    rows = docs.select(F.struct("*").alias("row"), *_text_and_language(text_col, lang_col))
    return judge_rows(rows, model_path, reach).where("kept").select("row.*")
