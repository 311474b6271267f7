"""Language identification by rank-order profiles of character n-grams.

Frequent n-grams stand at similar ranks in all texts of a language.  A text's most frequent
n-grams are compared with those of each language: the distance of a language is the number of
places by which they are out of order, summed, and an n-gram that it lacks counts in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.texts import derive

#: Places in a profile.
PLACES = 400
#: Code points counted at a time.
PART = 1 << 20
#: ISO 639 names under 8,000 languages; more labels than this mean that the column holds something else.
MOST_LANGUAGES = 10_000
SPACE = 32
#: An n-gram of up to three code points fits into one number, 21 bits each.
BITS = 21


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _counted(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, ascending, and their summed counts."""
    distinct, place = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters within words, word borders included, and their counts.

    Case is ignored, and whatever is no letter is a border.  A long text is counted part by
    part, each starting with the last two characters of the one before.
    """
    found = []
    last = np.array([SPACE, SPACE], np.int64)
    for start in range(0, len(text) + 1, PART):
        part = text[start : start + PART].lower()
        if start + PART > len(text):
            part += " "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        codes[~_letters()[codes]] = SPACE
        codes = np.concatenate((last, codes))
        border = codes == SPACE
        keep = np.concatenate(([True, True], ~(border[2:] & border[1:-1])))  # one border between two words
        codes = codes[keep]
        one, two, three = codes[2:], codes[1:-1], codes[:-2]
        pairs = (two << BITS) | one
        triples = (three << 2 * BITS) | pairs
        grams = np.concatenate((one[one != SPACE], pairs, triples[two != SPACE]))
        found.append(np.unique(grams, return_counts=True))
        last = codes[-2:]
    if len(found) == 1:
        return found[0]
    return _counted(*map(np.concatenate, zip(*found, strict=True)))


def profiles(labelled: DataFrame, places: int = PLACES) -> DataFrame:
    """``lang``, ``gram`` and ``place`` (from 0): the most frequent n-grams of every language.

    ``labelled`` has ``lang`` and ``text``.  Each batch of texts is counted before anything is
    shuffled, and all texts count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in sorted(set(langs)):
                grams, n = gram_counts("\n".join(t for t, x in zip(texts, langs, strict=True) if x == lang))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"]
                )

    counts = labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    summed = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return summed.withColumn("place", place).where(F.col("place") < places).select("lang", "gram", "place")


class Profiles:
    """The profiles of all languages as one index from n-grams to (language, place)."""

    def __init__(self, rows: list[tuple[str, int, int]], places: int) -> None:
        self.names, self.places = sorted({lang for lang, _, _ in rows}), places
        number = {lang: i for i, lang in enumerate(self.names)}
        table = np.array([(gram, number[lang], place) for lang, gram, place in rows], np.int64).reshape(-1, 3)
        self.grams, self.lang, self.place = table[np.lexsort((table[:, 1], table[:, 0]))].T.copy()

    def nearest(self, text: str) -> tuple[str, float]:
        """The language at the least distance, the first by name among equals, and its likeness from 0 to 1."""
        grams, counts = gram_counts(text)
        if not self.names or not (grams < 1 << BITS).any():  # no single letter
            return "und", 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.places]]
        start, end = np.searchsorted(self.grams, top, "left"), np.searchsorted(self.grams, top, "right")
        size = end - start
        entry = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        shift = np.abs(np.repeat(np.arange(len(top)), size) - self.place[entry])
        likeness = np.bincount(self.lang[entry], self.places - shift, len(self.names)) / (self.places * len(top))
        best = int(likeness.argmax())
        return self.names[best], float(likeness[best])


def identify(
    docs: DataFrame, held_out: Column, places: int = PLACES, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (likeness to that language's profile) for every text.

    Profiles are learned from the rows with a text and a language for which ``held_out``, a
    condition on the columns of ``docs``, is not true.  Predictions look at the text alone.
    Texts without a letter, null and empty ones included, are ``und`` with score 0; so is every
    text if no row could be learned from.  Rows that repeat an id are judged each.  Texts of any
    length are counted whole, part by part.  An empty table gives an empty result.
    """
    held = F.coalesce(held_out, F.lit(False))
    learn = docs.where(~held & F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    learned = profiles(learn.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), places)
    rows = [tuple(r) for r in learned.limit(MOST_LANGUAGES * places + 1).collect()]
    if len(rows) > MOST_LANGUAGES * places:
        raise ValueError(f"{lang_col} holds more than {MOST_LANGUAGES} languages")
    index = Profiles(rows, places)
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), held.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    return derive(texts, lambda found: [index.nearest(t) for t in found], "lang_pred string, score double")
