"""Spelling variants: words one letter apart, and the common form that a rare one stands for.

Pairs are found through pairs of neighbouring letters (bigrams).  All bigrams are ordered by
how rare they are.  A word's prefix is its three rarest bigrams, and its pivots are two of
them that do not overlap.  One edit can touch only one pivot.  Either the first pivot is left in
the other word, with the same letters before it, or the second with the same letters after it.
Pivots are therefore looked up among prefixes by their place and these letters, and only words
that meet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.texts import stored

#: Letters of western European languages, with the two signs that lie among them.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The shortest words that always have two bigrams apart among their three rarest.
SHORTEST = 4
#: Words under one key that are compared in one place; more are dealt out.
BLOCK = 5_000


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of letters of that length and frequency, A-Z read as a-z."""
    run = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(f"([{LETTERS}]{{{min_length},}})")))
    # lower() also changes accented letters, but is much the faster way where there are none.
    plain = F.octet_length("run") == F.char_length("run")
    word = F.when(plain, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER))
    return docs.select(run.alias("run")).groupBy(word.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def bigram_ranks(words: DataFrame) -> dict[str, int]:
    """The place of every bigram, the rarest first; an alphabet of 90 letters has 8,100 at most."""
    starts = F.explode(F.sequence(F.lit(1), F.char_length("word") - 1))
    grams = words.select("word", starts.alias("at")).select(F.substring("word", F.col("at"), F.lit(2)).alias("gram"))
    return {r["gram"]: i for i, r in enumerate(grams.groupBy("gram").count().orderBy("count", "gram").collect())}


def prefix_and_pivots(word: str, ranks: dict[str, int]) -> tuple[list[int], list[int], int]:
    """Places of a word's three rarest bigrams (more if the last repeats), of two pivots, and the last one's rank.

    The pivots are the two of the prefix that lie apart and are rarest in sum.  Read from left
    to right, the best pair that ends at a place joins it to the rarest bigram before it.
    """
    rarity = [ranks[word[i : i + 2]] for i in range(len(word) - 1)]
    last = sorted(rarity)[2]
    prefix = [i for i, rank in enumerate(rarity) if rank <= last]
    rarest = None  # the rarest bigram so far that ends before the current one begins
    waiting = iter(prefix)
    next_free = next(waiting)
    best = None
    for i in prefix:
        while next_free is not None and next_free <= i - 2:
            if rarest is None or rarity[next_free] < rarity[rarest]:
                rarest = next_free
            next_free = next(waiting, None)
        if rarest is not None and (best is None or rarity[rarest] + rarity[i] < best[0]):
            best = rarity[rarest] + rarity[i], rarest, i
    return prefix, list(best[1:]), last


def letter_code(word: str) -> int:
    """Letters of a word and how often each occurs, as bits: one edit sets one more and clears one at most.

    Letters share 21 fields of three bits; the first to third time that a field is hit each set one.
    """
    code = 0
    for letter in word:
        field = 3 * (ord(letter) % 21)
        code |= (code << 1 | 1 << field) & (7 << field)
    return code


def _start(at: Column) -> Column:
    """All letters up to the end of the bigram at a place, counted from 0."""
    return F.xxhash64(F.lit("start"), F.substring("word", F.lit(1), at + 2))


def _end(at: Column) -> Column:
    """All letters from the bigram at a place on."""
    return F.xxhash64(F.lit("end"), F.substring("word", at + 1, F.char_length("word")))


def _keys(sides: Column, lengths: Column) -> Column:
    """A key for each of these sides of a word and each length of the other word."""
    return F.explode(F.flatten(F.transform(sides, lambda side: F.transform(lengths, lambda n: F.xxhash64(side, n)))))


def near_pairs(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n``, both ways, for all pairs of ``words`` (``word``, ``n``) one edit apart.

    Words are distinct and have at least four letters.  Where more than ``block`` prefixes share
    a key, they are dealt into parts, and each pivot is looked up in all of them.
    """
    ranks = bigram_ranks(words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [prefix_and_pivots(w, ranks) for w in batch["word"].to_pylist()]
            prefix, pivots, last = zip(*found, strict=True) if found else ((), (), ())
            codes = pa.array(map(letter_code, batch["word"].to_pylist()), pa.int64())
            columns = [pa.array(prefix, pa.list_(pa.int32())), pa.array(pivots, pa.list_(pa.int32())), pa.array(last, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], codes, *columns], ["word", "n", "letters", "prefix", "pivots", "last"])

    schema = "word string, n long, letters long, prefix array<int>, pivots array<int>, last int"
    signed = stored(words.mapInArrow(sign, schema), "bigrams")
    length = F.char_length("word")
    sides = F.flatten(F.transform("prefix", lambda at: F.array(_start(at), _end(at))))
    held = signed.select("word", "n", "letters", "last", _keys(sides, F.array(length)).alias("key"))
    # An edit behind the first pivot leaves all up to it; any other one leaves the second pivot and all behind it.
    sides = F.array(_start(F.col("pivots")[0]), _end(F.col("pivots")[1]))
    sought = signed.select(
        F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"),
        F.col("letters").alias("near_letters"),
        _keys(sides, F.array(length - 1, length, length + 1)).alias("key"),
    )
    crowded = held.groupBy("key").count().where(F.col("count") > block)
    crowded = stored(crowded.select("key", F.ceil(F.col("count") / block).cast("int").alias("parts")), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    held = held.join(crowded, "key", "left").withColumn("part", F.pmod(F.hash("word"), parts)).drop("parts")
    sought = sought.join(crowded, "key", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    # The word whose prefix ends first is the one to look up: all its bigrams that stay are in the other's prefix.
    met = held.join(sought, ["key", "part"]).where(
        (F.col("near_last") <= F.col("last"))
        & (F.bit_count(F.col("letters").bitwiseXOR(F.col("near_letters"))) <= 2)
        & (F.levenshtein("word", "near", 1) == 1)
    )
    one_way = met.select(F.struct("word", "n").alias("a"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n")).alias("b"))
    ways = one_way.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x"))
    return ways.select("x.a.word", "x.a.n", F.col("x.b.word").alias("near"), F.col("x.b.n").alias("near_n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the steps from ``word`` to ``form`` end.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if roots.where("next is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text"
) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts.

    Words are runs of letters with at least ``min_length`` letters (four at least) and
    ``min_count`` occurrences (``n``) in all texts.  ``n_near`` counts the words one inserted,
    deleted or replaced letter away.  The commonest of them, the first in order of code points
    among equals, is the word's ``form`` if it occurs ``ratio`` times as often or more;
    otherwise ``form`` and ``form_n`` are null.  ``root`` follows the forms to the last one.
    Null and empty texts have no words, repeated rows count again, and long texts are read
    whole.  An empty table gives an empty result; other columns are not read.
    """
    if min_length < SHORTEST:
        raise ValueError(f"words need at least {SHORTEST} letters")
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(word_counts(docs, min_length, min_count, text_col), "words")
    commonest = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), commonest)
    known = words.join(near, "word", "left").withColumn("is_form", -F.col("best.rank") >= ratio * F.col("n"))
    judged = stored(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("best.form")).alias("form"),
            F.when(F.col("is_form"), -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
