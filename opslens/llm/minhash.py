"""Document fingerprints by one-permutation MinHash, in DataFrame expressions only.

Every word shingle is hashed once.  The top bits of a hash choose one of 256 bins and each bin
keeps its smallest hash.  An empty bin takes the value of another one, probed in an order that
depends on the bin alone, so equal sets fill equally and each empty bin draws on its own.  Of
every bin the four low bits are kept, 1024 bits a document; since two unlike bins still agree
in them one time in 16, the share of equal bins is corrected for that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslens.llm.texts import id_and_text

BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_LONG = 64 // KEPT_BITS
#: Ranges of ids within which documents are put in order.
MOST_RANGES = 20_000
#: Bins that an empty one asks before it looks at all filled ones.
PROBES = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, shingle: int) -> Column:
    """Hashes of all runs of ``shingle`` words, or of the whole text if it has fewer; none without words."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    return _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(hashes) - shingle, F.lit(0))),
                lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(shingle))),
            )
        ),
    )


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def _filled(smallest: Column) -> Column:
    """Values of all bins, given the smallest hash of each bin that has one."""
    by_bin = F.map_from_arrays(F.transform(smallest, _bin), smallest)
    sparse = _let(by_bin, lambda found: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.element_at(found, b)))

    def borrow(own: Column, b: Column, bins: Column) -> Column:
        probes = [F.get(bins, F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(PROBES)]
        ranked = F.transform(smallest, lambda v: F.struct(F.xxhash64(b, _bin(v)).alias("rank"), v.alias("value")))
        return F.coalesce(own, *probes, F.array_min(ranked)["value"])

    return _let(sparse, lambda bins: F.transform(bins, lambda own, b: borrow(own, b, bins)))


def _packed(values: Column) -> Column:
    """The low bits of all bins, packed into longs."""
    join = lambda packed, v: F.shiftleft(packed, KEPT_BITS).bitwiseOR(v.bitwiseAND(F.lit((1 << KEPT_BITS) - 1)))
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // PER_LONG - 1)),
        lambda k: F.aggregate(F.slice(values, k * PER_LONG + 1, PER_LONG), F.lit(0).cast("long"), join),
    )


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """The packed fingerprint of a text, an array of longs; empty for a text without words."""
    firsts = lambda hashes: F.filter(hashes, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(hashes, i - 1))))
    smallest = _let(F.sort_array(shingle_hashes(text, shingle)), firsts)
    return _let(
        smallest, lambda found: F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(_let(_filled(found), _packed))
    )


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) from two fingerprints; two empty ones are alike."""
    ones = F.expr("cast(1229782938247303441 as bigint)")  # the lowest bit of every kept group: 0x1111...

    def unlike(x: Column, y: Column) -> Column:
        change = x.bitwiseXOR(y)
        change = change.bitwiseOR(F.shiftrightunsigned(change, 1))
        return F.bit_count(change.bitwiseOR(F.shiftrightunsigned(change, 2)).bitwiseAND(ones))

    equal = 1 - F.aggregate(F.zip_with(a, b, unlike), F.lit(0), lambda n, x: n + x) / BINS
    chance = 1 / (1 << KEPT_BITS)
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .otherwise(F.greatest((equal - chance) / (1 - chance), F.lit(0.0)))
    )


def as_hex(code: Column) -> Column:
    return F.array_join(F.transform(code, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def _range_of(value: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` a value exceeds, by binary search."""
    if not borders:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, borders))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(borders).bit_length()))])
    beyond = lambda at, step: F.coalesce(F.get(listed, at + step - 1) < value, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(beyond(at, step), at + step).otherwise(at))


def with_next(texts: DataFrame, derived: dict[str, Column], group_rows: int = 4000) -> DataFrame:
    """Adds ``derived`` columns, and ``next_<column>`` for them and ``text`` from the next document.

    That is the one with the next higher ``doc_id``, or the first after the last.  Ids are cut
    into ranges of about ``group_rows`` documents that are ordered apart from each other; the
    first document of each range is also sent to the range before it.  Borders are quantiles of
    the ids, so ranges are alike however the ids are spread.  Documents without an id are dealt
    by their text into as many groups as they need, and follow one another there.
    """
    rows, unnamed = texts.agg(F.count("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
    ranges, borders = min(rows // group_rows, MOST_RANGES), []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        borders = sorted(set(texts.agg(F.percentile_approx("doc_id", shares, 10 * MOST_RANGES)).first()[0]))
    group = -1 - F.pmod(F.xxhash64("text"), F.lit(max(1, unnamed // group_rows))).cast("int")
    ranged = texts.withColumn("range", F.when(F.col("doc_id").isNull(), group).otherwise(_range_of(F.col("doc_id"), borders)))
    firsts = ranged.where("doc_id is not null").groupBy("range").agg(F.min("doc_id").alias("first_id"))
    before = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    firsts = F.broadcast(firsts.select("first_id", before.alias("range")))  # at most MOST_RANGES rows
    copies = texts.join(firsts, F.col("doc_id") == F.col("first_id")).drop("first_id")
    both = ranged.withColumn("copied", F.lit(False)).unionByName(copies.withColumn("copied", F.lit(True)))
    order = Window.partitionBy("range").orderBy("copied", "doc_id", "text")
    following = {f"next_{c}": F.lead(c).over(order) for c in ("text", *derived)}
    return both.withColumns(derived).withColumns(following).where(~F.col("copied")).drop("copied", "range")


def compare_with_edits(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike the fingerprints are.

    The edit replaces the second half of a text with the beginning of the next document's, which
    gives pairs of known overlap for judging the estimate.  ``near_edited`` and ``near_next``
    are the likeness to the edited text and to the next document.  Null texts count as empty,
    and an empty text has an empty fingerprint.  Rows that repeat an id are each other's next.
    An empty table gives an empty result.
    """
    paired = with_next(id_and_text(docs, id_col, text_col), {"code": fingerprint(F.col("text"), shingle)})
    paired = paired.withColumns({"n_chars": F.char_length("text").cast("long"), "next_text": F.coalesce("next_text", F.lit(""))})
    edited = paired.withColumn(
        "edited", F.expr("concat(left(text, cast(n_chars - n_chars div 2 as int)), left(next_text, cast(n_chars div 2 as int)))")
    ).select("doc_id", "n_chars", "code", "next_code", "edited", fingerprint(F.col("edited"), shingle).alias("edited_code"))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_hex(F.col("code")).alias("fingerprint"),
        as_hex(F.col("edited_code")).alias("edited_fingerprint"), likeness(F.col("code"), F.col("edited_code")).alias("near_edited"),
        likeness(F.col("code"), F.coalesce("next_code", F.array().cast("array<bigint>"))).alias("near_next"),
    )
