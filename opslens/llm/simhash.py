"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits are found through anchors.  A 64-bit fingerprint has two
halves; if two fingerprints differ in at most 3 bits, one of their halves differs in at most 1.
The codewords of a Hamming code lie at most 1 bit from every half (its covering radius), so
the anchor nearest to one half lies at most 2 bits from the other.  Each half is therefore sent
to all anchors within 2 bits, and fingerprints are compared only with those whose nearest
anchor it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.components import components
from opslens.llm.texts import derive, id_and_text, stored

#: The Hamming code on 31 bits: a word's syndrome is the xor of the positions (1 to 31) of its
#: set bits; codewords have syndrome 0, and flipping the bit a syndrome names gives the nearest one.
CODE_BITS = 31
#: Fingerprints compared at once within an anchor.
BLOCK = 2048


def fingerprint(text: str, shingle: int) -> int:
    """SimHash over the XXH64 (seed 42) of all word shingles of a text, ASCII letters lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False)))
    else:
        words = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in words], "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed long."""
    codes = lambda found: np.array([fingerprint(t, shingle) for t in found], np.uint64).view(np.int64)
    return derive(texts, lambda found: [(int(x),) for x in codes(found)], "code long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit halves, the nearest anchor of each and, one row each, all anchors within 2 bits.

    The code covers the low 31 bits; the top bit is part of the anchor as it stands.
    """
    half = half.astype(np.int64)
    syndrome = np.zeros(len(half), np.int64)
    for bit in range(CODE_BITS):
        syndrome ^= ((half >> bit) & 1) * (bit + 1)
    flip = lambda position: np.where(position > 0, np.int64(1) << np.maximum(position - 1, 0), 0)
    home = half ^ flip(syndrome)
    near = [home, home ^ (np.int64(1) << CODE_BITS)]
    # A codeword 2 bits away flips positions p and q with p xor q = syndrome; count each pair once.
    for p in range(1, CODE_BITS + 1):
        q = syndrome ^ p
        near.append(np.where((q > p) & (syndrome > 0), half ^ flip(np.int64(p)) ^ flip(q), -1))
    return home, np.stack(near, axis=1)


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (anchor, code, is_home): the top bits of ``anchor`` tell which half it is for."""
    for batch in batches:
        codes = batch["code"].to_numpy()
        for side in (0, 1):
            home, near = anchors((codes >> (32 * side)) & 0xFFFFFFFF)
            row, column = np.nonzero(near >= 0)
            yield pd.DataFrame({
                "anchor": near[row, column] | (side << 32), "code": codes[row], "is_home": near[row, column] == home[row],
            })


def close_pairs(homes: np.ndarray, members: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is within ``distance`` bits between two sets of fingerprints, block by block."""
    for i in range(0, len(homes), BLOCK):
        for j in range(0, len(members), BLOCK):
            a, b = homes[i : i + BLOCK], members[j : j + BLOCK]
            near = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= distance
            yield from _forest(near, a, b)


def _forest(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the bipartite graph ``near``, by breadth-first search over whole rows."""
    left, right = near.any(axis=1), np.ones(near.shape[1], bool)
    while left.any():
        queue = [int(left.argmax())]
        left[queue[0]] = False
        while queue:
            i = queue.pop()
            for j in np.flatnonzero(near[i] & right):
                right[j] = False
                if a[i] != b[j]:
                    yield int(a[i]), int(b[j])
                for k in np.flatnonzero(near[:, j] & left):
                    left[k] = False
                    queue.append(int(k))
                    if a[k] != b[j]:
                        yield int(a[k]), int(b[j])


def links(codes: DataFrame, distance: int = 3, dense: int = 64, block: int = 20_000) -> DataFrame:
    """Links (``src``, ``dst``) that connect all distinct fingerprints within ``distance`` (3 at most) bits.

    At most anchors few fingerprints meet, and a join compares them.  Where over ``dense`` meet,
    close pairs could be as many as their square; there only enough links to connect them are
    made.  Over ``block`` fingerprints are dealt into cells that compare one block of homes
    with one block of members, so no task has to hold a whole dense region.
    """
    if not 0 <= distance <= 3:
        raise ValueError("halves that differ in one bit only find distances up to 3")
    placed = stored(
        codes.select("code").distinct().mapInPandas(_placed, "anchor long, code long, is_home boolean"), "anchors"
    )
    crowded = placed.groupBy("anchor").agg(F.count("*").alias("size"), F.count_if("is_home").alias("homes"))
    crowded = crowded.where((F.col("size") > dense) & (F.col("homes") > 0))
    crowded = crowded.select("anchor", F.ceil(F.col("size") / block).cast("int").alias("parts"))

    few = placed.join(crowded, "anchor", "left_anti")
    joined = few.where("is_home").select("anchor", F.col("code").alias("src")).join(
        few.select("anchor", F.col("code").alias("dst")), "anchor"
    )
    sparse_links = joined.where((F.col("src") != F.col("dst")) & (F.expr("bit_count(src ^ dst)") <= distance))

    cells = placed.join(crowded, "anchor").withColumn("own", F.expr("cast(pmod(xxhash64(code), parts) as int)"))
    numbers = F.sequence(F.lit(0), F.col("parts") - 1)
    home_cells = cells.where("is_home").select(
        "anchor", "code", "is_home", F.col("own").alias("row"), F.explode(numbers).alias("column")
    )
    member_cells = cells.select(
        "anchor", "code", F.lit(False).alias("is_home"), F.explode(numbers).alias("row"), F.col("own").alias("column")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        code, home = group["code"].to_numpy(), group["is_home"].to_numpy()
        return pd.DataFrame(list(close_pairs(code[home], code[~home], distance)), columns=["src", "dst"], dtype="int64")

    dense_links = home_cells.union(member_cells).groupBy("anchor", "row", "column").applyInPandas(compare, "src long, dst long")
    return sparse_links.select("src", "dst").union(dense_links)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``code`` and ``component_id``: the smallest id among all documents linked to it.

    Documents link when their fingerprints differ in at most ``distance`` bits, and groups are
    closed under links.  Texts shorter than a shingle count as one; null, empty and blank texts
    have fingerprint 0 and link like others.  Rows that repeat an id are fingerprinted each.
    A null id takes part and stays null, but names no group unless it is alone in it.
    """
    coded = stored(fingerprints(id_and_text(docs, id_col, text_col), shingle), "fingerprints")
    firsts = coded.groupBy("code").agg(F.min("doc_id").alias("first"))
    roots = components(links(coded, distance)).withColumnRenamed("node", "code")
    placed = stored(
        firsts.join(roots, "code", "left").select("code", "first", F.coalesce("root", "code").alias("root")), "groups"
    )
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("code", "component_id")
    return coded.join(named, "code").select("doc_id", "code", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate group, all columns kept.

    Rows without an id cannot be told apart by it and stay; so does each row that repeats a
    kept id.
    """
    groups = near_duplicate_groups(docs, shingle, distance)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("__dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == F.col("__dropped_id"), "left_anti")
