"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``src``, ``dst``, longs): one root per component.

    Each round ranks the nodes at random, lets every node point to the first among itself and its
    neighbours, and merges them; links inside a merged node vanish, so the table shrinks until none
    is left.  A new ranking for each round leaves at most about three quarters of the nodes on
    average whatever the links, so a long path takes few rounds too.  The pointers of all rounds
    are then followed from the last to the first.  Each round is written to the shared folder.
    """
    edges = stored(links.where("src != dst").select("src", "dst").distinct(), "links")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("dst"), F.col("src")))
        rank = lambda name: F.struct(F.xxhash64(name, F.lit(len(rounds))).alias("rank"), F.col(name).alias("node"))
        parents = both.groupBy(F.col("src").alias("node")).agg(F.min(rank("dst")).alias("first"))
        parents = stored(parents.select("node", F.least("first", rank("node"))["node"].alias("parent")), "parents")
        rounds.append(parents)
        up = lambda name: parents.select(F.col("node").alias(name), F.col("parent").alias(f"{name}_up"))
        merged = edges.join(up("src"), "src").join(up("dst"), "dst").where("src_up != dst_up")
        edges = stored(
            merged.select(F.least("src_up", "dst_up").alias("src"), F.greatest("src_up", "dst_up").alias("dst")).distinct(),
            "links",
        )
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = rounds.pop().withColumnRenamed("parent", "root")
    while rounds:
        above = roots.select(F.col("node").alias("parent"), "root")
        roots = rounds.pop().join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return roots
