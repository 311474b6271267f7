"""URL rules and blocked hosts, judged by a cascade of Bloom filters.

The first filter holds all listed keys.  A few keys that are not listed pass it by chance; all
of those that occur in the corpus go into a second filter, the listed keys that pass this one
into a third, and so on until none is left.  The number of filters a key passes then tells
exactly whether it is listed, for every key that the corpus can ask about, without a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.texts import stored

BITS_PER_KEY, HASHES = 12, 7
#: Bits of the largest filter, which is broadcast: 512 MB, for over 300 million listed keys.
MOST_BITS = 1 << 32
KEYS = "high long, low long"


class Level(NamedTuple):
    bits: int
    words: np.ndarray  # the bits, 64 in a word


class Shape(NamedTuple):
    """What a listed key takes from a URL: so many last labels of the host and first characters of the path."""

    kind: str
    labels: int
    characters: int


def hashed(keys: Iterable[str]) -> np.ndarray:
    """128-bit hashes as two columns."""
    digests = b"".join(xxhash.xxh3_128_digest(k.encode()) for k in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def positions(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """The bits of each hashed key, one row a key; every level draws its own."""
    steps = np.arange(level * HASHES + 1, (level + 1) * HASHES + 1, dtype=np.uint64)
    x = keys[:, :1] + keys[:, 1:] * steps
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) % np.uint64(bits)


def passes(keys: np.ndarray, number: int, level: Level) -> np.ndarray:
    at = positions(keys, number, level.bits)
    return ((level.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=1)


def member(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Whether each hashed key is listed; exact for the keys that the cascade was built over."""
    listed, left = np.zeros(len(keys), bool), np.arange(len(keys))
    for number, level in enumerate(levels):
        left = left[passes(keys[left], number, level)]
        listed[left] = number % 2 == 0
    return listed


def _pairs(batch: pd.DataFrame) -> np.ndarray:
    return batch[["high", "low"]].to_numpy(np.int64).view(np.uint64)


def _frame(keys: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(np.ascontiguousarray(keys).view(np.int64), columns=["high", "low"])


def build_level(keys: DataFrame, number: int) -> Level | None:
    """A filter over hashed ``keys``; None if there are none.  Tasks set bits, Spark combines them by word."""
    count = keys.count()
    if not count:
        return None
    bits = max(64, BITS_PER_KEY * count)
    if bits > MOST_BITS:
        raise ValueError(f"{count} keys need a filter of over {MOST_BITS} bits; judge the pages by parts of the list")

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = positions(_pairs(batch), number, bits).ravel()
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "mask": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    found = keys.mapInPandas(task, "word long, mask long").groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas()
    words = np.zeros(-(-bits // 64), np.uint64)
    words[found["word"].to_numpy()] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return Level(bits, words)


def passing(keys: DataFrame, number: int, level: Level) -> DataFrame:
    sent = keys.sparkSession.sparkContext.broadcast(level)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = _pairs(batch)
            yield _frame(found[passes(found, number, sent.value)])

    return keys.mapInPandas(task, KEYS)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell the ``listed`` keys from all others of ``universe``, both hashed (``high``, ``low``).

    Only keys that pass the first filter are shuffled, so the universe is read once.
    """
    inside = stored(listed.distinct(), "listed-keys")
    first = build_level(inside, 0)
    if not first:
        return []
    outside = stored(passing(universe, 0, first).distinct().join(inside, ["high", "low"], "left_anti"), "passing-keys")
    levels = [first]
    while level := build_level(outside, len(levels)):
        inside, outside = outside, stored(passing(inside, len(levels), level), "passing-keys")
        levels.append(level)
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first "://", A-Z in lower case) and path of a URL; both empty without "://"."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def candidates(host: str, path: str, shapes: list[Shape]) -> Iterator[tuple[str, str]]:
    """All (kind, key) that a list could hold for a URL, given the shapes of its keys."""
    labels = host.split(".")
    for kind, n, characters in shapes:
        if n <= len(labels) and characters <= len(path):
            yield kind, ".".join(labels[-n:]) + path[:characters]


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], blocked_hosts: DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Host, path, fitting rule and verdict for the URL of every page.

    ``rules`` are (host, path, "allow" or "block").  A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest decides, on a tie the one of the longer
    host.  Where none fits, ``rule`` is null and a URL is blocked if ``blocked_hosts`` (``host``)
    has its host or a parent domain of it, else allowed.  URLs that are null or lack "://" have
    an empty host and path and are allowed.  Repeated rows give repeated results, a null id
    stays null, and an empty table gives an empty result.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), host.alias("host"), path.alias("path"))
    hosts = blocked_hosts if blocked_hosts is not None else spark.createDataFrame([], "host string")
    hosts = stored(hosts.where("host != ''").select("host").distinct(), "blocked-hosts")
    depths = [r[0] for r in hosts.select(F.size(F.split("host", "[.]"))).distinct().collect()]  # 127 at most in a valid host
    shapes = sorted({Shape(verdict, h.count(".") + 1, len(p)) for h, p, verdict in rules} | {Shape("host", n, 0) for n in depths})
    listed = hosts.select(F.concat(F.lit("host "), "host").alias("key"))
    if rules:
        listed = listed.union(spark.createDataFrame([(f"{verdict} {h}{p}",) for h, p, verdict in rules], "key string"))

    def hash_listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame(hashed(batch["key"]))

    def hash_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {f"{kind} {key}" for h, p in zip(batch["host"], batch["path"], strict=True) for kind, key in candidates(h, p, shapes)}
            yield _frame(hashed(found))

    levels = build_cascade(listed.mapInPandas(hash_listed, KEYS), urls.select("host", "path").mapInPandas(hash_candidates, KEYS))
    sent = spark.sparkContext.broadcast(levels)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked = [list(candidates(h, p, shapes)) for h, p in zip(batch["host"], batch["path"], strict=True)]
            known = iter(member(hashed(f"{kind} {key}" for keys in asked for kind, key in keys), sent.value).tolist())
            chosen, verdicts = [], []
            for keys in asked:
                found = [x for x in keys if next(known)]
                fitting = [x for x in found if x[0] != "host"]
                kind, key = max(fitting, key=lambda x: (len(x[1]), x[1].find("/"))) if fitting else ("block" if found else "allow", None)
                chosen.append(key)
                verdicts.append(kind)
            yield batch.assign(rule=pd.Series(chosen, batch.index, object), verdict=pd.Series(verdicts, batch.index, object))

    return urls.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")
