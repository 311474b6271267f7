"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts every pair of neighbouring words of the training texts.  Counts travel as sorted
arrays: a task sends one compressed array for each range of pair hashes, and the task that
merges a range writes it to the shared folder.  Workers map these files into memory and find
words and pairs by binary search, so a model may be larger than the memory of a worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslens.llm.shared_arrays import map_array, write_array
from opslens.llm.texts import derive, kept_by_worker
from opslens.llm.word_hashes import WordHasher
from opslens.session import run_dir

#: Stands for the border between texts: the token at the end of one, and the context of its first word.
BORDER = np.uint64(0x6A09E667F3BCC909)
#: The hash of a pair is ``first * PAIR + second``, so the second word follows from it and the first.
PAIR = np.uint64(0x9FB21C651E98DF25)
#: Tokens that a task counts at a time.
BLOCK = 1 << 22
#: Bytes of training text for each part of a model, which one task merges.
PART_BYTES = 1 << 29
#: Stored counts have 32 bits; pairs that reach this one are also kept apart with 64.
LARGE = 0xFFFFFFFF
#: Files that a worker keeps open.
OPEN_FILES = 10_000
#: What is known of a word: its count, different words before and after it, and how many of the
#: pairs that it begins occur once to four times.
WORD = np.dtype([(name, "<i8") for name in ("count", "before", "after", "once", "twice", "thrice", "four")])
PACKED = "part int, packed binary"


class Totals(NamedTuple):
    """Sums over a model: tokens, different words and pairs, and how many pairs, and words by ``before``, count 1 to 4."""

    tokens: int = 0
    words: int = 0
    pairs: int = 0
    pairs_1: int = 0
    pairs_2: int = 0
    pairs_3: int = 0
    pairs_4: int = 0
    before_1: int = 0
    before_2: int = 0
    before_3: int = 0
    before_4: int = 0


class Model(NamedTuple):
    folder: str
    parts: int
    totals: Totals


def pack(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Sorted keys and columns of the same length as one compressed value.

    Keys are stored as differences, and all numbers but hashes byte by byte, which leaves long runs of zeros.
    """
    spread = lambda x: x.view(np.uint8).reshape(len(x), -1).T.tobytes()
    steps = np.diff(keys, prepend=np.uint64(0))
    data = b"".join([spread(steps), *(x.tobytes() if x.dtype == np.uint64 else spread(np.ascontiguousarray(x)) for x in columns)])
    return len(keys).to_bytes(8, "little") + len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(packed: bytes, *dtypes: np.dtype) -> list[np.ndarray]:
    rows, size = (int.from_bytes(packed[i : i + 8], "little") for i in (0, 8))
    data = np.frombuffer(pa.decompress(packed[16:], size, "zstd"), np.uint8)
    gather = lambda at, t: np.ascontiguousarray(data[at : at + rows * t.itemsize].reshape(t.itemsize, rows).T).view(t).ravel()
    out, at = [np.cumsum(gather(0, np.dtype("<u8")), dtype=np.uint64)], 8 * rows
    for t in map(np.dtype, dtypes):
        out.append(data[at : at + 8 * rows].view(t) if t == np.uint64 else gather(at, t))
        at += rows * t.itemsize
    return out


def limits(parts: int) -> np.ndarray:
    """Where the hash ranges of all parts but the first begin."""
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


def deal(parts: int, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One packed row for each part that has keys."""
    ends = [0, *np.searchsorted(keys, limits(parts)).tolist(), len(keys)]
    full = [k for k in range(parts) if ends[k] < ends[k + 1]]
    packed = [pack(*(x[ends[k] : ends[k + 1]] for x in (keys, *columns))) for k in full]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts keys, and where in it each different key begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), ordered[1:] != ordered[:-1])))


def token_stream(hasher: WordHasher, texts: Iterable[str]) -> Iterator[np.ndarray]:
    """The tokens of each text: its words and the border after them."""
    for text in texts:
        yield np.append(hasher.words(text.encode()), BORDER)


def count_pairs(texts: DataFrame, parts: int) -> DataFrame:
    """Counts of word pairs by hash range, as packed (pair, first word, count)."""

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        seconds = np.concatenate(held)
        firsts = np.concatenate(([BORDER], seconds[:-1]))  # texts follow one another across the same border
        keys = firsts * PAIR + seconds
        order, starts = grouped(keys)
        counts = np.diff(starts, append=len(keys)).astype(np.uint32)
        chosen = order[starts]
        return deal(parts, keys[chosen], firsts[chosen], counts)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                for tokens in token_stream(hasher, batch["text"].slice(start, 1000).to_pylist()):
                    held.append(tokens)
                    size += len(tokens)
                    if size >= BLOCK:
                        yield flush(held)
                        held, size = [], 0
        if held:
            yield flush(held)

    return texts.select("text").mapInArrow(task, PACKED)


def sum_words(words: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different words in order, and the sums of their ``values`` (as in ``WORD``)."""
    order, starts = grouped(words)
    summed = np.zeros(len(starts), WORD)
    for name in WORD.names if len(starts) else ():
        summed[name] = np.add.reduceat(values[name][order], starts)
    return words[order[starts]], summed


def merge_pairs(table: pa.Table, folder: str, parts: int) -> pa.Table:
    """Write the pairs of one hash range; returns what they tell of their words, dealt by word."""
    found = [unpack(x.as_py(), np.uint64, np.uint32) for x in table["packed"]]
    keys, firsts, counts = (np.concatenate(x) for x in zip(*found, strict=True))
    order, starts = grouped(keys)
    keys, firsts, counts = keys[order[starts]], firsts[order[starts]], np.add.reduceat(counts[order].astype(np.int64), starts)
    name = f"{folder}/pairs-{table['part'][0].as_py()}"
    write_array(f"{name}.keys", keys)
    write_array(f"{name}.counts", np.minimum(counts, LARGE).astype(np.uint32))
    if (large := counts >= LARGE).any():
        write_array(f"{folder}/large-{table['part'][0].as_py()}.keys", keys[large])
        write_array(f"{folder}/large-{table['part'][0].as_py()}.counts", counts[large])
    begun, ended = np.zeros(len(keys), WORD), np.zeros(len(keys), WORD)
    begun["after"] = 1
    for k, column in enumerate(("once", "twice", "thrice", "four"), 1):
        begun[column] = counts == k
    ended["before"], ended["count"] = 1, counts
    words, values = sum_words(np.concatenate((firsts, keys - firsts * PAIR)), np.concatenate((begun, ended)))
    return pa.Table.from_batches([deal(parts, words, *(values[x] for x in WORD.names))])


def merge_words(table: pa.Table, folder: str) -> pa.Table:
    """Write the words of one hash range; returns its ``Totals``."""
    found = [unpack(x.as_py(), *["<i8"] * len(WORD)) for x in table["packed"]]
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    values = np.zeros(len(columns[0]), WORD)
    for name, column in zip(WORD.names, columns[1:], strict=True):
        values[name] = column
    words, values = sum_words(columns[0], values)
    name = f"{folder}/words-{table['part'][0].as_py()}"
    write_array(f"{name}.keys", words)
    write_array(f"{name}.values", values)
    sums = [values["count"].sum(), len(words), values["before"].sum(), *(values[x].sum() for x in ("once", "twice", "thrice", "four"))]
    sums += [np.count_nonzero(values["before"] == k) for k in (1, 2, 3, 4)]
    return pa.table({name: pa.array([int(x)], pa.int64()) for name, x in zip(Totals._fields, sums, strict=True)})


def train(texts: DataFrame) -> Model:
    """Count the ``text`` column of ``texts`` and store the model in the shared folder.

    It has as many parts as the session has shuffle partitions, or more if that leaves over
    ``PART_BYTES`` of text to each.
    """
    spark = texts.sparkSession
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()[0]
    parts, folder = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES)), run_dir(spark, "word-pairs")
    by_word = count_pairs(texts, parts).groupBy("part").applyInArrow(lambda table: merge_pairs(table, folder, parts), PACKED)
    totals = by_word.groupBy("part").applyInArrow(
        lambda table: merge_words(table, folder), ", ".join(f"{name} long" for name in Totals._fields)
    )
    sums = totals.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in Totals._fields)).first()
    return Model(folder, parts, Totals(*sums))


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and over 2, from how many items have counts 1 to 4."""
    if not min(n1, n2, n3, n4):  # too few texts to estimate them
        return np.array([0, 0.5, 1, 1.5])
    share = n1 / (n1 + 2 * n2)
    raw = [0, 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
    return np.clip(raw, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


class Scorer:
    """A stored model, opened by a worker."""

    def __init__(self, model: Model) -> None:
        self.model, self.limits, self.files, self.hasher = model, limits(model.parts), {}, WordHasher()
        t = model.totals
        self.pair_discounts = discounts(t.pairs_1, t.pairs_2, t.pairs_3, t.pairs_4)
        self.word_discounts = discounts(t.before_1, t.before_2, t.before_3, t.before_4)
        more = t.words - t.before_1 - t.before_2
        self.spare = float(self.word_discounts @ [0, t.before_1, t.before_2, more]) / t.pairs if t.pairs else 1.0

    def _file(self, name: str, dtype: np.dtype) -> np.ndarray:
        if name not in self.files:
            if len(self.files) >= OPEN_FILES:
                self.files.clear()
            try:
                self.files[name] = map_array(f"{self.model.folder}/{name}", dtype)
            except FileNotFoundError:  # no word of the training texts falls into this range
                self.files[name] = np.zeros(0, dtype)
        return self.files[name]

    def find(self, kind: str, column: str, dtype: np.dtype, keys: np.ndarray) -> np.ndarray:
        """What the model has for sorted keys; zeros where it lacks one."""
        out = np.zeros(len(keys), dtype)
        ends = np.concatenate(([0], np.searchsorted(keys, self.limits), [len(keys)]))
        for part in np.flatnonzero(np.diff(ends)).tolist():
            asked = keys[ends[part] : ends[part + 1]]
            if not len(known := self._file(f"{kind}-{part}.keys", np.dtype("<u8"))):
                continue
            at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
            hit = known[at] == asked
            out[ends[part] : ends[part + 1]][hit] = self._file(f"{kind}-{part}.{column}", dtype)[at[hit]]
        return out

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """How often sorted pairs occur in training."""
        counts = self.find("pairs", "counts", np.dtype("<u4"), pairs).astype(np.int64)
        if (large := counts == LARGE).any():
            counts[large] = self.find("large", "counts", np.dtype("<i8"), pairs[large])
        return counts

    def score(self, texts: list[str]) -> list[tuple[int, int, float, float]]:
        """Tokens, known tokens, log10 probability by counts alone and by the model, for each text."""
        if not texts:
            return []
        streams, t = list(token_stream(self.hasher, texts)), self.model.totals
        lengths = np.array([len(x) for x in streams])
        seconds = np.concatenate(streams)
        words, second = np.unique(seconds, return_inverse=True)
        first = np.concatenate((second[-1:], second[:-1]))  # the last token is a border, as is the one before each text
        known = self.find("words", "values", WORD, words)
        pairs, pair = np.unique(words[first] * PAIR + seconds, return_inverse=True)
        together = self.pair_counts(pairs)

        plain = np.log10((known["count"] + 0.5) / (t.tokens + 0.5 * (t.words + 1)))
        before, after = known["before"], known["after"] - known["once"] - known["twice"]
        alone = np.maximum(before - self.word_discounts[np.minimum(before, 3)], 0) / max(t.pairs, 1) + self.spare / (t.words + 1)
        _, d1, d2, d3 = self.pair_discounts
        context = np.maximum(known["count"], 1)
        rest = np.where(known["count"] > 0, (d1 * known["once"] + d2 * known["twice"] + d3 * after) / context, 1.0)
        kept = (together - self.pair_discounts[np.minimum(together, 3)])[pair]
        chance = np.log10(kept / context[first] + rest[first] * alone[second])

        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, starts) for x in ((known["count"] > 0)[second].astype(np.int64), plain[second], chance)]
        return list(zip(lengths.tolist(), *(x.tolist() for x in sums), strict=True))


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that are not ``held_out`` and score all of them.

    ``n_tokens`` counts words and the end of the text, ``n_known`` those that occur in training,
    ``train_tokens`` all of training.  ``base_score`` is the log10 probability of the text from
    single word counts with 0.5 added, ``score`` that of the model.  Null and empty texts have
    one token, their end; where ``held_out`` is null a document is learned from; repeated rows
    count and are scored each; a null id stays null.  Without training texts both scores are 0,
    and an empty table gives an empty result.
    """
    held = docs.select(F.coalesce(held_out, F.lit(False)).alias("held_out"), F.struct("*").alias("row"))
    rows = held.select(
        F.col("row")[id_col].cast("long").alias("doc_id"), "held_out", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text")
    )
    model = train(rows.where(~F.col("held_out")))
    scored = derive(rows, lambda texts: kept_by_worker(model, lambda: Scorer(model)).score(texts), "n_tokens long, n_known long, base_score double, score double")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
