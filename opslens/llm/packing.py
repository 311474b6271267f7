"""Packing of token streams into training windows of a fixed length.

Documents keep their order.  A dynamic program chooses where each window ends, among document
ends and sentence ends, so that padding plus penalties for truncated documents is smallest.
The best earlier cut for a window comes from a monotone queue, so a stream of n candidate
cuts takes n steps.  Every task packs the rows it reads and never moves a token.
"""

from __future__ import annotations

import struct
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from opslens.llm.chunks import WordEncoder
from opslens.llm.texts import id_and_text, kept_by_worker

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
#: Cost of a window, of ending one inside a document, and of ending one inside a sentence, in padding tokens.
WINDOW_COST, CUT_COST, BREAK_COST = 24, 8, 40
#: Inside a sentence longer than a window, one may end at multiples of so many tokens.
BREAK_STEP = 128
#: Tokens that a task packs at a time.
BLOCK = 1 << 20


def choose_cuts(ends: np.ndarray, penalties: np.ndarray, window: int, least: int = 1) -> list[int]:
    """Positions where windows end, the last of ``ends`` included.

    ``ends`` are ascending token positions, at most ``window`` apart, where a window may end,
    and ``penalties`` what each costs.  A window is padded to full length unless its length is
    a power of two from ``least`` on, which needs no padding.
    """
    points = np.concatenate(([0], ends))
    exact: dict[int, list[int]] = {}
    for power in (1 << k for k in range(least.bit_length() - 1, window.bit_length())):
        at = np.searchsorted(points, points - power)
        for i in np.flatnonzero((points[at] == points - power) & (points >= power)):
            exact.setdefault(int(i), []).append(int(at[i]))
    positions, costs = points.tolist(), [0.0, *penalties.tolist()]
    best, source = [0.0] * len(positions), [0] * len(positions)
    queue = deque([(0.0, 0)])  # (cost up to a cut plus its position, cut), ascending in both
    for i, here in enumerate(positions[1:], 1):
        while positions[queue[0][1]] < here - window:
            queue.popleft()
        value, start = queue[0]
        value += window - here
        if i in exact:
            for j in exact[i]:
                if best[j] < value:
                    value, start = best[j], j
        best[i], source[i] = value + costs[i] + WINDOW_COST, start
        key = best[i] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [], len(positions) - 1
    while i:
        cuts.append(positions[i])
        i = source[i]
    return cuts[::-1]


def _candidates(ids: np.ndarray, doc_ends: np.ndarray, enders: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may end, and at what cost: behind documents and sentences, and inside sentences longer than a window."""
    ends = np.unique(np.concatenate((doc_ends, np.flatnonzero(enders[ids]) + 1)))
    penalties = np.full(len(ends), CUT_COST)
    penalties[np.searchsorted(ends, doc_ends)] = 0
    starts = np.concatenate(([0], ends[:-1]))
    step = BREAK_STEP if window >= BREAK_STEP else 1
    breaks = [np.arange(starts[i] + step, ends[i], step) for i in np.flatnonzero(ends - starts > window)]
    if breaks:
        ends = np.concatenate((ends, *breaks))
        penalties = np.concatenate((penalties, np.full(len(ends) - len(penalties), BREAK_COST)))
        order = np.argsort(ends)
        ends, penalties = ends[order], penalties[order]
    return ends, penalties


def pack_stream(
    documents: Iterator[tuple[int, np.ndarray]], enders: np.ndarray, window: int, block: int = BLOCK
) -> Iterator[tuple[int, int, int, int, int, int, int]]:
    """Pack (id, tokens) pairs in order; yields pieces as in ``SCHEMA`` with windows counted from 0.

    Holds one block of tokens at a time.  Its last window stays open and moves to the next
    block, so only the last window of the stream has to take what is left.
    """
    held: list[tuple[int, int, int, np.ndarray]] = []  # id, start in the document, its tokens in all, the rest of them
    size, number = 0, count()

    def flush(last: bool) -> Iterator[tuple]:
        nonlocal held, size
        ids = np.concatenate([x[3] for x in held])
        doc_ends = np.cumsum([len(x[3]) for x in held])
        # Tiny windows only help to place what is left at the end of the stream.
        cuts = choose_cuts(*_candidates(ids, doc_ends, enders, window), window, 1 if last else max(1, window // 8))
        done, k, at = cuts if last else cuts[:-1], 0, 0  # at: the block's position where document k begins
        begin = 0
        for cut in done:
            sequence, position = next(number), begin
            while position < cut:
                doc, start, total, tokens = held[k]
                end = min(cut, at + len(tokens))
                piece = tokens[position - at : end - at]
                yield doc, start + position - at, end - position, zlib.crc32(piece.tobytes()), total, sequence, position - begin
                if end == at + len(tokens):
                    k, at = k + 1, end
                position = end
            begin = cut
        rest = held[k:]
        if rest and begin > at:
            doc, start, total, tokens = rest[0]
            rest[0] = (doc, start + begin - at, total, tokens[begin - at :])
        held, size = rest, len(ids) - begin

    for doc, tokens in documents:
        held.append((doc, 0, len(tokens), tokens))
        size += len(tokens)
        if size >= block:
            yield from flush(False)
    if held:
        yield from flush(True)


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = 4096,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all texts into windows of at most ``window`` tokens, one row per piece of a document.

    Each text is followed by ``end_id``.  A row tells which of its document's tokens the piece
    holds, their checksum as little-endian 32-bit numbers, and where in which window it lies.
    Windows never mix rows of different input partitions.  A null or empty text is packed as its
    end alone; repeated rows are packed each; a null id stays null; an empty table gives no row.
    Only the driver reads the file ``tokenizer_path``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_bytes = lambda ids: struct.pack(f"<{len(ids)}I", *ids)

        def start() -> tuple[WordEncoder, np.ndarray]:
            encoder = WordEncoder(sent.value, as_bytes)
            vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
            enders = np.zeros(max(end_id, *vocabulary.values()) + 1, bool)
            enders[[i for token, i in vocabulary.items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
            return encoder, enders

        encoder, enders = kept_by_worker(("ids", hash(sent.value), end_id), start)
        last, first = as_bytes([end_id]), TaskContext.get().partitionId() << 32

        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc, values in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist()), strict=True):
                    yield doc, np.frombuffer(b"".join([*values, last]), "<u4")

        columns = [x.split()[0] for x in SCHEMA.split(", ")]
        for pieces in batched(pack_stream(documents(), enders, window), 20_000):
            arrays = [pa.array(values, pa.int64()) for values in zip(*pieces, strict=True)]
            arrays[5] = pc.add(arrays[5], first)  # windows are counted per task
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return id_and_text(docs, id_col, text_col).mapInArrow(task, SCHEMA)
