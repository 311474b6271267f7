"""Fill-in-middle: texts cut in three, their middle moved to the end, and restored exactly.

A text is cut at two places and a marker put before each part.  Two neighbouring blocks of
the bytes then change places where they are: each is reversed, then both together.  The same
exchange on the result brings the original order back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from opslens.llm.texts import id_and_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
#: Texts handled at a time within an Arrow batch.
PART = 500


def exchange(data: bytearray, start: int, middle: int, end: int) -> None:
    """Let the blocks from ``start`` to ``middle`` and from there to ``end`` change places, by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        block = data[a:b]
        block.reverse()
        data[a:b] = block


def chosen_cuts(doc_id: int | None, n: int, seed: int, moved_pct: int, suffix_first_pct: int) -> tuple[str, int, int]:
    """Form and the two cuts of a text of ``n`` code points, from a digest of its id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, move, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    form = "plain" if move % 100 >= moved_pct else "spm" if order % 100 < suffix_first_pct else "psm"
    return form, *sorted((first % (n + 1), second % (n + 1)))


def move_middle(text: str, form: str, first: int, second: int) -> str:
    """The text with its middle (from ``first`` to ``second``, in code points) moved behind the other parts."""
    data = bytearray(text, "utf-8")
    a = len(text[:first].encode())
    b = a + len(text[first:second].encode())
    data[b:b] = SUFFIX
    data[a:a] = MIDDLE
    data[0:0] = PREFIX
    a, b = a + len(PREFIX), b + len(PREFIX) + len(MIDDLE)
    exchange(data, a if form == "psm" else 0, b, len(data))
    return data.decode()


def restore_middle(output: str, form: str) -> str:
    """The text that ``move_middle`` was given."""
    if form == "plain":
        return output
    data = bytearray(output, "utf-8")
    exchange(data, *((data.index(SUFFIX), data.index(MIDDLE)) if form == "psm" else (0, data.index(PREFIX))), len(data))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        at = data.index(marker)
        del data[at : at + len(marker)]
    return data.decode()


def fill_in_middle(
    docs: DataFrame, seed: int = 1, moved_pct: int = 90, suffix_first_pct: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n`` (code points), ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every text.

    Of all texts ``moved_pct`` percent are cut, and of those ``suffix_first_pct`` percent put the
    suffix first (form ``spm``, otherwise ``psm``).  The rest stay as they are (form ``plain``,
    the two lengths null); so do null and empty texts, which give an empty output, and texts
    that hold a marker, which could not be restored.  The cuts follow from ``seed`` and the id
    alone, so rows that repeat an id are cut by the same numbers, and rows without an id as if
    it were an empty word.  Texts of any length are handled whole, one at a time.  An empty
    table gives an empty result; other columns are not read.
    """

    def transformed(doc_id: int | None, text: str) -> tuple:
        form, first, second = chosen_cuts(doc_id, len(text), seed, moved_pct, suffix_first_pct)
        if not text or form == "plain" or any(m.decode() in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return doc_id, len(text), "plain", None, None, text
        return doc_id, len(text), form, first, second - first, move_middle(text, form, first, second)

    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PART):
                batch = whole.slice(start, PART)
                rows = map(transformed, batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return id_and_text(docs, id_col, text_col).mapInArrow(task, SCHEMA)


def restore(moved: DataFrame) -> DataFrame:
    """``moved`` (rows with ``form`` and ``output``) with ``text``, the original, in place of ``output``.

    Only these two columns are used; all others pass through.  A null output stays null.
    """
    kept = [f.name for f in moved.schema if f.name != "output"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PART):
                batch = whole.slice(start, PART)
                pairs = zip(batch["output"].to_pylist(), batch["form"].to_pylist(), strict=True)
                texts = [None if output is None else restore_middle(output, form) for output, form in pairs]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = moved.select(*kept, moved["output"].alias("text")).schema
    return moved.mapInArrow(task, schema)
