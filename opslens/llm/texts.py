"""Steps shared by the text jobs: the columns they work on, work in Python batches, and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslens.session import run_dir

ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary()}


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` only, a null text read as empty.

    Every job starts from this selection, so other columns of the input, whatever their
    names, are neither read from the files nor able to clash with the job's own.
    """
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def derive(
    rows: DataFrame, compute: Callable[[list[str]], Sequence[tuple]], schema: str, text_col: str = "text", part: int = 1000
) -> DataFrame:
    """``rows`` with ``text_col`` replaced by the columns of ``schema``, which Python computes from it.

    ``compute`` gets up to ``part`` texts and returns one tuple for each.  All other columns
    pass through untouched.
    """
    added = StructType.fromDDL(schema)
    kept = [f for f in rows.schema if f.name != text_col]
    types = [ARROW_TYPES[f.dataType.simpleString()] for f in added]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, part):
                batch = whole.slice(start, part)
                found = compute(batch[text_col].to_pylist())
                columns = [pa.array([row[i] for row in found], t) for i, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *columns], [f.name for f in (*kept, *added)])

    return rows.mapInArrow(task, StructType([*kept, *added]))


_KEPT: dict[tuple, Any] = {}


def kept_by_worker(key: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` builds for ``key``; it outlives the task, so later tasks find it warm.

    A worker keeps one such object, so the caches of different jobs never add up.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, which also cuts its lineage."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
