"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import ctypes
import gc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.session import discard, fresh_dir


def named(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


_written: list[str] = []
_starts: list[int] = []


def saved(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` below the shared folder and continue from the files.

    The work runs once, survives lost executors, and Spark knows the size of
    what it reads, so it broadcasts a small table and shuffles a large one.
    Inside :func:`intermediates`, only tables with ``keep`` outlive the block;
    they belong to the block around it, if there is one.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    if not keep:
        _written.append(path)
    elif _starts:
        _written.insert(_starts[-1], path)
        _starts[-1] += 1
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediates(spark: SparkSession):
    """Delete the tables that were saved inside the block at its end."""
    _starts.append(len(_written))
    try:
        yield
    finally:
        start = _starts.pop()
        for path in _written[start:]:
            discard(spark, path)
        del _written[start:]


def small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Have a saved table of at most ``most`` narrow rows sent to every task; Spark shuffles a larger one."""
    return F.broadcast(df) if df.count() <= most else df


def _cuts(batch: pa.RecordBatch, text: int, size: int, rows: int) -> list[int]:
    """Row numbers at which to cut a batch so that no piece has many bytes or rows (one long text may stand alone)."""
    column = batch.column(text)
    total = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0]
    while cuts[-1] < batch.num_rows:
        at = cuts[-1]
        done = total[at - 1] if at else 0
        cuts.append(min(at + rows, max(at + 1, int(np.searchsorted(total, done + size, "right"))), batch.num_rows))
    return cuts


def free_memory() -> None:
    """Give back what tasks left in a reused Python worker: tables in reference cycles, and idle pages of Arrow and the C library."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def blocks(batches, text: int = 1, size: int = 1 << 21, rows: int = 4096):
    """The rows of a task's Arrow batches in bounded blocks, cut by the bytes of column number ``text``."""
    free_memory()
    for batch in batches:
        cuts = _cuts(batch, text, size, rows)
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)
    free_memory()


def map_texts(df: DataFrame, work, schema: pa.Schema, text: int = 1, size: int = 1 << 21, rows: int = 4096) -> DataFrame:
    """Run ``work(columns) -> columns`` over bounded blocks of rows, in Arrow batches.

    ``columns`` are the lists of Python values of ``df``; the result has one
    list or array per field of ``schema``.  Blocks are cut by the bytes of
    column number ``text``, so memory does not depend on how long texts are.
    """

    def run(batches):
        for block in blocks(batches, text, size, rows):
            out = work(*(c.to_pylist() for c in block.columns))
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) if not isinstance(v, pa.Array) else v for v, f in zip(out, schema)], schema=schema)

    return df.mapInArrow(run, from_arrow_schema(schema))


def ragged(values: np.ndarray, lengths, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the length of each row's list."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
