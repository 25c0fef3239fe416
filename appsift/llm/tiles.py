"""Dealing packed records into tiles, so that equal hashes of all documents meet in one task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "tile int, entries binary"


def dealt(entries: np.ndarray, tile: np.ndarray, tiles: int) -> pa.RecordBatch:
    """One row for each tile that gets any of the records."""
    order = np.argsort(tile, kind="stable")
    ends = np.searchsorted(tile[order], np.arange(tiles + 1))
    used = np.flatnonzero(np.diff(ends))
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([entries[order[ends[t]: ends[t + 1]]].tobytes() for t in used], pa.binary())],
        ["tile", "entries"])


def met(table: pa.Table, kind: np.dtype) -> np.ndarray:
    """All records of a tile."""
    return np.frombuffer(b"".join(e.as_buffer() for e in table["entries"]), kind)


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sliding(values: np.ndarray, size: int, least: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or, with ``np.maximum``, greatest) of every ``size`` consecutive values."""
    reach = 1
    while reach * 2 <= size:
        values = least(values[:-reach], values[reach:])
        reach *= 2
    return least(values[: len(values) - (size - reach)], values[size - reach:]) if size > reach else values
