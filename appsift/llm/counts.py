"""Counting hashed items over a whole corpus into a table of fixed size.

Every task counts into an array of its own; the arrays are added up in a tree
of shuffles, in pieces, so neither a task nor the driver holds more than a few
of them at once.  The sum has a size known beforehand and may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 1 << 16
FOLD = 32
SCHEMA = "part int, piece int, counts binary"


def _packed(counts: np.ndarray) -> bytes:
    """Mostly small numbers, which take a few bits each this way."""
    return zstandard.ZstdCompressor(level=1).compress(counts.tobytes())


def _unpacked(piece: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(piece), np.int64)


def _pieces(counts: np.ndarray, part: int) -> pa.RecordBatch:
    used = [i for i in range(0, len(counts), PIECE) if counts[i: i + PIECE].any()]
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(used), pa.int32()), pa.array([i // PIECE for i in used], pa.int32()),
         pa.array([_packed(counts[i: i + PIECE]) for i in used], pa.binary())], ["part", "piece", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = sum(_unpacked(c.as_py()) for c in table["counts"])
    return pa.table({"part": table["part"][:1].cast(pa.int32()), "piece": table["piece"][:1], "counts": pa.array([_packed(total)], pa.binary())})


def hashed_counts(df: DataFrame, slots: int, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each slot occurs among the slot numbers that ``items`` yields for the rows of ``df``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, np.int64)
        for batch in batches:
            for found in items(batch):
                counts += np.bincount(found, minlength=slots) if len(found) > slots // 16 else 0
                if len(found) <= slots // 16:
                    np.add.at(counts, found, 1)
        yield _pieces(counts, TaskContext.get().partitionId())

    parts, tasks = df.mapInArrow(count, SCHEMA), df.rdd.getNumPartitions()
    while tasks > 1:
        parts = parts.withColumn("part", F.floor(F.col("part") / FOLD).cast("int")).groupBy("part", "piece").applyInArrow(_add, SCHEMA)
        tasks = -(-tasks // FOLD)
    total = np.zeros(slots, np.int64)
    for row in parts.toLocalIterator():
        at = row.piece * PIECE
        total[at: at + PIECE] = _unpacked(row.counts)
    return total
