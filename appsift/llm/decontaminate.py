"""Finding benchmark passages in training documents by suffix arrays.

The suffixes of a shard of documents, cut after ``WINDOW`` words, are sorted;
every suffix of every benchmark item is then looked up by binary search.
Suffixes whose first words start no benchmark suffix are left out before
sorting, since no search can end at them.  Matches on the same diagonal join
into the longest verbatim ones, with their places in document and item.

Benchmark items go to the executors in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.text import STEP, WORD_BYTES, mix, slices, words
from appsift.sources.tables import read_table

WINDOW = 13
#: Longest start that is checked before sorting.
HEAD = 4
#: Characters of benchmark text in a block.
BLOCK_CHARACTERS = 20_000_000
#: A document is contaminated when one word in so many, or more, lies inside benchmark passages.
CONTAMINATED_WORDS = 20
MATCHES = "array<struct<item_id: string, start: long, item_start: long, length: long>>"


def _keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def _heads(hashes: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for j in range(size):
        total += hashes[j: j + len(total)] * STEP ** np.uint64(j)
    return (mix(total) >> np.uint64(42)).astype(np.int64)


class Suffixes:
    """The suffixes of a block of benchmark items: ``WINDOW`` words each, or a short item's all."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items = [i for i, _ in items]
        hashes, rows = [np.zeros(0, np.uint64)], [0]
        for part in slices(pa.array([t for _, t in items], pa.large_string())):
            found = words(part, WORD_BYTES)
            hashes.append(found.hashes)
            rows.extend(rows[-1] + found.rows[1:])
        hashes = np.concatenate(hashes)
        self.vocabulary = np.unique(hashes)
        ids = np.append(np.searchsorted(self.vocabulary, hashes) + 1, np.zeros(WINDOW, np.int64))
        counts = np.diff(rows)
        n_windows = np.where(counts > 0, np.maximum(counts - WINDOW + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items)), n_windows)
        self.at = np.arange(len(self.item)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.length = np.minimum(counts, WINDOW)[self.item]
        start = np.asarray(rows[:-1])[self.item] + self.at
        table = ids[start[:, None] + np.arange(WINDOW)]
        beyond = np.arange(WINDOW) >= self.length[:, None]
        self.low, self.high = _keys(np.where(beyond, 0, table)), _keys(np.where(beyond, 2**32 - 1, table))
        self.heads = {}
        for size in np.unique(np.minimum(self.length, HEAD)).tolist():
            known = np.zeros(1 << 22, bool)
            known[_heads(hashes, size)[start[np.minimum(self.length, HEAD) == size]]] = True
            self.heads[size] = known

    def matches(self, hashes: np.ndarray, row_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a document word and the benchmark suffix that starts there."""
        start = np.zeros(len(hashes), bool)
        for size, known in self.heads.items():
            heads = _heads(hashes, size)
            start[: len(heads)] |= known[heads]
        at = np.flatnonzero(start)
        if not len(at):
            return at, at
        places = at[:, None] + np.arange(WINDOW)
        inside = places < len(hashes)
        places = np.minimum(places, len(hashes) - 1)
        inside &= row_of[places] == row_of[at][:, None]
        ids = np.searchsorted(self.vocabulary, hashes[places])
        ids = np.where(inside & (self.vocabulary[np.minimum(ids, len(self.vocabulary) - 1)] == hashes[places]), ids + 1, 0)
        suffixes = _keys(ids)
        order = np.argsort(suffixes, kind="stable")
        first = np.searchsorted(suffixes, self.low, "left", sorter=order)
        counts = np.searchsorted(suffixes, self.high, "right", sorter=order) - first
        test = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(test)) - np.repeat(np.cumsum(counts) - counts, counts) + first[test]
        return at[order[place]], test


def longest(block: Suffixes, at: np.ndarray, test: np.ndarray) -> list[tuple]:
    """Join matches that follow each other in document and item: (item, start, item start, length)."""
    item, diagonal = block.item[test], at - block.at[test]
    order = np.lexsort((at, diagonal, item))
    at, test, item, diagonal = at[order], test[order], item[order], diagonal[order]
    new = np.ones(len(at), bool)
    new[1:] = (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (at[1:] > at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    length = at[last] + block.length[test[last]] - at[first]
    return list(zip([block.items[i] for i in item[first]], at[first].tolist(), block.at[test[first]].tolist(), length.tolist(), strict=True))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Verbatim matches of at least ``WINDOW`` words (or a whole shorter item) in every document.

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z match a-z.
    Returns, for each input row, ``doc_id, n_words, n_hit`` (words inside matches) and
    ``matches``: item, first word in document and item, and length.  Null and empty
    texts have no words; items without words or without an identifier match nothing.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(Suffixes(block)) for block in _blocks(benchmark)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, found = [], [], []
            for part in slices(batch["text"]):
                w = words(part, WORD_BYTES)
                row_of = np.repeat(np.arange(len(part)), np.diff(w.rows))
                hit, lists = np.zeros(len(w.hashes) + 1, np.int64), [[] for _ in range(len(part))]
                for block in blocks:
                    if not len(block.value.item):
                        continue
                    at, test = block.value.matches(w.hashes, row_of)
                    for item, start, item_start, length in longest(block.value, at, test) if len(at) else ():
                        hit[start] += 1
                        hit[start + length] -= 1
                        row = row_of[start]
                        lists[row].append({"item_id": item, "start": start - w.rows[row], "item_start": item_start, "length": length})
                inside = np.concatenate([[0], np.cumsum(np.cumsum(hit[:-1]) > 0)])
                n_words.append(np.diff(w.rows))
                n_hit.append(np.diff(inside[w.rows]))
                found.extend(lists)
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())]))
            empty = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(empty + n_words)), pa.array(np.concatenate(empty + n_hit)), pa.array(found, kind)],
                ["doc_id", "n_words", "n_hit", "matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, n_words long, n_hit long, matches {MATCHES}")


def is_contaminated() -> Column:
    """The verdict on a row of ``benchmark_matches``."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_WORDS * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of ``documents`` is ``benchmark`` text, and of which items."""
    found = benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
