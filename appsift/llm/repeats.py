"""Removing byte strings that an earlier document has too.

Every ``LENGTH``-byte window of every text is compared with those of all
documents, though only few need to travel.  A window is filed under its minimizer,
the least hash among the ``GRAM``-byte strings in it, which equal windows share.
A first pass finds the minimizers that occur in more than one document.  In a
second one, the stretches of text under those are dealt into tiles, where equal
windows are brought together by sorting.  The sorted windows form runs, each run keeps its smallest
document only, and the texts are streamed past the runs to mark what an
earlier document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.text import Slice, mix, powers, prefix_hashes, slices
from appsift.llm.tiles import SCHEMA, dealt, met, sliding, text_bytes
from appsift.sources.tables import read_table

LENGTH = 50
GRAM = 16
#: Size of the table of shared minimizers; when it fills up, more text travels.
SHARED_BITS = 1 << 27
TILE_BYTES = 4_000_000
LAST = np.iinfo(np.int64).max
ENTRY = np.dtype([("key", "<u4"), ("doc", "<i8")])
STRETCH = np.dtype([("doc", "<i8"), ("text", "<i8"), ("start", "<i4"), ("length", "<i4")])


def _minimizers(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of windows with one minimizer start and end, in window starts, and the minimizers."""
    n = len(part.data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = prefix_hashes(part.data)
    grams = mix((h[GRAM:] - h[:-GRAM]) * powers(n + 1)[1][: n - GRAM + 1])
    least = sliding(grams, LENGTH - GRAM + 1)
    new = np.append(True, least[1:] != least[:-1])
    new[part.offsets[:-1][part.offsets[:-1] < len(new)]] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(new))
    row = np.searchsorted(part.offsets, first, "right") - 1
    last = np.minimum(last, part.offsets[row + 1] - LENGTH + 1)  # windows that would leave their text
    inside = last > first
    return first[inside], last[inside], mix(least[first[inside]])


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch["doc_id"].cast(pa.int64()), int(LAST)).to_numpy()


def _shared_minimizers(docs: DataFrame, tile_bits: int) -> np.ndarray:
    """A bit for each slot of minimizers that are found in more than one document."""
    per_tile = SHARED_BITS >> tile_bits

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, entries, tiles = _ids(batch), [np.zeros(0, ENTRY)], [np.zeros(0, np.int64)]
            for part in slices(batch["text"]):
                first, _, least = _minimizers(part)
                own = np.empty(len(first), ENTRY)
                own["key"] = (least >> np.uint64(32 - tile_bits)).astype(np.uint32)
                own["doc"] = ids[part.first + np.searchsorted(part.offsets, first, "right") - 1]
                entries.append(own)
                tiles.append((least >> np.uint64(64 - tile_bits)).astype(np.int64) if tile_bits else np.zeros(len(first), np.int64))
            yield dealt(np.concatenate(entries), np.concatenate(tiles), 1 << tile_bits)

    def meet(table: pa.Table) -> pa.Table:
        entries = met(table, ENTRY)
        entries = entries[np.argsort(entries["key"])]
        first = np.flatnonzero(np.append(True, entries["key"][1:] != entries["key"][:-1]))
        docs = np.ascontiguousarray(entries["doc"])
        shared = entries["key"][first][np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)]
        bits = np.zeros(per_tile, np.uint8)
        bits[(shared.astype(np.int64) * per_tile) >> 32] = 1
        return pa.table({"tile": table["tile"][:1], "entries": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    found = np.zeros(SHARED_BITS // 8, np.uint8)
    for row in docs.select("doc_id", "text").mapInArrow(deal, SCHEMA).groupBy("tile").applyInArrow(meet, SCHEMA).toLocalIterator():
        found[row.tile * per_tile // 8: (row.tile + 1) * per_tile // 8] = np.frombuffer(row.entries, np.uint8)
    return found


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Stretches whose every ``LENGTH``-byte window also starts in a document with a smaller identifier.

    Returns ``doc_id, text_hash, starts, ends``: bytes, ends exclusive; stretches of a text may
    overlap and come in several rows.  ``text_hash`` tells apart rows that share an identifier.  Null identifiers
    count as the greatest.
    """
    tile_bits = min(max(text_bytes(docs) // TILE_BYTES, 1).bit_length(), 14)
    shared = docs.sparkSession.sparkContext.broadcast(_shared_minimizers(docs, tile_bits))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            ids, texts = _ids(batch), batch["text_hash"].to_numpy()
            for part in slices(batch["text"]):
                first, last, least = _minimizers(part)
                slot = (least >> np.uint64(64 - SHARED_BITS.bit_length() + 1)).astype(np.int64)
                common = np.flatnonzero(shared.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                first, last = first[common], last[common]
                tile = (least[common] >> np.uint64(64 - tile_bits)).astype(np.int64)
                order = np.argsort(tile, kind="stable")
                first, last, tile = first[order], last[order], tile[order]
                row = np.searchsorted(part.offsets, first, "right") - 1
                own = np.empty(len(first), STRETCH)
                own["doc"], own["text"] = ids[part.first + row], texts[part.first + row]
                own["start"], own["length"] = first - part.offsets[row], last - first + LENGTH - 1
                ends = np.append(0, np.cumsum(own["length"], dtype=np.int64))
                data = part.data[np.arange(ends[-1]) + np.repeat(first - ends[:-1], own["length"])]
                cut = np.append(np.flatnonzero(np.append(True, tile[1:] != tile[:-1])), len(tile)) if len(tile) else np.zeros(1, np.int64)
                packed = [[pack(own[a:b].tobytes()), pack(data[ends[a]: ends[b]].tobytes())] for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tile[cut[:-1]], pa.int32()), *(pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1))], ["tile", "entries", "data"])

    def mark(table: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        own = np.frombuffer(b"".join(unpack(e.as_buffer()) for e in table["entries"]), STRETCH)
        data = np.frombuffer(b"".join(unpack(d.as_buffer()) for d in table["data"]), np.uint8)
        h = prefix_hashes(data)
        n_windows = own["length"].astype(np.int64) - LENGTH + 1
        begin = np.cumsum(own["length"], dtype=np.int64) - own["length"]
        at = np.cumsum(n_windows) - n_windows
        of = np.repeat(np.arange(len(own)), n_windows)
        place = np.arange(len(of)) - at[of] + begin[of]
        hashes = mix((h[place + LENGTH] - h[place]) * powers(len(h))[1][place])
        order = np.argsort(hashes)
        first = np.flatnonzero(np.append(True, hashes[order[1:]] != hashes[order[:-1]]))
        docs = own["doc"][of]
        least = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
        old = np.zeros(len(order) + 2, bool)
        old[order + 1] = docs[order] > least
        edge = np.append(at, len(of))
        begins = np.flatnonzero(old[1:-1] & (~old[:-2] | np.isin(np.arange(len(of)), edge)))
        finish = np.flatnonzero(old[1:-1] & (~old[2:] | np.isin(np.arange(1, len(of) + 1), edge)))
        who = of[begins]
        start = own["start"][who] + begins - at[who]
        end = own["start"][who] + finish - at[who] + LENGTH
        order = np.lexsort((start, own["text"][who], own["doc"][who]))
        who, start, end = who[order], start[order], end[order]
        doc, text = own["doc"][who], own["text"][who]
        cut = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]))) if len(who) else np.zeros(0, np.int64)
        offsets = pa.array(np.append(cut, len(who)), pa.int32())
        return pa.table({"doc_id": pa.array(doc[cut]), "text_hash": pa.array(text[cut]),
                         "starts": pa.ListArray.from_arrays(offsets, pa.array(start)), "ends": pa.ListArray.from_arrays(offsets, pa.array(end))})

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(deal, SCHEMA + ", data binary").groupBy("tile").applyInArrow(
        mark, "doc_id long, text_hash long, starts array<long>, ends array<long>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text's bytes without those that repeat an earlier document.

    A byte goes if a ``LENGTH``-byte string over it also starts in a document with a smaller
    ``doc_id``; all strings are judged on the texts as given.  Returns ``doc_id, n_bytes, n_removed, n_spans``
    (runs of removed bytes) and ``kept`` (binary, as a cut may split a character).
    One row for each input row; null texts are empty.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_hash").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
    spans = spans.withColumnRenamed("doc_id", "order_id")
    hashed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST))).alias("order_id"),
                         F.xxhash64("text").alias("text_hash"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            starts, ends = batch["starts"], batch["ends"]
            for part in slices(batch["text"]):
                for row in range(len(part)):
                    data = part.data[part.offsets[row]: part.offsets[row + 1]]
                    a = starts[part.first + row]
                    gone = np.zeros(len(data) + 1, np.int64)
                    if a.is_valid:
                        np.add.at(gone, a.values.to_numpy(), 1)
                        np.add.at(gone, ends[part.first + row].values.to_numpy(), -1)
                    kept = np.cumsum(gone)[:-1] == 0
                    runs = int((~kept & np.append(True, kept[:-1])).sum()) if len(kept) else 0
                    rows.append((len(data), len(data) - int(kept.sum()), runs, data[kept].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return hashed.join(spans, ["order_id", "text_hash"], "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats earlier ones, with a digest of the rest."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
