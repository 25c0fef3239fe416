"""Near-duplicate documents: an exact similarity join on word shingles.

A document is its set of distinct ``WORDS``-word shingles.  Two sets that share
three quarters of their union share at least one of the rarest quarter of either's shingles, so
only those are compared: they are dealt into tiles by shingle, and the documents
that meet in a tile become candidates if their sizes allow the similarity.  A bitmap holds for
each hash whether an odd number of shingles has it; two bitmaps differ in at most as many bits
as the sets differ in shingles, so counting bits bounds the overlap of a candidate pair
from above, however long the texts.  What is left is decided by intersecting the sorted sets.

Equal sets are one node.  A large group of near copies is first linked to its
smallest member and along a chain.  Then each member proposes the most similar
one that it is not connected with, which joins most components at little cost.  Only what is still apart is compared in full, so groups do not
expand into all their pairs and yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.counts import hashed_counts
from appsift.llm.graph import components
from appsift.llm.storage import written
from appsift.llm.text import NOT_SPACE, mix, slices, windows, words
from appsift.llm.tiles import SCHEMA, dealt, met
from appsift.sources.tables import read_table

WORDS = 5
#: Least share of the union, in percent.
PERCENT = 75
#: Least width of a bitmap; longer sets get the power of two that leaves two bits a shingle.
BITS = 1024
FREQUENCY_SLOTS = 1 << 22
WANTED_SLOTS = 1 << 22
#: Pairs that a task holds back to drop repeated ones.
WAITING_PAIRS = 1_000_000
#: Aim for so many bytes of text to a tile.
TILE_BYTES = 16_000_000
ENTRY = np.dtype([("shingle", "<u4"), ("size", "<u4"), ("node", "<i8")])


def shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a batch."""
    for part in slices(batch["text"]):
        shingles, rows = windows(words(part, NOT_SPACE), WORDS)
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            own = np.sort(shingles[a:b])
            yield own[np.append(True, own[1:] != own[:-1])] if b > a + 1 else own


def node_of(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _document_slots(batch: pa.RecordBatch) -> np.ndarray:
    ids = pc.fill_null(batch["doc_id"].cast(pa.int64()), 0).to_numpy()
    return (mix(ids.astype(np.uint64)) % np.uint64(WANTED_SLOTS)).astype(np.int64)


def _frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for part in slices(batch["text"]):
        yield (windows(words(part, NOT_SPACE), WORDS)[0] % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, bits = [], [], []
        for own in shingle_sets(batch):
            width = max(BITS, 1 << (2 * len(own) - 1).bit_length())
            places = ((own >> np.uint64(32)) % np.uint64(width)).astype(np.int64)
            bitmap = (np.bincount(places, minlength=width) & 1).astype(np.uint8)
            nodes.append(node_of(own))
            sizes.append(len(own))
            bits.append(np.packbits(bitmap).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(bits, pa.list_(pa.int64()))],
            ["doc_id", "node", "size", "bits"])


def _meetings(docs: DataFrame, tiles: int) -> DataFrame:
    """Groups of nodes that share one of their rarest shingles: ``id, members`` (size, node)."""
    counts = hashed_counts(docs.select("text"), FREQUENCY_SLOTS, _frequencies)
    often = docs.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**32 - 1).astype(np.uint32))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, seen = [np.zeros(0, ENTRY)], set()
            for own in shingle_sets(batch):
                node = node_of(own)
                if not len(own) or node in seen:
                    continue
                seen.add(node)
                kept = len(own) - -(-PERCENT * len(own) // 100) + 1
                rarest = own[np.lexsort((own, often.value[own % np.uint64(FREQUENCY_SLOTS)]))[:kept]]
                entry = np.empty(kept, ENTRY)
                entry["shingle"], entry["size"], entry["node"] = rarest >> np.uint64(32), len(own), node
                entries.append(entry)
            entries = np.concatenate(entries)
            tile = entries["shingle"].astype(np.int64) * tiles >> 32
            yield dealt(entries, tile, tiles)

    def meet(table: pa.Table) -> pa.Table:
        entries = met(table, ENTRY)
        entries = entries[np.lexsort((entries["node"], entries["size"], entries["shingle"]))]
        same = entries["shingle"][1:] == entries["shingle"][:-1]
        entries = entries[np.append(True, ~same | (entries["node"][1:] != entries["node"][:-1]))]
        first = np.flatnonzero(np.append(True, entries["shingle"][1:] != entries["shingle"][:-1]))
        sizes = np.diff(np.append(first, len(entries)))
        ids = np.add.reduceat(mix(entries["node"].astype(np.uint64)), first)
        _, groups = np.unique(ids, return_index=True)
        groups = groups[sizes[groups] > 1]
        rows = np.repeat(first[groups], sizes[groups]) + np.arange(sizes[groups].sum()) - np.repeat(np.cumsum(sizes[groups]) - sizes[groups], sizes[groups])
        members = pa.StructArray.from_arrays([pa.array(entries["size"][rows].astype(np.int64)), pa.array(entries["node"][rows].astype(np.int64))], ["size", "node"])
        offsets = pa.array(np.append(0, np.cumsum(sizes[groups])), pa.int32())
        return pa.table({"id": pa.array(ids[groups].view(np.int64)), "members": pa.ListArray.from_arrays(offsets, members)})

    groups = docs.select("text").mapInArrow(deal, SCHEMA).groupBy("tile").applyInArrow(
        meet, "id long, members array<struct<size: long, node: long>>")
    return written(groups.dropDuplicates(["id"]), "near-duplicates")


def _possible(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _first_pairs(meetings: DataFrame) -> DataFrame:
    """Each member with the smallest one and with the one before it."""
    members = F.col("members")
    pairs = F.flatten(F.transform(F.slice(members, 2, F.size(members)), lambda m, i: F.array(
        F.struct(F.get(members, F.lit(0)).alias("x"), m.alias("y")), F.struct(F.get(members, i).alias("x"), m.alias("y")))))
    pairs = meetings.select(F.explode(pairs).alias("p")).filter(_possible(F.col("p.x.size"), F.col("p.y.size")))
    return pairs.select(F.least("p.x.node", "p.y.node").alias("a"), F.greatest("p.x.node", "p.y.node").alias("b"))


def _narrowed(bits: Column, width: int) -> Column:
    """A bitmap as it would be at ``width`` words: its parts laid over each other."""
    parts = F.transform(F.sequence(F.lit(1), F.size(bits), F.lit(width)), lambda at: F.slice(bits, at, width))
    return F.aggregate(parts, F.array_repeat(F.lit(0).cast("long"), width),
                       lambda total, part: F.zip_with(total, part, lambda x, y: x.bitwiseXOR(y)))


def _halved(bits: Column, width: Column) -> Column:
    """A bitmap as it would be at ``width`` words, which is its own width or half of it."""
    return F.when(F.size(bits) > width, F.zip_with(
        F.slice(bits, F.lit(1), width), F.slice(bits, width + 1, width), lambda x, y: x.bitwiseXOR(y))).otherwise(bits)


def _other_pairs(meetings: DataFrame, nodes: DataFrame, roots: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of members in different components, but for those that narrow bitmaps rule out.

    All of them, or with ``nearest`` only each member's pair with the most similar one by the bitmaps.
    """
    def distinct(found: list[np.ndarray]) -> pa.RecordBatch:
        a, b = np.unique(np.concatenate(found), axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0  # the same two often meet again within a task
        for batch in batches:
            for members in batch["members"]:
                size, node, root = (members.values.field(c).to_numpy() for c in ("size", "node", "root"))
                bits = members.values.field("bits").flatten().to_numpy().view(np.uint64).reshape(-1, BITS // 64)
                names, at, counts = np.unique(root, return_inverse=True, return_counts=True)
                outside = at != counts.argmax()
                for i in np.flatnonzero(outside):
                    j = (at != at[i]) & (~outside | (np.arange(len(at)) > i))
                    j &= 100 * np.minimum(size, size[i]) >= PERCENT * np.maximum(size, size[i])
                    j = np.flatnonzero(j)
                    total = size[j] + size[i]
                    shared = (total - np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1, dtype=np.int64)) // 2
                    close = 100 * shared >= PERCENT * (total - shared)
                    j = j[close]
                    if nearest and len(j):
                        share = (shared / (total - shared))[close]
                        j = j[np.lexsort((node[j], -share))[:1]]
                    found.append(np.stack([np.minimum(node[j], node[i]), np.maximum(node[j], node[i])], axis=1))
                    waiting += len(j)
                    if waiting > WAITING_PAIRS:
                        yield distinct(found)
                        found, waiting = [], 0
        if found:
            yield distinct(found)

    known = nodes.select("node", _narrowed(F.col("bits"), BITS // 64).alias("bits")).join(roots, "node", "left")
    single = meetings.select("id", F.explode("members").alias("m")).select("id", "m.*").join(known, "node")
    groups = single.withColumn("root", F.coalesce("root", "node")).groupBy("id").agg(
        F.collect_list(F.struct("size", "node", "root", "bits")).alias("members"), F.min("root").alias("x"), F.max("root").alias("y"))
    return groups.filter("x < y").select("members").mapInArrow(pair, "a long, b long")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs that are similar enough: first by their bitmaps, then by their sets."""
    pairs = pairs.distinct()
    for end in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.struct("first", "size", "bits").alias(f"{end}_")), end)
    width = F.least(F.size("a_.bits"), F.size("b_.bits"))
    apart = F.aggregate(F.zip_with(_halved(F.col("a_.bits"), width), _halved(F.col("b_.bits"), width),
                                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    total = F.col("a_.size") + F.col("b_.size")
    shared = F.floor((total - apart) / 2)
    close = written(pairs.filter(100 * shared >= PERCENT * (total - shared)).select(
        "a", "b", F.col("a_.first").alias("a_doc"), F.col("b_.first").alias("b_doc"), total.alias("total")), "near-duplicates")

    # A table of fixed size tells which documents may be wanted, so that no other text has to
    # be read closely or moved. Hashes that coincide only add sets that no pair asks for.
    wanted = close.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id"))
    wanted = docs.sparkSession.sparkContext.broadcast(np.packbits(hashed_counts(wanted, WANTED_SLOTS, lambda batch: [_document_slots(batch)]) > 0))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = _document_slots(batch)
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)))
            found = [(node_of(own), own.tobytes()) for own in shingle_sets(batch)]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.binary())], ["node", "shingles"])

    @F.pandas_udf("long")
    def common(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(x, y, strict=True)], dtype="int64")

    found = docs.select("doc_id", "text").mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"])
    both = close.join(found.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    both = both.join(found.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
    both = both.select("a", "b", "total", common("x", "y").alias("shared"))
    return written(both.filter(100 * F.col("shared") >= PERCENT * (F.col("total") - F.col("shared"))).select("a", "b"), "near-duplicates")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of similar documents that each row belongs to: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Words end at ASCII
    white space and A-Z match a-z; a text of fewer than five words is one
    shingle; one without words, null ones included, has none and stays alone.
    One row for each input row, repeated ones too.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profiles = written(docs.mapInArrow(_profiles, f"doc_id {kind}, node long, size long, bits array<long>"), "near-duplicates")
    nodes = profiles.filter("size > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.any_value("size").alias("size"), F.any_value("bits").alias("bits"))
    nodes = written(nodes, "near-duplicates")
    total = nodes.agg(F.sum("size")).first()[0] or 0
    if not total:
        return profiles.select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    meetings = _meetings(docs, 6 * total // TILE_BYTES + 1)
    links = _links(_first_pairs(meetings), nodes, docs)
    linked = components(links)
    for nearest in (True, False):
        more = _links(_other_pairs(meetings, nodes, linked, nearest), nodes, docs)
        if not more.isEmpty():  # goes on from the components so far
            linked = components(more.unionByName(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    roots = nodes.select("node", "first").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(least, "root").select("node", "component_id")
    return profiles.join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
