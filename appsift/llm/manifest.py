"""A Merkle manifest of a table of documents, and proofs that documents belong to it.

Each document is a leaf.  The leaves of a source form a tree in which every
three neighbours have one parent, and the roots of all sources, in order, form
one more such tree, whose root stands for the whole table.

Proofs are made for many leaves at once.  Leaves are dealt out in blocks of
neighbours; each block works out which nodes its proofs need beyond those that
its own leaves give, fetches these in one join, and writes out the proof of
each leaf by itself.  Blocks and subtrees have a bounded number of leaves, so a
source may hold any share of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.operators.frontier import global_rank
from appsift.sources.tables import ensure_checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, levels that one task builds at once, and leaves in a block.
RUN, LEVELS = 3, 6
BLOCK = RUN ** LEVELS
#: The number of the tree over the sources' roots; those of the sources count from 1.
TOP = 0
NODES = "tree long, level int, at long, width long, hash string"


def leaf_hash(**changed: Column) -> Column:
    """SHA-256 over a document's fields, each with its length; ``changed`` gives other values for some."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def _parent(hashes: list[str]) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _subtree(nodes: pa.Table) -> pa.Table:
    """The nodes above one block of neighbours, up to ``LEVELS`` levels or to the root of their tree."""
    nodes = nodes.sort_by("at")
    tree, level, width = (nodes[c][0].as_py() for c in ("tree", "level", "width"))
    first, hashes, found = nodes["at"][0].as_py(), nodes["hash"].to_pylist(), []
    for _ in range(LEVELS):
        if width == 1:
            break
        hashes = [_parent(hashes[i:i + RUN]) for i in range(0, len(hashes), RUN)]
        level, width, first = level + 1, -(-width // RUN), first // RUN
        found += [(tree, level, first + i, width, h) for i, h in enumerate(hashes)]
    columns = zip(*found) if found else [[]] * 5
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "level", "at", "width", "hash"])


def trees(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``level`` 0, ``at`` from 0, ``width``, ``hash``), leaves included.

    ``width`` is the number of nodes on a level of the tree; the root is where it is 1.
    """
    found, level, now = leaves, 0, leaves
    while not now.filter("width > 1").isEmpty():
        above = now.groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(_subtree, NODES)
        above, level = written(above, "manifest-nodes"), level + LEVELS
        found, now = found.unionByName(above), above.filter(F.col("level") == level)
    return found


def missing(places: set[int], width: int) -> Iterator[tuple[int, int]]:
    """Level and place of every node that proofs of the leaves at ``places`` need and these leaves don't give."""
    level = 0
    while width > 1:
        above = {p // RUN for p in places}
        yield from ((level, p) for run in sorted(above) for p in range(run * RUN, min(run * RUN + RUN, width)) if p not in places)
        places, width, level = above, -(-width // RUN), level + 1


def _requests(leaves: pa.Table) -> pa.Table:
    """The nodes that one block of leaves has to fetch: in its source's tree, then in that over all sources."""
    tree, width, n_trees, block = (leaves[c][0].as_py() for c in ("tree", "width", "n_trees", "block"))
    needed = [(tree, *m) for m in missing(set(leaves["at"].to_pylist()), width)]
    needed += [(TOP, *m) for m in missing({tree - 1}, n_trees)]
    columns = zip(*((tree, block, *n) for n in needed)) if needed else [[]] * 5
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["for_tree", "block", "tree", "level", "at"])


def _climb(hashes: dict[tuple[int, int], str], places: set[int], width: int) -> None:
    """Add the nodes above ``places`` to ``hashes``, whose siblings are there already."""
    level = 0
    while width > 1:
        places = {p // RUN for p in places}
        for p in places:
            hashes[level + 1, p] = _parent([hashes[level, c] for c in range(p * RUN, min(p * RUN + RUN, width))])
        width, level = -(-width // RUN), level + 1


def _path(hashes: dict[tuple[int, int], str], place: int, width: int, claimed: str, siblings: list[str]) -> str:
    """Append the siblings on the way from a leaf to the root; return the root that follows from ``claimed``."""
    level = 0
    while width > 1:
        first = place - place % RUN
        before = [hashes[level, p] for p in range(first, place)]
        after = [hashes[level, p] for p in range(place + 1, min(first + RUN, width))]
        siblings += before + after
        claimed = _parent([*before, claimed, *after])
        place, width, level = place // RUN, -(-width // RUN), level + 1
    return claimed


def _prove(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proofs of one block of leaves, from its own hashes and the fetched nodes."""
    tree, width, n_trees = (leaves[c][0].as_py() for c in ("tree", "width", "n_trees"))
    own, top = {}, {}
    for t, level, at, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "at", "hash"))):
        (top if t == TOP else own)[level, at] = digest
    places = leaves["at"].to_pylist()
    own.update(((0, p), h) for p, h in zip(places, leaves["hash"].to_pylist()))
    _climb(own, set(places), width)
    height = max(level for level, _ in own)
    top[0, tree - 1] = subroot = own[height, 0]
    _climb(top, {tree - 1}, n_trees)
    proofs, folded = [], []
    for place, claimed in zip(places, leaves["claimed"].to_pylist()):
        siblings: list[str] = []
        claimed = _path(own, place, width, claimed, siblings)
        folded.append(_path(top, tree - 1, n_trees, claimed, siblings))
        proofs.append(siblings)
    return pa.table([leaves["doc_id"], leaves["hash"], pa.array([subroot] * len(leaves)), pa.array(folded),
                     pa.array(proofs, pa.list_(pa.string()))], ["doc_id", "leaf", "subroot", "folded_root", "siblings"])


def placed_leaves(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """The leaf of every document, with its place ``at`` in the tree of its source.

    Leaves ascend by ``doc_id`` (null first, equal ones by hash), sources by
    name (null first).  ``claimed`` is the hash of the document as a receiver
    has it, by default the same.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Written before it is sorted, since sorting reads its input twice.
    leaves = written(docs.select("source", "doc_id", leaf_hash().alias("hash"),
                                 (leaf_hash() if claimed is None else claimed).alias("claimed")), "manifest-leaves")
    ranked = global_rank(leaves.select(F.struct("source", "doc_id", "hash", "claimed").alias("leaf")), "leaf")
    sources = ranked.groupBy("leaf.source").agg(F.min("rank").alias("first"), F.count("*").alias("width"))
    sources = written(global_rank(sources, "source").withColumnRenamed("rank", "tree"), "manifest-sources")
    placed = ranked.join(sources, F.col("leaf.source").eqNullSafe(F.col("source")))
    return written(placed.select(
        "tree", F.lit(0).alias("level"), (F.col("rank") - F.col("first")).alias("at"), "width", "leaf.doc_id", "leaf.hash",
        "leaf.claimed", F.lit(sources.count()).cast("long").alias("n_trees")), "manifest-places")


def manifest(leaves: DataFrame) -> DataFrame:
    """All nodes over ``placed_leaves``: the trees of the sources and, as tree 0, the one over their roots."""
    nodes = trees(leaves.select("tree", "level", "at", "width", "hash"))
    roots = nodes.filter("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("at"), "hash")
    roots = written(roots, "manifest-roots")
    return nodes.unionByName(trees(roots.withColumn("width", F.lit(roots.count()).cast("long"))))


def proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """A proof for each of ``leaves``, all or some of those that ``nodes`` was built from.

    Returns ``doc_id``, ``leaf``, ``subroot`` (the root of its source),
    ``siblings`` (the hashes to combine it with, level by level up to the root,
    left to right) and ``folded_root``, the root that the claimed hash gives
    with them: it equals that of ``nodes`` only if the claim is true.
    """
    leaves = leaves.withColumn("block", F.floor(F.col("at") / BLOCK))
    requests = leaves.groupBy("tree", "block").applyInArrow(
        _requests, "for_tree long, block long, tree long, level int, at long")
    fetched = requests.join(nodes.select("tree", "level", "at", "hash"), ["tree", "level", "at"])
    schema = (f"doc_id {leaves.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, folded_root string, "
              "siblings array<string>")
    return leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInArrow(_prove, schema)


def checked_documents(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Every document's proof in the manifest of ``docs``, and whether the claimed hash passes it.

    One row for each row; columns may be null, rows may repeat, and columns other than ``FIELDS`` are ignored.
    """
    leaves = placed_leaves(docs, claimed)
    nodes = manifest(leaves)
    root = nodes.filter((F.col("tree") == TOP) & (F.col("width") == 1)).select(F.col("hash").alias("root"))
    # One row at most.
    found = proofs(leaves, nodes).join(F.broadcast(root))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
