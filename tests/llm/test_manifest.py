"""Merkle proofs against a tree built in plain Python, on small documents made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from appsift.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, level string, width string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels(hashes):
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 3])) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        first = place - place % 3
        found += [h for i, h in enumerate(level[first:first + 3], first) if i != place]
        place //= 3
    return found


def documents(sizes):
    """``sizes`` names the sources and their numbers of documents."""
    at = [(s, i) for s, n in sizes.items() for i in range(n)]
    return [(k, s, None if k % 5 else "en", k, None if k % 7 == 0 else f"té\n{k}", "x", "x", "x") for k, (s, _) in enumerate(at)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2, "a": 1}, {"b": 3, "B": 4, "é": 1, "": 10, None: 5},
                                   {"big": 750, "c": 1}, {f"s{i}": 1 + i % 2 for i in range(760)}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = documents(sizes)
    claimed = manifest.leaf_hash(text=F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    found = {r.doc_id: r for r in manifest.checked_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), claimed).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(r) for r in rows if r[1] == s]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    assert len(found) == len(rows)
    for k, source in enumerate(order):
        for i, row in enumerate(r for r in rows if r[1] == source):
            got = found[row[0]]
            assert (got.leaf, got.subroot, got.root) == (trees[source][0][i], trees[source][-1][0], top[-1][0])
            assert got.siblings == siblings(trees[source], i) + siblings(top, k)
            assert got.verified == (row[0] % 2 == 1 or row[4] is None)
            assert got.verified == (got.folded_root == got.root)


def test_proofs_for_some_leaves_fetch_what_the_others_would_give(spark):
    leaves = manifest.placed_leaves(spark.createDataFrame(documents({"a": 800, "b": 5}), SCHEMA))
    nodes = manifest.manifest(leaves)
    every = {r.doc_id: r for r in manifest.proofs(leaves, nodes).collect()}
    some = manifest.proofs(leaves.filter(F.col("doc_id").isin(0, 1, 5, 733, 799, 804)), nodes).collect()
    assert sorted(r.doc_id for r in some) == [0, 1, 5, 733, 799, 804]
    assert all(r == every[r.doc_id] for r in some)


def test_missing_nodes_are_the_fewest():
    # Of ten leaves, the run 3-5 is whole: only its two neighbours above are needed, then the last run's.
    assert list(manifest.missing({3, 4, 5}, 10)) == [(1, 0), (1, 2), (2, 1)]
    assert list(manifest.missing(set(range(10)), 10)) == []
    assert list(manifest.missing({0}, 1)) == []


def test_repeated_rows_null_identifiers_and_no_rows(spark):
    rows = [(None, None, None, None, None, "", "", "")] * 2 + [(1, "a", None, None, "x", "", "", "")] * 3 + [(1, "a", None, None, "y", "", "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = manifest.checked_documents(df).collect()
    assert len(found) == len(rows) and all(r.verified for r in found)
    assert manifest.checked_documents(df.filter("false")).count() == 0
