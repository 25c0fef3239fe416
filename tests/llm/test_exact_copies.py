"""Exact copies against a plain grouping by text, on small documents made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from appsift.llm import exact_copies
from helpers import diff, norm, spark_rows

SCHEMA = "doc_id long, text string, keep_id string, _hash long, group_size string"


def test_copies_equal_a_grouping_by_text(spark):
    long = "word " * 200
    texts = [None, "", " ", "a", "b", "a", long + "x", long + "y", long + "x", "é", "e", "A", None, "a"] + ["same"] * 60
    rows = [(i, t, "x", 1, None) for i, t in enumerate(texts)]
    found = exact_copies.exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(4), F.upper("text").alias("kept"))
    assert found.columns == ["doc_id", "kept", "keep_id", "group_size", "kept"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    expected = {i: (texts[i] and texts[i].upper(), max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_one_row_of_each_text_stays_whatever_the_identifiers(spark):
    rows = [(None, "a", "", 0, ""), (None, "a", "", 0, ""), (3, "b", "", 0, ""), (3, "b", "", 0, ""), (None, "b", "", 0, ""),
            (3, "c", "", 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = exact_copies.exact_copies(df, F.col("text")).collect()
    assert len(got) == len(rows)
    assert sorted(r.text for r in got if r.kept) == ["a", "b", "c"]
    assert {(r.text, r.keep_id, r.group_size) for r in got} == {("a", None, 2), ("b", 3, 3), ("c", 3, 1)}
    assert exact_copies.exact_copies(df.filter("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_registered_job_equals_its_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = exact_copies.document_copies(spark, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(f"SELECT {', '.join(found.columns)} FROM ({exact_copies.EXACT_COPIES_SQL})").fetchall()
    expected = Counter(tuple(norm(x) for x in row) for row in expected)
    got = spark_rows(found)
    assert got == expected, diff(got, expected)


def test_digest_is_that_of_the_whole_text(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for row in exact_copies.document_copies(spark, folder).collect():
        assert row.text_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()
