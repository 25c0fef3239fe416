"""Preparing a corpus of documents for training, stage by stage.

Each stage takes the documents the one before kept, in the columns of the
``documents`` table; the last one adds each document's place in the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm import decontaminate, mixing, near_duplicates, personal_data, quality
from appsift.llm.storage import written
from appsift.sources.tables import read_table


def _numbered(docs: DataFrame, stage: str) -> DataFrame:
    """``docs`` with a number of its own for every row, as identifiers may be missing or repeated.

    Written, so that a row has the same number whenever it is read.
    """
    return written(docs.withColumn("_row", F.monotonically_increasing_id()), stage)


def _by_row(rows: DataFrame) -> DataFrame:
    """The rows as an operator takes them, which then returns their numbers as ``doc_id``."""
    return rows.withColumn("doc_id", F.col("_row")).drop("_row")


def _keep(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents among ``rows`` whose number is a ``doc_id`` of ``kept``."""
    return rows.join(kept.select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    rows = _numbered(docs, "quality-input")
    return _keep(rows, quality.quality_verdicts(_by_row(rows)).filter("kept")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest identifier, if any has one."""
    rows = _numbered(docs, "near-duplicates-input")
    groups = near_duplicates.near_duplicates(_by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id")
    # The text decides between equal identifiers, so that the choice does not hang on how rows are numbered.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    ranked = rows.select("_row", order.alias("_order")).join(groups, "_row")
    first = ranked.groupBy("component_id").agg(F.min("_order").alias("_order"))
    return _keep(rows, first.select(F.col("_order._row").alias("doc_id"))).select(docs.columns)


def not_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold much of a benchmark's text."""
    rows = _numbered(docs, "decontamination-input")
    found = decontaminate.benchmark_matches(_by_row(rows), read_table(spark, sf_dir, "benchmark"))
    return _keep(rows, found.filter(~decontaminate.is_contaminated())).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    found = personal_data.personal_data(docs).withColumnRenamed("clean_text", "text")
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every document its place in a mixture of the sources."""
    return mixing.mixed(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", not_in_benchmarks),
    ("personal data", without_personal_data),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
