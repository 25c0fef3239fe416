"""Exact copies of documents, found by refining groups of possibly equal texts.

Texts are told apart by their length first, then by a hash of their beginning,
and only those that still look alike are hashed in full.  The groups that are
left after the first two steps are remembered as bits in a table of bounded
size, which every task gets: so the full hashes are computed where the texts
are read, and no text is ever shuffled.  Everything is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.llm.storage import written
from appsift.sources.tables import read_table

#: Characters at a text's beginning that the second step compares.
BEGINNING = 256
#: Bits for each group of lookalikes, and the most bitmaps of 4 KB (32,768 bits) that are broadcast: 32 MB.
#: With more groups than these can tell apart, more texts than necessary are hashed in full.
BITS_PER_GROUP = 16
MAX_BITMAPS = 8192

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _with_lookalikes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_alike``: whether another text may have the same length and beginning.

    True for all that have such a partner, and by chance for a few others.
    """
    # Grouping by both at once gives the groups that length, then beginning, would.
    first_look = F.xxhash64(F.octet_length("_text"), F.substring("_text", 1, BEGINNING))
    groups = written(docs.groupBy(first_look.alias("look")).count().filter("count > 1").select("look"), "lookalikes")
    n_bitmaps = min(MAX_BITMAPS, 1 + groups.count() * BITS_PER_GROUP // 32768)

    def bit(look: Column) -> Column:
        return F.pmod(look, F.lit(n_bitmaps * 32768)) + 1

    bitmaps = groups.groupBy(F.bitmap_bucket_number(bit(F.col("look"))).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit(F.col("look")))).alias("_bits"))
    placed = docs.withColumn("_bit", bit(first_look)).withColumn("_bucket", F.bitmap_bucket_number("_bit"))
    at = F.bitmap_bit_position("_bit")
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    alike = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return placed.join(F.broadcast(bitmaps), "_bucket", "left").withColumn("_alike", alike).drop("_bucket", "_bits", "_bit")


def exact_copies(docs: DataFrame, *more: Column) -> DataFrame:
    """For every row, which row stays of those with exactly its text.

    Returns ``doc_id``, the columns ``more`` (expressions over ``docs``),
    ``keep_id`` (the largest ``doc_id`` of the group, that of the row that
    stays), ``group_size`` and ``kept``.  A null text counts as empty.  A null
    ``doc_id`` stays only where no row of the group has one; of rows that share
    the largest ``doc_id``, exactly one stays.  Other columns are ignored.
    """
    names = [f"_more{i}" for i in range(len(more))]
    rows = docs.select("doc_id", *(c.alias(n) for c, n in zip(more, names)), F.coalesce("text", F.lit("")).alias("_text"))
    # Written, so that a row has the same number in its group and on its own.
    rows = written(_with_lookalikes(rows).select(
        "doc_id", *names, F.monotonically_increasing_id().alias("_row"),
        F.when(F.col("_alike"), F.unhex(F.sha2("_text", 256))).alias("_hash")), "text-hashes")
    groups = rows.filter("_hash is not null").groupBy("_hash").agg(
        F.max(F.struct("doc_id", "_row")).alias("_stays"), F.count("*").alias("group_size")).filter("group_size > 1")
    single = rows.filter("_hash is null").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                 F.lit(True).alias("kept"))
    grouped = rows.filter("_hash is not null").join(groups, "_hash", "left").select(
        *rows.columns, F.when(F.col("_stays").isNull(), F.col("doc_id")).otherwise(F.col("_stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_stays._row") == F.col("_row"), F.lit(True)).alias("kept"))
    labels = [docs.select(c).columns[0] for c in more]
    return single.unionByName(grouped).select(
        "doc_id", *(F.col(n).alias(label) for n, label in zip(names, labels)), "keep_id", "group_size", "kept")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among ``documents``, with the SHA-256 of every text."""
    found = exact_copies(read_table(spark, tables_dir, "documents"),
                         F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
