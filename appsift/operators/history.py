"""The history of Play listings: periods in which an app's listing stayed the same.

One popular app may have a large share of all captures, so an app's captures
are not brought together in one task.  They are sorted over range partitions;
each partition finds where the listing changes among its own rows, and one
small row for each app and partition tells the next partition how the app's
last period ended there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appsift.operators.settle import listing_captures

LISTING = ["state", "version", "price", "original_price", "currency"]


def listing_states(responses: DataFrame) -> DataFrame:
    """What each readable Play app capture says of its listing, once for each response."""
    found = listing_captures(responses.filter(F.col("kind") == "play_app"), more=("version",))
    found = found.filter((F.col("payload") == "") | (F.col("payload").isNotNull() & ~F.col("unreadable")))
    listed = F.col("payload") != ""
    state = F.when(~listed, F.lit("not_found")).when(F.col("available"), F.lit("available")).otherwise(F.lit("unavailable"))
    return found.select("response_id", "app_id", "fetched_at", state.alias("state"),
                        *[F.when(listed, F.col(c)).alias(c) for c in LISTING[1:]]).dropDuplicates(["response_id"])


def listing_periods(states: DataFrame, partitions: int | None = None) -> DataFrame:
    """The longest runs of consecutive captures of an app that agree in the columns ``LISTING``, nulls being equal."""
    n = partitions or int(states.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["fetched_at", "response_id"]
    # Kept, as the sort's ranges come from a sample and could differ the next time.
    rows = states.select("app_id", *order, F.struct(*LISTING).alias("listing")).repartitionByRange(
        n, "app_id", *order).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)

    within = Window.partitionBy("part", "app_id").orderBy(*order)
    before = F.lag(F.struct("listing")).over(within)
    changes = before.isNotNull() & ~before["listing"].eqNullSafe(F.col("listing"))
    rows = rows.withColumn("changes", changes.cast("long"))
    place = F.struct(*order)
    parts = rows.groupBy("part", "app_id").agg(
        F.min_by("listing", place).alias("first"), F.max_by("listing", place).alias("last"), F.sum("changes").alias("changes"))

    # At most one row of an app for each partition.
    earlier = Window.partitionBy("app_id").orderBy("part")
    continues = F.coalesce(F.lag("last").over(earlier).eqNullSafe(F.col("first")) & F.lag("part").over(earlier).isNotNull(), F.lit(False))
    parts = parts.withColumn("starts", (~continues).cast("long"))
    first_period = F.sum(F.col("starts") + F.col("changes")).over(earlier) - F.col("changes") - 1
    parts = parts.select("part", F.col("app_id").alias("app"), first_period.alias("first_period"))

    counted = rows.withColumn("changed", F.sum("changes").over(within.rowsBetween(Window.unboundedPreceding, 0))).join(
        parts.withColumnRenamed("part", "in_part"), (F.col("part") == F.col("in_part")) & F.col("app_id").eqNullSafe(F.col("app")))
    return counted.groupBy("app_id", (F.col("first_period") + F.col("changed")).cast("int").alias("period")).agg(
        F.first("listing").alias("listing"), F.min("fetched_at").alias("valid_from"), F.count("*").alias("n_captures"))


def listing_history(states: DataFrame, partitions: int | None = None) -> DataFrame:
    """``listing_periods`` with each one's end, the next one's beginning."""
    periods = listing_periods(states, partitions).checkpoint(eager=True)
    following = periods.select(F.col("app_id").alias("app"), (F.col("period") - 1).alias("previous"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, F.col("app_id").eqNullSafe(F.col("app")) & (F.col("period") == F.col("previous")), "left").select(
        "app_id", "period", "listing.*", "valid_from", "valid_to", "n_captures")
