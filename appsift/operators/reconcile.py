"""One state for each Play app, from known IDs, records, tombstones and prices that grew apart.

An app may be stored twice, both stored and gone, or priced without being
stored.  Its earliest record or tombstone decides; the tables are then cut down
to what agrees with that, and every other row is set aside with a reason.

Decisions are made on narrow rows (a record counts by its time and digest) with
partial aggregation, and rows find their decision by all that identifies them,
so an app with very many rows does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions.ids import is_valid_play_id
from appsift.operators.prices import latest_prices, price_rule_violations

PRICE_COLUMNS = ["scraped_when", "app_id", "country", "currency", "price", "original_price"]


def _valid() -> Column:
    return F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False))


def play_states(known: DataFrame, documents: DataFrame, tombstones: DataFrame, prices: DataFrame) -> DataFrame:
    """``app_id, state, settled_when, n_prices`` and the ``digest`` of the record that decides, if one does.

    The earliest record or tombstone decides, a tie going to the record; of
    records with equal times, that with the smallest digest.
    """
    record = F.struct("scraped_when", F.sha2("data", 256).alias("digest"))
    none = F.lit(None)
    seen = (
        known.select("app_id", none.cast("struct<scraped_when: bigint, digest: string>").alias("record"),
                     none.cast("bigint").alias("gone"), F.lit(0).alias("priced"))
        .unionByName(documents.filter("scraped_when is not null").select("app_id", record.alias("record")), True)
        .unionByName(tombstones.select("app_id", F.col("scraped_when").alias("gone")), True)
        .unionByName(prices.select("app_id"), True)
        .unionByName(latest_prices(prices).select("app_id", F.lit(1).alias("priced")), True)
    )
    apps = seen.filter(_valid()).groupBy("app_id").agg(
        F.min("record").alias("record"), F.min("gone").alias("gone"), F.sum("priced").alias("priced"))
    stored = F.col("record").isNotNull() & F.coalesce(F.col("record.scraped_when") <= F.col("gone"), F.lit(True))
    state = F.when(stored, "scraped").when(F.col("gone").isNotNull(), "not_found").otherwise("pending")
    return apps.select(
        "app_id", state.alias("state"), F.least("record.scraped_when", "gone").alias("settled_when"),
        F.when(stored, F.coalesce("priced", F.lit(0))).otherwise(0).cast("bigint").alias("n_prices"),
        F.when(stored, F.col("record.digest")).alias("digest"))


def _split(judged: DataFrame) -> DataFrame:
    """One row to keep for each judged row without a ``reason``; its copies are set aside as repeated."""
    row = F.struct("reason", "n_rows")
    copies = F.struct(F.lit("repeated").alias("reason"), (F.col("n_rows") - 1).alias("n_rows"))
    kept = F.struct(F.lit(None).cast("string").alias("reason"), F.lit(1).cast("bigint").alias("n_rows"))
    parts = F.when(F.col("reason").isNotNull(), F.array(row)).when(F.col("n_rows") > 1, F.array(kept, copies)).otherwise(F.array(kept))
    return judged.withColumn("_part", F.explode(parts)).select(
        *(c for c in judged.columns if c not in ("reason", "n_rows")), "_part.*")


def judged_documents(documents: DataFrame, states: DataFrame) -> DataFrame:
    """Stored records with ``reason`` (null: the record stays) and ``n_rows``, how many equal rows it stands for."""
    key = ["app_id", "scraped_when", "digest"]
    rows = documents.withColumn("digest", F.sha2("data", 256)).groupBy(*key).agg(
        F.any_value("data").alias("data"), F.count("*").alias("n_rows"))
    deciding = states.filter("state = 'scraped'").select(
        "app_id", F.col("settled_when").alias("scraped_when"), "digest", F.lit(True).alias("_decides"))
    reason = F.when(~_valid(), "invalid_id").when(F.col("_decides").isNull(), "settled_otherwise")
    return _split(rows.join(deciding, key, "left").select("app_id", "scraped_when", "data", reason.alias("reason"), "n_rows"))


def judged_tombstones(tombstones: DataFrame, states: DataFrame) -> DataFrame:
    """Tombstones with ``reason`` and ``n_rows``, as for records."""
    key = ["app_id", "scraped_when"]
    rows = tombstones.groupBy(*key).agg(F.count("*").alias("n_rows"))
    deciding = states.filter("state = 'not_found'").select(
        "app_id", F.col("settled_when").alias("scraped_when"), F.lit(True).alias("_decides"))
    reason = F.when(~_valid(), "invalid_id").when(F.col("_decides").isNull(), "settled_otherwise")
    return _split(rows.join(deciding, key, "left").select(*key, reason.alias("reason"), "n_rows"))


def judged_prices(prices: DataFrame, states: DataFrame) -> DataFrame:
    """Prices with ``reason`` and ``n_rows``: the latest price in each country stays if the app is stored."""
    rows = prices.groupBy(*PRICE_COLUMNS).agg(F.count("*").alias("n_rows")).alias("r")
    latest = latest_prices(prices).join(states.select("app_id", "state"), "app_id").alias("l")
    same = [F.col(f"r.{c}") == F.col(f"l.{c}") for c in PRICE_COLUMNS[:-1]]
    same.append(F.col("r.original_price").eqNullSafe(F.col("l.original_price")))
    found = rows.join(latest, same, "left").select("r.*", "l.state")
    reason = F.coalesce(
        price_rule_violations(found), F.when(~_valid(), "invalid_id"),
        F.when(F.col("state").isNull(), "newer_price").when(F.col("state") != "scraped", "app_not_stored"))
    return _split(found.select(*PRICE_COLUMNS, reason.alias("reason"), "n_rows"))


def judged_ids(known: DataFrame, states: DataFrame) -> DataFrame:
    """Every app once as a known ID, and the invalid IDs with ``reason`` and ``n_rows``; mere repeats are left out."""
    invalid = known.filter(~_valid()).groupBy("app_id").agg(F.count("*").alias("n_rows"))
    return states.select("app_id", F.lit(None).cast("string").alias("reason"), F.lit(1).cast("bigint").alias("n_rows")).unionByName(
        invalid.select("app_id", F.lit("invalid_id").alias("reason"), "n_rows"))
