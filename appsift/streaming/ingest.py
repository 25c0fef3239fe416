"""Structured Streaming over arriving captures.

Captured responses arrive as Parquet files in a landing folder and are read
as a stream in micro-batches.  Each job keeps its progress in a checkpoint
folder, so it can be stopped and restarted without losing or repeating work:

* where Spark's operators express the semantics (de-duplication, grouped
  counts, joining two halves that arrive apart), the job uses them and their
  state store, writing through the exactly-once file sink or overwriting a
  small result table from ``foreachBatch``;
* where a micro-batch must be merged with tables (settling apps, completing
  price requests), ``foreachBatch`` writes every output as the
  ``batch=<epoch>`` partition of its table.  A replayed epoch rewrites its
  own partitions and reads the others, so retries never double-count.

Nothing is dropped by age: a response redelivered hours later is still a
copy, and a late capture still counts, so no watermark is set.  The state
therefore grows with the number of distinct responses; use the RocksDB
state store provider on a cluster.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from appsift.functions.ids import is_valid_play_id
from appsift.operators import apple as A
from appsift.operators import prices as PR
from appsift.operators import responses as R
from appsift.operators import spider as SP
from appsift.sources.tables import StateTables, batch_paths, list_dir
from appsift.streaming import settlement as ST

RESPONSE_SCHEMA = ("response_id bigint, request_id string, kind string, app_ids array<string>, country string, "
                   "language string, url string, http_status int, body string, fetched_at timestamp")


def response_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Captured responses arriving as Parquet files, read in file (arrival) order."""
    return (spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_dir))


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to drain what has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, checkpoint: str, *, path: str | None = None, mode: str = "append",
           batch_fn=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("compression", "zstd").start(path)


def _overwrite(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


# ---------------------------------------------------------------- landing


def land_responses(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append every capture once: copies sharing a ``response_id`` are dropped by the state store."""
    return _start(stream.dropDuplicates(["response_id"]), checkpoint, path=out_dir)


def status_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running count of distinct responses per (kind, status), rewritten after each micro-batch."""
    status = R.status_expr(F.col("kind"), F.col("http_status"), F.col("body"))
    counts = (stream.dropDuplicates(["response_id"]).select("kind", status.alias("status"))
              .groupBy("kind", "status").agg(F.count("*").alias("n")))
    return _start(counts, checkpoint, mode="complete", batch_fn=_overwrite(out_dir))


def quarantine(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append each unusable response once, with its reason, as it arrives."""
    rows = R.quarantine_rows(stream.dropDuplicates(["response_id"]))
    return _start(rows, checkpoint, path=out_dir)


def cursor_progress(stream: DataFrame, cursors: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Keep the highest page event per listing and rewrite the cursor table from it each micro-batch.

    The event state is one row per (genre, letter), so complete mode is cheap;
    an early-arriving high page keeps deciding when lower pages come later.
    """
    pages = stream.filter((F.col("kind") == "apple_genre") & (F.col("http_status") == 200))
    coords = SP.page_coordinates(F.col("url"))
    links = SP.page_links(F.col("body"))
    parsed = pages.select("response_id", coords["genre"].alias("genre"), coords["letter"].alias("letter"),
                          coords["page"].alias("page"), links["next_url"].alias("next_url"))
    events = SP.page_events(parsed)

    def write(batch: DataFrame, epoch_id: int) -> None:
        SP.advance_from_events(cursors, batch).write.mode("overwrite").parquet(out_dir)

    return _start(events, checkpoint, mode="complete", batch_fn=write)


def discovered_apple_ids(stream: DataFrame, state: StateTables, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Link counts per linked Apple ID; new IDs are appended to the known set once each."""
    pages = stream.dropDuplicates(["response_id"]).filter(
        (F.col("kind") == "apple_genre") & (F.col("http_status") == 200))
    links = pages.select("response_id", F.explode(SP.page_links(F.col("body"))["app_ids"]).alias("app_id"))
    per_id = links.groupBy("app_id").agg(F.min("response_id").alias("first_response_id"),
                                         F.count("*").alias("n_links"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        # New relative to the given known set; appended to it only where no earlier epoch did.
        result = batch.join(_base(state, "apple_ids").select("app_id").distinct(), "app_id", "left_anti")
        result.write.mode("overwrite").parquet(out_dir)
        earlier = state.read("apple_ids", before=str(epoch_id)).select("app_id").distinct()
        state.append("apple_ids", result.select("app_id").join(earlier, "app_id", "left_anti"), str(epoch_id))

    return _start(per_id, checkpoint, mode="complete", batch_fn=write)


def _base(state: StateTables, name: str) -> DataFrame:
    from appsift.sources.tables import read_table
    return read_table(state.spark, state.base_dir, name)


def apple_settle(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Settle lookup/privacy pairs with a stream-stream join; an unmatched half waits in join state."""
    s = A.summarize_responses(stream.filter(F.col("kind").isin(*A.APPLE_KINDS))).dropDuplicates(["response_id"])
    s = s.filter(F.col("request_id").isNotNull())
    lk = s.filter(F.col("kind") == "apple_lookup").select(
        "request_id", F.col("response_id").alias("lookup_id"), F.col("fetched_at").alias("lookup_fetched_at"),
        "requested", F.col("found").alias("lookup_found"), F.col("good").alias("lookup_good"))
    pv = s.filter(F.col("kind") == "apple_privacy").select(
        F.col("request_id").alias("_rid"), F.col("found").alias("privacy_found"), F.col("good").alias("privacy_good"))
    pairs = lk.join(pv, F.col("request_id") == F.col("_rid")).drop("_rid").withColumn(
        "good", F.col("lookup_good") & F.col("privacy_good"))
    rows = A.request_outcomes(pairs).select("request_id", "app_id", "outcome")
    return _start(rows, checkpoint, path=out_dir)


def country_prices(stream: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Emit a paid request's nine price rows once all its foreign captures have arrived and succeeded.

    Narrow capture rows are kept in ``state_dir/captures`` (one partition per
    epoch); each micro-batch recomputes only the requests it touched and
    emits those that are complete and not emitted before.
    """
    spark = stream.sparkSession
    captures_dir = os.path.join(state_dir, "captures")
    emitted_dir = os.path.join(state_dir, "emitted")

    def write(batch: DataFrame, epoch_id: int) -> None:
        tag = f"batch={epoch_id}"
        caps = PR.capture_rows(batch)
        caps.write.mode("overwrite").parquet(os.path.join(captures_dir, tag))
        all_caps = spark.read.parquet(captures_dir).drop("batch").dropDuplicates(["response_id"])
        touched = caps.select("request_id").filter(F.col("request_id").isNotNull()).distinct()
        done = PR.country_prices_from(all_caps.join(touched, "request_id", "left_semi"))
        earlier = _partitions(spark, emitted_dir, exclude=tag)
        if earlier is not None:
            done = done.join(earlier.select("request_id").distinct(), "request_id", "left_anti")
        done.write.mode("overwrite").parquet(os.path.join(emitted_dir, tag))

    return _start(stream.select(*[c.split(" ")[0] for c in RESPONSE_SCHEMA.split(", ")]), checkpoint, batch_fn=write)


def _partitions(spark: SparkSession, folder: str, exclude: str | None = None) -> DataFrame | None:
    paths = batch_paths(spark, folder, exclude=exclude)
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths)


def read_partitions(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """All epoch partitions of a stream-written table (empty with ``schema`` when none exist)."""
    df = _partitions(spark, folder)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.drop("batch")


# ---------------------------------------------------------------- ingest


PRICES = "array<struct<country:string,currency:string,price:double,original_price:double>>"
PAGE = "struct<genre:int,letter:string,page:int,response_id:bigint,next_url:string,app_ids:array<bigint>>"


def ingest(stream: DataFrame, state: StateTables, checkpoint: str) -> StreamingQuery:
    """Fold arriving captures into documents, tombstones, prices, cursors and known IDs.

    Every capture is parsed once, in the micro-batch that brings it.  What an
    app still waits for lies in the state store (see ``settlement``), so no
    earlier capture or document is read again and no app is settled twice.
    The known IDs are sets: a micro-batch appends the IDs that it found without
    looking whether they are there, and readers take distinct ones.
    """
    spark = stream.sparkSession
    known = [state.read(f"{store}_{kind}").select(F.lit(store).alias("store"), F.col("app_id").cast("string").alias("app_id"))
             for store in ("play", "apple") for kind in ("documents", "tombstones")]
    settled = ST.settlements(stream, functools.reduce(DataFrame.unionByName, known).distinct())
    pages = SP.parsed_pages(stream).select(F.lit("listing").alias("store"), F.to_json(F.struct(
        "genre", "letter", "page", "response_id", "next_url", "app_ids")).alias("data"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        tag = str(epoch_id)
        rows = spark.read.parquet(state.append("settled", batch.withColumn("epoch", F.lit(epoch_id)), tag))
        when = F.unix_timestamp("fetched_at").alias("scraped_when")
        for store, id_type in (("play", "string"), ("apple", "bigint")):
            apps = rows.filter(F.col("store") == store).withColumn("app_id", F.col("app_id").cast(id_type))
            state.append(f"{store}_documents", apps.filter("outcome = 'scraped'").select("app_id", when, "data"), tag)
            state.append(f"{store}_tombstones", apps.filter("outcome = 'not_found'").select("app_id", when), tag)
        play = rows.filter("store = 'play'")
        state.append("play_prices", play.select("app_id", when, F.explode(F.from_json("prices", PRICES)).alias("p"))
                     .select("scraped_when", "app_id", "p.*"), tag)
        similar = play.select(F.explode(F.from_json("data", "similar array<struct<app_id:string>>")["similar"]["app_id"]).alias("app_id"))
        state.append("play_ids", play.select("app_id").unionByName(similar.filter(is_valid_play_id(F.col("app_id")))).distinct(), tag)

        found = rows.filter("store = 'listing'").select(F.from_json("data", PAGE).alias("p")).select("p.*")
        linked = rows.filter("store = 'apple'").select(F.col("app_id").cast("bigint").alias("app_id")).unionByName(
            found.select(F.explode("app_ids").alias("app_id")))
        state.append("apple_ids", linked.distinct(), tag)
        # One event for each listing, the best so far, is handed from epoch to epoch.
        events = SP.page_events(found)
        if epoch_id:
            last = os.path.join(state.state_dir, "page_events", f"batch={epoch_id - 1}")
            events = SP.best_events(events.unionByName(spark.read.parquet(last)))
        state.append("page_events", events, tag)

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ST.STATE_STORE)
    try:  # A query keeps the settings that it was started with.
        return _start(settled.unionByName(pages, allowMissingColumns=True), checkpoint, batch_fn=write)
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def cursors_after(state: StateTables) -> DataFrame:
    """The listing cursors as the pages that ``ingest`` has read so far leave them."""
    epochs = [int(name.removeprefix("batch=")) for name in list_dir(state.spark, os.path.join(state.state_dir, "page_events"))
              if name.startswith("batch=")]
    cursors = _base(state, "spider_progress")
    if not epochs:
        return cursors.withColumn("changed", F.lit(False))
    events = state.spark.read.parquet(os.path.join(state.state_dir, "page_events", f"batch={max(epochs)}"))
    return SP.advance_from_events(cursors, events)
