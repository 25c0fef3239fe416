"""Crawl state: known IDs, the frontier of pending apps, imports and discovery.

Each store keeps a set of known app IDs; an app is settled once it has a
stored document or a tombstone, and pending otherwise.  All set logic here
is anti-/semi-joins and grouped aggregates on the ID key: Spark shuffles on
the key, aggregates partially before the shuffle (so a hot ID costs no more
than a cold one) and the adaptive planner broadcasts a side only when its
measured size allows.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from appsift.functions.ids import is_valid_play_id, parse_int64, unicode_trim
from appsift.sources.documents import similar_ids


def distinct_ids(df: DataFrame) -> DataFrame:
    return df.select("app_id").distinct()


def pending_apps(known: DataFrame, documents: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Known IDs that are neither stored nor tombstoned (exact, case-sensitive match)."""
    return (
        distinct_ids(known)
        .join(documents.select("app_id"), "app_id", "left_anti")
        .join(tombstones.select("app_id"), "app_id", "left_anti")
    )


def next_batch(pending: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest pending IDs with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-n followed by one
    n-bounded merge, so no task ever holds more than ``n`` rows.
    """
    top = pending.orderBy("app_id").limit(n)
    return top.select("app_id", F.row_number().over(Window.orderBy("app_id")).cast("int").alias("rank"))


def global_rank(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` in ascending order of ``column`` without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    position inside its partition plus the row count of all earlier
    partitions gives its rank.  Only the per-partition counts (one row per
    partition) are gathered and broadcast.  The tagged rows are checkpointed
    so the counts and the rows always describe the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = (
        df.repartitionByRange(n, column).sortWithinPartitions(column)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("rank", F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
        .drop("_part", "_mid", "_off")
    )


def lookup_batches(pending: DataFrame, size: int = 100) -> DataFrame:
    """Consecutive chunks of ``size`` ascending IDs with the comma-separated list each request sends."""
    ranked = global_rank(pending.select("app_id"), "app_id")
    chunks = ranked.withColumn("chunk", F.floor((F.col("rank") - 1) / size).cast("bigint"))
    return (
        chunks.groupBy("chunk")
        .agg(F.sort_array(F.collect_list("app_id")).alias("app_ids"))
        .select("chunk", "app_ids", F.size("app_ids").cast("int").alias("n_ids"),
                F.array_join(F.transform("app_ids", lambda x: x.cast("string")), ",").alias("ids_csv"))
    )


def valid_android_ids(play_ids: DataFrame) -> DataFrame:
    """Rows whose ID passes the Play ID rule, case kept, repeats kept."""
    return play_ids.select("app_id").filter(F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False)))


def new_ids(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Candidate rows whose ``app_id`` is not known yet."""
    return candidates.join(distinct_ids(known), "app_id", "left_anti")


def register_ids(known: DataFrame, documents: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Settled IDs missing from the known set; ``source`` says where each was seen first."""
    seen = (
        documents.select("app_id", F.lit(0).alias("_src"))
        .unionByName(tombstones.select("app_id", F.lit(1).alias("_src")))
        .groupBy("app_id").agg(F.min("_src").alias("_src"))
    )
    return new_ids(seen, known).select(
        "app_id", F.when(F.col("_src") == 0, F.lit("document")).otherwise(F.lit("tombstone")).alias("source"))


def crawl_progress(spark: SparkSession, stores: dict[str, tuple[DataFrame, DataFrame, DataFrame]]) -> DataFrame:
    """Per store: distinct known IDs, how many remain pending, and how many are done."""
    parts = []
    for store, (known, documents, tombstones) in stores.items():
        ids = distinct_ids(known)
        settled = documents.select("app_id").unionByName(tombstones.select("app_id")).distinct() \
            .withColumn("_settled", F.lit(True))
        flagged = ids.join(settled, "app_id", "left")
        parts.append(flagged.agg(
            F.count("*").alias("total"),
            F.count_if(F.col("_settled").isNull()).alias("remaining"),
        ).select(F.lit(store).alias("store"), "total", "remaining"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("store", "total", "remaining", (F.col("total") - F.col("remaining")).alias("done"))


# ---------------------------------------------------------------- imports


def accepted_play_lines(id_lines: DataFrame) -> DataFrame:
    """Play ID-list lines, trimmed of Unicode white space, that pass the Play ID rule."""
    lines = id_lines.filter(F.col("store") == "play").select("path", "line_no", unicode_trim(F.col("line")).alias("app_id"))
    return lines.filter(F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False)))


def play_id_import(id_lines: DataFrame, play_ids: DataFrame) -> DataFrame:
    """New Play IDs from ID lists, with how many accepted lines hold each and its first file."""
    per_id = accepted_play_lines(id_lines).groupBy("app_id").agg(
        F.count("*").alias("accepted_lines"), F.min("path").alias("first_path"))
    return new_ids(per_id, play_ids)


def apple_file_checks(id_lines: DataFrame) -> DataFrame:
    """Apple ID-list lines parsed as int64, with ``file_ok`` false for every line of a file holding a bad line."""
    lines = id_lines.filter(F.col("store") == "apple").select(
        "path", "line_no", parse_int64(unicode_trim(F.col("line"))).alias("app_id"))
    files = lines.groupBy("path").agg(F.bool_and(F.col("app_id").isNotNull()).alias("file_ok"))
    return lines.join(files, "path")


def rejected_apple_files(id_lines: DataFrame) -> DataFrame:
    return apple_file_checks(id_lines).filter(~F.col("file_ok")).select("path").distinct()


def apple_id_import(id_lines: DataFrame, apple_ids: DataFrame) -> DataFrame:
    """New Apple IDs from accepted files; a file with any bad line is rejected whole."""
    accepted = apple_file_checks(id_lines).filter(F.col("file_ok"))
    per_id = accepted.groupBy("app_id").agg(F.min("path").alias("first_path"))
    return new_ids(per_id, apple_ids)


# ------------------------------------------------------------ similar graph


def similar_candidates(documents: DataFrame) -> DataFrame:
    """Every stored app ID (``ref`` 0) and every similar-list entry (``ref`` 1) of every stored row."""
    own = documents.select("app_id", F.lit(0).alias("ref"))
    refs = documents.select(F.explode(similar_ids(F.col("data"))).alias("app_id"), F.lit(1).alias("ref"))
    return own.unionByName(refs)


def discover_similar(documents: DataFrame, play_ids: DataFrame) -> DataFrame:
    """Valid, not-yet-known IDs one hop from stored apps, with how many similar lists name them."""
    cands = similar_candidates(documents).filter(F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False)))
    per_id = cands.groupBy("app_id").agg(F.sum("ref").cast("bigint").alias("n_refs"))
    return new_ids(per_id, play_ids)


def rejected_similar_ids(documents: DataFrame) -> DataFrame:
    """Similar-list entries that fail the Play ID rule, with the app that lists them."""
    refs = documents.select(F.col("app_id").alias("listed_by"), F.explode(similar_ids(F.col("data"))).alias("app_id"))
    return refs.filter(~F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False)))


def first_documents(documents: DataFrame, columns: dict) -> DataFrame:
    """Per app, the listed columns of its earliest stored row (smallest ``scraped_when``).

    ``columns`` maps output names to expressions over the row; they are
    computed before the shuffle, so only those narrow values move.
    """
    packed = F.struct(F.col("scraped_when").alias("_when"), *[c.alias(n) for n, c in columns.items()])
    return (
        documents.select("app_id", packed.alias("_p"))
        .groupBy("app_id").agg(F.min("_p").alias("_p"))
        .select("app_id", *[F.col(f"_p.{n}").alias(n) for n in columns])
    )


def similar_edges(documents: DataFrame) -> DataFrame:
    """Ordered similar-app edges of each app's earliest stored record."""
    first = first_documents(documents, {"ids": similar_ids(F.col("data"))})
    return first.select("app_id", F.posexplode("ids").alias("pos", "similar_id")).select(
        "app_id", F.col("pos").cast("int").alias("pos"), "similar_id")


def closure_edges(documents: DataFrame) -> DataFrame:
    """Edges from every stored row to each similar ID that passes the Play ID rule."""
    edges = documents.select(F.col("app_id").alias("src"), F.explode(similar_ids(F.col("data"))).alias("dst"))
    return edges.filter(F.coalesce(is_valid_play_id(F.col("dst")), F.lit(False))).distinct()


def stored_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` checkpointed in partitions of ``key``, which later joins on it reuse."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).checkpoint(eager=True)


def similar_closure(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Breadth-first expansion from ``seeds`` along ``edges``: each reached ID with its hop distance.

    One round per hop: the frontier is joined to the edges and IDs already
    reached are anti-joined away.  Only each round's new IDs are
    checkpointed, so the work and the writes of a round are proportional to
    that round, and the visited set is the union of the checkpointed rounds
    (each a one-step lineage).  The loop ends when a round finds nothing new;
    that happens after at most as many rounds as there are IDs.
    """
    frontier = seeds.select("app_id").distinct().withColumn("hops", F.lit(0)).checkpoint(eager=True)
    rounds = [frontier]
    # Kept by source once, so that no hop reads the stored records or shuffles the edges again.
    edges = stored_by(edges.select("src", "dst"), "src")
    for hop in itertools.count(1):
        visited = rounds[0]
        for r in rounds[1:]:
            visited = visited.unionByName(r)
        reached = (
            frontier.select(F.col("app_id").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("app_id")).distinct()
            .join(visited.select("app_id"), "app_id", "left_anti")
            .withColumn("hops", F.lit(hop))
        ).checkpoint(eager=True)
        if reached.isEmpty():
            return visited
        rounds.append(reached)
        frontier = reached


# ---------------------------------------------------------------- checks


def _key(*cols) -> F.Column:
    return F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in cols])


def constraint_violations(play_ids: DataFrame, documents: DataFrame, tombstones: DataFrame,
                          prices: DataFrame) -> DataFrame:
    """Every row breaking a stored rule, as (table_name, row_key, rule)."""
    def dupes(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        return (df.groupBy(*keys).count().filter("count > 1")
                .select(F.lit(table).alias("table_name"), _key(*[F.col(k) for k in keys]).alias("row_key"),
                        F.lit("unique").alias("rule")))

    def orphans(df: DataFrame, table: str, key) -> DataFrame:
        return (df.join(distinct_ids(play_ids), "app_id", "left_anti")
                .select(F.lit(table).alias("table_name"), key.alias("row_key"), F.lit("foreign_key").alias("rule")))

    price_key = _key(F.col("app_id"), F.col("country"))
    not_null = prices.filter(
        F.col("scraped_when").isNull() | F.col("app_id").isNull() | F.col("country").isNull()
        | F.col("currency").isNull() | F.col("price").isNull()
    ).select(F.lit("play_prices").alias("table_name"), price_key.alias("row_key"), F.lit("not_null").alias("rule"))
    price_rules = prices.select(
        F.lit("play_prices").alias("table_name"), price_key.alias("row_key"),
        F.explode(F.array_compact(F.array(
            F.when(F.col("country") != F.lower("country"), F.lit("lower_country")),
            F.when(F.col("price") < 0, F.lit("non_negative_price")),
        ))).alias("rule"))
    invalid = play_ids.filter(~F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False))).select(
        F.lit("play_ids").alias("table_name"), F.col("app_id").alias("row_key"), F.lit("valid_id").alias("rule"))
    parts = [
        not_null, price_rules, invalid,
        dupes(play_ids, "play_ids", ["app_id"]),
        dupes(documents, "play_documents", ["app_id"]),
        dupes(tombstones, "play_tombstones", ["app_id"]),
        dupes(prices, "play_prices", ["app_id", "country"]),
        orphans(documents.select("app_id"), "play_documents", F.col("app_id")),
        orphans(tombstones.select("app_id"), "play_tombstones", F.col("app_id")),
        orphans(prices.filter(F.col("app_id").isNotNull()).select("app_id", "country"), "play_prices", price_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def settled_conflicts(documents: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Apps settled more than once; the earliest settlement wins, a tie going to the document."""
    docs = documents.groupBy("app_id").agg(F.count("*").alias("n_documents"), F.min("scraped_when").alias("_doc_when"))
    tombs = tombstones.groupBy("app_id").agg(F.count("*").alias("n_tombstones"), F.min("scraped_when").alias("_tomb_when"))
    both = docs.join(tombs, "app_id", "full_outer").fillna(0, ["n_documents", "n_tombstones"])
    conflict = (F.col("n_documents") > 1) | ((F.col("n_documents") > 0) & (F.col("n_tombstones") > 0))
    tomb_wins = F.col("_doc_when").isNull() | (F.col("_tomb_when") < F.col("_doc_when"))
    return both.filter(conflict).select(
        "app_id", F.col("n_documents").cast("bigint").alias("n_documents"),
        F.col("n_tombstones").cast("bigint").alias("n_tombstones"),
        F.when(tomb_wins, F.lit("tombstone")).otherwise(F.lit("document")).alias("winner"),
        F.least("_doc_when", "_tomb_when").alias("kept_scraped_when"),
    )
