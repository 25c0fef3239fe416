"""Crawl-state jobs: frontier, batches, ID imports, discovery and consistency checks."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.operators import frontier as FR
from appsift.operators import ranking, reconcile
from appsift.sources.tables import StateTables, ensure_checkpoint_dir, new_run_dir, read_table, table_path
from appsift.sources.versions import Versions

PLAY_BATCH = 1_000
APPLE_BATCH = 10_000
APPLE_IDS_PER_REQUEST = 100


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _store(spark: SparkSession, tables_dir: str, store: str):
    return (_t(spark, tables_dir, f"{store}_ids"), _t(spark, tables_dir, f"{store}_documents"),
            _t(spark, tables_dir, f"{store}_tombstones"))


def valid_android_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.valid_android_ids(_t(spark, tables_dir, "play_ids"))


def play_pending_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.pending_apps(*_store(spark, tables_dir, "play"))


def apple_pending_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.pending_apps(*_store(spark, tables_dir, "apple"))


def play_next_batch(spark: SparkSession, tables_dir: str, n: int = PLAY_BATCH) -> DataFrame:
    return FR.next_batch(play_pending_apps(spark, tables_dir), n)


def apple_next_batch(spark: SparkSession, tables_dir: str, n: int = APPLE_BATCH) -> DataFrame:
    return FR.next_batch(apple_pending_apps(spark, tables_dir), n)


def apple_lookup_batches(spark: SparkSession, tables_dir: str, size: int = APPLE_IDS_PER_REQUEST) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return FR.lookup_batches(apple_pending_apps(spark, tables_dir), size)


def crawl_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.crawl_progress(spark, {"play": _store(spark, tables_dir, "play"),
                                     "apple": _store(spark, tables_dir, "apple")})


def register_ids(spark: SparkSession, tables_dir: str, run_dir: str | None = None, batch: str = "0") -> DataFrame:
    """Settled Play IDs missing from the known set, appended to it as one batch."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "register_ids"))
    fresh = state.write("new_ids", FR.register_ids(state.read("play_ids"), state.read("play_documents"),
                                                   state.read("play_tombstones")))
    state.append("play_ids", fresh.select("app_id"), batch)
    return fresh


def play_id_import(spark: SparkSession, tables_dir: str, run_dir: str | None = None, batch: str = "0") -> DataFrame:
    """Import Play ID lists: new IDs are appended; the accepted line count is written as a report."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "play_id_import"))
    lines = state.read("id_lines")
    fresh = state.write("new_ids", FR.play_id_import(lines, state.read("play_ids")))
    state.append("play_ids", fresh.select("app_id"), batch)
    state.write("report", FR.accepted_play_lines(lines).agg(F.count("*").alias("accepted_lines")))
    return fresh


def apple_id_import(spark: SparkSession, tables_dir: str, run_dir: str | None = None, batch: str = "0") -> DataFrame:
    """Import Apple ID lists: files with a bad line are listed as rejected, new IDs appended."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "apple_id_import"))
    lines = state.read("id_lines")
    fresh = state.write("new_ids", FR.apple_id_import(lines, state.read("apple_ids")))
    state.append("apple_ids", fresh.select("app_id"), batch)
    state.write("rejected_files", FR.rejected_apple_files(lines))
    return fresh


def discover_similar(spark: SparkSession, tables_dir: str, run_dir: str | None = None, batch: str = "0") -> DataFrame:
    """New valid IDs one hop from stored apps, appended; invalid neighbours reported."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "discover_similar"))
    docs = state.read("play_documents")
    fresh = state.write("new_ids", FR.discover_similar(docs, state.read("play_ids")))
    state.append("play_ids", fresh.select("app_id"), batch)
    state.write("rejected_ids", FR.rejected_similar_ids(docs))
    return fresh


def similar_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.similar_edges(_t(spark, tables_dir, "play_documents"))


def similar_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs reachable from imported seeds along stored similar-app links, with hop distance."""
    ensure_checkpoint_dir(spark)
    seeds = FR.accepted_play_lines(_t(spark, tables_dir, "id_lines")).select("app_id")
    edges = FR.closure_edges(_t(spark, tables_dir, "play_documents"))
    return FR.similar_closure(seeds, edges)


def similar_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly the similar-app lists of stored apps lead to each app."""
    ensure_checkpoint_dir(spark)
    edges = FR.similar_edges(_t(spark, tables_dir, "play_documents"))
    return ranking.link_rank(edges.select(F.col("app_id").alias("src"), F.col("similar_id").alias("dst")))


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.constraint_violations(_t(spark, tables_dir, "play_ids"), _t(spark, tables_dir, "play_documents"),
                                    _t(spark, tables_dir, "play_tombstones"), _t(spark, tables_dir, "play_prices"))


def settled_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FR.settled_conflicts(_t(spark, tables_dir, "play_documents"), _t(spark, tables_dir, "play_tombstones"))


def reconcile_play_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One state for each Play app, and the four Play tables cut down to what agrees with it.

    The tables are published as one version under ``out_dir`` (see ``Versions``), with
    ``play_states`` beside them; rows set aside are in ``set_aside/<table>.parquet`` of the
    version, each with a reason and the number of equal rows.
    """
    versions = Versions(spark, out_dir or new_run_dir(spark, "reconcile_play_state"))
    version = versions.begin()

    def write(df: DataFrame, *name: str) -> None:
        df.write.option("compression", "zstd").parquet(table_path(os.path.join(version, *name[:-1]), name[-1]))

    known, documents, tombstones = _store(spark, tables_dir, "play")
    prices = _t(spark, tables_dir, "play_prices")
    write(reconcile.play_states(known, documents, tombstones, prices), "play_states")
    states = read_table(spark, version, "play_states")
    for name, judged in {
        "play_ids": reconcile.judged_ids(known, states),
        "play_documents": reconcile.judged_documents(documents, states),
        "play_tombstones": reconcile.judged_tombstones(tombstones, states),
        "play_prices": reconcile.judged_prices(prices, states),
    }.items():
        judged = judged.persist(StorageLevel.DISK_ONLY)  # split into two tables
        write(judged.filter("reason is null").drop("reason", "n_rows"), name)
        write(judged.filter("reason is not null"), "set_aside", name)
        judged.unpersist()
    versions.publish(version)
    return states.drop("digest")


# ----------------------------------------------------------------------------
# What the jobs return, stated in DuckDB SQL over the tables registered as views
# under their own names; tests compare each job with its statement.
# Each states what its job returns, computed independently of the Spark code.

PLAY_ID_RULE_SQL = r"regexp_full_match(lower({col}), '[a-z][a-z0-9_]*(\.[a-z][a-z0-9_]*)+')"
TRIM_SQL = r"regexp_replace({col}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

VALID_ANDROID_IDS_SQL = f"SELECT app_id FROM play_ids WHERE {PLAY_ID_RULE_SQL.format(col='app_id')}"

PLAY_PENDING_APPS_SQL = """
SELECT DISTINCT app_id FROM play_ids
WHERE app_id NOT IN (SELECT app_id FROM play_documents)
  AND app_id NOT IN (SELECT app_id FROM play_tombstones)
"""

APPLE_PENDING_APPS_SQL = PLAY_PENDING_APPS_SQL.replace("play_", "apple_")

PLAY_NEXT_BATCH_SQL = f"""
SELECT app_id, CAST(row_number() OVER (ORDER BY app_id) AS INTEGER) AS rank
FROM ({PLAY_PENDING_APPS_SQL}) ORDER BY app_id LIMIT {PLAY_BATCH}
"""

APPLE_NEXT_BATCH_SQL = f"""
SELECT app_id, CAST(row_number() OVER (ORDER BY app_id) AS INTEGER) AS rank
FROM ({APPLE_PENDING_APPS_SQL}) ORDER BY app_id LIMIT {APPLE_BATCH}
"""

APPLE_LOOKUP_BATCHES_SQL = f"""
WITH r AS (SELECT app_id, (row_number() OVER (ORDER BY app_id) - 1) // {APPLE_IDS_PER_REQUEST} AS chunk
           FROM ({APPLE_PENDING_APPS_SQL}))
SELECT CAST(chunk AS BIGINT) AS chunk, list(app_id ORDER BY app_id) AS app_ids, CAST(count(*) AS INTEGER) AS n_ids,
       array_to_string(list(app_id ORDER BY app_id), ',') AS ids_csv
FROM r GROUP BY chunk
"""

CRAWL_PROGRESS_SQL = """
WITH k AS (
  SELECT 'play' AS store, app_id,
         app_id NOT IN (SELECT app_id FROM play_documents) AND app_id NOT IN (SELECT app_id FROM play_tombstones) AS pending
  FROM (SELECT DISTINCT app_id FROM play_ids)
  UNION ALL
  SELECT 'apple', CAST(app_id AS VARCHAR),
         app_id NOT IN (SELECT app_id FROM apple_documents) AND app_id NOT IN (SELECT app_id FROM apple_tombstones)
  FROM (SELECT DISTINCT app_id FROM apple_ids))
SELECT store, count(*) AS total, count(*) FILTER (WHERE pending) AS remaining,
       count(*) - count(*) FILTER (WHERE pending) AS done
FROM k GROUP BY store
"""

REGISTER_IDS_SQL = """
WITH seen AS (
  SELECT app_id, min(src) AS src FROM (
    SELECT app_id, 0 AS src FROM play_documents UNION ALL SELECT app_id, 1 FROM play_tombstones) GROUP BY app_id)
SELECT app_id, CASE WHEN src = 0 THEN 'document' ELSE 'tombstone' END AS source
FROM seen WHERE app_id NOT IN (SELECT app_id FROM play_ids)
"""

PLAY_ID_IMPORT_SQL = f"""
WITH l AS (SELECT path, {TRIM_SQL.format(col='line')} AS app_id FROM id_lines WHERE store = 'play'),
a AS (SELECT * FROM l WHERE {PLAY_ID_RULE_SQL.format(col='app_id')})
SELECT app_id, count(*) AS accepted_lines, min(path) AS first_path
FROM a WHERE app_id NOT IN (SELECT app_id FROM play_ids) GROUP BY app_id
"""

APPLE_ID_IMPORT_SQL = f"""
WITH l AS (SELECT path, {TRIM_SQL.format(col='line')} AS t FROM id_lines WHERE store = 'apple'),
p AS (SELECT path, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(ltrim(t, '+') AS BIGINT) END AS app_id
      FROM l),
good AS (SELECT path FROM p GROUP BY path HAVING bool_and(app_id IS NOT NULL))
SELECT app_id, min(path) AS first_path FROM p
WHERE path IN (SELECT path FROM good) AND app_id NOT IN (SELECT app_id FROM apple_ids)
GROUP BY app_id
"""

DISCOVER_SIMILAR_SQL = f"""
WITH c AS (
  SELECT app_id, 0 AS ref FROM play_documents
  UNION ALL
  SELECT unnest(json_extract_string(data, '$.similar[*].app_id')) AS app_id, 1 AS ref FROM play_documents)
SELECT app_id, CAST(sum(ref) AS BIGINT) AS n_refs FROM c
WHERE {PLAY_ID_RULE_SQL.format(col='app_id')} AND app_id NOT IN (SELECT app_id FROM play_ids)
GROUP BY app_id
"""

SIMILAR_EDGES_SQL = """
WITH f AS (SELECT app_id, arg_min(data, scraped_when) AS data FROM play_documents GROUP BY app_id),
e AS (SELECT app_id, json_extract_string(data, '$.similar[*].app_id') AS ids FROM f)
SELECT app_id, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos, unnest(ids) AS similar_id FROM e
"""

SIMILAR_CLOSURE_SQL = f"""
WITH RECURSIVE
seeds AS (SELECT DISTINCT app_id FROM (SELECT {TRIM_SQL.format(col='line')} AS app_id FROM id_lines
                                       WHERE store = 'play') WHERE {PLAY_ID_RULE_SQL.format(col='app_id')}),
edges AS (SELECT DISTINCT app_id AS src, dst FROM (
            SELECT app_id, unnest(json_extract_string(data, '$.similar[*].app_id')) AS dst FROM play_documents)
          WHERE {PLAY_ID_RULE_SQL.format(col='dst')}),
walk(app_id, hops) USING KEY (app_id) AS (
  SELECT app_id, 0 FROM seeds
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.app_id
  WHERE e.dst NOT IN (SELECT app_id FROM recurring.walk))
SELECT app_id, CAST(hops AS INTEGER) AS hops FROM walk
"""

CONSTRAINT_VIOLATIONS_SQL = f"""
WITH pk AS (SELECT *, coalesce(app_id, '') || '/' || coalesce(country, '') AS k FROM play_prices)
SELECT DISTINCT * FROM (
  SELECT 'play_prices' AS table_name, k AS row_key, 'not_null' AS rule FROM pk
  WHERE scraped_when IS NULL OR app_id IS NULL OR country IS NULL OR currency IS NULL OR price IS NULL
  UNION ALL SELECT 'play_prices', k, 'lower_country' FROM pk WHERE country <> lower(country)
  UNION ALL SELECT 'play_prices', k, 'non_negative_price' FROM pk WHERE price < 0
  UNION ALL SELECT 'play_ids', app_id, 'valid_id' FROM play_ids WHERE NOT {PLAY_ID_RULE_SQL.format(col='app_id')}
  UNION ALL SELECT 'play_ids', app_id, 'unique' FROM play_ids GROUP BY app_id HAVING count(*) > 1
  UNION ALL SELECT 'play_documents', app_id, 'unique' FROM play_documents GROUP BY app_id HAVING count(*) > 1
  UNION ALL SELECT 'play_tombstones', app_id, 'unique' FROM play_tombstones GROUP BY app_id HAVING count(*) > 1
  UNION ALL SELECT 'play_prices', k, 'unique' FROM pk GROUP BY app_id, country, k HAVING count(*) > 1
  UNION ALL SELECT 'play_documents', app_id, 'foreign_key' FROM play_documents
            WHERE app_id NOT IN (SELECT app_id FROM play_ids)
  UNION ALL SELECT 'play_tombstones', app_id, 'foreign_key' FROM play_tombstones
            WHERE app_id NOT IN (SELECT app_id FROM play_ids)
  UNION ALL SELECT 'play_prices', k, 'foreign_key' FROM pk
            WHERE app_id IS NOT NULL AND app_id NOT IN (SELECT app_id FROM play_ids))
"""

SETTLED_CONFLICTS_SQL = """
WITH d AS (SELECT app_id, count(*) AS n, min(scraped_when) AS w FROM play_documents GROUP BY app_id),
t AS (SELECT app_id, count(*) AS n, min(scraped_when) AS w FROM play_tombstones GROUP BY app_id),
b AS (SELECT coalesce(d.app_id, t.app_id) AS app_id, coalesce(d.n, 0) AS nd, coalesce(t.n, 0) AS nt,
             d.w AS dw, t.w AS tw FROM d FULL OUTER JOIN t ON d.app_id = t.app_id)
SELECT app_id, CAST(nd AS BIGINT) AS n_documents, CAST(nt AS BIGINT) AS n_tombstones,
       CASE WHEN dw IS NULL OR tw < dw THEN 'tombstone' ELSE 'document' END AS winner,
       least(dw, tw) AS kept_scraped_when
FROM b WHERE nd > 1 OR (nd > 0 AND nt > 0)
"""

RECONCILE_PLAY_STATE_SQL = f"""
WITH a AS (SELECT app_id FROM play_ids UNION SELECT app_id FROM play_documents
           UNION SELECT app_id FROM play_tombstones UNION SELECT app_id FROM play_prices),
d AS (SELECT app_id, min(scraped_when) AS dw FROM play_documents GROUP BY app_id),
t AS (SELECT app_id, min(scraped_when) AS tw FROM play_tombstones GROUP BY app_id),
p AS (SELECT app_id, count(DISTINCT country) AS n FROM play_prices
      WHERE scraped_when IS NOT NULL AND country = lower(country) AND currency IS NOT NULL AND price >= 0 GROUP BY app_id),
s AS (SELECT app_id, least(dw, tw) AS settled_when, n,
             CASE WHEN dw IS NULL AND tw IS NULL THEN 'pending' WHEN dw IS NULL OR tw < dw THEN 'not_found'
                  ELSE 'scraped' END AS state
      FROM a LEFT JOIN d USING (app_id) LEFT JOIN t USING (app_id) LEFT JOIN p USING (app_id)
      WHERE {PLAY_ID_RULE_SQL.format(col='app_id')})
SELECT app_id, state, settled_when, CASE WHEN state = 'scraped' THEN coalesce(n, 0) ELSE 0 END AS n_prices FROM s
"""
