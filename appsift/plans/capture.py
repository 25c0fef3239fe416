"""Jobs over the captured-response table: classification, envelopes, rejects, outcomes.

Every job takes the Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that set rows
aside also write them, under a fresh run folder in the session's checkpoint
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from appsift.operators import responses as R
from appsift.operators import settle as S
from appsift.sources.tables import StateTables, new_run_dir, responses


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each distinct response ok, rate_limited, network_error or invalid."""
    return R.classify_responses(responses(spark, tables_dir))


def explode_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split well-formed Play responses into their RPC envelopes."""
    return R.explode_envelopes(responses(spark, tables_dir))


def quarantine_responses(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write unusable responses with their reason to a rejects table and return it."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "quarantine_responses"))
    return state.write("rejected_responses", R.quarantine_responses(responses(spark, tables_dir)))


def route_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort every capture attempt into scraped, not_found, retry or fatal."""
    return S.route_outcomes(responses(spark, tables_dir))


# What the jobs return, stated in DuckDB SQL over the tables registered as views
# under their own names; tests compare each job with its statement.

CLASSIFY_RESPONSES_SQL = r"""
WITH d AS (SELECT DISTINCT ON (response_id) response_id, kind, http_status, body FROM responses),
p AS (SELECT *, substr(body, 7) AS rest,
             starts_with(body, ')]}''' || chr(10) || chr(10)) AS prefixed FROM d)
SELECT response_id, kind, CASE
  WHEN http_status IS NULL THEN 'network_error'
  WHEN kind IN ('play_app', 'play_price') THEN CASE
    WHEN starts_with(body, '<!DOCTYPE html') THEN 'rate_limited'
    WHEN prefixed AND coalesce(json_valid(rest), false) AND json_type(rest) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(json_extract(rest, '$[*]'), lambda e: json_type(e) = 'ARRAY')), true)
      THEN 'ok'
    ELSE 'invalid' END
  WHEN kind IN ('apple_lookup', 'apple_privacy') THEN CASE
    WHEN http_status = 200 THEN 'ok' WHEN http_status = 429 THEN 'rate_limited' ELSE 'invalid' END
  WHEN kind = 'apple_genre' AND http_status = 200 THEN 'ok'
  ELSE 'invalid' END AS status
FROM p
"""

def _envelopes_sql() -> str:
    from appsift.plans.play import _ENVELOPES
    return _ENVELOPES


_ENVELOPES_SQL = _envelopes_sql()

QUARANTINE_RESPONSES_SQL = f"""
WITH {_ENVELOPES_SQL},
cls AS ({CLASSIFY_RESPONSES_SQL}),
dd AS (SELECT DISTINCT ON (response_id) response_id, kind, http_status, body, fetched_at FROM responses),
qq AS (SELECT dd.*, cls.status, coalesce(r.any_bad, false) AS env_bad
       FROM dd JOIN cls USING (response_id) LEFT JOIN r USING (response_id)),
rs AS (SELECT response_id, kind, fetched_at, CASE
         WHEN http_status IS NULL THEN 'network'
         WHEN kind IN ('play_app', 'play_price') AND starts_with(body, '<!DOCTYPE html') THEN 'rate_limited'
         WHEN kind IN ('apple_lookup', 'apple_privacy') AND http_status = 429 THEN 'rate_limited'
         WHEN kind IN ('apple_lookup', 'apple_privacy', 'apple_genre') AND http_status <> 200 THEN 'http_status'
         WHEN kind IN ('play_app', 'play_price') AND (status <> 'ok' OR env_bad) THEN 'bad_envelope'
         WHEN kind IN ('apple_lookup', 'apple_privacy') AND NOT coalesce(json_valid(body), false) THEN 'bad_json'
       END AS reason FROM qq)
SELECT response_id, kind, reason, fetched_at FROM rs WHERE reason IS NOT NULL
"""
