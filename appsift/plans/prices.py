"""Price jobs: paid apps, per-country prices, work lists and the price export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.operators import prices as PR
from appsift.plans import play as _P
from appsift.plans.capture import CLASSIFY_RESPONSES_SQL as _CLASSIFY_SQL
from appsift.sources.tables import ensure_checkpoint_dir, new_run_dir, read_table, responses


def paid_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.paid_apps(read_table(spark, tables_dir, "play_documents"))


def price_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.price_requests(paid_apps(spark, tables_dir))


def country_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.country_prices(responses(spark, tables_dir))


def available_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.available_prices(country_prices(spark, tables_dir))


def paid_app_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.paid_app_prices(responses(spark, tables_dir))


def price_work_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.price_work_list(responses(spark, tables_dir), read_table(spark, tables_dir, "play_documents"),
                              read_table(spark, tables_dir, "play_tombstones"))


def price_gaps_abroad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paid app's price abroad against its us price, and against what is usual in that country."""
    ensure_checkpoint_dir(spark)
    exported, _ = PR.export_prices(read_table(spark, tables_dir, "play_prices"))
    return PR.price_gaps(exported)


def play_prices_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six-column price dataset (Parquet, zstd) and a count of set-aside rows per rule.

    Returns the exported dataset read back.  An empty input still writes a
    dataset with the schema.
    """
    out = out_dir or new_run_dir(spark, "play_prices_export")
    exported, set_aside = PR.export_prices(read_table(spark, tables_dir, "play_prices"))
    dataset = os.path.join(out, "prices")
    exported.write.mode("overwrite").option("compression", "zstd").parquet(dataset)
    set_aside.groupBy("rule").agg(F.count("*").alias("rows")).write.mode("overwrite").parquet(
        os.path.join(out, "set_aside_by_rule"))
    return spark.read.schema(exported.schema).parquet(dataset)


# What the jobs return, stated in DuckDB SQL over the tables registered as views
# under their own names; tests compare each job with its statement.

PAID_APPS_SQL = """
WITH f AS (SELECT app_id, arg_min(data, scraped_when) AS data FROM play_documents GROUP BY app_id),
x AS (SELECT app_id, TRY_CAST(json_extract_string(data, '$.price') AS DOUBLE) AS price,
             TRY_CAST(json_extract_string(data, '$.original_price') AS DOUBLE) AS original_price,
             json_extract_string(data, '$.currency') AS currency FROM f)
SELECT * FROM x WHERE price > 0 OR coalesce(original_price, 0) > 0
"""

PRICE_REQUESTS_SQL = f"""
SELECT app_id, unnest({PR.PRICE_COUNTRIES!r}) AS country FROM ({PAID_APPS_SQL})
"""

PLAY_PRICES_EXPORT_SQL = """
WITH g AS (SELECT DISTINCT * FROM play_prices
           WHERE scraped_when IS NOT NULL AND app_id IS NOT NULL AND country IS NOT NULL AND currency IS NOT NULL
             AND price IS NOT NULL AND country = lower(country) AND price >= 0),
w AS (SELECT *, row_number() OVER (PARTITION BY app_id, country ORDER BY scraped_when DESC, price DESC) AS rn FROM g)
SELECT make_timestamp(scraped_when * 1000000) AS scraped_when, app_id, country, currency, price, original_price
FROM w WHERE rn = 1
"""

PRICE_GAPS_ABROAD_SQL = f"""
WITH p AS (SELECT *, coalesce(original_price, price) AS regular FROM ({PLAY_PRICES_EXPORT_SQL})),
g AS (SELECT a.app_id, a.country, a.currency, u.currency AS us_currency, a.regular / u.regular AS ratio
      FROM p a JOIN p u ON a.app_id = u.app_id AND u.country = 'us' AND a.country <> 'us'
      WHERE a.regular <> 0 AND u.regular <> 0),
m AS (SELECT *, median(ratio) OVER (PARTITION BY country, currency, us_currency) AS usual_ratio FROM g)
SELECT app_id, country, currency, ratio, usual_ratio, ratio / usual_ratio AS level FROM m
"""

# Per-country prices, from DuckDB's own envelope split (see plans/play.py).
_CAPTURES = f"""
WITH {_P._ENVELOPES},
c0 AS (SELECT * FROM env WHERE slot = 0 QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY pos DESC) = 1),
c1 AS (SELECT response_id, kind, request_id, country, fetched_at, app_id, payload = '' AS empty,
              nullif(payload, '') AS payload FROM c0),
cap AS (SELECT response_id, kind, request_id, country, fetched_at, app_id, empty,
               CASE WHEN {_P._missing_sql("1.2.57.0.0.0.0.1.0.0")} THEN 0.0 ELSE {_P._PRICE} / 1000000.0 END AS price,
               {_P._ORIG} / 1000000.0 AS original_price, {_P._CUR} AS currency, {_P._TITLE} AS title,
               {_P._AVAIL} = 1 AS available,
               coalesce({_P._PRICE_BAD} OR {_P._ORIG_BAD} OR {_P._CUR_BAD} OR {_P._TEXT_BAD}, false) AS price_error,
               coalesce({_P._AVAIL_BAD} OR {_P._missing_sql("1.2.42.0")}, false) AND NOT empty AS flag_error
        FROM c1),
req AS (SELECT request_id, arg_max(app_id, response_id) AS app_id, arg_max(currency, response_id) AS currency,
               arg_max(price, response_id) AS price, arg_max(original_price, response_id) AS original_price
        FROM cap WHERE kind = 'play_app' AND NOT empty AND NOT price_error AND NOT flag_error AND available
          AND (price > 0 OR coalesce(original_price, 0) > 0) AND request_id IS NOT NULL GROUP BY request_id),
st AS (SELECT request_id, country,
              arg_max(CASE WHEN empty THEN 'unavailable' WHEN flag_error THEN 'failed'
                           WHEN NOT available THEN 'unavailable'
                           WHEN price_error OR currency IS NULL THEN 'failed' ELSE 'available' END, response_id) AS state,
              arg_max(currency, response_id) AS currency, arg_max(price, response_id) AS price,
              arg_max(original_price, response_id) AS original_price
       FROM cap WHERE kind = 'play_price' AND country IN {tuple(PR.PRICE_COUNTRIES)} GROUP BY ALL),
done AS (SELECT request_id FROM st GROUP BY request_id HAVING count(*) FILTER (WHERE state <> 'failed') = 8)"""

COUNTRY_PRICES_SQL = f"""
{_CAPTURES}
SELECT request_id, app_id, 'us' AS country, true AS available, currency, price, original_price
FROM req WHERE request_id IN (SELECT request_id FROM done)
UNION ALL
SELECT st.request_id, req.app_id, st.country, st.state = 'available',
       CASE WHEN st.state = 'available' THEN st.currency END, CASE WHEN st.state = 'available' THEN st.price END,
       CASE WHEN st.state = 'available' THEN st.original_price END
FROM st JOIN req USING (request_id) WHERE st.request_id IN (SELECT request_id FROM done)
"""

AVAILABLE_PRICES_SQL = f"""
SELECT request_id, app_id, country, currency, price, original_price FROM ({COUNTRY_PRICES_SQL}) WHERE available
"""

PAID_APP_PRICES_SQL = f"""
{_CAPTURES},
latest AS (SELECT app_id, country, arg_max(available, (fetched_at, response_id)) AS available,
                  arg_max(title, (fetched_at, response_id)) AS title, arg_max(currency, (fetched_at, response_id)) AS currency,
                  arg_max(price, (fetched_at, response_id)) AS price,
                  arg_max(original_price, (fetched_at, response_id)) AS original_price
           FROM cap WHERE NOT empty AND NOT price_error AND NOT flag_error AND title IS NOT NULL GROUP BY ALL)
SELECT app_id, country, title, currency, price, original_price FROM latest
WHERE available AND (price > 0 OR coalesce(original_price, 0) > 0)
"""

PRICE_WORK_LIST_SQL = f"""
{_CAPTURES},
cls AS ({_CLASSIFY_SQL}),
have AS (SELECT DISTINCT request_id, country FROM responses
         WHERE kind = 'play_price' AND response_id IN (SELECT response_id FROM cls WHERE status = 'ok')),
want AS (SELECT request_id, app_id, unnest({PR.PRICE_COUNTRIES!r}) AS country FROM req
         WHERE app_id NOT IN (SELECT app_id FROM play_documents) AND app_id NOT IN (SELECT app_id FROM play_tombstones))
SELECT request_id, app_id, country FROM want WHERE (request_id, country) NOT IN (SELECT (request_id, country) FROM have)
"""
