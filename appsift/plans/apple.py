"""App Store jobs: lookup records, privacy labels and the scrape round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.operators import apple as A
from appsift.operators import settle as S
from appsift.sources.tables import StateTables, new_run_dir, responses


def apple_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apple_details(responses(spark, tables_dir))


def apple_privacy_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apple_privacy_labels(responses(spark, tables_dir))


def last_result_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.last_result_per_app(responses(spark, tables_dir))


def best_icon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.best_icon(responses(spark, tables_dir))


def quoted_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.quoted_numbers(responses(spark, tables_dir))


def assemble_apple_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.assemble_apple_apps(responses(spark, tables_dir))


def apple_not_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apple_not_found(responses(spark, tables_dir))


def apple_scrape_round(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                       batch: str = "0") -> DataFrame:
    """Settle Apple lookup/privacy pairs; append documents and tombstones and register settled IDs."""
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "apple_scrape_round"))
    resp = responses(spark, tables_dir)
    settled = state.write("settled_apps", S.apple_round(resp, state.read("apple_documents"),
                                                        state.read("apple_tombstones")))
    state.append("apple_documents", S.apple_documents_from(resp, settled), batch)
    fetched = A.request_pairs(resp).select("request_id", F.col("lookup_fetched_at"))
    state.append("apple_tombstones", settled.filter(F.col("outcome") == "not_found").join(fetched, "request_id")
                 .select("app_id", F.unix_timestamp("lookup_fetched_at").alias("scraped_when")), batch)
    known = state.read("apple_ids").select("app_id").distinct()
    state.append("apple_ids", settled.filter(F.col("outcome") != "pending").select("app_id")
                 .join(known, "app_id", "left_anti"), batch)
    return settled


# What the jobs return, stated in DuckDB SQL over the tables registered as views
# under their own names; tests compare each job with its statement.

_QUOTED_OK = ("(json_type({x}) = 'VARCHAR' AND regexp_full_match({x} ->> '$', '[+-]?[0-9]+') "
              "AND TRY_CAST(ltrim({x} ->> '$', '+') AS BIGINT) IS NOT NULL)")

_BODIES = """
b AS (SELECT DISTINCT ON (response_id) response_id, kind, request_id, app_ids, http_status, body, fetched_at
      FROM responses WHERE kind IN ('apple_lookup', 'apple_privacy')),
q AS (SELECT *, CASE WHEN kind = 'apple_lookup' THEN
          flatten(list_transform(json_extract(body, '$.results[*]'), lambda r: list_concat(
              coalesce(json_extract(r, '$.genreIds[*]'), []),
              CASE WHEN json_extract(r, '$.fileSizeBytes') IS NULL THEN [] ELSE [json_extract(r, '$.fileSizeBytes')] END)))
        ELSE json_extract(body, '$.data[*].id') END AS vals
      FROM b WHERE http_status = 200 AND coalesce(json_valid(body), false))"""

QUOTED_NUMBERS_SQL = f"""
WITH {_BODIES}
SELECT response_id, kind, CAST(len(vals) AS BIGINT) AS n_quoted,
       list_transform(list_filter(vals, lambda x: NOT {_QUOTED_OK.format(x='x')}), lambda x: x ->> '$') AS bad_values,
       coalesce(list_bool_and(list_transform(vals, lambda x: {_QUOTED_OK.format(x='x')})), true) AS ok
FROM q
"""

_ITEMS = """
l AS (SELECT DISTINCT ON (response_id) response_id, body FROM responses
      WHERE kind = 'apple_lookup' AND http_status = 200 AND coalesce(json_valid(body), false)),
r AS (SELECT response_id, json_extract(body, '$.results[*]') AS items FROM l),
i AS (SELECT response_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item FROM r)"""

BEST_ICON_SQL = f"""
WITH {_ITEMS}
SELECT response_id, pos, TRY_CAST(item ->> '$.trackId' AS BIGINT) AS app_id,
       coalesce(nullif(item ->> '$.artworkUrl512', ''), nullif(item ->> '$.artworkUrl100', ''),
                nullif(item ->> '$.artworkUrl60', ''), '') AS icon
FROM i
"""

LAST_RESULT_PER_APP_SQL = f"""
WITH {_ITEMS}
SELECT response_id, TRY_CAST(item ->> '$.trackId' AS BIGINT) AS app_id, CAST(max(pos) AS INTEGER) AS pos,
       CAST(count(*) AS INTEGER) AS occurrences
FROM i WHERE item ->> '$.trackId' IS NOT NULL GROUP BY ALL
"""

_REQUESTS = f"""
WITH {_BODIES},
s AS (SELECT b.response_id, b.kind, b.request_id, b.app_ids, b.fetched_at,
             coalesce(q.response_id IS NOT NULL AND list_bool_and(list_transform(q.vals, lambda x: {_QUOTED_OK.format(x='x')})),
                      q.response_id IS NOT NULL) AS good,
             CASE WHEN b.kind = 'apple_lookup'
                  THEN list_transform(json_extract(b.body, '$.results[*].trackId'), lambda x: TRY_CAST(x AS BIGINT))
                  ELSE list_transform(json_extract_string(b.body, '$.data[*].id'), lambda x: TRY_CAST(ltrim(x, '+') AS BIGINT))
             END AS found
      FROM b LEFT JOIN q ON b.response_id = q.response_id),
p AS (SELECT l.request_id, l.app_ids, l.found AS lf, v.found AS pf, l.fetched_at AS l_at, l.response_id AS l_id
      FROM s l JOIN s v
      ON l.request_id = v.request_id AND l.kind = 'apple_lookup' AND v.kind = 'apple_privacy' WHERE l.good AND v.good),
x AS (SELECT DISTINCT request_id, TRY_CAST(unnest(app_ids) AS BIGINT) AS app_id, lf, pf, l_at, l_id FROM p)"""

ASSEMBLE_APPLE_APPS_SQL = f"""
{_REQUESTS}
SELECT request_id, app_id FROM x WHERE list_contains(lf, app_id) AND list_contains(pf, app_id)
"""

APPLE_NOT_FOUND_SQL = f"""
{_REQUESTS}
SELECT request_id, app_id, CASE WHEN NOT list_contains(lf, app_id) AND NOT list_contains(pf, app_id) THEN 'both'
                                WHEN NOT list_contains(lf, app_id) THEN 'lookup' ELSE 'privacy' END AS missing_from
FROM x WHERE NOT (list_contains(lf, app_id) AND list_contains(pf, app_id))
"""

APPLE_DETAILS_SQL = f"""
WITH {_BODIES},
good AS (SELECT response_id, body FROM q
         WHERE kind = 'apple_lookup' AND coalesce(list_bool_and(list_transform(vals, lambda x: {_QUOTED_OK.format(x='x')})), true)),
it AS (SELECT response_id, json_extract(body, '$.results[*]') AS items FROM good),
i AS (SELECT response_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item FROM it)
SELECT response_id, pos, coalesce(TRY_CAST(item ->> '$.trackId' AS BIGINT), 0) AS app_id,
       coalesce(item ->> '$.trackName', '') AS title, coalesce(item ->> '$.bundleId', '') AS bundle_id,
       coalesce(nullif(item ->> '$.artworkUrl512', ''), nullif(item ->> '$.artworkUrl100', ''),
                nullif(item ->> '$.artworkUrl60', ''), '') AS icon,
       coalesce(list_transform(json_extract_string(item, '$.genreIds[*]'), lambda g: TRY_CAST(ltrim(g, '+') AS BIGINT)),
                []) AS genre_ids,
       coalesce(TRY_CAST(ltrim(item ->> '$.fileSizeBytes', '+') AS BIGINT), 0) AS size,
       coalesce(TRY_CAST(item ->> '$.price' AS DOUBLE), 0.0) AS price, coalesce(item ->> '$.currency', '') AS currency,
       TRY_CAST(item ->> '$.releaseDate' AS TIMESTAMPTZ) AS released,
       TRY_CAST(item ->> '$.averageUserRatingForCurrentVersion' AS DOUBLE) AS current_version_score,
       coalesce(TRY_CAST(item ->> '$.userRatingCount' AS BIGINT), 0) AS reviews,
       CASE WHEN json_type(item, '$.languageCodesISO2A') = 'ARRAY'
            THEN json_extract_string(item, '$.languageCodesISO2A[*]') END AS languages
FROM i
"""

APPLE_SCRAPE_ROUND_SQL = f"""
{_REQUESTS},
asked AS (SELECT DISTINCT TRY_CAST(unnest(app_ids) AS BIGINT) AS app_id FROM b WHERE request_id IS NOT NULL),
first AS (SELECT app_id,
                 arg_min(CASE WHEN list_contains(lf, app_id) AND list_contains(pf, app_id) THEN 'scraped'
                              ELSE 'not_found' END, (l_at, l_id)) AS outcome,
                 arg_min(request_id, (l_at, l_id)) AS request_id
          FROM x GROUP BY app_id)
SELECT a.app_id, coalesce(f.outcome, 'pending') AS outcome, f.request_id
FROM asked a LEFT JOIN first f USING (app_id)
WHERE a.app_id IS NOT NULL AND a.app_id NOT IN (SELECT app_id FROM apple_documents)
  AND a.app_id NOT IN (SELECT app_id FROM apple_tombstones)
"""


def _label_row(lp, lab, pp, pur, cp, cat, tp, dt) -> str:
    return ("{" + f"'label_pos': CAST({lp} AS INTEGER), 'label': CAST({lab} AS VARCHAR), "
            f"'purpose_pos': CAST({pp} AS INTEGER), 'purpose': CAST({pur} AS VARCHAR), "
            f"'cat_pos': CAST({cp} AS INTEGER), 'category': CAST({cat} AS VARCHAR), "
            f"'type_pos': CAST({tp} AS INTEGER), 'data_type': CAST({dt} AS VARCHAR)" + "}")


def _items(x: str, key: str) -> str:
    return f"coalesce(json_extract({x}, '$.{key}[*]'), CAST([] AS JSON[]))"


def _category_rows(cats: str, lp: str, lab: str, pp: str, pur: str) -> str:
    typed = _label_row(lp, lab, pp, pur, "cx - 1", "c ->> '$.identifier'", "tx - 1", "t ->> '$'")
    untyped = _label_row(lp, lab, pp, pur, "cx - 1", "c ->> '$.identifier'", "NULL", "NULL")
    return (f"flatten(list_transform({cats}, lambda c, cx: CASE WHEN len({_items('c', 'dataTypes')}) > 0 "
            f"THEN list_transform({_items('c', 'dataTypes')}, lambda t, tx: {typed}) ELSE [{untyped}] END))")


_LABEL = "l ->> '$.identifier'"
_OWN = _category_rows(_items("l", "dataCategories"), "lx - 1", _LABEL, "NULL", "NULL")
_PURPOSE = "pu ->> '$.identifier'"
_UNDER = (f"flatten(list_transform({_items('l', 'purposes')}, lambda pu, px: CASE "
          f"WHEN len({_items('pu', 'dataCategories')}) > 0 "
          f"THEN {_category_rows(_items('pu', 'dataCategories'), 'lx - 1', _LABEL, 'px - 1', _PURPOSE)} "
          f"ELSE [{_label_row('lx - 1', _LABEL, 'px - 1', _PURPOSE, 'NULL', 'NULL', 'NULL', 'NULL')}] END))")
_LABEL_ROWS = (f"flatten(list_transform(labels, lambda l, lx: CASE WHEN len(list_concat({_OWN}, {_UNDER})) > 0 "
               f"THEN list_concat({_OWN}, {_UNDER}) "
               f"ELSE [{_label_row('lx - 1', _LABEL, 'NULL', 'NULL', 'NULL', 'NULL', 'NULL', 'NULL')}] END))")

APPLE_PRIVACY_LABELS_SQL = f"""
WITH {_BODIES},
pv AS (SELECT response_id, body FROM q
       WHERE kind = 'apple_privacy' AND coalesce(list_bool_and(list_transform(vals, lambda x: {_QUOTED_OK.format(x='x')})), true)),
it AS (SELECT response_id, json_extract(body, '$.data[*]') AS items FROM pv),
i AS (SELECT response_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item FROM it),
k AS (SELECT response_id, TRY_CAST(ltrim(item ->> '$.id', '+') AS BIGINT) AS app_id, pos, item FROM i),
a AS (SELECT response_id, app_id, arg_max(item, pos) AS item FROM k WHERE app_id IS NOT NULL GROUP BY ALL),
lb AS (SELECT response_id, app_id, {_items('item', 'attributes.privacyDetails.privacyTypes')} AS labels FROM a),
rw AS (SELECT response_id, app_id, CASE WHEN len(labels) > 0 THEN {_LABEL_ROWS}
              ELSE [{_label_row('NULL', 'NULL', 'NULL', 'NULL', 'NULL', 'NULL', 'NULL', 'NULL')}] END AS rows FROM lb),
un AS (SELECT response_id, app_id, unnest(rows) AS r FROM rw)
SELECT response_id, app_id, r.label_pos, r.label, r.purpose_pos, r.purpose, r.cat_pos, r.category, r.type_pos,
       r.data_type FROM un
"""
