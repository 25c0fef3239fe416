"""Play Store jobs: typed fields, records, assembly and the scrape round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appsift.functions.html import html_to_text as html_text
from appsift.operators import history
from appsift.operators import play as P
from appsift.operators import prices as PR
from appsift.operators import settle as S
from appsift.operators.responses import play_envelopes
from appsift.sources.documents import play_record
from appsift.sources.tables import StateTables, ensure_checkpoint_dir, new_run_dir, read_table, responses

APP_AND_PRICE = ("play_app", "play_price")


def _details_envelopes(spark: SparkSession, tables_dir: str, kinds=("play_app",), slot: int = 0) -> DataFrame:
    """Envelopes parsed map-side, copies of a response still present.

    Every job below extracts narrow columns and then collapses copies on its
    output key, so the shuffle carries extracted values, never bodies.
    """
    return play_envelopes(responses(spark, tables_dir), kinds=kinds, slot=slot, distinct=False)


def _per_envelope(operator, envelopes: DataFrame, key: list[str]) -> DataFrame:
    """Run an operator whose rows are keyed within an envelope, then collapse response copies.

    The envelope position is carried through so that two envelopes of one
    response (a repeated slot) stay apart while copies of the response merge.
    """
    out = operator(envelopes.withColumn("envelope_pos", F.col("pos")), keep=("envelope_pos",))
    first = ["response_id", "envelope_pos"]
    return out.dropDuplicates([*first, *key]).select(*first, *(c for c in out.columns if c not in first))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed title, installs, score, update time and screenshots, with every failing path."""
    return P.extract_fields(_details_envelopes(spark, tables_dir)).dropDuplicates(["response_id", "pos"])


def developer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.developer_ids(_details_envelopes(spark, tables_dir)).dropDuplicates(["response_id", "pos"])


def normalize_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_prices(_details_envelopes(spark, tables_dir, kinds=APP_AND_PRICE)).dropDuplicates(
        ["response_id", "pos"])


def listing_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.listing_flags(_details_envelopes(spark, tables_dir, kinds=APP_AND_PRICE)).dropDuplicates(
        ["response_id", "pos"])


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rating_histogram(_details_envelopes(spark, tables_dir)).dropDuplicates(["response_id", "pos"])


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_times(_details_envelopes(spark, tables_dir)).dropDuplicates(["response_id", "pos"])


def clean_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.clean_strings(_details_envelopes(spark, tables_dir)).dropDuplicates(["response_id", "pos"])


def play_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_envelope(P.play_permissions, _details_envelopes(spark, tables_dir), ["pos"])


def play_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_envelope(P.play_similar, _details_envelopes(spark, tables_dir, slot=1), ["pos"])


def play_data_safety(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_envelope(P.play_data_safety, _details_envelopes(spark, tables_dir, slot=2),
                         ["section", "cat_pos", "type_pos"])


def play_security_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_envelope(P.play_security_practices, _details_envelopes(spark, tables_dir, slot=2), [])


def play_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 49-field details record of every captured details result, with its status."""
    env = play_envelopes(responses(spark, tables_dir), include_empty=True, distinct=False)
    return P.play_details(env).dropDuplicates(["response_id", "pos"])


def assemble_play_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assemble_play_apps(responses(spark, tables_dir))


def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text of every Play description, from captured details and from stored records.

    ``source`` is ``response`` or ``document``; ``stored_text`` is the text a
    stored record already carries, for comparison.
    """
    env = _details_envelopes(spark, tables_dir)
    captured = env.select(
        F.lit("response").alias("source"), F.col("response_id").cast("string").alias("key"), "app_id", "pos",
        P.J.get_string(F.col("payload_v"), "1.2.72.0.1").value.alias("description_html"),
        F.lit(None).cast("string").alias("stored_text")).dropDuplicates(["key", "pos"]).drop("pos")
    rec = play_record(F.col("data"), "description_html string, description string")
    stored = read_table(spark, tables_dir, "play_documents").select(
        F.lit("document").alias("source"), F.col("scraped_when").cast("string").alias("key"), "app_id",
        rec["description_html"].alias("description_html"), rec["description"].alias("stored_text"))
    both = captured.unionByName(stored).filter(F.col("description_html").isNotNull())
    return both.withColumn("text", html_text(F.col("description_html")))


def play_scrape_round(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                      batch: str = "0") -> DataFrame:
    """Settle captured Play apps; write documents, tombstones, prices, new IDs and rejects.

    Returns one row per captured, unsettled app with its outcome.  Writes go
    to ``run_dir`` as batch ``batch`` of each state table, so replaying the
    same batch replaces its own output.
    """
    state = StateTables(spark, tables_dir, run_dir or new_run_dir(spark, "play_scrape_round"))
    resp = responses(spark, tables_dir)
    documents, tombstones = state.read("play_documents"), state.read("play_tombstones")
    prices = state.write("country_prices", PR.country_prices(resp))
    settled = state.write("settled_apps", S.play_round(resp, documents, tombstones, prices))

    new_docs = S.play_documents_from(settled)
    state.append("play_documents", new_docs, batch)
    state.append("play_tombstones", settled.filter(F.col("outcome") == "not_found").select(
        "app_id", F.unix_timestamp("fetched_at").alias("scraped_when")), batch)
    priced = settled.filter(F.col("outcome") == "scraped").select("app_id", "request_id", "fetched_at")
    state.append("play_prices", prices.filter("available").join(priced, ["request_id", "app_id"]).select(
        F.unix_timestamp("fetched_at").alias("scraped_when"), "app_id", "country", "currency", "price",
        "original_price"), batch)
    new_ids, rejected = S.discovered_play_ids(settled, state.read("play_ids"))
    state.append("play_ids", new_ids, batch)
    state.write("rejected_ids", rejected)
    state.write("rejected_attempts", settled.filter(F.col("outcome").isin("retry", "fatal")).select(
        "app_id", "response_id", "outcome"))
    return settled.select("app_id", "outcome", "response_id", "request_id")


def play_listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each captured app's listing state, version and price changed over time."""
    ensure_checkpoint_dir(spark)
    return history.listing_history(history.listing_states(responses(spark, tables_dir)))


# What the jobs return, stated in DuckDB SQL over the tables registered as views
# under their own names; tests compare each job with its statement.
# Envelopes are split with DuckDB's JSON functions, and typing is checked
# with json_type: integers are BIGINT/UBIGINT, or DOUBLE with no fraction.

_ENVELOPES = r"""
d AS (SELECT DISTINCT ON (response_id) * FROM responses WHERE kind IN ('play_app', 'play_price')),
ok AS (SELECT *, substr(body, 7) AS rest FROM d
       WHERE http_status IS NOT NULL AND NOT starts_with(body, '<!DOCTYPE html')
         AND starts_with(body, ')]}''' || chr(10) || chr(10)) AND coalesce(json_valid(substr(body, 7)), false)
         AND json_type(substr(body, 7)) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(json_extract(substr(body, 7), '$[*]'),
                                                   lambda e: json_type(e) = 'ARRAY')), true)),
e AS (SELECT response_id, kind, request_id, app_ids, country, fetched_at,
             unnest(json_extract(rest, '$[*]')) AS entry,
             CAST(generate_subscripts(json_extract(rest, '$[*]'), 1) - 1 AS INTEGER) AS pos FROM ok),
k AS (SELECT *,
        CASE WHEN json_type(entry, '$[2]') = 'NULL' THEN ''
             WHEN json_type(entry, '$[2]') = 'VARCHAR' THEN entry ->> '$[2]' END AS payload,
        CASE WHEN json_type(entry, '$[6]') = 'VARCHAR' AND regexp_full_match(entry ->> '$[6]', '[+-]?[0-9]+')
             THEN TRY_CAST(ltrim(entry ->> '$[6]', '+') AS INTEGER) END AS slot,
        CASE WHEN json_type(entry, '$[1]') = 'VARCHAR' THEN entry ->> '$[1]' END AS rpc_id
      FROM e WHERE json_array_length(entry) = 7 AND json_type(entry, '$[0]') = 'VARCHAR'
                   AND entry ->> '$[0]' = 'wrb.fr'),
b AS (SELECT *, slot IS NULL OR payload IS NULL
                OR (payload <> '' AND NOT coalesce(json_valid(payload), false)) AS bad FROM k),
r AS (SELECT response_id, bool_or(bad) AS any_bad FROM b GROUP BY response_id),
env AS (SELECT b.*, app_ids[1] AS app_id FROM b JOIN r USING (response_id) WHERE NOT any_bad)"""

EXPLODE_ENVELOPES_SQL = f"""
WITH {_ENVELOPES}
SELECT response_id, pos, rpc_id, slot, payload, false AS error FROM env
UNION ALL
SELECT response_id, NULL, NULL, NULL, NULL, true FROM r WHERE any_bad
"""


def _p(path: str) -> str:
    return "$" + "".join(f"[{s}]" for s in path.split("."))


def _int_sql(path: str) -> tuple[str, str]:
    """(value, bad) SQL for an optional strict integer at ``path`` of ``payload``."""
    t = f"json_type(payload, '{_p(path)}')"
    x = f"json_extract(payload, '{_p(path)}')"
    good = (f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({x} AS BIGINT) IS NOT NULL) OR "
            f"({t} = 'DOUBLE' AND CAST({x} AS DOUBLE) = floor(CAST({x} AS DOUBLE)) "
            f"AND abs(CAST({x} AS DOUBLE)) < 9.2e18)")
    value = f"CASE WHEN {good} THEN CAST(CAST({x} AS DOUBLE) AS BIGINT) END"
    value = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({x} AS BIGINT) ELSE {value} END"
    bad = f"({t} IS NOT NULL AND {t} <> 'NULL' AND NOT coalesce({good}, false))"
    return value, bad


def _num_sql(path: str) -> tuple[str, str]:
    t = f"json_type(payload, '{_p(path)}')"
    value = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(payload, '{_p(path)}') AS DOUBLE) END"
    bad = f"({t} IS NOT NULL AND {t} NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))"
    return value, bad


def _str_sql(path: str) -> tuple[str, str]:
    t = f"json_type(payload, '{_p(path)}')"
    value = f"CASE WHEN {t} = 'VARCHAR' THEN replace(payload ->> '{_p(path)}', chr(0), '') END"
    bad = f"({t} IS NOT NULL AND {t} NOT IN ('NULL', 'VARCHAR'))"
    return value, bad


def _missing_sql(path: str) -> str:
    return f"coalesce(json_type(payload, '{_p(path)}'), 'NULL') = 'NULL'"


_PRICE, _PRICE_BAD = _int_sql("1.2.57.0.0.0.0.1.0.0")
_ORIG, _ORIG_BAD = _int_sql("1.2.57.0.0.0.0.1.1.0")
_CUR, _CUR_BAD = _str_sql("1.2.57.0.0.0.0.1.0.1")
_TEXT, _TEXT_BAD = _str_sql("1.2.57.0.0.0.0.1.0.2")

NORMALIZE_PRICES_SQL = f"""
WITH {_ENVELOPES}
SELECT response_id, pos, app_id, country,
       CASE WHEN {_missing_sql("1.2.57.0.0.0.0.1.0.0")} THEN 0.0 ELSE {_PRICE} / 1000000.0 END AS price,
       {_ORIG} / 1000000.0 AS original_price, {_CUR} AS currency,
       CASE WHEN {_TEXT_BAD} THEN NULL WHEN coalesce({_TEXT}, '') = '' THEN 'Free' ELSE {_TEXT} END AS price_text,
       {_PRICE_BAD} OR {_ORIG_BAD} OR {_CUR_BAD} OR {_TEXT_BAD} AS error
FROM env WHERE slot = 0 AND payload <> ''
"""

_AVAIL, _AVAIL_BAD = _int_sql("1.2.42.0")

LISTING_FLAGS_SQL = f"""
WITH {_ENVELOPES}
SELECT response_id, pos, app_id, country, {_AVAIL} = 1 AS available,
       coalesce(json_type(payload, '$[1][2][19][0]') = 'VARCHAR' AND payload ->> '$[1][2][19][0]' <> '', false)
         AS in_app_purchases,
       NOT {_missing_sql("1.2.48.0")} AS ad_supported,
       {_AVAIL_BAD} OR {_missing_sql("1.2.42.0")} AS error
FROM env WHERE slot = 0 AND payload <> ''
"""

_COUNTS = [("ratings", "1.2.51.2.1"), ("reviews", "1.2.51.3.1")] + [(f"star_{k}", f"1.2.51.1.{k}.1") for k in range(1, 6)]
_SCORE, _SCORE_BAD = _num_sql("1.2.51.0.1")

RATING_HISTOGRAM_SQL = "WITH " + _ENVELOPES + "\nSELECT response_id, pos, app_id, " + ", ".join(
    f"CASE WHEN {_missing_sql(p)} THEN 0 ELSE {_int_sql(p)[0]} END AS {n}" for n, p in _COUNTS
) + f", {_SCORE} AS score, " + " OR ".join([_int_sql(p)[1] for _, p in _COUNTS] + [_SCORE_BAD]) + \
    " AS error\nFROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'\n"

_TIMES = [("released", "1.2.10.1.0"), ("updated", "1.2.145.0.1.0"), ("sale_end_time", "1.2.57.0.0.0.0.14.0.0"),
          ("recent_changes_time", "1.2.144.2.0")]

NORMALIZE_TIMES_SQL = "WITH " + _ENVELOPES + "\nSELECT response_id, pos, app_id, " + ", ".join(
    f"make_timestamp({_int_sql(p)[0]} * 1000000) AS {n}" for n, p in _TIMES
) + ", " + " OR ".join(_int_sql(p)[1] for _, p in _TIMES) + \
    " AS error\nFROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'\n"

_TITLE, _TITLE_BAD = _str_sql("1.2.0.0")
_SHOTS = ("list_transform(list_filter(json_extract(payload, '$[1][2][78][0][*][3][2]'), "
          "lambda s: json_type(s) <> 'NULL'), lambda s: replace(s ->> '$', chr(0), ''))")
_SHOTS_BAD = ("(json_type(payload, '$[1][2][78][0]') = 'ARRAY' AND NOT coalesce(list_bool_and(list_transform("
              "json_extract(payload, '$[1][2][78][0][*][3][2]'), lambda s: json_type(s) IN ('VARCHAR', 'NULL'))), true))")
_SHOTS_VALUE = (f"CASE WHEN json_type(payload, '$[1][2][78][0]') = 'ARRAY' AND NOT {_SHOTS_BAD} THEN {_SHOTS} END")

CLEAN_STRINGS_SQL = f"""
WITH {_ENVELOPES}
SELECT response_id, pos, {_TITLE} AS title, {_SHOTS_VALUE} AS screenshots, {_TITLE_BAD} OR {_SHOTS_BAD} AS error
FROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'
"""

_MIN, _MIN_BAD = _int_sql("1.2.13.1")
_UPD, _UPD_BAD = _int_sql("1.2.145.0.1.0")

EXTRACT_FIELDS_SQL = f"""
WITH {_ENVELOPES}
SELECT response_id, pos, app_id, {_TITLE} AS title, {_MIN} AS min_installs, {_SCORE} AS score,
       make_timestamp({_UPD} * 1000000) AS updated, {_SHOTS_VALUE} AS screenshots,
       list_filter(['1.2.0.0', '1.2.13.1', '1.2.51.0.1', '1.2.145.0.1.0', '1.2.78.0.#.3.2'],
                   lambda p, i: [{_TITLE_BAD} OR {_missing_sql("1.2.0.0")}, {_MIN_BAD}, {_SCORE_BAD},
                                 {_UPD_BAD} OR {_missing_sql("1.2.145.0.1.0")}, {_SHOTS_BAD}][i]) AS bad_paths
FROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'
"""

_SP = "$[1][2][137][9]"

PLAY_SECURITY_PRACTICES_SQL = f"""
WITH {_ENVELOPES},
sp AS (SELECT response_id, pos AS envelope_pos, app_id, payload, json_type(payload, '{_SP}') AS t,
              coalesce(json_type(payload, '{_SP}[1]') = 'VARCHAR'
                       AND payload ->> '{_SP}[1]' = 'Security practices', false) AS titled
       FROM env WHERE slot = 2 AND payload <> '' AND kind = 'play_app')
SELECT response_id, envelope_pos, app_id,
       CASE WHEN t IS NULL THEN CAST([] AS VARCHAR[])
            WHEN titled THEN nullif(list_transform(json_extract(payload, '{_SP}[2][*][1]'),
                 lambda v: CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' WHEN json_type(v) = 'NULL' THEN ''
                                ELSE CAST(v AS VARCHAR) END), CAST([] AS VARCHAR[])) END AS practices,
       NOT (t IS NULL OR titled) AS error
FROM sp
"""

_DEV, _ = _str_sql("1.2.68.1.4.2")

DEVELOPER_IDS_SQL = f"""
WITH {_ENVELOPES},
u AS (SELECT response_id, pos, {_DEV} AS url FROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'),
dv AS (SELECT response_id, pos, url, CASE
         WHEN starts_with(url, '/store/apps/developer?id=') THEN substr(url, 26)
         WHEN regexp_full_match(url, '/store/apps/dev(\\?[^#]*)?(#.*)?')
           THEN nullif(url_decode(replace(regexp_extract('&' || regexp_extract(url, '^/store/apps/dev\\?([^#]*)', 1),
                                                         '&id=([^&]*)', 1), '+', ' ')), '') END AS developer_id
       FROM u)
SELECT response_id, pos, url, developer_id, developer_id IS NULL AS error FROM dv
"""

_NO_PAIRS = "CAST([] AS STRUCT(g VARCHAR, p VARCHAR)[])"
_NO_JSON = "CAST([] AS JSON[])"


def _name_sql(x: str, path: str) -> str:
    return f"CASE WHEN json_type({x}, '{path}') = 'VARCHAR' THEN {x} ->> '{path}' ELSE '' END"


PLAY_PERMISSIONS_SQL = f"""
WITH {_ENVELOPES},
pe AS (SELECT response_id, pos AS envelope_pos, app_id, json_extract(payload, '$[1][2][74][2]') AS v
       FROM env WHERE slot = 0 AND payload <> '' AND kind = 'play_app'),
se AS (SELECT response_id, envelope_pos, app_id,
              CASE WHEN v IS NULL OR json_type(v) = 'NULL' THEN {_NO_JSON}
                   WHEN json_type(v) = 'ARRAY' THEN json_extract(v, '$[*]') END AS secs FROM pe),
en AS (SELECT response_id, envelope_pos, app_id, secs IS NULL AS top_bad,
              flatten(list_transform(coalesce(secs, {_NO_JSON}), lambda s: CASE
                  WHEN json_type(s) = 'NULL' THEN {_NO_JSON}
                  WHEN json_type(s) = 'ARRAY' THEN json_extract(s, '$[*]') ELSE [s] END)) AS entries FROM se),
ch AS (SELECT response_id, envelope_pos, app_id,
              top_bad OR NOT coalesce(list_bool_and(list_transform(entries, lambda e:
                  json_type(e) = 'ARRAY' AND json_array_length(e) IN (0, 2, 4))), true) AS bad,
              flatten(list_transform(entries, lambda e: CASE
                  WHEN json_type(e) = 'ARRAY' AND json_array_length(e) = 4 THEN
                      list_transform(CASE WHEN json_type(e, '$[2]') = 'ARRAY' THEN json_extract(e, '$[2][*]')
                                          ELSE {_NO_JSON} END,
                                     lambda it: {{'g': {_name_sql('e', '$[0]')}, 'p': {_name_sql('it', '$[1]')}}})
                  WHEN json_type(e) = 'ARRAY' AND json_array_length(e) = 2 THEN
                      [{{'g': 'Other', 'p': {_name_sql('e', '$[1]')}}}]
                  ELSE {_NO_PAIRS} END)) AS pairs FROM en),
un AS (SELECT response_id, envelope_pos, app_id, CAST(generate_subscripts(pairs, 1) - 1 AS INTEGER) AS pos, unnest(pairs) AS pr
       FROM ch WHERE NOT bad)
SELECT response_id, envelope_pos, app_id, pos, pr.g AS "group", pr.p AS permission, false AS error FROM un
UNION ALL
SELECT response_id, envelope_pos, app_id, NULL, NULL, NULL, true FROM ch WHERE bad
"""


def _opt_types(x: str, path: str, types: str) -> str:
    return f"coalesce(json_type({x}, '{path}'), 'NULL') IN ('NULL', {types})"


_INT_TYPES = "'BIGINT', 'UBIGINT'"
_ITEM_OK = " AND ".join([
    "json_type(x, '$[0][0]') = 'VARCHAR'", "json_type(x, '$[3]') = 'VARCHAR'", "json_type(x, '$[14]') = 'VARCHAR'",
    _opt_types("x", "$[4][1]", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
    _opt_types("x", "$[4][0]", "'VARCHAR'"),
    f"({_opt_types('x', '$[8][1][0][0]', _INT_TYPES)} OR "
    "(json_type(x, '$[8][1][0][0]') = 'DOUBLE' AND CAST(json_extract(x, '$[8][1][0][0]') AS DOUBLE) = "
    "floor(CAST(json_extract(x, '$[8][1][0][0]') AS DOUBLE))))",
    _opt_types("x", "$[8][1][0][1]", "'VARCHAR'"),
])


def _opt_sql(x: str, path: str, types: tuple[str, ...], cast: str) -> str:
    allowed = ", ".join(f"'{t}'" for t in types)
    return f"CASE WHEN json_type({x}, '{path}') IN ({allowed}) THEN CAST(json_extract({x}, '{path}') AS {cast}) END"


PLAY_SIMILAR_SQL = f"""
WITH {_ENVELOPES},
s0 AS (SELECT response_id, pos AS envelope_pos, app_id, payload, json_type(payload, '$[1][1][1][21][0]') AS t
       FROM env WHERE slot = 1 AND payload <> '' AND kind = 'play_app'),
s1 AS (SELECT response_id, envelope_pos, app_id, t,
              CASE WHEN t = 'ARRAY' THEN json_extract(payload, '$[1][1][1][21][0][*]') END AS items
       FROM s0 WHERE t IS NOT NULL AND t <> 'NULL'),
s2 AS (SELECT *, t <> 'ARRAY' OR NOT coalesce(list_bool_and(list_transform(items, lambda x: {_ITEM_OK})), true) AS bad
       FROM s1),
un AS (SELECT response_id, envelope_pos, app_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS x
       FROM s2 WHERE NOT bad)
SELECT response_id, envelope_pos, app_id, pos, replace(x ->> '$[0][0]', chr(0), '') AS similar_id,
       replace(x ->> '$[3]', chr(0), '') AS title, replace(x ->> '$[14]', chr(0), '') AS developer,
       {_opt_sql('x', '$[4][1]', ('BIGINT', 'UBIGINT', 'DOUBLE'), 'DOUBLE')} AS score,
       CASE WHEN json_type(x, '$[4][0]') = 'VARCHAR' THEN replace(x ->> '$[4][0]', chr(0), '') END AS score_text,
       {_opt_sql('x', '$[8][1][0][0]', ('BIGINT', 'UBIGINT', 'DOUBLE'), 'DOUBLE')} / 1000000.0 AS price,
       CASE WHEN json_type(x, '$[8][1][0][1]') = 'VARCHAR' THEN replace(x ->> '$[8][1][0][1]', chr(0), '') END AS currency,
       false AS error
FROM un
UNION ALL
SELECT response_id, envelope_pos, app_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, true FROM s2 WHERE bad
"""

_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_TYPE_OK = ("json_type(t) = 'ARRAY' AND json_array_length(t) = 3 AND json_type(t, '$[0]') IN ('NULL', 'VARCHAR') "
            "AND json_type(t, '$[1]') IN ('NULL', 'BOOLEAN') AND json_type(t, '$[2]') IN ('NULL', 'VARCHAR')")
_CAT_OK = ("json_type(c) = 'ARRAY' AND json_array_length(c) = 5 AND json_type(c, '$[0]') = 'ARRAY' "
           "AND json_array_length(c, '$[0]') = 3 AND json_type(c, '$[0][1]') IN ('NULL', 'VARCHAR') "
           "AND json_type(c, '$[4]') IN ('NULL', 'ARRAY') "
           f"AND coalesce(list_bool_and(list_transform(coalesce(json_extract(c, '$[4][*]'), {_NO_JSON}), "
           f"lambda t: {_TYPE_OK})), true)")


def _section_rows_sql(section: str, cats: str) -> str:
    row = ("{'section': '" + section + "', 'cat_pos': CAST(i - 1 AS INTEGER), "
           "'category': coalesce(c ->> '$[0][1]', ''), 'type_pos': CAST(j - 1 AS INTEGER), "
           "'data_type': coalesce(t ->> '$[0]', ''), 'optional': coalesce(CAST(json_extract(t, '$[1]') AS BOOLEAN), false), "
           "'purposes': coalesce(t ->> '$[2]', '')}")
    return (f"flatten(list_transform({cats}, lambda c, i: list_transform("
            f"coalesce(json_extract(c, '$[4][*]'), {_NO_JSON}), lambda t, j: {row})))")


def _cats_sql(path: str) -> str:
    t = f"json_type(root, '{path}')"
    return f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN {_NO_JSON} WHEN {t} = 'ARRAY' THEN json_extract(root, '{path}[*]') END"


PLAY_DATA_SAFETY_SQL = f"""
WITH {_ENVELOPES},
d0 AS (SELECT response_id, pos AS envelope_pos, app_id, json_extract(payload, '$[1][2][137][4]') AS root
       FROM env WHERE slot = 2 AND payload <> '' AND kind = 'play_app'),
d1 AS (SELECT response_id, envelope_pos, app_id, root,
              root IS NULL OR json_type(root) = 'NULL' AS absent,
              {_TRIM.format(x="CASE WHEN json_type(root, '$[0][1]') = 'VARCHAR' THEN root ->> '$[0][1]' ELSE '' END")}
                AS share_title,
              CASE WHEN json_type(root, '$[1][1]') = 'VARCHAR' THEN root ->> '$[1][1]' ELSE '' END AS collect_title,
              {_cats_sql('$[0][0]')} AS sharing, {_cats_sql('$[1][0]')} AS collection FROM d0),
d2 AS (SELECT *, NOT absent AND NOT (
                 share_title IN ('Data shared', 'No data shared with third parties')
                 AND collect_title IN ('Data collected', 'No data collected')
                 AND sharing IS NOT NULL AND collection IS NOT NULL
                 AND coalesce(list_bool_and(list_transform(sharing, lambda c: {_CAT_OK})), true)
                 AND coalesce(list_bool_and(list_transform(collection, lambda c: {_CAT_OK})), true)) AS bad FROM d1),
un AS (SELECT response_id, envelope_pos, app_id,
              unnest(list_concat({_section_rows_sql('sharing', 'sharing')},
                                 {_section_rows_sql('collection', 'collection')})) AS r
       FROM d2 WHERE NOT absent AND NOT bad)
SELECT response_id, envelope_pos, app_id, r.section, r.cat_pos, r.category, r.type_pos, r.data_type, r.optional, r.purposes,
       false AS error FROM un
UNION ALL
SELECT response_id, envelope_pos, app_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, bad FROM d2 WHERE absent OR bad
"""
