"""Response-level operators: de-duplication, classification, envelopes, quarantine.

A captured response is one row of the ``responses`` table.  Redelivered
captures are exact copies sharing a ``response_id``; they are collapsed
after the columns a job needs have been pruned and its kinds filtered, so
the shuffle carries only what the job reads.

Play responses are batches of RPC results ("envelopes"): the body is the
anti-hijacking prefix ``)]}'`` plus two newlines, then a JSON array of
entries.  An entry ``["wrb.fr", rpc_id, payload, _, _, _, "slot"]`` carries
one result whose payload is itself JSON, encoded as a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions import json as J

PLAY_KINDS = ("play_app", "play_price")
APPLE_API_KINDS = ("apple_lookup", "apple_privacy")

# Body prefixes of the Play batch endpoint.
PLAY_PREFIX = ")]}'\n\n"
RATE_LIMIT_PAGE = "<!DOCTYPE html"


def distinct_responses(responses: DataFrame, kinds: tuple[str, ...] | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """One row per ``response_id``, optionally restricted to some kinds and columns.

    The kind filter and the projection are applied before the de-duplicating
    shuffle, so they reach the Parquet scan.
    """
    df = responses
    if kinds:
        df = df.filter(F.col("kind").isin(*kinds))
    if columns:
        keep = list(dict.fromkeys(["response_id", *columns]))
        df = df.select(*keep)
    return df.dropDuplicates(["response_id"])


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` as it is, by a detour that the optimizer does not look through.

    Without it, long expressions are repeated wherever later steps mention
    their columns, and filters on them are worked out before anything else.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def play_body_value(body: Column) -> Column:
    """The parsed JSON after the Play prefix, or NULL when the prefix is missing or the JSON is bad."""
    return F.when(body.startswith(PLAY_PREFIX), J.parse_strict(F.substr(body, F.lit(len(PLAY_PREFIX) + 1))))


def play_body_ok(body_v: Column) -> Column:
    """The body is one JSON array whose items are all arrays."""
    items = J.as_array(body_v)
    return F.coalesce(items.isNotNull() & F.forall(items, lambda it: J.as_array(it).isNotNull()), F.lit(False))


def status_expr(kind: Column, http_status: Column, body: Column, body_v: Column | None = None) -> Column:
    """ok / rate_limited / network_error / invalid for any kind of response."""
    if body_v is None:
        body_v = play_body_value(body)
    play = kind.isin(*PLAY_KINDS)
    apple_api = kind.isin(*APPLE_API_KINDS)
    return (
        F.when(http_status.isNull(), F.lit("network_error"))
        .when(play & body.startswith(RATE_LIMIT_PAGE), F.lit("rate_limited"))
        .when(play & play_body_ok(body_v), F.lit("ok"))
        .when(play, F.lit("invalid"))
        .when(apple_api & (http_status == 200), F.lit("ok"))
        .when(apple_api & (http_status == 429), F.lit("rate_limited"))
        .when((kind == "apple_genre") & (http_status == 200), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Label each distinct response ``ok``, ``rate_limited``, ``network_error`` or ``invalid``.

    Play responses are judged by their body (a rate-limit page or a well-formed
    envelope array, whatever the HTTP status); Apple ones by HTTP status.
    """
    # The status is computed map-side; only the narrow result is de-duplicated.
    status = status_expr(F.col("kind"), F.col("http_status"), F.col("body"))
    return responses.select("response_id", "kind", status.alias("status")).dropDuplicates(["response_id"])


def _slot_value(x: Column) -> Column:
    text = F.try_variant_get(x, "$", "string")
    return F.when(J.is_string(x) & text.rlike(r"^[+-]?[0-9]+\z"), F.regexp_replace(text, r"^\+", "").try_cast("int"))


def parsed_entries(body_v: Column) -> Column:
    """The RPC entries of a parsed Play body, in order, each with its payload parsed once.

    ``bad`` marks an entry whose slot is no number or whose payload is neither
    null nor JSON in a string; one such entry makes its whole response unusable.
    """
    def entry(items: Column, i: Column) -> Column:
        keep = F.coalesce(
            (F.size(items) == 7) & J.is_string(F.get(items, 0)) & (F.try_variant_get(F.get(items, 0), "$", "string") == F.lit("wrb.fr")),
            F.lit(False),
        )
        raw_payload = F.get(items, 2)
        payload = F.when(F.is_variant_null(raw_payload), F.lit("")).otherwise(
            F.when(J.is_string(raw_payload), F.try_variant_get(raw_payload, "$", "string")))
        rpc_id = F.when(J.is_string(F.get(items, 1)), F.try_variant_get(F.get(items, 1), "$", "string"))
        return F.struct(i.alias("pos"), keep.alias("keep"), rpc_id.alias("rpc_id"), _slot_value(F.get(items, 6)).alias("slot"),
                        payload.alias("payload"))

    def parsed(e: Column) -> Column:
        known = [e[c].alias(c) for c in ("pos", "keep", "rpc_id", "slot", "payload")]
        return F.struct(*known, F.when(e["payload"] != "", J.parse_strict(e["payload"])).alias("payload_v"))

    def checked(e: Column) -> Column:
        bad = e["slot"].isNull() | e["payload"].isNull() | ((e["payload"] != "") & e["payload_v"].isNull())
        return F.struct(*[e[c].alias(c) for c in ("pos", "keep", "rpc_id", "slot", "payload", "payload_v")], bad.alias("bad"))

    # One step after the other, so that each works out its part once.
    entries = F.filter(F.transform(F.transform(J.as_array(body_v), J.as_array), entry), lambda e: e["keep"])
    return F.transform(F.transform(entries, parsed), checked)


def envelope_rows(play_responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode well-formed Play responses into envelopes, keeping the parsed payload.

    ``play_responses`` are distinct Play responses.  Output columns are the
    input's (without ``body``) plus ``pos, rpc_id, slot, payload, payload_v,
    error``.  A response with a bad slot or a non-JSON payload in any kept
    entry gives one row with ``error`` true and the envelope columns NULL.
    ``payload_v`` is the payload parsed once, for the extraction operators.
    ``keep_empty`` gives a response without any envelope such a row too.
    """
    df = play_responses
    if "_body_v" not in df.columns:
        df = df.withColumn("_body_v", play_body_value(F.col("body")))
    # The body is parsed once, into _body_v, and only referenced afterwards.
    ok = F.col("http_status").isNotNull() & ~F.col("body").startswith(RATE_LIMIT_PAGE) & play_body_ok(F.col("_body_v"))
    df = df.filter(ok)

    error_row = F.array(F.struct(
        F.lit(None).cast("int").alias("pos"), F.lit(True).alias("keep"), F.lit(None).cast("string").alias("rpc_id"),
        F.lit(None).cast("int").alias("slot"), F.lit(None).cast("string").alias("payload"),
        F.lit(None).cast("variant").alias("payload_v"), F.lit(True).alias("bad"),
    ))
    unusable = F.exists(F.col("_entries"), lambda s: s["bad"])
    if keep_empty:
        unusable = unusable | (F.size("_entries") == 0)
    chosen = F.when(unusable, error_row).otherwise(F.col("_entries"))
    rest = [c for c in play_responses.columns if c not in ("body", "_body_v")]
    return (
        df.withColumn("_entries", parsed_entries(F.col("_body_v")))
        .select(*rest, F.explode(chosen).alias("_e"))
        .select(
            *rest,
            F.col("_e.pos").alias("pos"), F.col("_e.rpc_id").alias("rpc_id"), F.col("_e.slot").alias("slot"),
            F.col("_e.payload").alias("payload"), F.col("_e.payload_v").alias("payload_v"),
            F.col("_e.bad").alias("error"),
        )
    )


def explode_envelopes(responses: DataFrame) -> DataFrame:
    """Split each well-formed Play response into its RPC envelopes with slots and payload text."""
    df = distinct_responses(responses, kinds=PLAY_KINDS, columns=["http_status", "body"])
    return envelope_rows(df).select("response_id", "pos", "rpc_id", "slot", "payload", "error")


def play_envelopes(responses: DataFrame, kinds: tuple[str, ...] = ("play_app",), slot: int | None = 0,
                   columns: tuple[str, ...] = ("kind", "request_id", "country", "language", "fetched_at"),
                   include_empty: bool = False, distinct: bool = True) -> DataFrame:
    """Good envelopes with a non-empty payload of the given kinds and slot.

    Adds ``app_id`` (the first requested ID).  These are the rows every
    extraction operator starts from; ``include_empty`` keeps empty payloads,
    which mean "not found".  With ``distinct=False`` copies of a response are
    kept, for callers that collapse them after extraction, when the rows are
    narrow (copies are exact, so their extracted rows are identical).
    """
    cols = ["http_status", "body", "app_ids", *columns]
    if distinct:
        df = distinct_responses(responses, kinds=kinds, columns=cols)
    else:
        df = responses.filter(F.col("kind").isin(*kinds)).select("response_id", *dict.fromkeys(cols))
    env = envelope_rows(df).filter(~F.col("error"))
    if not include_empty:
        env = env.filter(F.col("payload") != "")
    if slot is not None:
        env = env.filter(F.col("slot") == slot)
    return env.withColumn("app_id", F.get(F.col("app_ids"), 0)).drop("app_ids", "http_status")


def _bad_json(body: Column) -> Column:
    return J.parse_strict(body).isNull()


def quarantine_reason(kind: Column, http_status: Column, body: Column, envelope_error: Column) -> Column:
    play = kind.isin(*PLAY_KINDS)
    apple_api = kind.isin(*APPLE_API_KINDS)
    listing = kind == "apple_genre"
    return (
        F.when(http_status.isNull(), F.lit("network"))
        .when(play & body.startswith(RATE_LIMIT_PAGE), F.lit("rate_limited"))
        .when(apple_api & (http_status == 429), F.lit("rate_limited"))
        .when((apple_api | listing) & (http_status != 200), F.lit("http_status"))
        .when(play & envelope_error, F.lit("bad_envelope"))
        .when(apple_api & _bad_json(body), F.lit("bad_json"))
    )


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Rows of ``df`` (responses, any copies already removed) that are unusable, with their reason."""
    play = F.col("kind").isin(*PLAY_KINDS)
    df = df.withColumn("_body_v", F.when(play, play_body_value(F.col("body"))))
    body_v = F.col("_body_v")
    not_ok = ~play_body_ok(body_v)
    # A well-formed body still fails when an entry has a bad slot or payload.
    env_bad = F.coalesce(not_ok | F.exists(
        F.filter(J.as_array(body_v), lambda e: _keep_entry(e)),
        lambda e: _entry_bad(e)), F.lit(True))
    reason = quarantine_reason(F.col("kind"), F.col("http_status"), F.col("body"), F.when(play, env_bad))
    return (
        df.select("response_id", "kind", reason.alias("reason"), "fetched_at")
        .filter(F.col("reason").isNotNull())
    )


def quarantine_responses(responses: DataFrame) -> DataFrame:
    """Unusable responses with the first reason that holds; usable ones give no row."""
    rows = quarantine_rows(responses.select("response_id", "kind", "http_status", "body", "fetched_at"))
    return rows.dropDuplicates(["response_id"])


def _keep_entry(e: Column) -> Column:
    items = J.as_array(e)
    return F.coalesce(
        (F.size(items) == 7) & J.is_string(F.get(items, 0)) & (F.try_variant_get(F.get(items, 0), "$", "string") == F.lit("wrb.fr")),
        F.lit(False),
    )


def _entry_bad(e: Column) -> Column:
    items = J.as_array(e)
    raw_payload = F.get(items, 2)
    payload = F.when(F.is_variant_null(raw_payload), F.lit("")).otherwise(
        F.when(J.is_string(raw_payload), F.try_variant_get(raw_payload, "$", "string")))
    return _slot_value(F.get(items, 6)).isNull() | payload.isNull() | ((payload != "") & J.parse_strict(payload).isNull())
