"""Settling captures: assembled Play records, attempt outcomes and scrape rounds.

A Play app response is settled from its three slot results inside its own
row: the last result of each slot gives its piece of the record, and the
first failure in response order, if any, gives the status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions.html import html_to_text
from appsift.functions.ids import is_valid_play_id
from appsift.operators import apple as A
from appsift.operators import play as P
from appsift.operators.responses import computed_once, parsed_entries, play_body_value, status_expr

SLOT_DETAILS, SLOT_SIMILAR, SLOT_DATA_SAFETY = 0, 1, 2


#: What a slot's result is called where it fails.
SLOT_NAMES = {SLOT_DETAILS: "details", SLOT_SIMILAR: "similar", SLOT_DATA_SAFETY: "data_safety"}


def _failure(entry: Column, status: Column | str, source: Column | str, message: Column | None = None) -> Column:
    return F.struct(
        entry["pos"].alias("pos"), (F.lit(status) if isinstance(status, str) else status).alias("status"),
        (F.lit(source) if isinstance(source, str) else source).alias("source"),
        (F.lit(None).cast("string") if message is None else message).alias("message"))


def _content(v: Column, slot: int) -> Column:
    """All that a record takes from the payload of a known slot, and whether it can be read."""
    if slot == SLOT_DETAILS:
        details, errors = P.details_columns(v)
        return F.struct(*[c.alias(name) for name, c in details.items() if name != "description"], errors.alias("errors"))
    if slot == SLOT_SIMILAR:
        similar, ok = P.similar_items(v)
        return F.struct(similar.alias("similar"), ok.alias("ok"))
    safety, (practices, practices_ok) = P.data_safety_sections(v), P.security_practices(v)
    return F.struct(*[safety[name].alias(name) for name in ("present", "collection", "sharing")],
                    practices.alias("security_practices"), (safety["ok"] & practices_ok).alias("ok"))


def _entry_failure(entry: Column, slot: int, content: Column) -> Column:
    """How the entry's result for a known slot fails, or NULL; also NULL for no entry."""
    source: Column | str = SLOT_NAMES[slot]
    message = None
    if slot == SLOT_DETAILS:
        ok, message = F.size(content["errors"]) == 0, F.array_join(content["errors"], "; ")
    else:
        ok = content["ok"]
    if slot == SLOT_SIMILAR:
        source = F.when(content["similar"].isNull(), F.lit("similar_list")).otherwise(F.lit("similar"))
    return F.when(entry["payload"] == "", _failure(entry, "not_found", SLOT_NAMES[slot])).when(
        entry["pos"].isNotNull() & ~ok, _failure(entry, "error", source, message))


def assemble_play_apps(responses: DataFrame) -> DataFrame:
    """One row per distinct play_app response: its status and, when scraped, its full record.

    ``status`` is ``scraped``, ``not_found``, ``error`` (a field error; see
    ``error_source``), ``invalid`` (bad envelope, unknown or missing slot),
    ``rate_limited`` or ``network_error``.
    """
    return assembled_captures(responses).dropDuplicates(["response_id"])


def assembled_captures(responses: DataFrame) -> DataFrame:
    """``assemble_play_apps`` for every captured row, copies included.

    All of a response's results are combined inside its row, so this is a
    plain projection: it shuffles nothing and works on streams too.
    """
    parsed = responses.filter(F.col("kind") == "play_app").select(
        "response_id", "request_id", F.get(F.col("app_ids"), 0).alias("app_id"), "country", "language", "fetched_at",
        "kind", "http_status", "body", play_body_value(F.col("body")).alias("_body_v"))
    body_status = status_expr(F.col("kind"), F.col("http_status"), F.col("body"), F.col("_body_v"))
    keep = ["response_id", "request_id", "app_id", "country", "language", "fetched_at"]
    found = parsed.select(*keep, body_status.alias("_body"), F.when(body_status == "ok", parsed_entries(F.col("_body_v"))).alias("_all"))

    def last(slot: int) -> Column:
        return F.try_element_at(F.filter("_all", lambda e: e["slot"] == slot), F.lit(-1))

    slots = found.select(*keep, "_body", "_all", *[last(slot).alias(f"_{name}") for slot, name in SLOT_NAMES.items()])
    # Both the status and the record need what the payloads hold.
    slots = computed_once(slots.select("*", *[
        _content(F.col(f"_{name}.payload_v"), slot).alias(f"_{name}_content") for slot, name in SLOT_NAMES.items()]))

    # The last result of a slot counts, but any earlier failure decides the status. Repeated and
    # unknown slots are rare, so only they are checked one by one.
    def other_failure(e: Column) -> Column:
        known = F.lit(None).cast("struct<pos:int,status:string,source:string,message:string>")
        for slot in SLOT_NAMES:
            known = F.when(e["slot"] == slot, _entry_failure(e, slot, _content(e["payload_v"], slot))).otherwise(known)
        return F.when(~e["slot"].isin(*SLOT_NAMES), _failure(e, "invalid", "slot")).otherwise(known)

    others = F.filter("_all", lambda e: ~F.coalesce(
        e["pos"].isin(*[F.col(f"_{name}.pos") for name in SLOT_NAMES.values()]), F.lit(False)))
    failures = F.array_compact(F.concat(
        F.transform(others, other_failure),
        F.array(*[_entry_failure(F.col(f"_{name}"), slot, F.col(f"_{name}_content")) for slot, name in SLOT_NAMES.items()])))
    unusable = (F.size("_all") == 0) | F.exists("_all", lambda e: e["bad"])
    first_failure = F.when(F.col("_body") != "ok", F.struct(
        F.lit(0).alias("pos"), F.col("_body").alias("status"), F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("message"))
    ).when(unusable, F.struct(
        F.lit(0).alias("pos"), F.lit("invalid").alias("status"), F.lit("envelope").alias("source"), F.lit(None).cast("string").alias("message"))
    ).otherwise(F.array_min(failures))
    checked = slots.withColumn("_fail", first_failure)
    complete = F.col("_details").isNotNull() & F.col("_similar").isNotNull()
    status = F.coalesce(F.col("_fail.status"), F.when(complete, F.lit("scraped")).otherwise(F.lit("invalid")))

    details, safety = F.col("_details_content"), F.col("_data_safety_content")
    # Descriptions are stored as text.
    description = html_to_text(F.when(F.col("status") == "scraped", details["description_html"]))
    record = F.struct(
        "app_id", "country", "language", *[(description if c == "description" else details[c]).alias(c) for c in P.DETAIL_COLUMNS],
        F.col("_similar_content.similar").alias("similar"),
        F.when(safety["present"], F.struct(*[safety[c].alias(c) for c in ("collection", "sharing", "security_practices")])).alias("data_safety"))
    return checked.withColumn("status", status).select(
        *keep, "status", F.col("_fail.source").alias("error_source"), F.col("_fail.message").alias("error"),
        F.when(F.col("status") == "scraped", record).alias("record"))


def listing_captures(responses: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """The last details result of each Play response, copies included, parsed inside its row.

    ``body`` is the response's status and ``payload`` the result's text (empty:
    not found; null: none, or an unusable envelope).  ``unreadable`` tells whether
    any field of the record fails.  ``more`` names details columns to add.
    """
    keep = ["response_id", "request_id", "app_id", "country", "fetched_at"]
    parsed = responses.select(
        "response_id", "request_id", F.get(F.col("app_ids"), 0).alias("app_id"), "country", "fetched_at", "kind", "http_status",
        "body", play_body_value(F.col("body")).alias("_body_v"))
    status = status_expr(F.col("kind"), F.col("http_status"), F.col("body"), F.col("_body_v"))
    found = parsed.select(*keep, status.alias("_status"), F.when(status == "ok", parsed_entries(F.col("_body_v"))).alias("_all"))
    usable = ~F.exists("_all", lambda e: e["bad"])
    found = found.select(*keep, "_status", F.when(usable, F.try_element_at(
        F.filter("_all", lambda e: e["slot"] == SLOT_DETAILS), F.lit(-1))).alias("_e"))
    details, errors = P.details_columns(F.col("_e.payload_v"))
    prices = P.price_columns(F.col("_e.payload_v"))
    return computed_once(found.select(
        *keep, F.col("_status").alias("body"), "_e.payload", (F.size(errors) > 0).alias("unreadable"),
        details["available"].alias("available"), *[prices[c].alias(c) for c in ("currency", "price", "original_price")],
        *[details[c].alias(c) for c in more]))


def foreign_captures(responses: DataFrame) -> DataFrame:
    """Per foreign price capture, copies included: how it ends the attempt (``outcome``, ``cause``), and its price.

    A network failure, a rate-limit page or any unreadable field of the
    listing is retried; a bad envelope or an available listing without a
    currency is fatal; not found or unavailable is fine.  The price columns
    are null unless the app is available.
    """
    from appsift.operators.prices import PRICE_COUNTRIES

    found = listing_captures(responses.filter((F.col("kind") == "play_price") & F.col("country").isin(*PRICE_COUNTRIES)))
    keep = ["response_id", "request_id", "app_id", "country", "fetched_at"]
    cause = (
        F.when(F.col("body") != "ok", F.col("body"))
        .when(F.col("payload").isNull(), F.lit("bad_envelope"))
        .when(F.col("payload") == "", F.lit("not_found"))
        .when(F.col("unreadable"), F.lit("field_error"))
        .when(~F.col("available"), F.lit("unavailable"))
        .when(F.col("currency").isNull(), F.lit("no_currency"))
        .otherwise(F.lit("ok")))
    outcome = (F.when(F.col("cause").isin("network_error", "rate_limited", "field_error"), F.lit("retry"))
               .when(F.col("cause").isin("invalid", "bad_envelope", "no_currency"), F.lit("fatal")).otherwise(F.lit("scraped")))
    return found.withColumn("cause", cause).select(
        *keep, "cause", outcome.alias("outcome"),
        *[F.when(F.col("cause") == "ok", F.col(c)).alias(c) for c in ("currency", "price", "original_price")])


def price_attempts(responses: DataFrame) -> DataFrame:
    """Per request: how its foreign price captures end the attempt (see ``foreign_captures``).

    A country's latest capture decides it.  A request missing a country is
    retried.  ``_price_outcome`` is the worst over the eight countries (fatal
    over retry over scraped).
    """
    from appsift.operators import prices as PR

    latest = foreign_captures(responses).groupBy("request_id", "country").agg(
        F.max_by(F.struct(F.col("outcome").alias("o"), F.concat(F.lit("price:"), "country", F.lit(":"), "cause").alias("r")),
                 "response_id").alias("_c"))
    rank = F.when(F.col("_c.o") == "fatal", 2).when(F.col("_c.o") == "retry", 1).otherwise(0)
    return latest.groupBy("request_id").agg(
        F.max_by("_c", rank).alias("_w"), F.count("*").alias("_n")
    ).select(
        "request_id",
        F.when(F.col("_n") < len(PR.PRICE_COUNTRIES), F.when(F.col("_w.o") == "fatal", F.lit("fatal")).otherwise(F.lit("retry")))
        .otherwise(F.col("_w.o")).alias("_price_outcome"),
        F.when((F.col("_n") < len(PR.PRICE_COUNTRIES)) & (F.col("_w.o") != "fatal"), F.lit("price:missing"))
        .otherwise(F.col("_w.r")).alias("_price_reason"),
    )


def play_outcome(status: Column, source: Column) -> Column:
    """Map an assembled status to the crawl's handling of the attempt."""
    return (
        F.when(status == "scraped", F.lit("scraped"))
        .when(status == "not_found", F.lit("not_found"))
        .when(status.isin("rate_limited", "network_error"), F.lit("retry"))
        .when((status == "error") & source.isin("details", "similar"), F.lit("retry"))
        .otherwise(F.lit("fatal"))
    )


def is_paid_record() -> Column:
    return (F.coalesce(F.col("record.price"), F.lit(0.0)) > 0) | (F.coalesce(F.col("record.original_price"), F.lit(0.0)) > 0)


def lacks_currency() -> Column:
    """A paid, available listing must name its currency."""
    return F.coalesce(is_paid_record() & F.col("record.available") & F.col("record.currency").isNull(), F.lit(False))


def route_outcomes(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Every capture attempt sorted into scraped, not_found, retry or fatal.

    Play: one row per app response.  Apple: one row per requested app of
    each lookup/privacy request; a half that failed decides for all its apps
    (a rate-limited privacy call or a network failure is retried, a
    rate-limited lookup or any other bad status or body is fatal), and a
    request still missing a half is left to retry.

    With ``strict`` the job fails at the first fatal outcome.
    """
    assembled = assemble_play_apps(responses)
    base_outcome = play_outcome(F.col("status"), F.col("error_source"))
    needs_prices = (base_outcome == "scraped") & is_paid_record()
    price_outcome = F.coalesce(F.col("_price_outcome"), F.lit("retry"))
    prices = price_attempts(responses)
    play = assembled.join(prices, "request_id", "left").select(
        F.lit("play").alias("store"), "response_id", "request_id", "app_id",
        F.when(needs_prices & lacks_currency(), F.lit("fatal")).when(needs_prices, price_outcome)
        .otherwise(base_outcome).alias("outcome"),
        F.when(needs_prices & lacks_currency(), F.lit("no_currency"))
        .when(needs_prices & (price_outcome != "scraped"), F.coalesce(F.col("_price_reason"), F.lit("price:missing")))
        .otherwise(F.coalesce(F.col("error_source"), F.col("status"))).alias("reason"))

    halves = A.response_summaries(responses)
    lookup_fatal = (F.col("kind") == "apple_lookup") & (F.col("http_status") == 429)
    half_outcome = (
        F.when(F.col("http_status").isNull(), F.lit("retry"))
        .when(lookup_fatal, F.lit("fatal"))
        .when(F.col("http_status") == 429, F.lit("retry"))
        .when(~F.coalesce(F.col("good"), F.lit(False)), F.lit("fatal"))
        .otherwise(F.lit("ok"))
    )
    reason = (F.when(F.col("http_status").isNull(), F.lit("network_error"))
              .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .otherwise(F.lit("bad_body")))
    rank = F.when(F.col("_o") == "fatal", 2).when(F.col("_o") == "retry", 1).otherwise(0)
    per_request = (
        halves.withColumn("_o", half_outcome).withColumn("_reason", F.concat_ws(":", "kind", reason))
        .groupBy("request_id")
        .agg(F.max_by(F.struct("_o", "_reason"), rank).alias("_worst"),
             F.count_if(F.col("kind") == "apple_lookup").alias("_n_lookup"),
             F.count_if(F.col("kind") == "apple_privacy").alias("_n_privacy"),
             F.min_by("response_id", F.when(F.col("kind") == "apple_lookup", F.col("response_id"))).alias("response_id"),
             F.first("requested").alias("requested"))
    )
    pairs = A.request_outcomes(A.pairs_from_summaries(halves)).select("request_id", "app_id", "outcome")
    failing = per_request.filter((F.col("_worst._o") != "ok") | (F.col("_n_lookup") == 0) | (F.col("_n_privacy") == 0))
    apple_failed = failing.select(
        F.lit("apple").alias("store"), "response_id", "request_id",
        F.explode("requested").alias("_id"),
        F.when(F.col("_worst._o") != "ok", F.col("_worst._o")).otherwise(F.lit("retry")).alias("outcome"),
        F.when(F.col("_worst._o") != "ok", F.col("_worst._reason")).otherwise(F.lit("missing_half")).alias("reason"),
    ).select("store", "response_id", "request_id", F.col("_id").cast("string").alias("app_id"), "outcome", "reason")
    apple_good = pairs.join(per_request.select("request_id", "response_id"), "request_id").select(
        F.lit("apple").alias("store"), "response_id", "request_id", F.col("app_id").cast("string").alias("app_id"),
        "outcome", F.col("outcome").alias("reason"))
    routed = play.unionByName(apple_failed).unionByName(apple_good)
    if strict:
        failure = F.raise_error(F.concat(F.lit("fatal outcome: "), F.concat_ws(" ", "store", "app_id", "reason")))
        routed = routed.withColumn("outcome", F.when(F.col("outcome") == "fatal", failure.cast("string")).otherwise(F.col("outcome")))
    return routed


# ---------------------------------------------------------------- Play round


def play_round(responses: DataFrame, documents: DataFrame, tombstones: DataFrame,
               country_prices: DataFrame) -> DataFrame:
    """Per unsettled captured Play app: its settlement in this round.

    The earliest settling capture wins, by ``(fetched_at, response_id)``.  A
    paid app settles as scraped only when its request's per-country prices
    are complete; otherwise the attempt is retried, or is
    fatal when a country's capture cannot be used (see ``price_attempts``).
    """
    assembled = assemble_play_apps(responses).filter(F.col("app_id").isNotNull())
    needs_prices = (F.col("status") == "scraped") & is_paid_record()
    available = F.coalesce(F.col("record.available"), F.lit(False))
    # Complete price rows exist only for apps that are available in the primary country.
    priced = F.coalesce(F.col("_price_outcome") == "scraped", F.lit(False)) & (~available | F.col("_priced").isNotNull())
    complete = country_prices.select("request_id").distinct().withColumn("_priced", F.lit(True))
    price_outcome = price_attempts(responses).select("request_id", "_price_outcome")
    held_back = F.coalesce(F.when(F.col("_price_outcome") != "scraped", F.col("_price_outcome")), F.lit("retry"))
    flagged = assembled.join(complete, "request_id", "left").join(price_outcome, "request_id", "left").withColumn(
        "outcome", F.when(needs_prices & lacks_currency(), F.lit("fatal")).when(needs_prices & ~priced, held_back)
        .otherwise(play_outcome(F.col("status"), F.col("error_source"))))
    settles = F.col("outcome").isin("scraped", "not_found")
    order = F.when(settles, F.struct("fetched_at", "response_id"))
    last = F.struct("fetched_at", "response_id")
    fields = F.struct("outcome", "response_id", "request_id", "fetched_at", "record")
    # Reduce to one row per app first (partial aggregation absorbs a hot app's
    # many captures), then drop apps that are already settled.
    per_app = flagged.groupBy("app_id").agg(
        F.coalesce(F.min_by(fields, order), F.max_by(fields, last)).alias("_s"))
    return (per_app.join(documents.select("app_id"), "app_id", "left_anti")
            .join(tombstones.select("app_id"), "app_id", "left_anti")
            .select("app_id", "_s.*"))


def play_documents_from(settled: DataFrame) -> DataFrame:
    """Stored-document rows (app_id, scraped_when, data) of the scraped apps of a round."""
    return settled.filter(F.col("outcome") == "scraped").select(
        "app_id", F.unix_timestamp("fetched_at").alias("scraped_when"),
        F.to_json(F.col("record"), {"ignoreNullFields": "false"}).alias("data"))


def discovered_play_ids(settled: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new, rejected): IDs of settled apps and their neighbours not yet known; invalid neighbours set aside."""
    own = settled.filter(F.col("outcome").isin("scraped", "not_found")).select("app_id")
    neighbours = settled.filter(F.col("outcome") == "scraped").select(
        F.col("app_id").alias("listed_by"), F.explode("record.similar.app_id").alias("app_id"))
    valid = F.coalesce(is_valid_play_id(F.col("app_id")), F.lit(False))
    cands = own.unionByName(neighbours.filter(valid).select("app_id")).distinct()
    return cands.join(known.select("app_id").distinct(), "app_id", "left_anti"), neighbours.filter(~valid)


# --------------------------------------------------------------- Apple round


def apple_round(responses: DataFrame, documents: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Per requested, unsettled Apple ID: scraped, not_found or pending, from its earliest good request."""
    pairs = A.request_pairs(responses)
    requested = pairs.select(F.explode("requested").alias("app_id")).filter(F.col("app_id").isNotNull()).distinct()
    outcomes = A.request_outcomes(pairs)
    first = outcomes.groupBy("app_id").agg(
        F.min_by(F.struct("outcome", "request_id"), F.struct("lookup_fetched_at", "lookup_id")).alias("_o"))
    unsettled = (requested.join(documents.select("app_id"), "app_id", "left_anti")
                 .join(tombstones.select("app_id"), "app_id", "left_anti"))
    return unsettled.join(first, "app_id", "left").select(
        "app_id", F.coalesce(F.col("_o.outcome"), F.lit("pending")).alias("outcome"),
        F.col("_o.request_id").alias("request_id"))


def apple_documents_from(responses: DataFrame, settled: DataFrame) -> DataFrame:
    """Stored-document rows for the apps a round scraped: details plus privacy labels, as JSON."""
    bodies = A.apple_bodies(responses, columns=("request_id", "fetched_at"))
    details = A.lookup_records(bodies.filter(F.col("kind") == "apple_lookup"))
    last_details = details.groupBy("request_id", "app_id").agg(
        F.max_by(F.struct(*[c for c in details.columns if c not in ("request_id", "app_id")]), "pos").alias("_d"))
    privacy = (A.privacy_entries(bodies.filter(F.col("kind") == "apple_privacy"))
               .join(bodies.filter(F.col("kind") == "apple_privacy").select("response_id", "request_id").distinct(),
                     "response_id"))
    scraped = settled.filter(F.col("outcome") == "scraped").select("app_id", "request_id")
    joined = (scraped.join(last_details, ["request_id", "app_id"])
              .join(privacy.select("request_id", "app_id", "labels_json"), ["request_id", "app_id"], "left"))
    record = F.struct(F.col("app_id"), *[F.col(f"_d.{c}").alias(c) for c in A.DOCUMENT_COLUMNS if c != "app_id"],
                      A.labels_struct(F.col("labels_json")).alias("privacy_nutrition_labels"))
    return joined.select("app_id", F.unix_timestamp("_d.fetched_at").alias("scraped_when"),
                         F.to_json(record, {"ignoreNullFields": "false"}).alias("data")).dropDuplicates(["app_id"])
