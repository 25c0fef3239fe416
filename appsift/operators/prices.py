"""Per-country prices of paid Play apps.

A paid app is priced in the primary country (``us``) by its own capture and
in eight more countries by separate single-result captures that share the
app capture's ``request_id``.  Everything is computed from narrow per-capture
rows (price fields only); grouping keys are ``request_id`` (at most nine
rows each) or ``(app_id, country)`` with partial aggregation, so a popular
app with many captures does not create a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appsift.functions.json import epoch_to_ntz, get_string
from appsift.operators.play import flag_columns, price_columns
from appsift.operators.responses import classify_responses, play_envelopes
from appsift.operators.frontier import first_documents, global_rank
from appsift.sources.documents import play_record

# The primary country and the eight foreign countries each paid app is priced in.
PRIMARY_COUNTRY = "us"
PRICE_COUNTRIES = ["gb", "de", "fr", "it", "ru", "jp", "in", "br"]


def is_paid(price: Column, original_price: Column) -> Column:
    """Paid now, or normally paid and free during a sale."""
    return (price > 0) | (F.coalesce(original_price, F.lit(0.0)) > 0)


def paid_apps(documents: DataFrame) -> DataFrame:
    """Stored apps (earliest row per app) that are paid, with their stored prices."""
    rec = play_record(F.col("data"), "price double, original_price double, currency string")
    first = first_documents(documents, {"price": rec["price"], "original_price": rec["original_price"],
                                        "currency": rec["currency"]})
    return first.filter(is_paid(F.col("price"), F.col("original_price")))


def price_requests(paid: DataFrame) -> DataFrame:
    """Each paid app fanned out to the eight foreign countries (a fixed-size explode, no join)."""
    return paid.select("app_id", F.explode(F.array(*[F.lit(c) for c in PRICE_COUNTRIES])).alias("country"))


def capture_rows(responses: DataFrame) -> DataFrame:
    """Slot-0 details captures of app and price responses, reduced to their price fields.

    One row per capture (last slot-0 envelope of the response), with
    ``found`` false for an empty payload and ``error`` when a price or flag
    field has the wrong type.
    """
    # Copies of a response are collapsed by the per-response aggregation below,
    # after extraction, so only narrow price fields are shuffled.
    env = play_envelopes(responses, kinds=("play_app", "play_price"), include_empty=True,
                         columns=("kind", "request_id", "country", "fetched_at"), distinct=False)
    v = F.col("payload_v")
    p = price_columns(v)
    f = flag_columns(v)
    title = get_string(v, "1.2.0.0")
    found = F.col("payload") != ""
    row = env.select(
        "response_id", "pos", "kind", "request_id", "country", "fetched_at", "app_id",
        found.alias("found"),
        F.when(found, p["price"]).alias("price"), F.when(found, p["original_price"]).alias("original_price"),
        F.when(found, p["currency"]).alias("currency"), F.when(found, f["available"]).alias("available"),
        F.when(found, title.value).alias("title"),
        F.coalesce(found & p["error"], F.lit(False)).alias("price_error"),
        F.coalesce(found & f["error"], F.lit(False)).alias("flag_error"),
    ).withColumn("error", F.col("price_error") | F.col("flag_error"))
    # A repeated slot overwrites the earlier one: keep the last slot-0 envelope per response.
    return (
        row.groupBy("response_id")
        .agg(F.max_by(F.struct(*[c for c in row.columns if c != "response_id"]), "pos").alias("_c"))
        .select("response_id", "_c.*")
        .drop("pos")
    )


def paid_requests(captures: DataFrame) -> DataFrame:
    """App captures that start a price request: found, readable, available and paid."""
    return captures.filter(
        (F.col("kind") == "play_app") & F.col("found") & ~F.col("error") & F.col("available")
        & is_paid(F.col("price"), F.col("original_price")) & F.col("request_id").isNotNull()
    ).groupBy("request_id").agg(
        F.max_by(F.struct("app_id", "currency", "price", "original_price"), "response_id").alias("_r")
    ).select("request_id", "_r.*")


def country_states(captures: DataFrame) -> DataFrame:
    """Per (request_id, country): whether the foreign capture says available, unavailable or failed.

    Captures only come from responses whose body is well formed, so every
    one of them is an ``ok`` response.
    """
    price_caps = captures.filter(F.col("kind") == "play_price")
    # Found but not offered in the country means unavailable, even if a price
    # field is malformed; anything unreadable otherwise fails the country.
    state = (
        F.when(~F.col("found"), F.lit("unavailable"))
        .when(F.col("flag_error"), F.lit("failed"))
        .when(~F.col("available"), F.lit("unavailable"))
        .when(F.col("price_error") | F.col("currency").isNull(), F.lit("failed"))
        .otherwise(F.lit("available"))
    )
    per_capture = price_caps.select("request_id", "country", "response_id", state.alias("state"),
                                    "currency", "price", "original_price")
    return (
        per_capture.groupBy("request_id", "country")
        .agg(F.max_by(F.struct("state", "currency", "price", "original_price"), "response_id").alias("_s"))
        .select("request_id", "country", "_s.*")
    )


def country_prices(responses: DataFrame) -> DataFrame:
    """Nine price rows per complete paid request: us plus every foreign country.

    A request with any foreign capture missing or failed gives no rows.
    """
    return country_prices_from(capture_rows(responses))


def country_prices_from(caps: DataFrame) -> DataFrame:
    """``country_prices`` over capture rows (see ``capture_rows``)."""
    reqs = paid_requests(caps).filter(F.col("currency").isNotNull())  # without one the request is held back
    states = country_states(caps).filter(F.col("country").isin(*PRICE_COUNTRIES))
    available = F.col("state") == "available"
    per_request = states.groupBy("request_id").agg(
        F.count_if(F.col("state") != "failed").alias("_good"),
        F.collect_list(F.struct(
            "country", available.alias("available"),
            F.when(available, F.col("currency")).alias("currency"),
            F.when(available, F.col("price")).alias("price"),
            F.when(available, F.col("original_price")).alias("original_price"),
        )).alias("_rows"),
    ).filter(F.col("_good") == len(PRICE_COUNTRIES))
    primary = F.struct(F.lit(PRIMARY_COUNTRY).alias("country"), F.lit(True).alias("available"),
                       F.col("currency"), F.col("price"), F.col("original_price"))
    return (
        reqs.join(per_request, "request_id")
        .select("request_id", "app_id", F.explode(F.concat(F.array(primary), F.col("_rows"))).alias("_p"))
        .select("request_id", "app_id", "_p.*")
    )


def available_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(F.col("available")).drop("available")


def paid_app_prices(responses: DataFrame) -> DataFrame:
    """Latest readable capture per (app, country), kept when it is available and paid."""
    caps = capture_rows(responses).filter(F.col("found") & ~F.col("error") & F.col("title").isNotNull())
    latest = caps.groupBy("app_id", "country").agg(
        F.max_by(F.struct("available", "title", "currency", "price", "original_price"),
                 F.struct("fetched_at", "response_id")).alias("_c"))
    return latest.select("app_id", "country", "_c.*").filter(
        F.col("available") & is_paid(F.col("price"), F.col("original_price"))
    ).drop("available")


def price_work_list(responses: DataFrame, documents: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Foreign captures still missing an ``ok`` response, for unsettled paid requests."""
    caps = capture_rows(responses)
    reqs = (paid_requests(caps)
            .join(documents.select("app_id"), "app_id", "left_anti")
            .join(tombstones.select("app_id"), "app_id", "left_anti"))
    wanted = reqs.select("request_id", "app_id",
                         F.explode(F.array(*[F.lit(c) for c in PRICE_COUNTRIES])).alias("country"))
    ok = classify_responses(responses.filter(F.col("kind") == "play_price")).filter(F.col("status") == "ok").select("response_id")
    have = (responses.filter(F.col("kind") == "play_price").select("response_id", "request_id", "country")
            .join(ok, "response_id", "left_semi").select("request_id", "country").distinct())
    return wanted.join(have, ["request_id", "country"], "left_anti").select("request_id", "app_id", "country")


def price_gaps(prices: DataFrame) -> DataFrame:
    """How an app's regular price abroad compares with its us price, and with what is usual in the country.

    ``prices`` are exported rows.  ``usual_ratio`` is the exact median over all
    apps with the same country and currencies.  One country may hold most rows,
    so its ratios are ranked over sorted partitions and only the middle one or
    two are looked up; no task gathers a country.
    """
    regular = prices.withColumn("regular", F.coalesce("original_price", "price")).filter("regular != 0")
    home = regular.filter(F.col("country") == PRIMARY_COUNTRY).select(
        "app_id", F.col("currency").alias("us_currency"), F.col("regular").alias("us_regular"))
    ratios = regular.filter(F.col("country") != PRIMARY_COUNTRY).join(home, "app_id").select(F.struct(
        "country", "currency", "us_currency", (F.col("regular") / F.col("us_regular")).alias("ratio"), "app_id").alias("gap"))
    ranked = global_rank(ratios, "gap").select("gap.*", "rank")
    group = ["country", "currency", "us_currency"]
    places = ranked.groupBy(*group).agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    middle = [F.col("first") + F.floor((F.col("n") - 1) / 2), F.col("first") + F.floor(F.col("n") / 2)]
    wanted = places.select(*group, F.explode(F.array_distinct(F.array(*middle))).alias("rank"))
    usual = wanted.join(ranked.select("rank", "ratio"), "rank").groupBy(*group).agg(F.avg("ratio").alias("usual_ratio"))
    return ranked.join(usual, group).select(
        "app_id", "country", "currency", "ratio", "usual_ratio", (F.col("ratio") / F.col("usual_ratio")).alias("level"))


# ---------------------------------------------------------------- export

PRICE_EXPORT_COLUMNS = ["scraped_when", "app_id", "country", "currency", "price", "original_price"]


def price_rule_violations(prices: DataFrame) -> Column:
    """The first stored price rule a row breaks, or NULL."""
    return (
        F.when(F.col("scraped_when").isNull() | F.col("app_id").isNull() | F.col("country").isNull()
               | F.col("currency").isNull() | F.col("price").isNull(), F.lit("not_null"))
        .when(F.col("country") != F.lower("country"), F.lit("lower_country"))
        .when(F.col("price") < 0, F.lit("non_negative_price"))
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Of the rows that keep the stored rules, the latest of each app and country.

    Equal times go to the largest price, then by the other values, so the choice is the same in every run.
    """
    good = prices.filter(price_rule_violations(prices).isNull())
    latest = good.groupBy("app_id", "country").agg(
        F.max(F.struct("scraped_when", "price", "currency", "original_price")).alias("_w"))
    return latest.select("_w.scraped_when", "app_id", "country", "_w.currency", "_w.price", "_w.original_price")


def export_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(exported, set_aside): the six-column price dataset and the rows that break a rule."""
    set_aside = prices.withColumn("rule", price_rule_violations(prices)).filter(F.col("rule").isNotNull())
    return latest_prices(prices).withColumn("scraped_when", epoch_to_ntz(F.col("scraped_when"))), set_aside
