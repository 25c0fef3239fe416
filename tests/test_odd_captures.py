"""Malformed and unusual store responses (all made up for the tests) never abort a job or lose a row."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from appsift.functions import json as J
from appsift.operators import apple as A
from appsift.operators import play as P
from appsift.operators import prices as PR
from appsift.operators import responses as R
from appsift.operators import settle as S

from helpers import payload, play_body, response, responses_df
from test_play_extraction import GOOD_DETAILS

NO_SIMILAR = payload({"1.1.1.21.0": []})
PRICE, ORIGINAL, AVAILABLE = "1.2.57.0.0.0.0.1.0.0", "1.2.57.0.0.0.0.1.1.0", "1.2.42.0"
CURRENCY = "1.2.57.0.0.0.0.1.0.1"


def app(i, details, similar=NO_SIMILAR, **more):
    return response(i, "play_app", play_body([(payload(details), "0"), (similar, "1")]), **more)


def test_only_one_whole_json_value_counts(spark):
    df = spark.createDataFrame([('1,2] junk',), ('{"a": 1}',), ('[1] x',), ('"a"',)], "t string")
    assert [r[0] for r in df.select(J.parse_strict(F.col("t")).isNotNull()).collect()] == [False, True, False, True]


@pytest.mark.parametrize("digits", [13, 16, 19])
def test_times_beyond_any_calendar_fail_alone(spark, digits):
    name, path = P.TIME_FIELDS[0]
    late = dict(GOOD_DETAILS, **{path: 10 ** (digits - 1)})
    env = R.play_envelopes(responses_df(spark, [app(1, GOOD_DETAILS), app(2, late)]))
    times = {r.response_id: (r[name], r.error) for r in P.normalize_times(env).collect()}
    assert times[2] == (None, True) and not times[1][1]
    assert {r.response_id for r in P.extract_fields(env).collect()} == {1, 2}
    assert {r.response_id for r in P.play_details(env).collect()} == {1, 2}


def test_responses_without_usable_envelopes_are_invalid(spark):
    rows = [response(1, "play_app", R.PLAY_PREFIX + "[]"), response(2, "play_app", R.PLAY_PREFIX + '[["di", 5]]'),
            response(3, "play_app", play_body([("{broken", "0")])), app(4, GOOD_DETAILS)]
    got = {r.response_id: (r.status, r.error_source) for r in S.assemble_play_apps(responses_df(spark, rows + rows)).collect()}
    assert got == {1: ("invalid", "envelope"), 2: ("invalid", "envelope"), 3: ("invalid", "envelope"), 4: ("scraped", None)}


def test_outcomes_of_paid_apps_and_similar_lists(spark):
    paid = dict(GOOD_DETAILS, **{PRICE: 1990000})
    foreign = [response(100 + i, "play_price", play_body([(payload(paid), "0")]), country=c, request_id="far")
               for i, c in enumerate(PR.PRICE_COUNTRIES)]
    rows = [app(1, dict(paid, **{AVAILABLE: 3}), request_id="far"), app(2, dict(paid, **{AVAILABLE: 3}), request_id="none"),
            app(3, dict(paid, **{CURRENCY: None}), request_id="free"), app(4, GOOD_DETAILS, payload({"1.1.1.21.0": 7})), *foreign]
    df = responses_df(spark, rows)
    got = {r.response_id: (r.outcome, r.reason) for r in S.route_outcomes(df).collect()}
    assert got[1][0] == "scraped" and got[2] == ("retry", "price:missing")
    assert got[3] == ("fatal", "no_currency") and got[4] == ("fatal", "similar_list")
    assert PR.available_prices(PR.country_prices(df)).filter("currency is null").isEmpty()
    with pytest.raises(Exception, match="fatal outcome"):
        S.route_outcomes(df, strict=True).collect()


def test_apple_bodies_without_their_list(spark):
    rows = [response(1, "apple_lookup", "{}", app_ids=["11"], request_id="a"),
            response(2, "apple_privacy", '{"data": []}', app_ids=["11"], request_id="a"),
            response(3, "apple_lookup", json.dumps({"results": [{"trackId": 11}]}), app_ids=["11"], request_id="b"),
            response(4, "apple_privacy", "{}", app_ids=["11"], request_id="b")]
    got = {r.request_id: r.missing_from for r in A.apple_not_found(responses_df(spark, rows)).collect()}
    assert got == {"a": "both", "b": "privacy"}


def test_bad_numbers_come_in_document_order(spark):
    body = '{"results": [{"trackId": 1, "fileSizeBytes": "x1", "genreIds": ["y2"]}]}'
    df = responses_df(spark, [response(1, "apple_lookup", body)])
    assert A.quoted_numbers(df).first().bad_values == ["x1", "y2"]


def test_a_foreign_capture_without_a_title_is_retried(spark):
    from appsift.operators.settle import foreign_captures
    good = {"1.2.0.0": "T", "1.2.72.0.1": "d", "1.2.42.0": 1, "1.2.68.0": "D", "1.2.68.1.4.2": "/store/apps/developer?id=D",
            "1.2.79.0.0.2": "TOOLS", "1.2.145.0.1.0": 1_700_000_000, "1.2.57.0.0.0.0.1.0.0": 990_000, "1.2.57.0.0.0.0.1.0.1": "EUR"}
    untitled = {k: v for k, v in good.items() if k != "1.2.0.0"}
    rows = [response(i, "play_price", play_body([(payload(v), "0")]), country="de") for i, v in enumerate([good, untitled])]
    found = {r.response_id: (r.outcome, r.cause, r.price) for r in foreign_captures(responses_df(spark, rows)).collect()}
    assert found == {0: ("scraped", "ok", 0.99), 1: ("retry", "field_error", None)}
