"""Play envelope and extraction operators on small hand-built responses.

All bodies and payloads here are made up for the tests.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from appsift.functions import json as J
from appsift.operators import play as P
from appsift.operators import responses as R

from helpers import PREFIX, payload, play_body, response, responses_df

GOOD_DETAILS = {
    "1.2.0.0": "Title\u0000 A",
    "1.2.72.0.1": "<p>Hello<br>world &amp; more",
    "1.2.13.1": 4.0,
    "1.2.51.0.1": 4.5,
    "1.2.145.0.1.0": 1700000000,
    "1.2.42.0": 1,
    "1.2.68.0": "Dev",
    "1.2.68.1.4.2": "/store/apps/developer?id=A;+B",
    "1.2.79.0.0.2": "GAME",
    "1.2.78.0": [[None, None, None, [None, None, "s1"]], [None, None, None, [None, None, None]], [1]],
    "1.2.74.2": [[["Camera", None, [[None, "take photos"]], None], []], None, [[None, "vibrate"]]],
    "1.2.57.0.0.0.0.1.0.0": 1990000,
    "1.2.57.0.0.0.0.1.0.1": "USD",
}


def test_classify_statuses(spark):
    rows = [
        response(1, "play_app", play_body([(payload(GOOD_DETAILS), "0")])),
        response(2, "play_app", "<!DOCTYPE html><p>slow down", http_status=200),
        response(3, "play_app", "[[]]"),  # no prefix
        response(4, "play_app", None, http_status=None),
        response(5, "apple_lookup", "{}", http_status=429),
        response(6, "apple_genre", "<html>", http_status=404),
        response(7, "play_app", PREFIX + "[[1] x"),  # truncated
        response(7, "play_app", PREFIX + "[[1] x"),  # an exact copy
        response(8, "play_app", PREFIX + "[[\"a\"], 5]"),  # an item that is not an array
    ]
    got = {r.response_id: r.status for r in R.classify_responses(responses_df(spark, rows)).collect()}
    assert got == {1: "ok", 2: "rate_limited", 3: "invalid", 4: "network_error", 5: "rate_limited",
                   6: "invalid", 7: "invalid", 8: "invalid"}


def test_envelopes_keep_wrb_entries_and_flag_bad_slots(spark):
    body_ok = PREFIX + json.dumps([["wrb.fr", "ag2B9c", "[]", None, None, None, "1"], ["di", 12],
                                   ["wrb.fr", "Ws7gDc", None, None, None, None, "0"],
                                   ["wrb.fr", "x", "[]", None, None, None]])
    body_bad_slot = PREFIX + json.dumps([["wrb.fr", "a", "[]", None, None, None, "one"]])
    body_bad_payload = PREFIX + json.dumps([["wrb.fr", "a", "[1,", None, None, None, "0"]])
    df = responses_df(spark, [response(1, "play_app", body_ok), response(2, "play_app", body_bad_slot),
                              response(3, "play_price", body_bad_payload)])
    got = sorted((r.response_id, r.pos, r.slot, r.payload, r.error) for r in R.explode_envelopes(df).collect())
    assert got == [(1, 0, 1, "[]", False), (1, 2, 0, "", False), (2, None, None, None, True),
                   (3, None, None, None, True)]


def test_strict_fields_and_bad_paths(spark):
    bad = dict(GOOD_DETAILS)
    bad["1.2.13.1"] = 1.5
    bad["1.2.51.0.1"] = "4.5"
    del bad["1.2.145.0.1.0"]
    rows = [response(1, "play_app", play_body([(payload(GOOD_DETAILS), "0")])),
            response(2, "play_app", play_body([(payload(bad), "0")]))]
    env = R.play_envelopes(responses_df(spark, rows))
    got = {r.response_id: r for r in P.extract_fields(env).collect()}
    assert got[1].title == "Title A"
    assert got[1].min_installs == 4
    assert got[1].screenshots == ["s1"]
    assert got[1].bad_paths == []
    assert got[2].bad_paths == ["1.2.13.1", "1.2.51.0.1", "1.2.145.0.1.0"]
    assert got[2].min_installs is None and got[2].score is None and got[2].updated is None


def test_permissions_grouped_and_other(spark):
    env = R.play_envelopes(responses_df(spark, [response(1, "play_app", play_body([(payload(GOOD_DETAILS), "0")]))]))
    got = [(r.pos, r.group, r.permission, r.error) for r in P.play_permissions(env).orderBy("pos").collect()]
    assert got == [(0, "Camera", "take photos", False), (1, "Other", "vibrate", False)]


def test_permissions_bad_entry_length_is_one_error_row(spark):
    details = dict(GOOD_DETAILS, **{"1.2.74.2": [[["a", "b", "c"]]]})
    env = R.play_envelopes(responses_df(spark, [response(1, "play_app", play_body([(payload(details), "0")]))]))
    got = [(r.pos, r.group, r.error) for r in P.play_permissions(env).collect()]
    assert got == [(None, None, True)]


def test_developer_links(spark):
    cases = {1: "/store/apps/developer?id=A;+B", 2: "/store/apps/dev?id=42", 3: "/store/apps/dev?id=",
             4: "/store/apps/dev?x=1&id=a%20b+c", 5: "https://example.com/"}
    rows = [response(k, "play_app", play_body([(payload(dict(GOOD_DETAILS, **{"1.2.68.1.4.2": v})), "0")]))
            for k, v in cases.items()]
    env = R.play_envelopes(responses_df(spark, rows))
    got = {r.response_id: (r.developer_id, r.error) for r in P.developer_ids(env).collect()}
    assert got == {1: ("A;+B", False), 2: ("42", False), 3: (None, True), 4: ("a b c", False), 5: (None, True)}


def test_prices_flags_and_histogram(spark):
    sale = dict(GOOD_DETAILS, **{"1.2.57.0.0.0.0.1.0.0": 0, "1.2.57.0.0.0.0.1.1.0": 2990000,
                                 "1.2.42.0": 3, "1.2.48.0": False, "1.2.19.0": "$1 - $2",
                                 "1.2.51.1.3.1": 7})
    rows = [response(1, "play_app", play_body([(payload(GOOD_DETAILS), "0")])),
            response(2, "play_price", play_body([(payload(sale), "0")]), country="gb")]
    env = R.play_envelopes(responses_df(spark, rows), kinds=("play_app", "play_price"))
    prices = {r.response_id: r for r in P.normalize_prices(env).collect()}
    assert (prices[1].price, prices[1].original_price, prices[1].price_text) == (1.99, None, "Free")
    assert (prices[2].price, prices[2].original_price, prices[2].country) == (0.0, 2.99, "gb")
    flags = {r.response_id: (r.available, r.in_app_purchases, r.ad_supported) for r in P.listing_flags(env).collect()}
    assert flags == {1: (True, False, False), 2: (False, True, True)}
    hist = {r.response_id: (r.ratings, r.star_3) for r in P.rating_histogram(env).collect()}
    assert hist == {1: (0, 0), 2: (0, 7)}


def test_similar_items_and_one_bad_item(spark):
    item = [["com.example.b"], None, None, "B", ["4.5", 4.5], None, None, None, [None, [[1990000, "USD"]]],
            None, None, None, None, None, "Dev B"]
    no_title = [["com.example.c"], None, None, None, None, None, None, None, None, None, None, None, None, None, "D"]
    good = payload({"1.1.1.21.0": [item, item]})
    bad = payload({"1.1.1.21.0": [item, no_title]})
    rows = [response(1, "play_app", play_body([(good, "1")])), response(2, "play_app", play_body([(bad, "1")]))]
    env = R.play_envelopes(responses_df(spark, rows), slot=1)
    got = sorted((r.response_id, r.pos, r.similar_id, r.price, r.currency, r.error)
                 for r in P.play_similar(env).collect())
    assert got == [(1, 0, "com.example.b", 1.99, "USD", False), (1, 1, "com.example.b", 1.99, "USD", False),
                   (2, None, None, None, None, True)]


def test_data_safety_and_practices(spark):
    section = [[None, " No data shared with third parties "],
               [[[[None, "Places", None], None, None, None, [["Harbour visited", True, "Route planning, Weather alerts"]]]],
                "Data collected"]]
    practices = [None, "Security practices", [[None, "Encrypted in transit"]]]
    good = payload({"1.2.137.4": section, "1.2.137.9": practices})
    wrong_title = payload({"1.2.137.4": [[None, "Datos compartidos"], [None, "Data collected"]]})
    absent = payload({"1.2.0.0": "x"})
    rows = [response(1, "play_app", play_body([(good, "2")])), response(2, "play_app", play_body([(wrong_title, "2")])),
            response(3, "play_app", play_body([(absent, "2")]))]
    env = R.play_envelopes(responses_df(spark, rows), slot=2)
    got = sorted((r.response_id, r.section, r.category, r.data_type, r.optional, r.purposes, r.error)
                 for r in P.play_data_safety(env).collect())
    assert got == [(1, "collection", "Places", "Harbour visited", True,
                    "Route planning, Weather alerts", False),
                   (2, None, None, None, None, None, True), (3, None, None, None, None, None, False)]
    sp = {r.response_id: (r.practices, r.error) for r in P.play_security_practices(env).collect()}
    assert sp == {1: (["Encrypted in transit"], False), 2: ([], False), 3: ([], False)}


def test_details_record_statuses(spark):
    rows = [response(1, "play_app", play_body([(payload(GOOD_DETAILS), "0")])),
            response(2, "play_app", play_body([("", "0")])),
            response(3, "play_app", play_body([(payload(dict(GOOD_DETAILS, **{"1.2.42.0": "1"})), "0")]))]
    env = R.play_envelopes(responses_df(spark, rows), include_empty=True)
    got = {r.response_id: r for r in P.play_details(env).collect()}
    assert got[1].status == "ok" and got[1].description == "Hello\nworld & more\n"
    assert got[1].price == 1.99 and got[1].permissions[1]["group"] == "Other"
    assert got[2].status == "not_found"
    assert got[3].status == "error" and got[3].title is None


def test_price_captures_route_the_attempt(spark):
    from appsift.operators.prices import PRICE_COUNTRIES
    from appsift.operators.settle import price_attempts

    def price_body(currency):
        details = dict(GOOD_DETAILS)
        if currency is None:
            del details["1.2.57.0.0.0.0.1.0.1"]
        else:
            details["1.2.57.0.0.0.0.1.0.1"] = currency
        return play_body([(payload(details), "0")])

    rows, rid = [], 100
    # Request a: every country fine.  Request b: one country lacks a currency.
    # Request c: one country was never captured.
    for request, skip, bad in (("a", None, None), ("b", None, "jp"), ("c", "br", None)):
        for country in PRICE_COUNTRIES:
            if country == skip:
                continue
            rid += 1
            rows.append(response(rid, "play_price", price_body(None if country == bad else "EUR"),
                                 request_id=request, country=country))
    got = {r.request_id: (r._price_outcome, r._price_reason)
           for r in price_attempts(responses_df(spark, rows)).collect()}
    assert got["a"][0] == "scraped"
    assert got["b"] == ("fatal", "price:jp:no_currency")
    assert got["c"] == ("retry", "price:missing")


def test_play_round_earliest_settlement_wins(spark):
    import datetime as dt

    from appsift.operators.prices import country_prices
    from appsift.operators.settle import play_round

    free = dict(GOOD_DETAILS, **{"1.2.57.0.0.0.0.1.0.0": 0})
    similar = payload({"1.1.1.21.0": []})
    found = play_body([(payload(free), "0"), (similar, "1")])
    missing = play_body([("", "0"), (similar, "1")])
    def t(minute):
        return dt.datetime(2026, 3, 2, 0, minute)

    rows = [
        response(1, "play_app", None, app_ids=["com.example.a"], http_status=None, fetched_at=t(1)),
        response(2, "play_app", found, app_ids=["com.example.a"], request_id="r2", fetched_at=t(3)),
        response(3, "play_app", missing, app_ids=["com.example.a"], request_id="r3", fetched_at=t(2)),
        response(4, "play_app", found, app_ids=["com.example.b"], request_id="r4", fetched_at=t(1)),
        response(5, "play_app", found, app_ids=["com.example.c"], request_id="r5", fetched_at=t(1)),
    ]
    resp = responses_df(spark, rows)
    docs = spark.createDataFrame([("com.example.c", 1, "{}")], "app_id string, scraped_when bigint, data string")
    tombs = spark.createDataFrame([], "app_id string, scraped_when bigint")
    got = {r.app_id: (r.outcome, r.response_id) for r in play_round(resp, docs, tombs, country_prices(resp)).collect()}
    assert got == {"com.example.a": ("not_found", 3), "com.example.b": ("scraped", 4)}


def test_each_json_text_is_parsed_once(spark):
    """However many parts of a response's entries depend on it: the body once, and the payload of each entry once."""
    bodies = spark.createDataFrame([], "body string").select(R.parsed_entries(R.play_body_value(F.col("body"))).alias("entries"))
    plan = bodies._jdf.queryExecution().analyzed().toString()
    assert plan.count(J.END_MARKER + '"]') == 2
