"""App Store operators on small hand-built lookup and privacy bodies (made up for the tests)."""

from __future__ import annotations

import json

from appsift.operators import apple as A

from helpers import response, responses_df

IDS = ["11", "12", "13"]
LOOKUP = {"resultCount": 3, "results": [
    {"trackId": 11, "trackName": "A", "artworkUrl512": "", "artworkUrl100": "m.png", "genreIds": ["6002"],
     "fileSizeBytes": "2048", "releaseDate": "2021-03-04T05:06:07Z"},
    {"trackId": 12},
    {"trackId": 11, "trackName": "A2", "artworkUrl60": " ", "genreIds": ["+6003", "6004"]},
]}
PRIVACY = {"data": [{"id": "11", "attributes": {"privacyDetails": {"privacyTypes": [
    {"identifier": "LABEL_ONE", "dataCategories": [], "purposes": [
        {"identifier": "PURPOSE_ONE", "dataCategories": [
            {"identifier": "CATEGORY_ONE", "dataTypes": ["Type one"]},
            {"identifier": "CATEGORY_TWO", "dataTypes": []}]}]},
    {"identifier": "LABEL_TWO", "dataCategories": [
        {"identifier": "CATEGORY_THREE", "dataTypes": ["Type two", "Type three"]}], "purposes": []}]}}},
    {"id": "13", "attributes": {"privacyDetails": {"privacyTypes": []}}}]}
BAD_LOOKUP = {"resultCount": 1, "results": [{"trackId": 13, "genreIds": ["13x05", 6001], "fileSizeBytes": 5}]}


def frame(spark):
    rows = [
        response(1, "apple_lookup", json.dumps(LOOKUP), app_ids=IDS, request_id="q1"),
        response(2, "apple_privacy", json.dumps(PRIVACY), app_ids=IDS, request_id="q1"),
        response(3, "apple_lookup", json.dumps(BAD_LOOKUP), app_ids=["13"], request_id="q2"),
        response(4, "apple_privacy", json.dumps({"data": []}), app_ids=["13"], request_id="q2"),
        response(5, "apple_lookup", json.dumps(LOOKUP)[:40], app_ids=IDS, request_id="q3"),  # truncated
        response(6, "apple_privacy", json.dumps(PRIVACY), app_ids=IDS, request_id="q3"),
        response(7, "apple_lookup", json.dumps(LOOKUP), app_ids=IDS, request_id="q4"),
        response(8, "apple_privacy", "{}", app_ids=IDS, request_id="q4", http_status=429),
    ]
    return responses_df(spark, rows)


def test_quoted_numbers(spark):
    got = {r.response_id: (r.n_quoted, r.bad_values, r.ok) for r in A.quoted_numbers(frame(spark)).collect()}
    assert got[1] == (4, [], True)
    assert got[2] == (2, [], True)
    assert got[3] == (3, ["13x05", "6001", "5"], False)


def test_details_icon_and_defaults(spark):
    got = {(r.response_id, r.pos): r for r in A.apple_details(frame(spark)).collect()}
    assert 3 not in {k[0] for k in got}
    first, bare, repeat = got[(1, 0)], got[(1, 1)], got[(1, 2)]
    assert (first.icon, first.genre_ids, first.size, str(first.released)) == ("m.png", [6002], 2048, "2021-03-04 05:06:07")
    assert (bare.title, bare.icon, bare.genre_ids, bare.size, bare.reviews, bare.released) == ("", "", [], 0, 0, None)
    assert (repeat.icon, repeat.genre_ids) == (" ", [6003, 6004])


def test_last_result_per_app(spark):
    got = {(r.response_id, r.app_id): (r.pos, r.occurrences) for r in A.last_result_per_app(frame(spark)).collect()}
    assert got[(1, 11)] == (2, 2) and got[(1, 12)] == (1, 1)


def test_pairs_partition_each_good_request(spark):
    df = frame(spark)
    found = {(r.request_id, r.app_id) for r in A.assemble_apple_apps(df).collect()}
    missing = {(r.request_id, r.app_id): r.missing_from for r in A.apple_not_found(df).collect()}
    assert found == {("q1", 11)}
    assert missing == {("q1", 12): "privacy", ("q1", 13): "lookup"}


def test_privacy_label_rows(spark):
    got = sorted(
        (r.app_id, r.label, r.purpose, r.category, r.data_type)
        for r in A.apple_privacy_labels(frame(spark)).filter("response_id = 2").collect())
    assert got == sorted([
        (11, "LABEL_ONE", "PURPOSE_ONE", "CATEGORY_ONE", "Type one"),
        (11, "LABEL_ONE", "PURPOSE_ONE", "CATEGORY_TWO", None),
        (11, "LABEL_TWO", None, "CATEGORY_THREE", "Type two"),
        (11, "LABEL_TWO", None, "CATEGORY_THREE", "Type three"),
        (13, None, None, None, None),
    ])


def test_bad_numbers_keep_the_order_of_each_result(spark):
    body = ('{"results": [{"genreIds": ["x1", "2"], "fileSizeBytes": "x2"}, {"trackId": 1}, {"fileSizeBytes": "x3"},'
            ' {"fileSizeBytes": "x4", "note": "\\"genreIds\\":", "genreIds": ["x5"]}]}')
    row = A.quoted_numbers(responses_df(spark, [response(1, "apple_lookup", body)])).first()
    assert (row.bad_values, row.n_quoted) == (["x1", "x2", "x3", "x4", "x5"], 6)


def test_repeated_keys_are_valid_json(spark):
    body = '{"results": [{"trackId": 1, "trackId": 2}]}'
    assert [r.app_id for r in A.apple_details(responses_df(spark, [response(1, "apple_lookup", body)])).collect()] == [2]
