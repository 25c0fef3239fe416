"""Listing periods against a plain loop over each app's captures."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import payload, play_body, response, responses_df

from appsift.operators import history

SCHEMA = "response_id long, app_id string, fetched_at timestamp, state string, version string, price double, original_price double, currency string"
START = dt.datetime(2026, 3, 2)


def states():
    """One app with most of the captures, late ones among them, equal times, and listings that return."""
    rng, rows, version = random.Random(5), [], {}
    for i in range(600):
        app = "popular" if i % 3 else f"app{i % 7}"
        if rng.random() < 0.15:
            version[app] = rng.choice([None, "1", "2"])
        rows.append((i, app, START + dt.timedelta(minutes=i // 2 - (40 if i % 50 == 0 else 0)), "available", version.get(app),
                     1.5 if i > 300 else None, None, "EUR"))
    return rows + [(1000, None, START, "not_found", None, None, None, None)]


def periods(rows):
    found = {}
    for row in sorted(rows, key=lambda r: (r[2], r[0])):
        runs = found.setdefault(row[1], [])
        if not runs or runs[-1][0] != row[3:]:
            runs.append([row[3:], row[2], 0])
        runs[-1][2] += 1
    return {(app, i): (*listing, start, runs[i + 1][1] if i + 1 < len(runs) else None, n)
            for app, runs in found.items() for i, (listing, start, n) in enumerate(runs)}


@pytest.mark.parametrize("partitions", [1, 9])
def test_periods_equal_a_plain_loop(spark, partitions):
    rows = states()
    found = history.listing_history(spark.createDataFrame(rows, SCHEMA).repartition(4), partitions).collect()
    assert {(r.app_id, r.period): tuple(r)[2:] for r in found} == periods(rows)


def test_states_of_captures(spark):
    details = {"1.2.0.0": "T", "1.2.72.0.1": "d", "1.2.42.0": 1, "1.2.68.0": "D", "1.2.68.1.4.2": "/store/apps/developer?id=D",
               "1.2.79.0.0.2": "TOOLS", "1.2.145.0.1.0": 1_700_000_000, "1.2.140.0.0.0": "1.0\0",
               "1.2.57.0.0.0.0.1.0.0": 1_990_000, "1.2.57.0.0.0.0.1.0.1": "USD"}
    bodies = [play_body([(payload(details), "0")]), play_body([(payload({**details, "1.2.42.0": 2}), "0")]), play_body([(None, "0")]),
              play_body([(payload({**details, "1.2.0.0": 7}), "0")]), play_body([(payload({}), "1")]), "no listing",
              play_body([(None, "0"), (payload(details), "0")])]
    rows = [response(i, "play_app", b) for i, b in enumerate(bodies)]
    found = {r.response_id: tuple(r)[3:] for r in history.listing_states(responses_df(spark, rows + rows[:2])).collect()}
    listed = ("1.0", 1.99, None, "USD")
    assert found == {0: ("available", *listed), 1: ("unavailable", *listed), 2: ("not_found", None, None, None, None), 6: ("available", *listed)}
