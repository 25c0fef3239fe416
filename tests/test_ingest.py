"""The ingest stream, stopped and restarted while captures arrive, against the batch rounds over all captures."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from appsift.operators import prices as PR
from appsift.operators import settle as S
from appsift.sources.tables import StateTables, new_run_dir, read_table
from appsift.streaming import ingest as I


@pytest.fixture(scope="module")
def ingested(spark, data_root):
    """State tables after two arrivals, the second of which brings part of the first once more."""
    tables = os.path.join(data_root, "sf0.001")
    responses = read_table(spark, tables, "responses")
    run = new_run_dir(spark, "ingest-test")
    state = StateTables(spark, tables, os.path.join(run, "state"))
    middle = responses.approxQuantile("response_id", [0.5], 0.0)[0]
    arrivals = [responses.filter(F.col("response_id") <= middle),
                responses.filter((F.col("response_id") > middle) | (F.col("response_id") % 5 == 0))]
    for i, rows in enumerate(arrivals):
        rows.write.parquet(os.path.join(run, "landing", f"arrival-{i}"))
        stream = I.response_stream(spark, os.path.join(run, "landing", "*"), files_per_trigger=1000)
        I.run_available(I.ingest(stream, state, os.path.join(run, "checkpoint")))
    return responses, state


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_play_state_equals_the_round(spark, ingested):
    responses, state = ingested
    prices = PR.country_prices(responses)
    settled = S.play_round(responses, state.read("play_documents", before=None).limit(0), state.read("play_tombstones").limit(0), prices)
    given = {r.app_id for name in ("play_documents", "play_tombstones") for r in read_table(spark, state.base_dir, name).collect()}
    expected = {r.app_id: r for r in settled.filter(F.col("outcome").isin("scraped", "not_found")).collect() if r.app_id not in given}
    documents = {r.app_id: r for r in state.appended("play_documents").collect()}
    tombstones = {r.app_id for r in state.appended("play_tombstones").collect()}
    assert state.appended("play_documents").count() == len(documents)
    assert set(documents) == {a for a, r in expected.items() if r.outcome == "scraped"}
    assert tombstones == {a for a, r in expected.items() if r.outcome == "not_found"}
    for app, row in documents.items():
        assert json.loads(row.data)["title"] == expected[app].record.title
    found = rows_of(state.appended("play_prices"), "app_id", "country", "currency", "price")
    requests = {r.request_id for r in expected.values() if r.outcome == "scraped"}
    assert found == sorted((r.app_id, r.country, r.currency, r.price) for r in prices.collect()
                           if r.available and r.request_id in requests and r.app_id in documents)
    assert found


def test_apple_state_equals_the_round(spark, ingested):
    responses, state = ingested
    known = [read_table(spark, state.base_dir, f"apple_{name}") for name in ("documents", "tombstones")]
    settled = S.apple_round(responses, *known)
    expected = {r.app_id: json.loads(r.data) for r in S.apple_documents_from(responses, settled).collect()}
    assert {r.app_id: json.loads(r.data) for r in state.appended("apple_documents").collect()} == expected
    assert rows_of(state.appended("apple_tombstones"), "app_id") == rows_of(settled.filter("outcome = 'not_found'"), "app_id")
    assert expected
