"""Reconciled tables keep the stored rules, lose no row and appear all at once."""

from __future__ import annotations

import os

import pytest

from appsift.plans import prices, state
from appsift.sources.tables import read_table
from appsift.sources.versions import Versions

from helpers import spark_rows

TABLES = ["play_ids", "play_documents", "play_tombstones", "play_prices"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_tables_keep_the_rules_and_stay_as_they_are(spark, data_root, tmp_path, folder):
    tables = os.path.join(data_root, folder)
    first = spark_rows(state.reconcile_play_state(spark, tables, str(tmp_path)))
    version = Versions(spark, str(tmp_path)).latest()
    assert state.constraint_violations(spark, version).count() == 0
    assert spark_rows(state.reconcile_play_state(spark, version, str(tmp_path))) == first
    assert Versions(spark, str(tmp_path)).latest() > version
    assert prices.play_prices_export(spark, version).count() == sum(row[3] for row in first)
    for name in TABLES[1:]:
        aside = read_table(spark, os.path.join(version, "set_aside"), name).selectExpr("coalesce(sum(n_rows), 0)").first()[0]
        assert read_table(spark, version, name).count() + aside == read_table(spark, tables, name).count()
        assert read_table(spark, version, name).columns == read_table(spark, tables, name).columns


def test_each_row_set_aside_has_its_reason(spark, tmp_path):
    rows = {
        "play_ids": ("app_id string", [("a.both",), ("a.both",), ("noDots",), ("a.open",)]),
        "play_documents": ("app_id string, scraped_when bigint, data string", [
            ("a.both", 5, "{}"), ("a.twice", 7, '{"title": "x"}'), ("a.twice", 7, '{"title": "x"}'), ("a.twice", 9, "{}"),
            ("a.tie", 3, "{}"), ("noDots", 1, "{}")]),
        "play_tombstones": ("app_id string, scraped_when bigint", [("a.both", 4), ("a.tie", 3), ("a.gone", 2)]),
        "play_prices": ("scraped_when bigint, app_id string, country string, currency string, price double, original_price double", [
            (1, "a.twice", "us", "USD", 1.0, None), (2, "a.twice", "us", "USD", 2.0, None), (2, "a.twice", "us", "USD", 2.0, None),
            (2, "a.twice", "DE", "EUR", 2.0, None), (2, "a.both", "us", "USD", 2.0, 3.0), (2, "a.priced", "us", "USD", 2.0, 3.0),
            (2, "a.tie", "us", None, 2.0, None)]),
    }
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = state.reconcile_play_state(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in got.collect()} == {
        ("a.both", "not_found", 4, 0), ("a.open", "pending", None, 0), ("a.twice", "scraped", 7, 1),
        ("a.tie", "scraped", 3, 0), ("a.gone", "not_found", 2, 0), ("a.priced", "pending", None, 0)}
    aside = os.path.join(Versions(spark, str(tmp_path / "out")).latest(), "set_aside")
    reasons = {name: sorted((r.app_id, r.reason, r.n_rows) for r in read_table(spark, aside, name).collect()) for name in TABLES}
    assert reasons == {
        "play_ids": [("noDots", "invalid_id", 1)],
        "play_documents": [("a.both", "settled_otherwise", 1), ("a.twice", "repeated", 1), ("a.twice", "settled_otherwise", 1),
                           ("noDots", "invalid_id", 1)],
        "play_tombstones": [("a.tie", "settled_otherwise", 1)],
        "play_prices": [("a.both", "app_not_stored", 1), ("a.priced", "app_not_stored", 1), ("a.tie", "not_null", 1),
                        ("a.twice", "lower_country", 1), ("a.twice", "newer_price", 1), ("a.twice", "repeated", 1)]}


def test_readers_see_a_version_only_once_it_is_published(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    abandoned, version = versions.begin(), versions.begin()
    assert abandoned != version and versions.latest() is None
    versions.publish(version)
    assert versions.latest() == version
    versions.publish(abandoned)  # finished late: the newer version stays
    assert versions.latest() == version
