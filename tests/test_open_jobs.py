"""Jobs whose output is open run over whole tables and keep their promises."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from appsift.plans import apple, capture, export, play, prices


def test_route_outcomes_labels(spark, sf001):
    df = capture.route_outcomes(spark, sf001)
    outcomes = {r.outcome for r in df.select("outcome").distinct().collect()}
    assert outcomes <= {"scraped", "not_found", "retry", "fatal"}
    assert df.filter(F.col("store") == "play").count() == df.filter(F.col("store") == "play") \
        .select("response_id").distinct().count()


def test_assemble_covers_every_play_app_response(spark, sf001):
    df = play.assemble_play_apps(spark, sf001)
    n_responses = (spark.read.parquet(os.path.join(sf001, "responses.parquet"))
                   .filter("kind = 'play_app'").select("response_id").distinct().count())
    assert df.count() == n_responses
    scraped = df.filter("status = 'scraped'")
    assert scraped.filter(F.col("record").isNull()).count() == 0


def test_scrape_rounds_settle_each_app_once(spark, sf001):
    p = play.play_scrape_round(spark, sf001)
    assert p.count() == p.select("app_id").distinct().count()
    a = apple.apple_scrape_round(spark, sf001)
    assert a.count() == a.select("app_id").distinct().count()


def test_play_details_statuses(spark, sf001):
    df = play.play_details(spark, sf001)
    assert {r.status for r in df.select("status").distinct().collect()} <= {"ok", "error", "not_found"}
    assert df.filter("status = 'ok' AND size(errors) > 0").count() == 0


def test_exports_have_documented_widths(spark, sf001):
    assert len(export.play_apps_export(spark, sf001).columns) == 48
    assert len(export.apple_apps_export(spark, sf001).columns) == 30
    assert len(prices.play_prices_export(spark, sf001).columns) == 6


def test_html_to_text_leaves_no_markup(spark, sf001):
    df = play.html_to_text(spark, sf001)
    assert df.count() > 0
    assert df.filter(F.col("text").contains("<br") | F.col("text").contains("<p>")
                     | F.col("text").contains("&amp;")).count() == 0
    plain = df.filter(~F.col("description_html").rlike("[<&]"))
    assert plain.filter(F.col("text") != F.regexp_replace("description_html", r"^[ \t\n\r\f]+", "")).count() == 0


def test_zone_less_times_do_not_depend_on_the_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(str(r) for r in play.normalize_times(spark, sf001).collect()))
            results.append(sorted(str(r) for r in prices.play_prices_export(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[2] and results[1] == results[3]
