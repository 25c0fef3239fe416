"""Price gaps on prices made up for the test, with odd and even numbers of apps in a country."""

from __future__ import annotations

from statistics import median

from appsift.operators.prices import price_gaps


def test_levels_against_the_exact_median(spark):
    rows = []
    for i in range(7):
        rows.append((0, f"a{i}", "us", "USD", 2.0 + i, None))
        rows.append((0, f"a{i}", "de", "EUR", 3.0 * (i + 1), None))
        if i < 4:
            rows.append((0, f"a{i}", "jp", "JPY", 1.0, 100.0 * (i + 3)))
    rows += [(0, "free", "us", "USD", 0.0, None), (0, "free", "de", "EUR", 5.0, None), (0, "abroad", "de", "EUR", 5.0, None)]
    df = spark.createDataFrame(rows, "scraped_when long, app_id string, country string, currency string, price double, original_price double")
    found = {(r.app_id, r.country): r for r in price_gaps(df).collect()}
    expected = {("de", i): 3.0 * (i + 1) / (2 + i) for i in range(7)} | {("jp", i): 100.0 * (i + 3) / (2 + i) for i in range(4)}
    assert len(found) == len(expected)
    for (country, i), ratio in expected.items():
        row = found[f"a{i}", country]
        usual = median(r for (c, _), r in expected.items() if c == country)
        assert (row.ratio, round(row.usual_ratio, 12), round(row.level, 12)) == (ratio, round(usual, 12), round(ratio / usual, 12))
