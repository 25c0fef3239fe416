"""Whitening against a plain eigenvalue decomposition, on small vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from appsift.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def rows_of(values):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in enumerate(values)]


def by_component(found):
    table = {}
    for r in found.collect():
        table.setdefault(r.component, {})[r.vec_id] = r
    return table


def test_whitening_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(1)
    values = (rng.standard_normal((300, 12)) * np.linspace(3, 0.1, 12)) @ rng.standard_normal((12, 12))
    values = [*values.astype(np.float32), None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    found = by_component(whitening.whitened(whitening.whole_numbers(spark.createDataFrame(rows_of(values), SCHEMA).repartition(5))))
    x = np.floor(1024 * np.array(values[:300], np.float64)).astype(np.int64) + 100_000
    exact = 300 * x - x.sum(axis=0)
    variances, axes = np.linalg.eigh(exact.T / 300 @ (exact / 300) / 300)
    assert sorted(found) == list(range(1, 9))
    for component, rows in found.items():
        assert sorted(rows) == list(range(300))
        expected = exact / 300 @ axes[:, -component] / np.sqrt(variances[-component])
        got = np.array([rows[i].whitened for i in range(300)])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert rows[0].explained == pytest.approx(variances[-component] / variances.sum(), rel=1e-9)
        assert [rows[i].deviation for i in range(300)] == (exact ** 2).sum(axis=1).tolist()
        assert rows[0].identity_error < 1e-9


def test_equal_variances_are_all_found(spark):
    """Corners of a regular shape vary alike in all directions; directions without variance give no component."""
    corners = [[sign * (axis == i) for i in range(4)] + [7, 7] for axis in range(4) for sign in (1, -1)]
    found = by_component(whitening.whitened(whitening.whole_numbers(spark.createDataFrame(rows_of(corners), SCHEMA))))
    assert sorted(found) == [1, 2, 3, 4]
    assert all(r.explained == pytest.approx(0.25) and r.identity_error < 1e-9 for rows in found.values() for r in rows.values())


def test_vectors_without_variance_give_no_rows(spark):
    for values in ([], [None], [[1, 2]], [[1, 2]] * 3):
        df = spark.createDataFrame(rows_of(values), SCHEMA)
        assert whitening.whitened(whitening.whole_numbers(df)).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    df = spark.createDataFrame([(i, [(-1) ** i * 2 ** 31]) for i in range(4)], "vec_id long, x array<long>")
    assert {r.deviation for r in whitening.whitened(df).collect()} == {None}


def test_vectors_of_different_lengths_are_refused(spark):
    df = spark.createDataFrame(rows_of([[1, 2], [1]]), SCHEMA)
    with pytest.raises(ValueError, match="different lengths"):
        whitening.whitened(whitening.whole_numbers(df))
