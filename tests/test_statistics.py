"""Chi-square and forecast rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from trailmark.plans import statistics as ST


def test_chi_square_known_table(spark):
    # [[10, 20], [30, 40]] is the row (10, 30) against sums (30, 70).
    counts = spark.createDataFrame([("x", 10, 30), ("y", 20, 40)], "k string, conversion_count long, total_count long")
    rows = {r.k: r for r in ST.chi_square_by(counts, "k").collect()}
    assert rows["x"].chi2 == pytest.approx(0.4464, abs=1e-4)
    assert rows["x"].p_value == pytest.approx(0.5040, abs=1e-4)
    assert rows["x"].is_significant is False


def test_chi_square_p_value_brute_force(spark):
    counts = spark.createDataFrame([("a", 80, 200), ("b", 20, 200), ("c", 50, 200)],
                                   "k string, conversion_count long, total_count long")
    for r in ST.chi_square_by(counts, "k").collect():
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.chi2 / 2)), rel=1e-12)
        assert r.is_significant == (r.p_value < 0.05)
    assert any(r.is_significant for r in ST.chi_square_by(counts, "k").collect())


def test_chi_square_degenerate_is_null(spark):
    one = spark.createDataFrame([("only", 5, 10)], "k string, conversion_count long, total_count long")
    none = spark.createDataFrame([("a", 0, 10), ("b", 0, 7)], "k string, conversion_count long, total_count long")
    for df in (one, none):
        for r in ST.chi_square_by(df, "k").collect():
            assert r.chi2 is None and r.p_value is None and r.is_significant is None


def test_forecast_one_point_and_null_group(spark):
    d = dt.datetime(2026, 3, 1)
    daily = spark.createDataFrame([("a", d, 0.4), (None, d, 0.9), ("b", None, 0.3)],
                                  "page_category string, date timestamp_ntz, conversion_rate double")
    out = ST.forecast_by_group(daily, "page_category", 21).collect()
    future = [r for r in out if r.source is not None]
    assert len(future) == 21 and {r.page_category for r in future} == {"a"}
    assert all(r.conversion_rate == pytest.approx(0.4) for r in future)
    assert max(r.date for r in future) == d + dt.timedelta(days=21)
    assert len([r for r in out if r.source is None]) == 3


def test_forecast_line_exact(spark):
    d = dt.datetime(2026, 3, 1)
    daily = spark.createDataFrame([(d + dt.timedelta(days=i), 0.1 + 0.02 * i) for i in (0, 1, 3)] + [(None, 0.5)],
                                  "date timestamp_ntz, conversion_rate double")
    out = ST.forecast_overall_rate(daily, 60).collect()
    future = sorted((r.date, r.conversion_rate) for r in out if r.source == "Regression (Future)")
    assert len(future) == 60
    assert future[0] == (d + dt.timedelta(days=4), pytest.approx(0.18))
    assert len([r for r in out if r.source == "Actual"]) == 4
