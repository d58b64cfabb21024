"""Odds ratios of the conversion model against a dense solver."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trailmark.plans.drivers import conversion_drivers

SCHEMA = "page_category string, ui_element string, conversion_country string, is_mobile boolean, broker_id string, is_last_action_by_session boolean"
FEATURES = ("page_category", "ui_element", "conversion_country", "is_mobile")


def _rows(n: int) -> list[tuple]:
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        page, country = rnd.choice(["A", "B", "C", None]), rnd.choice(["X", "Y", None])
        element = f"path {i}" if rnd.random() < 0.1 else rnd.choice(["button", "button ", "link", None])
        mobile = rnd.choice([True, True, False, None])
        chance = 0.1 + 0.4 * (page == "A") + 0.2 * (element == "link") + 0.2 * (country == "X" and page == "B")
        rows.append((page, element, country, mobile, "s" if rnd.random() < chance else None, rnd.random() < 0.9))
    return rows


def _dense(rows: list[tuple]) -> dict:
    """Newton's method over one column per value."""
    rows = [r for r in rows if r[5]]
    names = sorted({(f, r[i]) for r in rows for i, f in enumerate(FEATURES)}, key=str)
    x = np.zeros((len(rows), len(names) + 1))
    x[:, -1] = 1
    for i, r in enumerate(rows):
        for j, f in enumerate(FEATURES):
            x[i, names.index((f, r[j]))] = 1
    y = np.array([r[4] is not None for r in rows], float)
    ridge = np.append(np.ones(len(names)), 0)
    at = np.zeros(len(ridge))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        at -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - y) + ridge * at)
    return dict(zip(names, np.exp(at), strict=False))


def _text(value) -> str | None:
    return str(value).lower() if isinstance(value, bool) else value


def test_odds_ratios_equal_a_dense_solver(spark):
    rows = _rows(1500)
    got = conversion_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {(f, _text(v)): odds for (f, v), odds in _dense(rows).items()}
    assert {(r.feature, r.value) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.odds_ratio == pytest.approx(want[r.feature, r.value], rel=1e-5)
        own = [x for x in rows if x[5] and _text(x[FEATURES.index(r.feature)]) == r.value]
        assert (r.actions, r.conversions) == (len(own), sum(x[4] is not None for x in own))


def test_without_both_outcomes_there_are_no_odds(spark):
    for broker in (None, "s"):
        rows = [("A", "link", None, True, broker, True), ("B", "link", None, True, broker, True)]
        got = conversion_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
        assert len(got) == 5 and all(r.odds_ratio is None for r in got)
    assert conversion_drivers(spark.createDataFrame([], SCHEMA)).count() == 0
