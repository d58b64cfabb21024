"""Paths to signups on small tables with results worked out by hand (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt

from tests.test_attribution_edges import LOAD, T0, _actions, _signups
from trailmark.plans import paths as PA
from trailmark.plans.attribution import attribution_candidates, build_attributed
from trailmark.schemas import TYPED_PAGES

MINUTE = dt.timedelta(minutes=1)


def _tables(spark):
    """Session 1 wins with its third action, the actions without a session with their first."""
    actions = _actions(spark, [(1, 1, "DE", T0), (2, 1, "DE", T0 + MINUTE), (3, 1, "DE", T0 + 2 * MINUTE),
                               (4, None, "FR", T0), (5, None, "FR", T0 + 9 * MINUTE), (6, 2, "DE", T0), (7, 3, None, None)])
    signups = _signups(spark, [("a", T0 + 3 * MINUTE, "DE", None, 1), ("b", T0 + 5 * MINUTE, "FR", "FR", 1)])
    pages = spark.createDataFrame([("Page", "m1", LOAD)], TYPED_PAGES)
    return actions, signups, build_attributed(actions, signups, pages).checkpoint()


def test_path_length_and_credit(spark):
    actions, signups, attributed = _tables(spark)
    assert sorted(map(tuple, PA.conversion_path_length(attributed).collect())) == [("Page", 0, 1), ("Page", 2, 1)]
    # Signup a was touched by actions 1 to 3, not by 6 of another session; signup b by action 4.
    (row,) = PA.touchpoint_credit(actions, signups, attributed).collect()
    assert tuple(row)[:4] == ("Page", 4, 2, 2) and abs(row.equal_share - 2) < 1e-9


def test_chance_matches(spark):
    week = dt.timedelta(days=7)
    actions = _actions(spark, [(1, 1, "DE", T0), (2, 2, "DE", T0 + week), (3, 3, "FR", T0), (4, 4, None, T0)])
    signups = _signups(spark, [("a", T0 + MINUTE, "DE", None, 1), ("n", None, "DE", None, 1)])
    got = {r.country_name: tuple(r)[1:] for r in PA.chance_match_baseline(actions, signups).collect()}
    assert got == {"DE": (1, 0.5, 0.5), "FR": (0, 0.0, None), None: (0, 0.0, None)}


def test_credit_forms_no_pairs_with_other_sessions(spark):
    actions, signups, _ = _tables(spark)
    crowd = _actions(spark, [(100 + i, 50 + i, "DE", T0) for i in range(40)])
    sessions = spark.createDataFrame([("a", 1), ("b", None)], "broker_id string, session_id bigint")
    pairs = attribution_candidates(actions.unionByName(crowd), signups, sessions=sessions)
    assert sorted((r.conversion_id, r.broker_id) for r in pairs.collect()) == [(1, "a"), (2, "a"), (3, "a"), (4, "b")]
