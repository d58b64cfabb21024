"""Attribution rules on tiny hand-built inputs, including the odd cases."""

from __future__ import annotations

import datetime as dt



from trailmark.plans import attribution as A
from trailmark.schemas import TYPED_ACTIONS, TYPED_PAGES, TYPED_SIGNUPS

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
LOAD = dt.datetime(2026, 3, 3, 2, 0, 0)


def _actions(spark, rows):
    """rows: (id, session, country, created_at)"""
    return spark.createDataFrame(
        [(i, s, c, True, "button", t, "m1", LOAD) for i, s, c, t in rows], TYPED_ACTIONS)


def _signups(spark, rows):
    """rows: (id, timestamp, residency, ip, score)"""
    return spark.createDataFrame([(i, t, r, ip, sc, LOAD) for i, t, r, ip, sc in rows], TYPED_SIGNUPS)


def _first(spark, actions, signups):
    out = A.attribution_first_match(_actions(spark, actions), _signups(spark, signups)).collect()
    return {r.conversion_id: (r.broker_id, r.conversion_seconds) for r in out}


def test_strictly_later_and_minute_boundaries(spark):
    s = dt.timedelta
    actions = [
        (1, 1, "AA", T0),                       # signup at the same instant: no match
        (2, 2, "BB", T0),                       # 120 min 59 s from hh:mm:00: 120 boundaries, match
        (3, 3, "CC", T0 + s(seconds=59)),       # 120 min 30 s from hh:mm:59: 121 boundaries, none
    ]
    signups = [
        ("a", T0, "AA", None, 10),
        ("b", T0 + s(minutes=120, seconds=59), "BB", None, 20),
        ("c", T0 + s(seconds=59) + s(minutes=120, seconds=30), None, "CC", 30),
    ]
    got = _first(spark, actions, signups)
    assert got == {1: (None, 0), 2: ("b", 7259), 3: (None, 0)}


def test_bucket_border_and_both_keys_once(spark):
    width = dt.timedelta(minutes=121)
    border = dt.datetime(1970, 1, 1) + width * ((T0 - dt.datetime(1970, 1, 1)) // width + 1)
    actions = [(1, 1, "PL", border - dt.timedelta(minutes=1)), (2, 2, "PL", border - dt.timedelta(seconds=1))]
    signups = [("x", border + dt.timedelta(minutes=5), "PL", "PL", 50)]
    cand = A.attribution_candidates(_actions(spark, actions), _signups(spark, signups)).collect()
    assert sorted((r.conversion_id, r.broker_id) for r in cand) == [(1, "x"), (2, "x")]


def test_null_country_and_null_time_stay_unmatched(spark):
    actions = [(1, 1, None, T0), (2, 2, "DE", None)]
    signups = [("a", T0 + dt.timedelta(minutes=5), "DE", None, 1)]
    assert _first(spark, actions, signups) == {1: (None, 0), 2: (None, 0)}


def test_ties_by_smallest_signup_id(spark):
    actions = [(1, 1, "DE", T0)]
    t = T0 + dt.timedelta(minutes=3)
    signups = [("z", t, "DE", None, 1), ("m", t, None, "DE", 2), ("q", t + dt.timedelta(seconds=1), "DE", None, 3)]
    assert _first(spark, actions, signups)[1] == ("m", 180)


def test_winner_pick_ties_losers_and_unmatched(spark):
    actions = [(1, 10, "DE", T0), (2, 11, "DE", T0), (3, 12, "DE", T0 - dt.timedelta(minutes=10)),
               (4, 13, "FR", T0)]
    signups = [("s", T0 + dt.timedelta(minutes=1), "DE", None, 95)]
    w = {r.conversion_id: r for r in A.attribution_winner(_actions(spark, actions), _signups(spark, signups)).collect()}
    assert (w[1].broker_id, w[1].is_converted, w[1].conversion_mapped_count, w[1].is_several_conversion) == ("s", True, 2, True)
    assert (w[2].broker_id, w[2].conversion_mapped_count) == ("s", 2)
    assert (w[3].broker_id, w[3].conversion_seconds, w[3].is_converted, w[3].conversion_mapped_count) == (None, None, None, 0)
    assert (w[4].broker_id, w[4].conversion_seconds, w[4].is_converted, w[4].conversion_mapped_count) == (None, 0, False, 0)


def test_attributed_buckets_and_counters(spark):
    scores = [None, 9, 10, 24, 25, 49, 50, 74, 75, 89, 90]
    actions, signups = [], []
    for i, sc in enumerate(scores):
        c = f"C{i}"
        actions.append((i, 7 if i < 5 else None, c, T0 + dt.timedelta(hours=i)))
        signups.append((f"s{i}", T0 + dt.timedelta(hours=i, minutes=1), c, None, sc))
    pages = spark.createDataFrame([("Page B", "m1", LOAD), ("Page A", "m1", LOAD)], TYPED_PAGES)
    out = {r.conversion_id: r for r in
           A.build_attributed(_actions(spark, actions), _signups(spark, signups), pages).collect()}
    buckets = [out[i].important_score_bucket[0] for i in range(len(scores))]
    assert buckets == list("01223344556")
    assert {out[i].page_category for i in out} == {"Page A"}
    session7 = sorted((out[i].session_action_counter, out[i].is_last_action_by_session) for i in range(5))
    assert session7 == [(1, False), (2, False), (3, False), (4, False), (5, True)]
    assert all(out[i].conversions_by_session == 5 for i in range(5))
    assert sorted(out[i].session_action_counter for i in range(5, 11)) == [1, 2, 3, 4, 5, 6]


def test_result_independent_of_partitioning(spark, sf001):
    from trailmark import jobs
    actions, signups, _ = jobs._typed(spark, sf001)
    a = A.attribution_first_match(actions, signups)
    b = A.attribution_first_match(actions.repartition(13), signups.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_match_plan_has_no_nested_loop(spark, sf001):
    from trailmark import jobs
    actions, signups, _ = jobs._typed(spark, sf001)
    plan = A.attribution_first_match(actions, signups)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_matches_carry_no_details_of_signups(spark):
    """Countries and scores join at the winner pick, and losers get none (rows made up for the test)."""
    actions = _actions(spark, [(1, 1, "DE", T0), (2, 1, "DE", T0 + dt.timedelta(seconds=30)), (3, 2, None, None)])
    signups = _signups(spark, [("s", T0 + dt.timedelta(seconds=60), "DE", "FR", 7)])
    first = A.first_matches(actions, signups)
    assert first.columns == list(A.FIRST_MATCH)
    won = A.pick_winners(first, signups).orderBy("id").select("broker_country_residency", "broker_ip_country", "important_score", "created_at").collect()
    assert [tuple(r) for r in won] == [(None, None, None, T0), ("DE", "FR", 7, T0 + dt.timedelta(seconds=30)), (None, None, None, None)]


def test_only_contenders_reach_the_winner_pick(spark):
    """A busy country: most matched actions are beaten by a neighbour and must not be compared again (rows made up for the test)."""
    after = dt.timedelta
    actions = _actions(spark, [(i, i % 7, "DE" if i % 3 else "FR", T0 + after(seconds=i // 2 * 5)) for i in range(600)]
                       + [(900, 1, None, T0), (901, 1, "DE", None), (902, 1, "DE", T0 + after(hours=9))])
    signups = _signups(spark, [(f"s{i}", T0 + after(seconds=200 * i + 1), "DE", "FR" if i % 2 else None, i) for i in range(10)])
    first = A.first_matches(actions, signups)
    contenders = A.first_matches(actions, signups, contenders=True)
    every, few = (A.pick_winners(m).orderBy("id").collect() for m in (first, contenders))
    assert every == few
    assert first.where("broker_id is not null").count() > 300
    assert contenders.where("broker_id is not null").count() <= 2 * 2 * 10 * 2
