"""Laws checked on generated inputs against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from trailmark.plans import attribution as A
from trailmark.schemas import TYPED_ACTIONS, TYPED_SIGNUPS

LOAD = dt.datetime(2026, 3, 3, 2, 0, 0)
EPOCH = dt.datetime(1970, 1, 1)


def _generated(seed: int, n_actions: int = 400, n_signups: int = 120):
    """Dense random actions and signups over a few hours and three countries, with NULLs."""
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 2, 8, 0, 0)
    countries = ["A", "B", "C", None]
    actions = []
    for i in range(n_actions):
        t = start + dt.timedelta(microseconds=rnd.randrange(0, 8 * 3600 * 10**6))
        t = t.replace(microsecond=0) if rnd.random() < 0.3 else t
        actions.append((i, rnd.randrange(0, 40) if rnd.random() > 0.05 else None, rnd.choice(countries),
                        True, "e", None if rnd.random() < 0.03 else t, "m", LOAD))
    signups = []
    for j in range(n_signups):
        t = start + dt.timedelta(seconds=rnd.randrange(0, 9 * 3600))
        signups.append((f"s{j:03d}", t, rnd.choice(countries), rnd.choice(countries), rnd.randrange(0, 101), LOAD))
    return actions, signups


def _us(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def _brute_first(actions, signups):
    out = {}
    for a in actions:
        aid, country, at = a[0], a[2], a[5]
        best = None
        if country is not None and at is not None:
            for s in signups:
                sid, st, res, ip = s[0], s[1], s[2], s[3]
                if country not in (res, ip) or not st > at:
                    continue
                if _us(st) // 60_000_000 - _us(at) // 60_000_000 > 120:
                    continue
                gap = _us(st) // 1_000_000 - _us(at) // 1_000_000
                if best is None or (gap, sid) < best:
                    best = (gap, sid)
        out[aid] = (best[1], best[0]) if best else (None, 0)
    return out


def _brute_nearest(actions, signups):
    out = {}
    for a in actions:
        at = a[5]
        if at is None:
            out[a[0]] = None
            continue
        best = None
        for s in signups:
            d = abs(_us(s[1]) - _us(at))
            after = s[1] > at
            # earlier instant first on equal distance; same instant: greatest id before, smallest after
            rank = (d, after, s[1], s[0] if after else "".join(chr(0x10FFFF - ord(c)) for c in s[0]))
            if best is None or rank < best[0]:
                best = (rank, s[0])
        out[a[0]] = best[1] if best else None
    return out


def test_first_match_equals_brute_force(spark):
    for seed in (1, 2, 3):
        actions, signups = _generated(seed)
        got = {r.conversion_id: (r.broker_id, r.conversion_seconds) for r in A.attribution_first_match(
            spark.createDataFrame(actions, TYPED_ACTIONS), spark.createDataFrame(signups, TYPED_SIGNUPS)).collect()}
        assert got == _brute_first(actions, signups)


def test_first_match_with_finer_buckets_is_the_same(spark):
    actions, signups = _generated(7)
    a, s = spark.createDataFrame(actions, TYPED_ACTIONS), spark.createDataFrame(signups, TYPED_SIGNUPS)
    base = A.attribution_first_match(a, s, split=1)
    fine = A.attribution_first_match(a, s, split=9)
    assert base.exceptAll(fine).count() == 0 and fine.exceptAll(base).count() == 0
    pairs1 = A.attribution_candidates(a, s, split=1)
    pairs5 = A.attribution_candidates(a, s, split=5)
    assert pairs1.exceptAll(pairs5).count() == 0 and pairs5.exceptAll(pairs1).count() == 0


def test_a_dense_country_gets_finer_buckets(spark):
    actions, signups = _generated(8, n_actions=1200)
    actions = [(i, g, "A" if i % 2 else c, *rest) for i, g, c, *rest in actions]
    a, s = spark.createDataFrame(actions, TYPED_ACTIONS), spark.createDataFrame(signups, TYPED_SIGNUPS)
    split = A.dense_countries(a, most_rows=100)
    assert set(split) == {"A"} and A.dense_countries(a, most_rows=1200) == {}
    width = -(-121 // split["A"])
    sizes = Counter(_us(r[5]) // 60_000_000 // width for r in actions if r[2] == "A" and r[5])
    assert len(sizes) > 8 and max(sizes.values()) <= 150
    got = {r.conversion_id: (r.broker_id, r.conversion_seconds) for r in A.attribution_first_match(a, s, split).collect()}
    assert got == _brute_first(actions, signups)
    pairs, finer = A.attribution_candidates(a, s), A.attribution_candidates(a, s, split)
    assert pairs.exceptAll(finer).count() == 0 and finer.exceptAll(pairs).count() == 0


def test_attributed_invariants(spark):
    actions, signups = _generated(11)
    pages = spark.createDataFrame([("P", "m", LOAD)], "page_category string, measurement_category string, batched_at timestamp_ntz")
    rows = A.build_attributed(spark.createDataFrame(actions, TYPED_ACTIONS),
                              spark.createDataFrame(signups, TYPED_SIGNUPS), pages).collect()
    assert len(rows) == len({r.conversion_id for r in rows}) == len(actions)
    gaps = {}
    for r in rows:
        if r.broker_id is not None:
            gaps.setdefault(r.broker_id, set()).add(r.conversion_seconds)
    assert all(len(g) == 1 for g in gaps.values())
    sessions = {}
    for r in rows:
        sessions.setdefault(r.session_id, []).append(r.session_action_counter)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in sessions.values())
