"""Page contributions against walks solved page by page.  All rows are made up for the test."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import numpy as np
import pytest

from trailmark.plans.journeys import page_removal_effect
from trailmark.sources.catalog import Catalog

SCHEMA = "session_id bigint, session_action_counter bigint, page_category string, broker_id string"


def _chance_to_win(paths, lost=None):
    """Chance that a walk by the observed steps wins, found by following it for many steps; ``lost`` is a state that ends it."""
    steps, total = Counter(), Counter()
    for path in paths:
        for a, b in zip(path, path[1:]):
            steps[a, b] += 1
            total[a] += 1
    states = sorted({s for pair in steps for s in pair}, key=repr)
    at = {s: i for i, s in enumerate(states)}
    move = np.zeros((len(states), len(states)))
    for (a, b), n in steps.items():
        move[at[a], at["lost" if b == lost else b]] += n / total[a]
    for end in ("won", "lost"):
        if end in at:
            move[at[end], at[end]] = 1
    return np.linalg.matrix_power(move, 4096)[at["start"], at["won"]]


def test_effects_equal_walks_without_the_page(spark):
    rnd = random.Random(5)
    rows, paths = [], [["start", ("page", "only lost"), "lost"]]
    rows.append((99, 1, "only lost", None))
    for session in [None, *range(60)]:
        path, won = ["start"], False
        for i in range(1, rnd.randrange(2, 9)):
            page, wins = rnd.choice(["a", "b", "b", "c", None]), rnd.random() < 0.15
            rows.append((session, i, page, "s" if wins else None))
            if not won:
                path.append(("page", page))
            won = won or wins
        paths.append([*path, "won" if won else "lost"])
    catalog = Catalog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    got = {r.page_category: r for r in page_removal_effect(catalog, spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = _chance_to_win(paths)
    assert whole == pytest.approx(sum(p[-1] == "won" for p in paths) / len(paths))
    assert set(got) == {"a", "b", "c", None, "only lost"}
    for page, row in got.items():
        holding = [p for p in paths if ("page", page) in p]
        assert (row.visits, row.sessions, row.won_sessions) == (
            sum(p.count(("page", page)) for p in paths), len(holding), sum(p[-1] == "won" for p in holding))
        assert row.removal_effect == pytest.approx(1 - _chance_to_win(paths, ("page", page)) / whole, abs=1e-9)
    assert catalog.read("analytics", "page_steps").where("source = 'start'").groupBy().sum("steps").first()[0] == len(paths)


def test_without_conversions_or_rows(spark):
    catalog = Catalog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    none_won = spark.createDataFrame([(1, 1, "a", None), (1, 2, "b", None)], SCHEMA)
    assert [r.removal_effect for r in page_removal_effect(catalog, none_won).collect()] == [None, None]
    assert page_removal_effect(catalog, none_won.limit(0)).collect() == []
