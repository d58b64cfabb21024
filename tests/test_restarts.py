"""Runs that stop midway, loads that arrive in parts, and corrections.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from trailmark.plans import pipeline as P
from trailmark.plans import typed as TY
from trailmark.plans.attribution import build_attributed
from trailmark.sources.catalog import Catalog

ACTIONS = "id string, session_id string, country_name string, is_mobile string, ui_element string, created_at string, measurement_category string, batched_at timestamp_ntz"
SIGNUPS = "timestamp string, country_residency string, ip_country string, important_score string, batched_at timestamp_ntz"
PAGES = "page_category string, measurement_category string, batched_at timestamp_ntz"
DAY = [dt.datetime(2026, 3, d) for d in range(1, 9)]
NOON = 1772366400  # 2026-03-01 12:00:00


def action(i, minute, load, country="AA"):
    return (str(i), str(i), country, "true", "button", f"2026-03-01 11:{minute:02d}:00", "01", DAY[load])


def signup(seconds, country, load):
    return (str(NOON + seconds), country, "ZZ", "70", DAY[load])


@pytest.fixture
def catalog(spark):
    return Catalog(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def rows_of(df):
    return sorted(map(str, df.drop("batched_at").collect()))


def full(spark, actions, signups, pages):
    return rows_of(build_attributed(TY.clean_actions(actions), TY.clean_signups(signups), TY.clean_page_map(pages)))


def test_load_in_parts_equals_the_whole_load(spark, catalog):
    rows = [action(i % 5, 10, 0, country) for i, country in enumerate(["bb", "BB", " bb", "aa", "cc", "AA", "Aa", "bb", "aa ", "cc"])]
    for part in (rows[6:], rows[:3], rows[3:6], rows[:3]):
        merged = P.upsert(catalog, "actions", spark.createDataFrame(part, ACTIONS))
    whole = TY.clean_actions(spark.createDataFrame(rows, ACTIONS))
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_repeated_key_is_never_published(spark, catalog):
    catalog.publish(spark.createDataFrame([(1,)], "id long"), "typed", "t", "id")
    with pytest.raises(ValueError):
        catalog.publish(spark.createDataFrame([(2,), (2,)], "id long"), "typed", "t", "id")
    assert [r.id for r in catalog.read("typed", "t").collect()] == [1]


def test_line_feed_after_a_number_or_time_is_quarantined(spark):
    good = action(1, 10, 0)
    bad = [("7\n", *good[1:]), (*good[:5], good[5] + "\n", *good[6:])]
    assert [r.reason for r in TY.quarantine_actions(spark.createDataFrame([good, *bad], ACTIONS)).collect()] == ["id", "created_at"]


def test_a_merge_shuffles_only_staged_columns_of_new_rows(spark, catalog, monkeypatch):
    frame, moved = type(spark.range(1)), []
    repartition = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, *by: moved.append(df) or repartition(df, *by))
    P.upsert(catalog, "actions", spark.createDataFrame([action(i, 10, 0) for i in range(1, 5)], ACTIONS))
    got = P.upsert(catalog, "actions", spark.createDataFrame([action(2, 10, 1, "bb"), action(9, 10, 1)], ACTIONS))
    assert {r.id: r.country_name for r in got.collect()} == {1: "AA", 2: "BB", 3: "AA", 4: "AA", 9: "AA"}
    assert [sorted(r.id for r in df.collect()) for df in moved] == [[1, 2, 3, 4], [2, 9]]
    assert not {"session_id", "country_name", "is_mobile"} & {c for df in moved for c in df.columns}


def test_rows_written_without_a_version_are_ignored(spark, catalog, monkeypatch):
    schema = "id long, at timestamp_ntz, v int"
    catalog.replace_rows(spark.createDataFrame([(1, DAY[0], 1), (2, DAY[1], 1)], schema), "typed", "t", "id", "at")
    with monkeypatch.context() as stopped:
        stopped.setattr(catalog, "write_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            catalog.replace_rows(spark.createDataFrame([(1, DAY[2], 2)], schema), "typed", "t", "id", "at")
    assert sorted(map(tuple, catalog.read("typed", "t").collect())) == [(1, DAY[0], 1), (2, DAY[1], 1)]
    catalog.replace_rows(spark.createDataFrame([(1, DAY[1], 2)], schema), "typed", "t", "id", "at")
    assert sorted(map(tuple, catalog.read("typed", "t").collect())) == [(1, DAY[1], 2), (2, DAY[1], 1)]
    assert set(catalog.stored_days("typed", "t")) == {"2026-03-02"}
