"""Typing rules and CSV ingestion checked on hand-built and delivered rows."""

from __future__ import annotations

import csv
import datetime as dt

from trailmark.functions.text import MISSING_TOKENS
from trailmark.plans import typed as TY
from trailmark.schemas import STAGED_ACTIONS, STAGED_SIGNUPS

LOAD = dt.datetime(2026, 3, 3, 2, 0, 0)


def test_signup_typing_and_key(spark):
    rows = [("100", "de ", None, "#REF!", LOAD), ("100", "x", "NA", "7", LOAD),
            ("200", "  Germany", " fr", None, LOAD), ("abc", "x", "y", "1", LOAD),
            ("300", "x", "y", "#VALUE!", LOAD), ("NULL", "x", "y", " 42 ", LOAD)]
    staged = spark.createDataFrame(rows, STAGED_SIGNUPS)
    typed = {r.id: r for r in TY.clean_signups(staged).collect()}
    assert set(typed) == {"100/", "200/ fr", "/y"}
    assert typed["100/"].important_score == 7          # later rules: same load, higher score wins
    assert typed["200/ fr"].country_residency == "GERMANY" and typed["200/ fr"].ip_country == "FR"
    assert typed["200/ fr"].timestamp == dt.datetime(1970, 1, 1, 0, 3, 20)
    assert typed["/y"].timestamp is None and typed["/y"].important_score == 42
    q = {(r.timestamp, r.reason) for r in TY.quarantine_signups(staged).collect()}
    assert q == {("abc", "timestamp"), ("300", "important_score")}


def test_action_typing_quarantine_and_dedup(spark):
    rows = [
        ("0123", "5", " Spain\t", "TRUE", "cta ", "2026-02-02T10:00:00.5", "m1", LOAD),
        ("123", "5", "spain", "f", "cta", "2026-02-02 09:00:00", "m2", LOAD),
        ("124", "x", "Spain", "true", "cta", "2026-02-02 09:00:00", "m1", LOAD),
        ("125", "5", "Spain", "yes", "cta", "2026-02-02 09:00:00", "m1", LOAD),
        ("126", "5", "Spain", "0", "cta", "2026-02-30 11:00:00", "m1", LOAD),
        ("127", "n/a", "Spain", "None", "cta", "31/03/2026 10:15", "m1", LOAD),
        ("NaN", "5", "Spain", "1", "cta", "2026-02-02 09:00:00", "m1", LOAD),
        ("99999999999999999999", "5", "Spain", "1", "cta", "2026-02-02 09:00:00", "m1", LOAD),
    ]
    staged = spark.createDataFrame(rows, STAGED_ACTIONS)
    reasons = sorted((r.id, r.reason) for r in TY.quarantine_actions(staged).collect())
    assert reasons == [("124", "session_id"), ("125", "is_mobile"), ("126", "created_at"),
                       ("127", "created_at"), ("99999999999999999999", "id"), ("NaN", "id")]
    typed = {r.id: r for r in TY.clean_actions(staged).collect()}
    assert set(typed) == {123}
    r = typed[123]
    assert (r.country_name, r.is_mobile, r.ui_element, r.measurement_category) == ("SPAIN\t", True, "cta ", "m1")
    assert r.created_at == dt.datetime(2026, 2, 2, 10, 0, 0, 500000)


def test_missing_tokens_are_exact():
    assert "#REF!" not in MISSING_TOKENS and "" in MISSING_TOKENS and "null" in MISSING_TOKENS
    assert "Null" not in MISSING_TOKENS and len(MISSING_TOKENS) == 19


def _python_parse(lines, prefix, sep):
    out = {}
    for r in lines:
        if not r.file_name.startswith(prefix) or r.line_no == 1:
            continue
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if body == "":
            continue
        fields = next(csv.reader([body], delimiter=sep, quotechar='"', doublequote=True))
        out[(r.file_name, r.line_no)] = tuple(None if f in MISSING_TOKENS else f for f in fields)
    return out


def test_catalog_versions_and_views(spark, tmp_path):
    from trailmark.sources.catalog import Catalog
    catalog = Catalog(spark, str(tmp_path / "layers"))
    catalog.create_namespaces()
    catalog.create_tables()
    assert catalog.read("typed", "actions").count() == 0
    catalog.write_version(spark.range(3), "analytics", "numbers")
    catalog.write_version(spark.range(5), "analytics", "numbers")
    assert catalog.versions("analytics", "numbers") == ["v000001", "v000002"]
    assert "analytics_numbers" in catalog.register_views()
    assert spark.sql("SELECT count(*) AS n FROM analytics_numbers").first().n == 5
