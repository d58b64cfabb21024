"""Declared schemas of the staging, typed and analytics layers."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampNTZType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, L, B, D, NTZ, TS = StringType(), LongType(), BooleanType(), DoubleType(), TimestampNTZType(), TimestampType()

ACTION_FIELDS = ("id", "session_id", "country_name", "is_mobile", "ui_element",
                 "created_at", "measurement_category")
SIGNUP_FIELDS = ("timestamp", "country_residency", "ip_country", "important_score")
PAGE_FIELDS = ("page_category", "measurement_category")

STAGED_ACTIONS = _schema(*[(f, S) for f in ACTION_FIELDS], ("batched_at", NTZ))
STAGED_SIGNUPS = _schema(*[(f, S) for f in SIGNUP_FIELDS], ("batched_at", NTZ))
STAGED_PAGES = _schema(*[(f, S) for f in PAGE_FIELDS], ("batched_at", NTZ))

TYPED_ACTIONS = _schema(
    ("id", L), ("session_id", L), ("country_name", S), ("is_mobile", B), ("ui_element", S),
    ("created_at", NTZ), ("measurement_category", S), ("batched_at", NTZ))
TYPED_SIGNUPS = _schema(
    ("id", S), ("timestamp", NTZ), ("country_residency", S), ("ip_country", S),
    ("important_score", L), ("batched_at", NTZ))
TYPED_PAGES = _schema(("page_category", S), ("measurement_category", S), ("batched_at", NTZ))

ATTRIBUTED = _schema(
    ("conversion_id", L), ("session_id", L), ("session_action_counter", L),
    ("last_action_by_session_count", L), ("is_last_action_by_session", B),
    ("conversions_by_session", L), ("conversion_country", S), ("is_mobile", B),
    ("ui_element", S), ("created_at", NTZ), ("measurement_category", S), ("page_category", S),
    ("broker_id", S), ("conversion_mapped_count", L), ("is_several_conversion", B),
    ("broker_timestamp", NTZ), ("broker_country_residency", S), ("broker_ip_country", S),
    ("important_score", L), ("important_score_bucket", S), ("conversion_seconds", L),
    ("is_converted", B), ("batched_at", TS))

ATTRIBUTED_NEAREST = _schema(
    ("conversion_id", L), ("session_id", L), ("session_action_counter", L),
    ("last_action_by_session_count", L), ("conversions_by_session", L),
    ("conversion_country", S), ("is_mobile", B), ("ui_element", S), ("created_at", NTZ),
    ("measurement_category", S), ("page_category", S), ("broker_id", S),
    ("broker_timestamp", NTZ), ("broker_country_residency", S), ("broker_ip_country", S),
    ("important_score", L), ("important_score_bucket", S), ("conversion_seconds", D),
    ("is_converted", B))
