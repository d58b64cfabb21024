"""Staging -> typed layer: quarantine, typing, normalisation and dedup.

Every staged field arrives as text.  Rows that cannot be typed are listed with
the first failing check (quarantine) and kept out of the typed layer; the rest
are typed, normalised and reduced to one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.functions import text as T
from trailmark.functions import times as TM
from trailmark.operators.dedup import latest_per_key
from trailmark.schemas import ACTION_FIELDS, PAGE_FIELDS, SIGNUP_FIELDS

EPOCH_START = dt.datetime(1970, 1, 1)


def _n(name: str) -> Column:
    return T.nullify_tokens(F.col(name))


# ---------------------------------------------------------------- actions

def _parsed_actions(staged: DataFrame) -> DataFrame:
    """Staged actions with every field parsed once and the first failing check.

    Adds ``_n_*`` (missing tokens as NULL), ``_v_*`` (typed values, NULL when
    not parseable) and ``_reason``; a field fails its check when it is present
    but has no typed value.
    """
    n = staged.select("*", *[T.nullify_tokens(F.col(c)).alias(f"_n_{c}") for c in ACTION_FIELDS])
    v = n.select(
        "*",
        T.to_long(F.col("_n_id")).alias("_v_id"),
        T.to_long(F.col("_n_session_id")).alias("_v_session_id"),
        T.to_flag(F.col("_n_is_mobile")).alias("_v_is_mobile"),
        TM.parse_action_time(F.col("_n_created_at")).alias("_v_created_at"))
    reason = (F.when(F.col("_v_id").isNull(), F.lit("id"))
              .when(_present_bad("session_id"), F.lit("session_id"))
              .when(_present_bad("is_mobile"), F.lit("is_mobile"))
              .when(_present_bad("created_at"), F.lit("created_at")))
    return v.withColumn("_reason", reason)


def _present_bad(field: str) -> Column:
    return F.col(f"_n_{field}").isNotNull() & F.col(f"_v_{field}").isNull()


def action_reject_reason(df: DataFrame) -> Column:
    """First failing typing check of a staged action row, NULL if it types."""
    id_, sess, mob, at = _n("id"), _n("session_id"), _n("is_mobile"), _n("created_at")
    return (F.when(id_.isNull() | ~T.is_integer_text(id_), F.lit("id"))
            .when(sess.isNotNull() & ~T.is_integer_text(sess), F.lit("session_id"))
            .when(mob.isNotNull() & ~T.is_flag_text(mob), F.lit("is_mobile"))
            .when(at.isNotNull() & ~TM.is_action_time_text(at), F.lit("created_at")))


def quarantine_actions(staged: DataFrame) -> DataFrame:
    """Staged action rows that cannot be typed, as delivered, with the reason."""
    return (_parsed_actions(staged).where(F.col("_reason").isNotNull())
            .select(*ACTION_FIELDS, "batched_at", F.col("_reason").alias("reason")))


def typed_action_rows(staged: DataFrame) -> DataFrame:
    """Typed action rows (before dedup) plus the staged texts used to break ties."""
    return _parsed_actions(staged).where(F.col("_reason").isNull()).select(
        F.col("_v_id").alias("id"),
        F.col("_v_session_id").alias("session_id"),
        T.country(F.col("_n_country_name")).alias("country_name"),
        F.col("_v_is_mobile").alias("is_mobile"),
        F.col("_n_ui_element").alias("ui_element"),
        F.col("_v_created_at").alias("created_at"),
        F.col("_n_measurement_category").alias("measurement_category"),
        F.col("batched_at"),
        F.col("_n_country_name").alias("_raw_country"),
        F.col("_n_is_mobile").alias("_raw_mobile"),
        F.col("_n_session_id").alias("_raw_session"),
    )


ACTION_ORDER = ("created_at", "batched_at", "_raw_country", "measurement_category",
                 "ui_element", "_raw_mobile", "_raw_session")
TYPED_ACTION_COLUMNS = ("id", "session_id", "country_name", "is_mobile", "ui_element",
                        "created_at", "measurement_category", "batched_at")


def from_staged_texts() -> dict[str, Column]:
    """The typed columns of an action that follow from its staged texts, so that rows can travel without them."""
    return {"session_id": T.to_long(F.col("_raw_session")), "country_name": T.country(F.col("_raw_country")),
            "is_mobile": T.to_flag(F.col("_raw_mobile"))}


def dedup_actions(rows: DataFrame) -> DataFrame:
    """One row per id: latest created_at, then latest load, then greatest staged texts.

    What follows from a staged text is derived again from the text that stays.
    """
    derived = from_staged_texts()
    return latest_actions(rows.drop(*derived)).withColumns(derived).select(*TYPED_ACTION_COLUMNS)


def latest_actions(rows: DataFrame) -> DataFrame:
    """As :func:`dedup_actions`, with the staged texts that later merges need to break ties."""
    return latest_per_key(rows, ["id"], ACTION_ORDER)


def clean_actions(staged: DataFrame) -> DataFrame:
    """Typed, normalised website actions: one row per action id."""
    return dedup_actions(typed_action_rows(staged))


# ---------------------------------------------------------------- signups

def signup_reject_reason(df: DataFrame) -> Column:
    ts, score = _n("timestamp"), _n("important_score")
    return (F.when(ts.isNotNull() & ~T.is_integer_text(ts), F.lit("timestamp"))
            .when(score.isNotNull() & (score != F.lit("#REF!")) & ~T.is_integer_text(score),
                  F.lit("important_score")))


def _parsed_signups(staged: DataFrame) -> DataFrame:
    """Staged signups with every field parsed once and the first failing check."""
    n = staged.select("*", *[T.nullify_tokens(F.col(c)).alias(f"_n_{c}") for c in SIGNUP_FIELDS])
    v = n.select(
        "*",
        T.to_long(F.col("_n_timestamp")).alias("_v_timestamp"),
        F.when(F.col("_n_important_score") == F.lit("#REF!"), F.lit(0).cast("bigint"))
        .otherwise(T.to_long(F.col("_n_important_score"))).alias("_v_important_score"))
    reason = (F.when(_present_bad("timestamp"), F.lit("timestamp"))
              .when(_present_bad("important_score"), F.lit("important_score")))
    return v.withColumn("_reason", reason)


def quarantine_signups(staged: DataFrame) -> DataFrame:
    """Staged signup rows that cannot be typed, as delivered, with the reason."""
    return (_parsed_signups(staged).where(F.col("_reason").isNotNull())
            .select(*SIGNUP_FIELDS, "batched_at", F.col("_reason").alias("reason")))


def signup_key(ts_text: Column, ip_text: Column) -> Column:
    """Signup key: raw epoch text '/' raw IP country text, a missing part as ''."""
    return F.concat(F.coalesce(ts_text, F.lit("")), F.lit("/"), F.coalesce(ip_text, F.lit("")))


SIGNUP_ORDER = ("batched_at", "important_score", "country_residency")
TYPED_SIGNUP_COLUMNS = ("id", "timestamp", "country_residency", "ip_country",
                        "important_score", "batched_at")


def typed_signup_rows(staged: DataFrame) -> DataFrame:
    return _parsed_signups(staged).where(F.col("_reason").isNull()).select(
        signup_key(F.col("_n_timestamp"), F.col("_n_ip_country")).alias("id"),
        TM.from_epoch_seconds(F.col("_v_timestamp")).alias("timestamp"),
        T.country(F.col("_n_country_residency")).alias("country_residency"),
        T.country(F.col("_n_ip_country")).alias("ip_country"),
        F.col("_v_important_score").alias("important_score"),
        F.col("batched_at"),
    )


def dedup_signups(rows: DataFrame) -> DataFrame:
    """One row per id: latest load, then highest score, then greatest residency."""
    return latest_per_key(rows, ["id"], SIGNUP_ORDER).select(*TYPED_SIGNUP_COLUMNS)


def clean_signups(staged: DataFrame) -> DataFrame:
    """Typed, normalised signups: one row per signup key."""
    return dedup_signups(typed_signup_rows(staged))


# ---------------------------------------------------------------- page lookup

def typed_page_rows(staged: DataFrame) -> DataFrame:
    return (staged.select(_n("page_category").alias("page_category"),
                          _n("measurement_category").alias("measurement_category"),
                          F.col("batched_at"))
            .where(F.col("page_category").isNotNull()))


def dedup_pages(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["page_category"], ["batched_at", "measurement_category"]).select(*PAGE_FIELDS, "batched_at")


def clean_page_map(staged: DataFrame) -> DataFrame:
    """Latest delivered row of each page category."""
    return dedup_pages(typed_page_rows(staged))


def page_lookup(pages: DataFrame) -> DataFrame:
    """measurement_category -> the smallest page_category mapped to it."""
    return (pages.where(F.col("measurement_category").isNotNull())
            .groupBy("measurement_category")
            .agg(F.min("page_category").alias("page_category")))


# ---------------------------------------------------------------- reports

def latest_load(df: DataFrame) -> dt.datetime:
    """Latest ``batched_at`` of a table (1970-01-01 when empty): one scalar."""
    value = df.agg(F.max("batched_at")).first()[0]
    return value if value is not None else EPOCH_START


def rows_since_last_load(staged: DataFrame, last_loaded: dt.datetime) -> DataFrame:
    """Staged rows a target has not yet taken in (``batched_at`` > its latest load).

    The cutoff is a literal, so the filter reaches the Parquet scan and skips
    row groups of older loads.
    """
    return staged.where(F.col("batched_at") > F.lit(last_loaded).cast("timestamp_ntz"))


def _version(*cols: Column) -> Column:
    """All compared text fields of a staged row as one struct (NULLs compare equal)."""
    padded = list(cols) + [F.lit(None).cast("string")] * (6 - len(cols))
    return F.struct(*[c.alias(f"v{i}") for i, c in enumerate(padded)])


def duplicate_key_report(actions: DataFrame, signups: DataFrame, pages: DataFrame) -> DataFrame:
    """Keys staged more than once: rows, distinct loads and distinct versions."""
    a = actions.where(action_reject_reason(actions).isNull()).select(
        F.lit("site_actions").alias("table_name"),
        T.to_long(_n("id")).cast("string").alias("key_value"),
        F.col("batched_at"),
        _version(*[_n(c) for c in ACTION_FIELDS if c != "id"]).alias("version"))
    s = signups.where(signup_reject_reason(signups).isNull()).select(
        F.lit("signups").alias("table_name"),
        signup_key(_n("timestamp"), _n("ip_country")).alias("key_value"),
        F.col("batched_at"),
        _version(_n("country_residency"), _n("important_score")).alias("version"))
    p = pages.select(
        F.lit("page_categories").alias("table_name"),
        _n("page_category").alias("key_value"),
        F.col("batched_at"),
        _version(_n("measurement_category")).alias("version"),
    ).where(F.col("key_value").isNotNull())
    return (a.unionByName(s).unionByName(p)
            .groupBy("table_name", "key_value")
            .agg(F.count(F.lit(1)).alias("staged_rows"),
                 F.count_distinct("batched_at").alias("loads"),
                 F.count_distinct("version").alias("versions"))
            .where(F.col("staged_rows") > 1))


def late_arrival_report(actions: DataFrame, signups: DataFrame) -> DataFrame:
    """Staged rows per source by days between event day and load day."""
    a = actions.select(F.lit("site_actions").alias("source"),
                       TM.parse_action_time(_n("created_at")).alias("event_at"), "batched_at")
    s = signups.select(F.lit("signups").alias("source"),
                       TM.from_epoch_seconds(T.to_long(_n("timestamp"))).alias("event_at"),
                       "batched_at")
    return (a.unionByName(s).where(F.col("event_at").isNotNull())
            .select("source", F.datediff(F.to_date("batched_at"), F.to_date("event_at"))
                    .alias("lag_days"))
            .groupBy("source", "lag_days").agg(F.count(F.lit(1)).alias("staged_rows")))


def page_category_coverage(actions: DataFrame, pages: DataFrame) -> DataFrame:
    """Page codes of typed actions that the typed lookup does not map."""
    mapped = pages.where(F.col("measurement_category").isNotNull()).select("measurement_category").distinct()
    unmapped = actions.join(mapped, "measurement_category", "left_anti")
    return (unmapped.groupBy("measurement_category")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.min("created_at").alias("first_seen"),
                 F.max("created_at").alias("last_seen")))
