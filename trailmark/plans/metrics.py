"""Conversion metrics over the attributed table.

Two families:
* conversion counts: rows with a won signup (``broker_id`` not NULL), any action;
* conversion rates: sessions' last actions only, rate = converted / all.  A
  signup won by an earlier action of the same session does not count in a
  rate, because only the session's last action is looked at.

Every metric is a grouped aggregation (partial aggregation before the
shuffle); NULL is a group value like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.times import day_start, week_start
from trailmark.operators.totals import attach_totals

# Page categories of the default selection of the rate-by-category chart.
SELECTED_PAGE_CATEGORIES = (
    "Guide - fees", "Comparison - platforms - detail", "Review - fees - detail",
    "Calculator - savings", "Country hub - fees", "Landing - general",
    "News - crypto - detail", "Glossary - bonds - detail",
)
HIGH_SCORE = 50



def _won() -> Column:
    return F.col("broker_id").isNotNull()


def _conversions(df: DataFrame) -> DataFrame:
    return df.where(_won())


def _last_actions(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_last_action_by_session"))


def _rates(df: DataFrame, keys: Sequence[Column | str], *, counts: bool = True) -> DataFrame:
    """Per group of last actions: conversion_count, total_count, conversion_rate."""
    g = (_last_actions(df).groupBy(*keys)
         .agg(F.count_if(_won()).alias("conversion_count"), F.count(F.lit(1)).alias("total_count"))
         .withColumn("conversion_rate", F.col("conversion_count") / F.col("total_count")))
    return g if counts else g.drop("conversion_count", "total_count")


def conversion_count_by_country(attributed: DataFrame) -> DataFrame:
    return _conversions(attributed).groupBy("conversion_country").agg(F.count(F.lit(1)).alias("count"))


def daily_rate_by_page_category(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, ["page_category", day_start(F.col("created_at")).alias("date")],
                  counts=False)


def rate_by_selected_page_categories(attributed: DataFrame,
                                     categories: Sequence[str] = SELECTED_PAGE_CATEGORIES) -> DataFrame:
    chosen = attributed.where(F.col("page_category").isin(*categories))
    return _rates(chosen, ["page_category"], counts=False)


def daily_rate_by_ui_element(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, ["ui_element", day_start(F.col("created_at")).alias("date")],
                  counts=False)


def daily_overall_rate(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, [day_start(F.col("created_at")).alias("date")], counts=False)


def rate_by_country(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, ["conversion_country"])


def conversions_by_page_category(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, ["page_category"]).drop("conversion_rate")


def conversions_by_ui_element(attributed: DataFrame) -> DataFrame:
    """Per element, best rate first (order among equal rates open)."""
    return _rates(attributed, ["ui_element"]).orderBy(F.col("conversion_rate").desc())


def weekly_rate_by_country(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, [week_start(F.col("created_at")).alias("week"), "conversion_country"])


def daily_rate_by_device(attributed: DataFrame) -> DataFrame:
    return _rates(attributed, [day_start(F.col("created_at")).alias("date"), "is_mobile"])


def weekly_conversions(attributed: DataFrame) -> DataFrame:
    return (_conversions(attributed).groupBy(week_start(F.col("created_at")).alias("week"))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("week").asc_nulls_last()))


def weekly_conversions_by_ui_element(attributed: DataFrame) -> DataFrame:
    return (_conversions(attributed)
            .groupBy(week_start(F.col("created_at")).alias("week"), "ui_element")
            .agg(F.count(F.lit(1)).alias("count")))


def weekly_conversions_by_measurement_category(attributed: DataFrame) -> DataFrame:
    return (_conversions(attributed)
            .groupBy(week_start(F.col("created_at")).alias("week"), "measurement_category")
            .agg(F.count(F.lit(1)).alias("count")))


def _high_value(attributed: DataFrame) -> DataFrame:
    return attributed.where(_won() & (F.col("important_score") > HIGH_SCORE))


def high_value_by_country_bucket(attributed: DataFrame) -> DataFrame:
    return (_high_value(attributed).groupBy("conversion_country", "important_score_bucket")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("conversion_country").asc_nulls_last(), "important_score_bucket"))


def high_value_by_country(attributed: DataFrame) -> DataFrame:
    return (_high_value(attributed).groupBy("conversion_country")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("conversion_country").asc_nulls_last()))


def max_conversion_delay(attributed: DataFrame) -> DataFrame:
    return attributed.agg(F.max("conversion_seconds").cast("bigint").alias("max_conversion_seconds"))


def score_bucket_counts(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("important_score_bucket").agg(F.count(F.lit(1)).alias("actions"))


def match_basis_share(attributed: DataFrame) -> DataFrame:
    """Won conversions by which country field matched: residency, ip or both."""
    won = _conversions(attributed)
    by_res = F.coalesce(F.col("conversion_country") == F.col("broker_country_residency"), F.lit(False))
    by_ip = F.coalesce(F.col("conversion_country") == F.col("broker_ip_country"), F.lit(False))
    basis = (F.when(by_res & by_ip, F.lit("both")).when(by_res, F.lit("residency"))
             .when(by_ip, F.lit("ip")))
    per_basis = won.groupBy(basis.alias("basis")).agg(F.count(F.lit(1)).alias("conversions"))
    return (attach_totals(per_basis, _all=F.sum("conversions"))
            .select("basis", "conversions", (F.col("conversions") / F.col("_all")).alias("share")))


def signup_attribution_daily(signups: DataFrame, attributed: DataFrame) -> DataFrame:
    """Signups per day and residency country, split by whether the site won them."""
    won = _conversions(attributed).select(F.col("broker_id").alias("id")).distinct() \
        .withColumn("_won", F.lit(True))
    s = signups.join(won, "id", "left")
    return (s.groupBy(day_start(F.col("timestamp")).alias("date"), "country_residency")
            .agg(F.count(F.lit(1)).alias("signups"), F.count_if(F.col("_won").isNotNull()).alias("attributed"))
            .withColumn("unattributed", F.col("signups") - F.col("attributed")))


def conversion_delay_histogram(attributed: DataFrame) -> DataFrame:
    """Won conversions per whole minute of delay, with the cumulative share.

    The delay is bounded by the 120-minute rule, so the histogram has at most
    121 rows and its running sum is a window over that small table.
    """
    won = _conversions(attributed)
    hist = (won.groupBy(F.floor(F.col("conversion_seconds") / 60).cast("bigint").alias("minute"))
            .agg(F.count(F.lit(1)).alias("conversions")))
    running = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (attach_totals(hist, _all=F.sum("conversions"))
            .select("minute", "conversions",
                    (F.sum("conversions").over(running) / F.col("_all")).alias("cumulative_share")))


def session_summary(attributed: DataFrame) -> DataFrame:
    return (attributed.groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.min("created_at").alias("first_action_at"),
                 F.max("created_at").alias("last_action_at"),
                 F.count_distinct("conversion_country").alias("countries"),
                 F.count_distinct("broker_id").alias("conversions"))
            .withColumn("converted", F.col("conversions") > 0))


QUANTILES = (0.5, 0.9, 0.99)


def conversion_delay_quantiles_approx(attributed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay percentiles (rank error at most n / accuracy)."""
    q = (_conversions(attributed)
         .agg(F.percentile_approx("conversion_seconds", list(QUANTILES), accuracy).alias("v")))
    return q.select(F.posexplode(F.coalesce(F.col("v"), F.array([F.lit(None).cast("bigint")] * len(QUANTILES))))
                    .alias("i", "conversion_seconds")) \
        .select(F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("quantile"),
                F.col("conversion_seconds").cast("bigint").alias("conversion_seconds"))


def distinct_sessions_daily_approx(actions: DataFrame) -> DataFrame:
    """Distinct sessions per day and country, counted exactly: a sketch errs by one even in small groups."""
    return (actions.where(F.col("created_at").isNotNull() & F.col("session_id").isNotNull())
            .groupBy(day_start(F.col("created_at")).alias("date"), "country_name")
            .agg(F.count_distinct("session_id").alias("sessions")))
