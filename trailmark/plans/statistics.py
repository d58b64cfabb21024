"""Trend forecasts and chi-square tests over the metric tables.

Forecasts fit ``rate = intercept + slope * x`` by ordinary least squares per
group, with x = whole days since the group's first date; all groups are fitted
in one grouped aggregation (``regr_slope``/``regr_intercept``), and the future
days are generated with ``sequence`` from the per-group fit, so nothing loops
over groups on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.stats import chi2_p_value_1df, yates_chi2
from trailmark.operators.totals import attach_totals

FUTURE = "Regression (Future)"
ACTUAL = "Actual"


def _fit(daily: DataFrame, group: list[str]) -> DataFrame:
    """Per group: first and last date, slope and intercept (x in days from the first date)."""
    rows = daily.where(F.col("date").isNotNull())
    for g in group:
        rows = rows.where(F.col(g).isNotNull())
    first = F.min("date").over(Window.partitionBy(*group)) if group else F.min("date").over(Window.partitionBy())
    x = F.datediff(F.to_date("date"), F.to_date("_first")).cast("double")
    pts = rows.withColumn("_first", first).withColumn("_x", x)
    flat = F.max("_x") == F.min("_x")
    return (pts.groupBy(*group).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"),
        F.when(flat, F.lit(0.0)).otherwise(F.regr_slope("conversion_rate", "_x")).alias("_slope"),
        F.when(flat, F.avg("conversion_rate")).otherwise(F.regr_intercept("conversion_rate", "_x"))
        .alias("_intercept")))


def _future(fit: DataFrame, group: list[str], days: int) -> DataFrame:
    ahead = fit.select(*group, "_first", "_slope", "_intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"), "_last")
    date = F.date_add(F.to_date("_last"), F.col("_k"))
    x = F.datediff(date, F.to_date("_first")).cast("double")
    return ahead.select(*group, date.cast("timestamp_ntz").alias("date"),
                        (F.col("_intercept") + F.col("_slope") * x).alias("conversion_rate"),
                        F.lit(FUTURE).alias("source"))


def forecast_overall_rate(daily: DataFrame, days: int = 60) -> DataFrame:
    """Actual daily rates (source 'Actual') plus ``days`` forecast days."""
    actual = daily.select("date", "conversion_rate", F.lit(ACTUAL).alias("source"))
    return actual.unionByName(_future(_fit(daily, []), [], days))


def forecast_by_group(daily: DataFrame, group: str, days: int = 21) -> DataFrame:
    """Actual rows (source NULL) plus ``days`` forecast days per non-NULL group."""
    actual = daily.select(group, "date", "conversion_rate", F.lit(None).cast("string").alias("source"))
    return actual.unionByName(_future(_fit(daily, [group]), [group], days))


def chi_square_by(counts: DataFrame, key: str) -> DataFrame:
    """Per row: its (conversions, total) against the column sums of all rows.

    Table [[a, b], [c, d]] with a = conversion_count, b = all conversions - a,
    c = total_count, d = all totals - c; Yates-corrected.  The two sums are a
    one-row aggregate attached to every row.
    """
    with_sums = attach_totals(counts, _sc=F.sum("conversion_count"), _st=F.sum("total_count"))
    a, c = F.col("conversion_count"), F.col("total_count")
    chi2 = yates_chi2(a, F.col("_sc") - a, c, F.col("_st") - c)
    out = with_sums.select(key, "conversion_count", "total_count", chi2.alias("chi2"))
    return (out.withColumn("p_value", chi2_p_value_1df(F.col("chi2")))
            .withColumn("is_significant", F.col("p_value") < F.lit(0.05)))

