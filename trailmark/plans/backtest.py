"""How far the trend forecasts would have missed, had they been made in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.functions.times import week_start
from trailmark.plans.metric_sums import OVERALL

# Days that each forecast looks ahead.
HORIZONS = {OVERALL: 60, "page_category": 21, "ui_element": 21}
_NOISE = 1e-9


def _series(sums: DataFrame) -> DataFrame:
    """Daily rates (``y``) of all forecast series, with ``x`` = days since the first date of the series."""
    horizon = F.create_map(*[F.lit(x) for pair in HORIZONS.items() for x in pair])[F.col("dimension")]
    known = sums.where(F.col("dimension").isin(*HORIZONS) & F.col("date").isNotNull() & (F.col("last_actions") > 0)
                       & ((F.col("dimension") == OVERALL) | F.col("value").isNotNull()))
    day = F.to_date("date")
    return known.select(F.col("dimension").alias("forecast"), "value", horizon.alias("horizon"), day.alias("day"),
                        F.datediff(day, F.min(day).over(Window.partitionBy("dimension", "value"))).cast("double").alias("x"),
                        (F.col("last_action_conversions") / F.col("last_actions")).alias("y"))


def forecast_backtest(sums: DataFrame) -> DataFrame:
    """``forecast, value, cutoff, days, trend_error, average_error`` for every Monday with days before and ahead.

    ``trend_error`` is the mean absolute distance of the actual rates ahead from the straight line through the days
    before the cutoff; ``average_error`` is their distance from the plain average of those days.  A trend is worth
    following where its error is the smaller one.  All lines of a series come from one running sum over its days.
    """
    series = _series(sums)
    earliest = F.date_add("day", 1 - F.col("horizon"))
    mondays = F.sequence(F.to_date(week_start(F.col("day"))), earliest, F.expr("INTERVAL '-7' DAY"))
    ahead = series.select("forecast", "value", F.explode(mondays).alias("cutoff"), "x", "y")

    # A cutoff sorts before the day that it falls on, so it sees the sums of the days before it.
    cutoffs = ahead.select("forecast", "value", F.col("cutoff").alias("day"), F.lit(0).alias("kind"),
                           F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("y")).distinct()
    so_far = Window.partitionBy("forecast", "value").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x, y = F.col("x"), F.col("y")
    sums_so_far = {"n": F.count("x"), "sx": F.sum("x"), "sy": F.sum("y"), "sxx": F.sum(x * x), "sxy": F.sum(x * y)}
    n, sx, sy, sxx, sxy = (F.col(c) for c in sums_so_far)
    slope = F.when(n == 1, F.lit(0.0)).otherwise((n * sxy - sx * sy) / (n * sxx - sx * sx))
    lines = (series.select("forecast", "value", "day", F.lit(1).alias("kind"), "x", "y").unionByName(cutoffs)
             .select("forecast", "value", "day", "kind", *[c.over(so_far).alias(name) for name, c in sums_so_far.items()])
             .where((F.col("kind") == 0) & (n > 0))
             .select(F.col("forecast").alias("f"), F.col("value").alias("v"), F.col("day").alias("c"),
                     slope.alias("slope"), (sx / n).alias("mean_x"), (sy / n).alias("mean_y")))

    same = (F.col("forecast") == F.col("f")) & F.col("value").eqNullSafe(F.col("v")) & (F.col("cutoff") == F.col("c"))
    line = F.col("mean_y") + F.col("slope") * (x - F.col("mean_x"))

    def error(expected):
        mean = F.avg(F.abs(y - expected))
        return F.when(mean < _NOISE, F.lit(0.0)).otherwise(mean)

    return (ahead.join(lines, same).groupBy("forecast", "value", F.col("cutoff").cast("timestamp_ntz").alias("cutoff"))
            .agg(F.count(F.lit(1)).alias("days"), error(line).alias("trend_error"), error(F.col("mean_y")).alias("average_error")))
