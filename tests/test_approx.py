"""Approximate metrics stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from trailmark import jobs
from trailmark.plans import metrics as M


def test_distinct_sessions_within_five_percent(spark, sf001):
    approx = jobs.distinct_sessions_daily_approx(spark, sf001)
    actions, _, _ = jobs._typed(spark, sf001)
    exact = (actions.where(F.col("created_at").isNotNull() & F.col("session_id").isNotNull())
             .groupBy(F.to_date("created_at").cast("timestamp_ntz").alias("date"), "country_name")
             .agg(F.countDistinct("session_id").alias("exact")))
    joined = approx.join(exact, [approx.date.eqNullSafe(exact.date),
                                 approx.country_name.eqNullSafe(exact.country_name)], "full")
    rows = joined.select("sessions", "exact").collect()
    assert rows and all(r.sessions is not None and r.exact is not None for r in rows)
    assert all(abs(r.sessions - r.exact) <= 0.05 * r.exact for r in rows)


def test_delay_quantiles_rank_error(spark, sf001):
    attributed = jobs.attributed_table(spark, sf001)
    values = sorted(r[0] for r in attributed.where("broker_id IS NOT NULL").select("conversion_seconds").collect())
    n = len(values)
    got = {r.quantile: r.conversion_seconds for r in M.conversion_delay_quantiles_approx(attributed).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
