"""Lead-score buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels of the lead score (0..100) and the exclusive upper bounds of
# buckets 1..5; a missing score is bucket 0 and 90 or more is bucket 6.
NO_SCORE = "0 - No Score"
BUCKETS = ((10, "1 - Below 10"), (25, "2 - Below 25"), (50, "3 - Below 50"),
           (75, "4 - Below 75"), (90, "5 - Below 90"))
TOP_BUCKET = "6 - Above 90"


def score_bucket(score: Column) -> Column:
    expr = F.when(score.isNull(), F.lit(NO_SCORE))
    for bound, label in BUCKETS:
        expr = expr.when(score < bound, F.lit(label))
    return expr.otherwise(F.lit(TOP_BUCKET))
