"""Statistical column expressions: Yates-corrected 2x2 chi-square and its p-value."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Critical value of the chi-square distribution with 1 degree of freedom at 0.05.
CHI2_CRITICAL_1DF_05 = 3.841458820694124


def yates_chi2(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Yates-corrected chi-square of the table [[a, b], [c, d]]; NULL if an expected cell is 0."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    r1, r2, c1, c2 = a + b, c + d, a + c, b + d
    zero_cell = (r1 == 0) | (r2 == 0) | (c1 == 0) | (c2 == 0)
    t = F.greatest(F.abs(a * d - b * c) / n - F.lit(0.5), F.lit(0.0))
    inv = n / (r1 * c1) + n / (r1 * c2) + n / (r2 * c1) + n / (r2 * c2)
    return F.when(~zero_cell, t * t * inv)


@pandas_udf(DoubleType())
def _chi2_upper_tail_1df(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(math.sqrt(v / 2.0)) if pd.notna(v) else None).astype("float64")


def chi2_p_value_1df(chi2: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom.

    p = erfc(sqrt(chi2 / 2)); Spark has no erfc, so this one runs as an Arrow
    batch UDF.  It is applied to already aggregated rows (one per category).
    """
    return _chi2_upper_tail_1df(chi2)
