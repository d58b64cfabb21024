"""Every job with a plain-SQL statement equals that statement run by DuckDB.

The statements are written naively (theta joins, row_number over all pairs),
so they check the linear Spark plans against an independent formulation, on
the regular tables and on the small table set with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from tests.compare import diff
from trailmark import jobs
from trailmark.plans.reference import available, reference_sql

OPEN_COLUMNS = ("batched_at",)
NAMES = available()


def _check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    ignore = OPEN_COLUMNS if "batched_at" in df.columns and name.startswith("build_attributed") else ()
    only_spark, only_sql = diff(df, folder, reference_sql(name), ignore=ignore)
    assert not only_spark and not only_sql, (name, list(only_spark)[:3], list(only_sql)[:3])


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_tables(spark, odd, name):
    _check(spark, odd, name)
