"""Attach whole-table aggregates (shares, chi-square margins) to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add one column per named aggregate of the whole of ``df``.

    The aggregates form a single row (partial aggregation on every task, one
    final merge), which is broadcast to the tasks of ``df``: the DataFrame form
    of an uncorrelated scalar subquery, whose size is one row whatever the
    input size.
    """
    totals = df.agg(*[agg.alias(name) for name, agg in aggregates.items()])
    return df.crossJoin(F.broadcast(totals))
