"""Bounded samples of a table, the same in every run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def chance(*columns: str | Column) -> Column:
    """A number from 0 to 1 for each row, drawn from a hash of the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(_STEPS)) / _STEPS


def about(rows: DataFrame, n: int, key: str, total: int | None = None) -> DataFrame:
    """About n rows of the table, and never more than a quarter above, chosen by a hash of the key."""
    total = rows.count() if total is None else total
    return rows.where(chance(F.col(key), F.lit("sample")) < min(1.0, n / max(total, 1))).limit(n + n // 4)


def sizes(rows: DataFrame, column: str) -> dict:
    """How many rows hold each value of the column."""
    return {r[0]: r[1] for r in rows.groupBy(column).agg(F.count(F.lit(1))).collect()}


def about_each(rows: DataFrame, n: int, key: str, column: str, totals: Mapping) -> DataFrame:
    """About n rows of each value of the column, so that rare values are there too; ``totals`` are their sizes."""
    parts = [about(rows.where(F.col(column) == value), n, key, total) for value, total in sorted(totals.items())]
    return reduce(DataFrame.union, parts) if parts else rows.limit(0)
