"""Row numbers within groups that may be very large.

A window partitioned by the group alone sorts each group in one task.  That is
the cheapest way for most groups, but a single browsing session or the NULL
session can hold a large share of all rows.  Such a group is split by a coarse, order-preserving sub-key (for
example the hour of the event); per (group, sub-key) row counts are turned
into running offsets over a small table, and the row number is the offset plus
the number within the sub-group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that one task should sort.
MOST_ROWS_IN_A_WINDOW = 1_000_000


def number_within_groups(df: DataFrame, *, group: Sequence[str], split: Column,
                         order: Sequence[Column], extra: DataFrame | None = None,
                         sums: dict[str, Column] | None = None,
                         most_rows: int = MOST_ROWS_IN_A_WINDOW) -> DataFrame:
    """Add ``_rank`` (1..n in ``order``) and ``_size`` (n) per ``group``.

    ``split`` must be non-decreasing along ``order`` within a group and never
    NULL.  ``sums`` maps output names to numeric row expressions summed over
    the whole group (computed in the same aggregation as the counts).
    ``extra``, if given, is a table keyed by ``group`` whose other columns are
    attached to every row of the group.

    Group columns are never NULL.  Groups of more than ``most_rows`` rows are counted first (there is at most one
    for so many rows) and split; so ``df`` is read several times and should be stored.
    """
    sums = sums or {}
    large = df.groupBy(*group).count().where(F.col("count") > most_rows).select(*group).collect()
    if not large:
        return _number_whole_groups(df, group, order, extra, sums)
    is_large = F.struct(*group).isin([F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in r.asDict().items()]) for r in large])
    return _number_whole_groups(df.where(~is_large), group, order, extra, sums).unionByName(
        _number_split_groups(df.where(is_large), group, split, order, extra, sums))


def _number_whole_groups(df: DataFrame, group: Sequence[str], order: Sequence[Column], extra: DataFrame | None,
                         sums: dict[str, Column]) -> DataFrame:
    whole = Window.partitionBy(*group)
    rows = df.select("*", F.count(F.lit(1)).over(whole).alias("_size"), *[F.sum(e).over(whole).alias(n) for n, e in sums.items()],
                     F.row_number().over(whole.orderBy(*order)).cast("bigint").alias("_rank"))
    return rows if extra is None else rows.join(extra, list(group), "left")


def _number_split_groups(df: DataFrame, group: Sequence[str], split: Column, order: Sequence[Column], extra: DataFrame | None,
                         sums: dict[str, Column]) -> DataFrame:
    keyed = df.withColumn("_split", split)
    per_sub = keyed.groupBy(*group, "_split").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(e).alias(f"_s_{n}") for n, e in sums.items()])
    before = Window.partitionBy(*group).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = per_sub.select(
        *group, "_split",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_size"),
        *[F.sum(f"_s_{n}").over(whole).alias(n) for n in sums])
    if extra is not None:
        offsets = offsets.join(extra, list(group), "left")
    inner = Window.partitionBy(*group, "_split").orderBy(*order)
    return (keyed.join(offsets, [*group, "_split"], "inner")
            .withColumn("_rank", F.col("_offset") + F.row_number().over(inner))
            .drop("_split", "_offset"))
