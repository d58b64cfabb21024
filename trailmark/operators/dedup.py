"""Keep one row per key: the greatest under a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns are greatest (NULL lowest).

    Runs as a grouped ``max`` over a struct, so Spark combines rows map-side
    before the shuffle: a key delivered millions of times costs one row per
    map task, not one giant group in a single task.  Rows equal in ``order``
    are resolved by the remaining columns, so the pick never depends on row
    order or partitioning.  Each column is in the struct once, since all rows
    are sorted and shuffled with it.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    return (df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_best"))
            .select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise when a key occurs twice (run before publishing a table)."""
    dup = df.groupBy(*keys).count().where("count > 1").limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {tuple(keys)} not unique, e.g. {dup[0].asDict()}")
