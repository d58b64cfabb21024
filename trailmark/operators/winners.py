"""Keep, per group, only the rows with the smallest gap (ties all kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_per_group(df: DataFrame, *, group: str, gap: str, extra: DataFrame | None = None) -> DataFrame:
    """Add ``_min_gap`` and ``_winners`` (rows at the minimum) per non-NULL ``group``.

    Rows with a NULL group get NULL for both and never enter a shuffle keyed
    by the group (all of them would hash to one task).  The per-group figures
    come from two partial (map-side combined) aggregations and are joined back,
    so a group holding a large share of rows is split by AQE's skew handling
    rather than sorted in one task as a window would be.

    ``extra``, if given, is a table with one row per ``group`` whose other columns are attached to every row of the group.
    """
    added = [] if extra is None else [c for c in extra.columns if c != group]
    keyed = df.where(F.col(group).isNotNull())
    loose = (df.where(F.col(group).isNull())
             .withColumn("_min_gap", F.lit(None).cast(df.schema[gap].dataType))
             .withColumn("_winners", F.lit(None).cast("bigint"))
             .withColumns({c: F.lit(None).cast(extra.schema[c].dataType) for c in added}))
    stats = (keyed.groupBy(group, gap).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(group)
             .agg(F.min(gap).alias("_min_gap"), F.min_by("_n", gap).alias("_winners")))
    if extra is not None:
        stats = stats.join(extra, group, "left")
    return keyed.join(stats, group, "inner").select(*df.columns, "_min_gap", "_winners", *added) \
        .unionByName(loose)
