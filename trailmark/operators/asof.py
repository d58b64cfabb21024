"""Time-range and as-of joins that stay linear in the input size.

Spark has no as-of join, and a join whose condition is a time range (or an OR
of keys) is planned as a nested loop.  These operators cut the time axis into
buckets, put every right row into each bucket its range can reach, and then
either equi-join on (key, bucket) or run one ordered window per (key, bucket).
The bucket is part of the partition key, so a dense key (one country holding
a large share of rows) is spread over many tasks instead of landing in one.
Keys so dense that a single bucket is too much for a task get narrower buckets
(``dense_keys``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEFT, _RIGHT = 0, 1
_MOST_DENSE_KEYS = 100
_BUCKETS_IN_A_GROUP = 65_536


def reach_buckets(tick: Column, max_ticks: int, width: int | Column) -> Column:
    """Buckets holding the left ticks in [tick - max_ticks, tick]."""
    lo = F.floor((tick - F.lit(max_ticks)) / F.lit(width)).cast("bigint")
    hi = F.floor(tick / F.lit(width)).cast("bigint")
    return F.explode(F.sequence(lo, hi))


def dense_keys(rows: DataFrame, *, key: str, tick: str, max_ticks: int, most_rows: int) -> dict[str, int]:
    """Into how many parts the buckets of dense keys should be cut, for ``split`` of the joins below.

    A key is dense if any of its buckets holds more than ``most_rows`` rows.  Each part costs another copy of the
    key's right rows, so all other keys keep whole buckets; and so do dense keys beyond the 100 densest.  Counting is
    a pass over two columns, which is cheap on a stored table.
    """
    bucket = F.floor(F.col(tick) / F.lit(max_ticks + 1))
    densest = (rows.where(F.col(key).isNotNull() & F.col(tick).isNotNull())
               .groupBy(F.col(key).cast("string").alias("key"), bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max("n").alias("n")).where(F.col("n") > most_rows)
               .orderBy(F.col("n").desc(), "key").limit(_MOST_DENSE_KEYS).collect())
    return {r.key: min(-(-r.n // most_rows), max_ticks + 1) for r in densest}


def _width(max_ticks: int, split: int | dict[str, int], key: str) -> int | Column:
    """Ticks in a bucket: one number, or a column if ``split`` names single keys."""
    parts = split if isinstance(split, dict) else {"": split}
    if any(n < 1 for n in parts.values()):
        raise ValueError("split must be >= 1")
    widths = {k: -(-(max_ticks + 1) // n) for k, n in parts.items()}
    if not isinstance(split, dict):
        return widths[""]
    if not widths:
        return max_ticks + 1
    known = F.create_map(*[F.lit(x) for pair in widths.items() for x in pair])
    return F.coalesce(F.try_element_at(known, F.col(key).cast("string")), F.lit(max_ticks + 1))


def interval_pairs(left: DataFrame, right: DataFrame, *, key: str, left_tick: str,
                   right_tick: str, max_ticks: int, split: int | dict[str, int] = 1) -> DataFrame:
    """All pairs with equal ``key`` and ``0 <= right_tick - left_tick <= max_ticks``.

    An equi join on (key, bucket): each right row is copied into the
    ``split + 1`` (at most) buckets its range reaches; a pair meets in exactly
    one bucket, so no pair is produced twice.  ``split`` is a number for all
    keys or, from ``dense_keys``, one for each dense key.  Left rows with a NULL key or
    tick have no pairs.  Column names of the two sides must be distinct except
    ``key``.
    """
    width = _width(max_ticks, split, key)
    lb = left.where(F.col(key).isNotNull() & F.col(left_tick).isNotNull()).withColumn(
        "_bucket", F.floor(F.col(left_tick) / F.lit(width)).cast("bigint"))
    rb = right.where(F.col(key).isNotNull() & F.col(right_tick).isNotNull()).withColumn(
        "_bucket", reach_buckets(F.col(right_tick), max_ticks, width))
    gap = F.col(right_tick) - F.col(left_tick)
    return (lb.join(rb, [key, "_bucket"], "inner")
            .where((gap >= 0) & (gap <= max_ticks))
            .drop("_bucket"))


def next_within(left: DataFrame, right: DataFrame, *, key: str, time: str, tick: str | int,
                max_ticks: int, tie: str, carry: str, out: str,
                split: int | dict[str, int] = 1, closest: str | None = None) -> DataFrame:
    """Forward as-of join with a key and a tolerance.

    For every left row: among right rows with the same ``key``, a ``time``
    strictly greater than the left ``time`` and ``right.tick - left.tick <=
    max_ticks``, the one with the smallest time, ties to the smallest ``tie``.
    Its ``carry`` struct is added as column ``out`` (NULL when none).

    Left and right share the columns ``key``, ``time`` and ``tick`` (bigint); a
    number as ``tick`` says how many units of time make one, and then no column
    travels for it.  Right also has ``tie`` and ``carry``.  One window per (key, bucket) runs in
    descending time, where the last right row seen is the nearest following
    one; so the cost is one shuffle and one sort of left plus the copied
    right rows, whatever the number of candidates per left row.  ``split`` cuts
    the buckets of all keys, or of those that ``dense_keys`` names.

    ``closest``, if given, names a further column: the greatest ``time`` among the left rows of the same bucket that
    found the same right row.  Rows that are farther off can be told apart before they are shuffled again.
    """
    width = _width(max_ticks, split, key)

    def ticks(time_column: str, column: str = "") -> Column:
        if isinstance(tick, str):
            return F.col(column or tick)
        return F.floor(F.col(time_column) / F.lit(tick)).cast("bigint")

    left_cols = left.columns
    held = [c for c in left_cols if c not in (key, time)]  # these two have columns of their own
    live = F.col(key).isNotNull() & F.col(time).isNotNull() & ticks(time).isNotNull()
    found_type = F.struct(ticks(time).alias("t"), F.col(carry).alias("c"))
    passed = [] if closest is None else [closest]

    # Left rows that can never match (NULL key or time) go through the same
    # pass in buckets of their own, so the input is read once and they never
    # gather in one task.
    lrows = left.select(
        F.when(live, F.lit(False)).otherwise(F.lit(True)).alias("_dead"),
        F.col(key).cast("string").alias("_k"), F.col(time).alias("_time"),
        F.when(live, F.floor(ticks(time) / F.lit(width)).cast("bigint"))
        .otherwise(F.xxhash64(*[F.col(c) for c in left_cols])).alias("_bucket"),
        F.lit(_LEFT).alias("_kind"), F.lit(None).cast("string").alias("_tie"),
        F.struct(*held).alias("_left"),
        F.lit(None).cast(right.select(found_type.alias("f")).schema["f"].dataType).alias("_found"))
    rrows = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.lit(False).alias("_dead"), F.col(key).cast("string").alias("_k"), F.col(time).alias("_time"),
        reach_buckets(ticks(time), max_ticks, width).alias("_bucket"),
        F.lit(_RIGHT).alias("_kind"), F.col(tie).cast("string").alias("_tie"),
        F.lit(None).cast(lrows.schema["_left"].dataType).alias("_left"),
        found_type.alias("_found"))

    w = (Window.partitionBy("_dead", "_k", "_bucket")
         .orderBy(F.col("_time").desc_nulls_last(), F.col("_kind").asc(), F.col("_tie").desc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nearest = F.last("_found", ignorenulls=True).over(w)
    rows = lrows.unionByName(rrows).withColumn("_near", nearest)
    if closest is not None:
        # In descending time, the right row last seen only gets earlier; so the least pair is of that row and its closest left row.
        seen = F.last(F.when(F.col("_kind") == _RIGHT, F.col("_time")), ignorenulls=True).over(w)
        follower = F.when((F.col("_kind") == _LEFT) & F.col("_seen").isNotNull(), F.struct("_seen", (-F.col("_time")).alias("back")))
        rows = rows.withColumn("_seen", seen).withColumn(closest, -F.min(follower).over(w)["back"])
    own = {key: F.col("_k").cast(left.schema[key].dataType), time: F.col("_time")}
    return (rows.where(F.col("_kind") == _LEFT)
            .select(*[own.get(c, F.col(f"_left.{c}")).alias(c) for c in left_cols], *passed,
                    F.when(F.col("_near.t") - ticks("_time", f"_left.{tick}") <= max_ticks,
                           F.col("_near.c")).alias(out)))


def nearest_either_side(left: DataFrame, right: DataFrame, *, time: str, tie: str,
                        carry: str, out: str, bucket: int) -> DataFrame:
    """Keyless nearest as-of join in both directions, exact to the time unit.

    For every left row with a non-NULL ``time`` (bigint), the right row with
    the smallest absolute time difference; on equal distance the earlier one.
    Several right rows at the chosen instant: at or before the left time the
    greatest ``tie``, after it the smallest.  Adds ``out`` = the right row's
    ``carry`` struct (NULL for a NULL time or an empty right side).

    Rows are grouped in time buckets of ``bucket`` units.  Inside a bucket two
    ordered windows find the last right row at or before and the first right
    row after each left row; a left row near a bucket edge takes the neighbour
    from a per-bucket table.  That table (one row per bucket) is filled in two
    steps, inside groups of 65,536 buckets and then from group to group, so a
    window never spans more than one bucket of data or one group of buckets.
    """
    left_cols = left.columns
    found = F.struct(F.col(time).alias("t"), F.col(tie).cast("string").alias("id"),
                     F.col(carry).alias("c"))
    found_type = right.select(found.alias("f")).schema["f"].dataType
    live = F.col(time).isNotNull()

    # Left rows without a time get a bucket of their own (a hash of the row,
    # flagged dead), so the input is read once and they never share a task.
    lrows = left.select(
        (~live).alias("_dead"), F.col(time).alias("_time"),
        F.when(live, F.floor(F.col(time) / F.lit(bucket)).cast("bigint"))
        .otherwise(F.xxhash64(*[F.col(c) for c in left_cols])).alias("_b"),
        F.lit(_LEFT).alias("_kind"), F.lit(None).cast("string").alias("_tie"),
        F.struct(*left_cols).alias("_left"), F.lit(None).cast(found_type).alias("_found"))
    rrows = right.where(F.col(time).isNotNull()).select(
        F.lit(False).alias("_dead"), F.col(time).alias("_time"),
        F.floor(F.col(time) / F.lit(bucket)).cast("bigint").alias("_b"),
        F.lit(_RIGHT).alias("_kind"), F.col(tie).cast("string").alias("_tie"),
        F.lit(None).cast(lrows.schema["_left"].dataType).alias("_left"), found.alias("_found"))
    rows = lrows.unionByName(rrows)

    running = (Window.unboundedPreceding, Window.currentRow)
    # Backward: ascending time, right rows before left rows at the same instant,
    # equal right instants by ascending tie so the last one is the greatest.
    wb = (Window.partitionBy("_dead", "_b").orderBy(F.col("_time").asc(), F.col("_kind").desc(),
                                          F.col("_tie").asc_nulls_first()).rowsBetween(*running))
    # Forward: descending time, left rows before right rows at the same instant,
    # equal right instants by descending tie so the last one is the smallest.
    wf = (Window.partitionBy("_dead", "_b").orderBy(F.col("_time").desc(), F.col("_kind").asc(),
                                          F.col("_tie").desc_nulls_last()).rowsBetween(*running))
    inside = (rows.withColumn("_back", F.last("_found", ignorenulls=True).over(wb))
              .withColumn("_fwd", F.last("_found", ignorenulls=True).over(wf))
              .where(F.col("_kind") == _LEFT)
              .select("_dead", "_b", "_left", "_back", "_fwd"))

    # One row per bucket: its latest and earliest right row, then the nearest
    # ones strictly before / after the bucket by running windows over buckets.
    # It keeps the flag as a column, so that it joins the rows where their windows left them.
    per_bucket = rows.where(~F.col("_dead")).groupBy("_dead", "_b").agg(
        F.max(F.when(F.col("_kind") == _RIGHT, F.struct(F.col("_time").alias("k1"),
                                                         F.col("_tie").alias("k2"),
                                                         F.col("_found").alias("f")))).alias("_last"),
        F.min(F.when(F.col("_kind") == _RIGHT, F.struct(F.col("_time").alias("k1"),
                                                         F.col("_tie").alias("k2"),
                                                         F.col("_found").alias("f")))).alias("_first"))
    group = F.floor(F.col("_b") / F.lit(_BUCKETS_IN_A_GROUP))
    grouped = per_bucket.withColumn("_group", group)
    inner = Window.partitionBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before, after = inner.orderBy(F.col("_b").asc()), inner.orderBy(F.col("_b").desc())
    # At ten minutes a bucket, a group is 15 months long: the table of all groups is a few rows.
    groups = grouped.groupBy("_group").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    all_groups = groups.agg(F.collect_list(F.struct("_group", "_last", "_first")).alias("_groups")).select(
        "_groups", F.explode("_groups._group").alias("_group"))

    def beyond(side: str, is_beyond) -> Column:
        return F.transform(F.filter("_groups", lambda g: is_beyond(g["_group"])), lambda g: g[side])

    neighbours = all_groups.select(
        "_group", F.array_max(beyond("_last", lambda g: g < F.col("_group")))["f"].alias("_prev_group"),
        F.array_min(beyond("_first", lambda g: g > F.col("_group")))["f"].alias("_next_group"))
    edges = grouped.join(neighbours, "_group").select(
        "_dead", "_b",
        F.coalesce(F.last(F.col("_last.f"), ignorenulls=True).over(before), F.col("_prev_group")).alias("_prev"),
        F.coalesce(F.last(F.col("_first.f"), ignorenulls=True).over(after), F.col("_next_group")).alias("_next"))

    # Dead rows look up no edges (their bucket is a hash, not a time bucket).
    joined = inside.join(edges, ["_dead", "_b"], "left")
    back = F.coalesce(F.col("_back"), F.col("_prev"))
    fwd = F.coalesce(F.col("_fwd"), F.col("_next"))
    t = F.col(f"_left.{time}")
    gap_b = t - back.getField("t")
    gap_f = fwd.getField("t") - t
    pick = (F.when(back.isNull(), fwd).when(fwd.isNull(), back)
            .when(gap_b <= gap_f, back).otherwise(fwd))
    return joined.select("_left.*", F.when(~F.col("_dead"), pick.getField("c")).alias(out))
