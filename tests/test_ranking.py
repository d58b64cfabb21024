"""Numbering within groups: small groups in one window each, large ones split."""

from pyspark.sql import functions as F

from trailmark.operators.ranking import number_within_groups


def _numbered(spark, **settings):
    rows = spark.range(300).select("id", F.when(F.col("id") < 200, 0).otherwise(F.col("id") % 30).cast("bigint").alias("g"),
                                   (F.col("id") % 2 == 0).alias("even"), (F.col("id") * 7 % 101).alias("at"))
    extra = spark.createDataFrame([(False, 0, 5)], "even boolean, g bigint, note int")
    return number_within_groups(rows, group=["even", "g"], split=F.floor(F.col("at") / 10), order=[F.col("at"), F.col("id")],
                                extra=extra, sums={"total": F.col("id")}, **settings)


def test_split_groups_are_numbered_like_whole_ones(spark):
    columns = ["id", "g", "even", "at", "_rank", "_size", "total", "note"]
    whole, split = (_numbered(spark, **s).select(columns).orderBy("id").collect() for s in ({}, {"most_rows": 50}))
    assert whole == split
    groups = {}
    for r in sorted(whole, key=lambda r: (r.at, r.id)):
        groups.setdefault((r.even, r.g), []).append(r)
    for (even, g), rows in groups.items():
        assert [r["_rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert {(r["_size"], r.total, r.note) for r in rows} == {(len(rows), sum(r.id for r in rows), 5 if not even and g == 0 else None)}


def test_small_groups_are_shuffled_once(spark):
    plan = _numbered(spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(even") <= 2
