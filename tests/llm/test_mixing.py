"""Mixing: less than two documents from the target at any time, and every document once."""

from collections import Counter

import numpy as np
import pytest

from trailmark.llm.mixing import in_mixed_order, mix_order


def test_long_runs_stay_at_the_given_weights(spark):
    for weights in ({"a": 0.7, "b": 0.1, "c": 0.1, "d": 0.1}, {"a": 49} | {str(i): 1 for i in range(49)}, {str(i): 1 + i * i for i in range(40)}):
        total, names = sum(weights.values()), list(weights)
        counts = [int(300_000 * w / total) + 1 for w in weights.values()]
        sources = spark.createDataFrame(list(zip(names, counts, strict=True)), "source string, n long")
        docs = sources.selectExpr("source", "explode(sequence(1L, n)) as doc_id")
        got = mix_order(docs, weights).select("source", "mix_position").toPandas().sort_values("mix_position")
        assert got["mix_position"].is_unique and len(got) == sum(counts)
        # Up to here no source has run out, so there are no gaps.
        places = got["mix_position"].to_numpy()[:299_000 - 2 * len(names)]
        assert (places == np.arange(len(places))).all()
        for source, weight in weights.items():
            seen = np.cumsum(got["source"].to_numpy()[:len(places)] == source)
            assert np.abs(seen - (places + 1) * weight / total).max() < 2


def test_mixture_follows_the_weights_and_keeps_all(spark):
    rows = [(i, "abcd"[min(i % 7, 3)], 5, "t") for i in range(9000)] + [(None, None, 5, None), (1, "a", 5, "t"), (1, "a", 5, "t"), (10_000, None, 1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_position long, text string")
    weights = {"a": 6, "b": 2, "c": 1, "d": 0.5, None: 0.5}
    got = mix_order(docs, weights, block_docs=4).orderBy("mix_position").collect()
    assert Counter((r.doc_id, r.source, r.text) for r in got) == Counter((a, b, t) for a, b, _, t in rows)
    assert len({r.mix_position for r in got}) == len(rows)
    # "a" has 1,288 documents; as it weighs 0.6, it lasts for about 2,140 positions.
    for end in range(100, 2000, 100):
        seen = Counter(r.source for r in got if r.mix_position < end)
        for source in "abcd":
            assert abs(seen[source] - end * weights[source] / 10) < 2
    ordered = in_mixed_order(docs, weights)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)


def test_bounds_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    with pytest.raises(ValueError):
        mix_order(docs, {"b": 1})
    assert mix_order(docs.limit(0)).count() == 0 and in_mixed_order(docs).count() == 1
    plan = mix_order(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


def test_thousands_of_sources(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "concat('site', id % 3000) as source")
    got = mix_order(docs).toPandas().sort_values("mix_position")
    assert len(got) == 30_000 and got["mix_position"].is_unique
    # All weigh the same, so each has had about half of its ten documents in the middle.
    assert (got[:15_000].groupby("source").size().reindex(got["source"].unique(), fill_value=0) - 5).abs().max() < 2
