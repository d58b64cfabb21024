"""The quality score: held-out accuracy, the estimated prior, and odd texts."""

import numpy as np

from trailmark.llm import jobs
from trailmark.llm.quality import estimate_prior, keep_good, score_quality, train_quality


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 100 and sum(good) > 0.98 * len(good) and sum(bad) < 0.05 * len(bad)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_prior_of_known_mixtures():
    rng = np.random.default_rng(1)
    for share in (0.3, 0.8):
        good = rng.normal(2, 1, 4000)
        mixed = np.where(rng.random(4000) < share, rng.normal(2, 1, 4000), rng.normal(-2, 1, 4000))
        assert abs(estimate_prior(good, mixed) - share) < 0.06


def test_odd_texts(spark):
    rows = [(1, None, 1), (2, "", 0), (3, "good text " * 50_000, 1), (None, "x", None), (3, "x", 1), (4, "y y y", 0)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, quality int, score string")
    for labelled in (docs, docs.where("quality = 1"), docs.limit(0)):
        model = train_quality(labelled, docs)
        assert len([r for r in score_quality(docs, model).collect() if 0 <= r.score <= 1]) == len(rows)
        assert keep_good(docs, model, least=0.0).count() == len(rows)
    assert score_quality(docs.limit(0), model).count() == 0 == keep_good(docs.limit(0), model).count()
