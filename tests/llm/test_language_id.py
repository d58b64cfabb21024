"""Language identification: slopes, held-out accuracy, and odd texts."""

import numpy as np

from trailmark.llm import jobs
from trailmark.llm.language_id import ByteTagger, identify, train_on


def test_slopes_equal_differences():
    rng = np.random.default_rng(0)
    model = ByteTagger(3, units=4)
    weights = [*model.forward.weights, *model.backward.weights, model.out, model.bias]
    for i, part in enumerate((model.forward, model.backward)):
        names = ("inputs", "gates", "news")
        for name in names:
            setattr(part, name, getattr(part, name).astype(float))
    codes, classes = rng.integers(0, 5, (6, 7)), rng.integers(0, 3, 7)

    def loss():
        return -np.log(model.label(codes)[:, classes, np.arange(7)]).mean()

    kept: list = []
    ahead = model.forward.read(codes, kept)
    behind = model.backward.read(codes[::-1])[::-1]
    error = model._label(ahead, behind)
    error[:, classes, np.arange(7)] -= 1
    slopes = model.forward.slopes(codes, kept, model.out[:, :4].T @ (error / codes.size))
    for weight, slope in zip(model.forward.weights, slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weight[at] += 0.01
        high = loss()
        weight[at] -= 0.02
        low = loss()
        weight[at] += 0.01
        assert abs((high - low) / 0.02 - slope[at]) < 0.02 * abs(slope[at]) + 1e-4
    assert len(weights) == 8


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, folder).join(langs, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 !?", "b"), (4, "é" * 100_001, "b"), (None, "word", None), (4, "x", "a")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = identify(docs, *train_on(docs)).collect()
    assert len(got) == 6 and all((r.lang_pred == "und") == (r.doc_id in (1, 2, 3)) for r in got)
    untaught = identify(docs, *train_on(docs.where("lang is null"))).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}
    assert identify(docs.limit(0), *train_on(docs)).count() == 0


def test_learns_every_language_however_many(spark):
    # Made-up languages: each writes its words with two letters of its own.
    texts = spark.range(230 * 30).selectExpr(
        "concat('l', id % 230) as lang", "id as doc_id",
        "concat_ws(' ', transform(sequence(1, 12), i -> concat(char(97 + (id % 230) div 16), char(97 + (id % 230) % 16), char(97 + (id + i * i) % 3)))) as text")
    copies = texts.where("doc_id = 0").crossJoin(spark.range(9000).select()).unionByName(texts)
    model, languages = train_on(copies)
    assert len(languages) == 230
    got = identify(texts, model, languages).join(texts.select("doc_id", "lang"), "doc_id")
    assert got.where("lang = lang_pred").count() > 0.8 * 230 * 30
