"""The corpus pipeline: stages hand on what the next one needs."""

import pytest

import corpus_pipeline
from trailmark.llm.quality import score_quality


def test_packing_keeps_the_mixed_order_of_several_files(spark, tmp_path):
    docs = spark.range(400).selectExpr("id as doc_id", "if(id % 4 = 0, 'a', 'b') as source", "repeat('one two ', 600) as text")
    mixed = corpus_pipeline.mixed(spark, docs, "").cache()
    path = str(tmp_path / "mixed")
    order = [r.doc_id for r in mixed.orderBy("mix_position").collect()]
    for first, end in ((0, 20), (20, 300), (300, 400)):
        mixed.where(mixed.doc_id.isin(order[first:end])).coalesce(1).write.mode("append").parquet(path)
    # The first piece of each document fills a sequence at once, so their numbers show the order of reading.
    packed = corpus_pipeline.packed(spark, spark.read.parquet(path), "").where("start = 0").orderBy("sequence_id")
    assert [r.doc_id for r in packed.select("doc_id").collect()] == order


def test_few_good_labels_are_all_learnt_from_and_none_is_an_error(spark, tmp_path):
    # Texts made up for the test.
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id % 4000 = 0, 'a calm and well written page', 'zzz qqq 000 xxx !!!') as text")
    for name, good in (("few", "id % 4000 = 0"), ("none", "false")):
        spark.range(40_000).selectExpr("id as doc_id", f"int({good}) as quality").write.parquet(str(tmp_path / name / "labels.parquet"))
    model = corpus_pipeline.quality_model(spark, docs, str(tmp_path / "few"))
    scores = {r.text[0]: r.score for r in score_quality(docs.limit(2), model).join(docs, "doc_id").collect()}
    assert model.weights.any() and scores["a"] > scores["z"]
    with pytest.raises(ValueError):
        corpus_pipeline.good_documents(spark, docs, str(tmp_path / "none"))


def test_all_stages_take_odd_rows(spark, tmp_path):
    # Texts made up for the test.
    page = " ".join(f"calm page {i} of words" for i in range(40))
    rows = [(i, f"{page} number {i} " + "more text " * (i % 7), "ab"[i % 2]) for i in range(60)]
    rows += [(100, None, "a"), (101, "", None), (None, page, "a"), (102, rows[0][1], "b"), rows[1], (103, "x " * 50_000, "a")]
    docs = spark.createDataFrame([(*r, "en", i, i) for i, r in enumerate(rows)],
                                 "doc_id long, text string, source string, lang string, dropped_id long, component_id long")
    labels = spark.range(60).selectExpr("id as doc_id", "int(id % 10 > 0) as quality")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()}
    assert ids & set(range(60)) and 102 not in ids
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
