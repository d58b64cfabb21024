"""From raw documents to packed training sequences, stage by stage.

Good documents stay; of exact copies and near copies one stays; the sources are put in an order that
keeps their target weights; and the texts are packed into token sequences in that order.  Each stage is
written before the next one reads it, so a lost executor costs a stage's tasks and not the run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.exact_dedup import keep_first_copies
from trailmark.llm.jobs import quality_model
from trailmark.llm.mixing import laid_out, mix_order
from trailmark.llm.packing import pack_documents
from trailmark.llm.quality import keep_good
from trailmark.llm.shingle_join import keep_one_of_each
from trailmark.session import shared_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learnt from the folder's labels, takes for good ones."""
    model = quality_model(spark, docs, sf_dir)
    if not model.weights.any() and not docs.isEmpty():
        raise ValueError("no document to learn from is labelled good, so none would be kept")
    return keep_good(docs, model)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, white space aside, the one with the smallest id."""
    return keep_first_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by four fifths of its five-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in an order that holds the sources at their target weights."""
    return mix_order(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in mixed order as pieces of token sequences of one length."""
    return pack_documents(laid_out(docs))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the packed pieces.

    Every stage's result stays in a new folder below the one that ``spark.checkpoint.dir`` names.
    """
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
