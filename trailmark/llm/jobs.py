"""Jobs over a folder of corpus tables: each takes a session and the folder and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.llm import (byte_bpe, embedding_dedup, exact_dedup, language_id, mixing, packing, personal_data, quality,
                           ranked_search, sampling, shingle_join, substring_dedup)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _held_out(folds: int, held: int) -> Column:
    """Documents of one fold, by a checksum of the id; nothing is learnt from their labels."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones of four folds in five."""
    docs, held_out = _documents(spark, folder), _held_out(5, 0)
    model, languages = language_id.train_on(docs.where(~held_out))
    return language_id.identify(docs, model, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier document already holds, and a digest of the rest."""
    return substring_dedup.remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """A quality model of the documents, with labels from three folds in four."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality in (0, 1)").where(~_held_out(4, 2))
    totals = sampling.sizes(labels, "quality")
    trusted = sampling.about_each(labels, quality.SAMPLE, "doc_id", "quality", totals).select("doc_id", "quality")
    texts = docs.select("doc_id", "text")
    return quality.train_quality(texts.join(F.broadcast(trusted), "doc_id"), texts.where(~_held_out(4, 2)), totals=totals)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is a good one, and whether it counts as such."""
    docs = _documents(spark, folder)
    return quality.score_quality(docs, quality_model(spark, docs, folder)).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in an order that holds all sources at their target weights."""
    return mixing.mix_order(_documents(spark, folder).select("doc_id", "source"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.join_similar(_documents(spark, folder), words=3, percent=90)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.span_digests(personal_data.find_personal_data(_documents(spark, folder)))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return embedding_dedup.link_similar(spark.read.parquet(f"{folder}/embeddings.parquet"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_copies(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return packing.packed_digests(packing.pack_documents(_documents(spark, folder)))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids under the multilingual vocabulary and of the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.token_digests(byte_bpe.decode_ids(byte_bpe.encode_texts(_documents(spark, folder), vocabulary), vocabulary))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match each benchmark item."""
    return ranked_search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
