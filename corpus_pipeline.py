"""A training corpus from raw documents in five stages.

Low-quality documents go first, then exact copies, then near copies; passages that repeat
across the documents left are cut out, and what remains is packed into sequences of
tokens. Every stage is written as Parquet to the shared folder and read by the next, so a
stage that was finished is never computed again when an executor is lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspark.llm import compression_quality, exact_dedup, jaccard_join, packing, repeated_spans
from pnlspark.llm.jobs import QUALITY_THRESHOLD, quality_model
from pnlspark.sources.snapshot import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those whose quality score is below the threshold."""
    return compression_quality.filter_documents(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of every text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of every group that shares 0.8 of its five-word shingles."""
    return jaccard_join.drop_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without the passages that an earlier document holds too."""
    return repeated_spans.drop_repeated_spans(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    rows = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return rows.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
