"""Jobs that apply the text operators to whole tables.

Every job takes (spark, tables_folder) and returns one digest row per document or page;
the operators themselves return texts, spans, pairs and files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspark.llm import (
    bpe,
    collocations,
    compression_quality,
    exact_dedup,
    hard_negatives,
    host_quality,
    html_text,
    jaccard_join,
    licenses,
    minhash_dedup,
    packing,
    repeated_spans,
    warc,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of every group of equal texts, and the digest of each text."""
    rows = exact_dedup.exact_duplicates(_table(spark, tables, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def host_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and the verdict of the rules and of its source."""
    rows = host_quality.judge_documents(_table(spark, tables, "documents"))
    return rows.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_rejected",
    )


def encoding_report(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document and digests of its token ids and of their decoding."""
    rows = bpe.round_trip_digests(
        _table(spark, tables, "documents"), tokenizer_file or _tokenizer_file("word_bpe_49k.json")
    )
    return rows.withColumnRenamed("id", "doc_id")


def archive_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from the compressed archives that this job writes."""

    def page(record: str) -> Column:
        return F.substring_index(record, ":", -1).try_cast("long")

    return warc.archive_round_trip(_table(spark, tables, "pages")).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "target_uri",
    )


def page_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    rows = html_text.extract_pages(_table(spark, tables, "pages"))
    return rows.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


QUALITY_THRESHOLD = 0.3


def quality_model(spark: SparkSession, tables: str) -> compression_quality.QualityModel:
    """The classifier fitted without the fifth of the labels that is held out for testing."""
    labels = _table(spark, tables, "labels").filter(compression_quality.crc_fold("doc_id") != 0)
    return compression_quality.fit(compression_quality.labelled_sample(_table(spark, tables, "documents"), labels))


def quality_score_report(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is of good quality, and the verdict at 0.3."""
    model = quality_model(spark, tables)
    rows = compression_quality.score_documents(_table(spark, tables, "documents"), model)
    return rows.select(
        F.col("id").alias("doc_id"),
        (compression_quality.crc_fold("id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def packing_report(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    rows = packing.pack_documents(_table(spark, tables, "documents"), tokenizer_file or _tokenizer_file("byte_bpe_50k.json"))
    return rows.withColumnRenamed("id", "doc_id")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Every license notice found in a document, with its place and how complete it is."""
    return licenses.find_licenses(_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def similar_document_report(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar documents that each document belongs to, by four-word shingles
    and a similarity of 0.85."""
    rows = jaccard_join.similar_components(_table(spark, tables, "documents"), words=4, percent=85)
    return rows.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_span_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats fifty bytes or more of an earlier one."""
    return repeated_spans.span_digests(_table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of each document, by five-word shingles and a
    similarity of 0.85, and whether it is the one that stays."""
    rows = minhash_dedup.near_duplicates(_table(spark, tables, "documents"), words=5, percent=85)
    return rows.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def hard_negative_report(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth vector, for its five best positives each.

    A seventh of the labels is moved on by one, so that the classes overlap."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = hard_negatives.whole_vectors(_table(spark, tables, "embeddings"), label=label)
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def collocation_report(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, tables, "documents"))
