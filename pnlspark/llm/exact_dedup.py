"""Exact duplicates found by refining groups of texts step by step.

Texts are grouped by byte length, the groups that repeat are refined by a hash of the
text's beginning, and only groups that still repeat are told apart by the digest of the
whole text. Every step combines counts before its shuffle, so a text that a third of all
rows share costs one row per task, and only lengths, hashes and digests are shuffled,
never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 256


def with_text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, head, digest) of every row; a null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("head"),
        F.sha2(text, 256).alias("digest"),
    )


def duplicate_groups(keys: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) of every text that two or more rows hold.

    ``keys`` is the result of :func:`with_text_keys`. ``keep_id`` is the largest id of the
    group, null if all its ids are null.
    """
    lengths = keys.groupBy("n_bytes").count().filter("count > 1").select("n_bytes")
    of_length = keys.join(lengths, "n_bytes", "left_semi")
    heads = of_length.groupBy("n_bytes", "head").count().filter("count > 1").select("n_bytes", "head")
    return (
        keys.join(heads, ["n_bytes", "head"], "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, digest.

    Of equal texts the row with the largest id is kept. Rows that repeat both the id and
    the text of the kept row are marked kept too (:func:`drop_exact_duplicates` leaves
    one); a group whose ids are all null has a null ``keep_id`` and its rows are marked
    kept. Other columns of ``docs`` play no part. An empty table gives an empty table.
    """
    keys = with_text_keys(docs, id_col, text_col)
    return (
        keys.select("id", "digest")
        .join(duplicate_groups(keys), "digest", "left")
        .select(
            "id",
            F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every text, that with the largest id, and its columns.

    Of rows that also share the id, any one stays. Only texts with copies are shuffled.
    """
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"))
    groups = duplicate_groups(with_text_keys(docs, id_col, text_col))
    copies = groups.select("digest", "keep_id")
    single = rows.join(copies, "digest", "left_anti")
    kept = (
        rows.join(copies, "digest")
        .filter(F.col("id").eqNullSafe(F.col("keep_id")))
        .groupBy("digest")
        .agg(F.first("row").alias("row"))
    )
    return single.select(*columns).unionByName(kept.select(*columns))
