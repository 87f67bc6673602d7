"""What an upload changed in its account's journal, compared by ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.operators.asof import asof_join


def previous_uploads(loaded: DataFrame) -> DataFrame:
    """(account_id, file_id, previous_file_id): the account's loaded upload just before each."""
    key = F.struct(F.col("uploaded_at").alias("t"), F.col("file_id").alias("f"))
    found = asof_join(
        loaded, loaded, keys=["account_id"], left_key=key, right_key=key, right_value=F.col("file_id"),
        out="previous_file_id", time_field="t", strict=True,
    )
    return found.select("account_id", "file_id", "previous_file_id")


def journal_changes(journals: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per ticket that an upload added, removed or changed against the journal it
    replaced; ``uploads`` comes from :func:`previous_uploads`.

    A null comment equals an empty one, and times compare to the minute because some
    exports leave out the seconds. Every journal is read as the new one of its upload and
    as the old one of the next, and both sides meet in one aggregate by ticket, so a large
    journal spreads over its tickets.
    """
    compared = F.struct(
        "Symbol", "Type", "OpenPrice", "ClosePrice",
        F.date_trunc("minute", "OpenTime").alias("opened"), F.date_trunc("minute", "CloseTime").alias("closed"),
        "Profit", F.coalesce("Comment", F.lit("")).alias("comment"),
    )
    rows = journals.where(F.col("Ticket").isNotNull()).select(F.col("file_id").alias("source"), "Ticket", compared.alias("trade"))
    as_new = F.struct(F.col("file_id").alias("source"), F.lit(True).alias("is_new"))
    as_old = F.struct(F.col("previous_file_id").alias("source"), F.lit(False).alias("is_new"))
    roles = uploads.select("*", F.explode(F.array(as_new, as_old)).alias("_r")).select(
        "account_id", "file_id", "previous_file_id", "_r.source", "_r.is_new"
    )
    sides = rows.join(roles, "source").groupBy("account_id", "file_id", "previous_file_id", "Ticket").agg(
        F.max(F.when(~F.col("is_new"), F.col("trade"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("trade"))).alias("new")
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed"))
    )
    return sides.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "account_id", "file_id", "previous_file_id", "Ticket", "change",
        F.col("old.Profit").alias("old_profit"), F.col("new.Profit").alias("new_profit"),
    )
