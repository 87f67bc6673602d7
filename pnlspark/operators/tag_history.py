"""What every trade's strategy and comment said over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tag_history(journals: DataFrame, versions: DataFrame, edits: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per longest span in which a ticket stays in its account's journal with the same
    Strategy and Comment: (account_id, Ticket, valid_from, valid_to, Strategy, Comment,
    file_id, batch_id); ``valid_to`` is null while the span lasts.

    ``versions`` tells which upload was the account's journal over which interval, ``targets``
    which batches of ``edits`` were applied to which upload. An upload sets both texts of its
    tickets and drops all others; a batch sets those of its tickets. Of changes at the same
    time only the last counts: uploads come before batches, and these go by batch_id.
    ``file_id`` is the journal at the span's start and ``batch_id`` the batch that set the
    texts at just that time, if any. Null texts become ''; null tickets are left out.
    """
    current = versions.where("valid_to is null or valid_to > valid_from").select("account_id", "file_id", "valid_from", "valid_to")
    loaded = journals.select("file_id", "Ticket", "Strategy", "Comment", F.lit(None).cast("bigint").alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("edited_at"))
    applied = targets.where(F.col("status") == "applied").select("batch_id", "file_id")
    sent = edits.select("batch_id", "edited_at", "Ticket", "Strategy", "Comment").join(applied, "batch_id")
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("Strategy", "Comment")]
    changes = loaded.unionByName(sent).where("Ticket is not null").join(current, "file_id")
    # A null batch_id is the smallest, so an upload comes before the batches of its time.
    states = changes.groupBy("account_id", "Ticket", "file_id", F.coalesce("edited_at", "valid_from").alias("start"), "valid_to").agg(
        F.max(F.struct("batch_id", *texts)).alias("_s")
    )

    by_time = Window.partitionBy("account_id", "Ticket").orderBy("start")
    same_journal = F.lead("file_id").over(by_time) == F.col("file_id")
    states = states.select(
        "account_id", "Ticket", "file_id", "start", "_s.*", F.when(same_journal, F.lead("start").over(by_time)).otherwise(F.col("valid_to")).alias("end")
    )
    goes_on = F.lag(F.struct("end", "Strategy", "Comment")).over(by_time) == F.struct(F.col("start").alias("end"), "Strategy", "Comment")
    spans = states.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_span", F.sum("_new").over(by_time))
    first = F.min(F.struct("start", "Strategy", "Comment", "file_id", "batch_id")).alias("_f")
    out = spans.groupBy("account_id", "Ticket", "_span").agg(first, F.max_by("end", "start").alias("valid_to"))
    return out.select(
        "account_id", "Ticket", F.col("_f.start").alias("valid_from"), "valid_to", "_f.Strategy", "_f.Comment", "_f.file_id", "_f.batch_id"
    )
