"""Spans of a trade's strategy and comment, by hand and against the edited journals."""

import datetime as dt

from pyspark.sql import functions as F

from pnlspark.operators.tag_history import tag_history
from pnlspark.plans import jobs


def day(n):
    return dt.datetime(2024, 1, n)


def test_spans_through_uploads_and_edits(spark):
    journals = spark.createDataFrame(
        [(1, 10, "a", None), (1, 11, "b", "x"), (2, 10, "lost", "lost"), (3, 10, "a", ""), (3, None, "n", "n"), (4, 10, "c", ""), (4, 11, "b", "x")],
        "file_id BIGINT, Ticket BIGINT, Strategy STRING, Comment STRING",
    )
    versions = spark.createDataFrame(
        [(9, 1, day(1), day(5)), (9, 2, day(5), day(5)), (9, 3, day(5), day(9)), (9, 4, day(9), None)],
        "account_id BIGINT, file_id BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
    )
    edits = spark.createDataFrame(
        [(50, day(3), 11, "e", None), (51, day(3), 11, "f", None), (52, day(4), 11, "f", ""), (53, day(9), 10, "g", "h"), (54, day(10), 10, "no", "no")],
        "batch_id BIGINT, edited_at TIMESTAMP_NTZ, Ticket BIGINT, Strategy STRING, Comment STRING",
    )
    targets = spark.createDataFrame(
        [(50, 1, "applied"), (51, 1, "applied"), (52, 1, "applied"), (53, 4, "applied"), (54, 4, "null_ticket")],
        "batch_id BIGINT, file_id BIGINT, status STRING",
    )
    got = {tuple(r) for r in tag_history(journals, versions, edits, targets).collect()}
    assert got == {
        (9, 10, day(1), day(9), "a", "", 1, None),
        (9, 10, day(9), None, "g", "h", 4, 53),
        (9, 11, day(1), day(3), "b", "x", 1, None),
        (9, 11, day(3), day(5), "f", "", 1, 51),
        (9, 11, day(9), None, "b", "x", 4, None),
    }


def test_open_spans_are_the_current_edited_journals(spark, sf001):
    history = jobs.trade_tag_history(spark, sf001).where("valid_to is null")
    current = jobs.journal_versions(spark, sf001).where("is_current").select("account_id", "file_id")
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("Strategy", "Comment")]
    edited = jobs.apply_edit_batches(spark, sf001).where("Ticket is not null").join(current, "file_id").select("account_id", "Ticket", *texts)
    got = sorted(map(tuple, history.select("account_id", "Ticket", "Strategy", "Comment").collect()))
    assert got == sorted(map(tuple, edited.collect())) and got
