"""Streaming journal jobs: export rows, raw exports and edits arriving continuously.

Each job reads a streaming DataFrame, refreshes per-key results micro-batch by
micro-batch (see :mod:`pnlspark.streaming.microbatch`) and returns the latest committed
result. The tables that do not stream (uploads, strategy slots, loaded journals) are read
as batch tables and stored once when the stream starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.operators import clean, edits, equity, filters, metrics, periods
from pnlspark.operators.tagging import aggregate_by_slots, name_slots, slots_at
from pnlspark.plans.ingest import all_journals, ingest_raw, loaded_uploads
from pnlspark.plans.journal import per_upload
from pnlspark.schema import JOURNAL_COLUMNS
from pnlspark.sources.snapshot import materialize
from pnlspark.sources.tables import JournalTables
from pnlspark.streaming.microbatch import Refresh, read_output, run_stream, run_totals, seed

# Fields of an upload-stream event: a line of a raw export ('line') or the upload's
# commit record ('upload'), sent once all the file's lines have been sent.
UPLOAD_EVENT_SCHEMA = (
    "kind STRING, file_id BIGINT, account_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, "
    "line_no INT, line STRING"
)


def _trades_and_profit() -> tuple[Column, Column]:
    return F.count(F.lit(1)).alias("trades"), F.sum("Profit").alias("Profit")


def _run(source: DataFrame, t: JournalTables, state_dir: str, key: str, refresh: Refresh) -> None:
    nothing = t.spark.createDataFrame([], source.schema)
    seed(t.spark, state_dir, refresh(nothing, nothing.select(key)), nothing.select(key))
    run_stream(t.spark, source, state_dir, key, refresh)


def _trade_totals(
    source: DataFrame,
    t: JournalTables,
    state_dir: str,
    totals: Callable[[DataFrame], DataFrame],
    keys: tuple[str, ...],
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """``totals`` by ``keys`` over the cleaned trades of a stream of export rows.

    What a row says by itself is derived as it arrives, and only that is logged. Which row
    of a ticket counts is decided anew whenever rows of the ticket arrive.
    """
    typed = clean.classify_outcome(clean.parse_trade_times(source)).withColumn("complete", clean.is_complete())
    arriving = typed.select("file_id", "line_no", "Ticket", "complete", "CloseTime", "Profit", "Result", *extra)
    return run_totals(t.spark, arriving, state_dir, ("file_id", "Ticket"), totals, keys)


def _first_rows(rows: DataFrame) -> DataFrame:
    return clean.dedupe_tickets(rows.where("complete").drop("complete"))


def journal_kpis_stream(source: DataFrame, t: JournalTables, state_dir: str) -> DataFrame:
    """Live KPIs per journal from a stream of export rows (trade_exports' schema).

    A row counted early leaves the result when a lower-line row of the same ticket
    arrives later. Journals without a complete row have zeros.
    """

    def totals(rows: DataFrame) -> DataFrame:
        return rows.select("file_id").distinct().join(metrics.kpi_parts(_first_rows(rows)), "file_id", "left")

    return metrics.kpis_of_parts(_trade_totals(source, t, state_dir, totals, ("file_id",)))


def daily_pnl_stream(source: DataFrame, t: JournalTables, state_dir: str) -> DataFrame:
    """Daily win and loss profit per journal from a stream of export rows; late rows
    update the days they belong to."""
    keys = ("file_id", "CloseTime", "Result")

    def totals(rows: DataFrame) -> DataFrame:
        day = F.to_date("CloseTime").cast("timestamp_ntz").alias("CloseTime")
        return filters.timed_trades(_first_rows(rows)).groupBy("file_id", day, "Result").agg(*_trades_and_profit())

    return periods.pnl_by_period(_trade_totals(source, t, state_dir, totals, keys).where("trades > 0"), "D")


def strategy_equity_stream(source: DataFrame, t: JournalTables, state_dir: str) -> DataFrame:
    """Running per-strategy profit of every journal from a stream of export rows."""
    slots = per_upload(t, materialize(slots_at(t.uploads, t.strategy_slots), "stream_slots"))
    keys = ("file_id", "CloseTime", "_supplied", "_slots")

    def totals(rows: DataFrame) -> DataFrame:
        day = F.to_date("CloseTime").alias("CloseTime")
        return aggregate_by_slots(filters.timed_trades(_first_rows(rows)), [day], *_trades_and_profit())

    days = _trade_totals(source, t, state_dir, totals, keys, extra=("Strategy", "Comment")).where("trades > 0")
    return equity.strategy_cumulative_pnl(name_slots(days, slots))


def ingest_stream(source: DataFrame, t: JournalTables, state_dir: str) -> DataFrame:
    """The upload job over a stream of upload events (:data:`UPLOAD_EVENT_SCHEMA`).

    A file is taken once its commit record has arrived, with all its lines; its outcome
    and, if accepted, its journal rows are written in that micro-batch.
    """
    spark = t.spark
    strategy_slots = materialize(t.strategy_slots, "stream_slot_saves")

    def refresh(rows: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
        commits = rows.where(F.col("kind") == "upload").select("file_id", "account_id", "file_name", "uploaded_at")
        commits = materialize(commits.dropDuplicates(["file_id"]), "stream_commits")
        if commits.isEmpty() and not rows.isEmpty():
            return {}  # no file is complete yet
        lines = (
            rows.where(F.col("kind") == "line")
            .join(commits.select("file_id"), "file_id", "left_semi")
            .select("file_id", "line_no", "line")
            .dropDuplicates(["file_id", "line_no"])
        )
        lines = materialize(lines, "stream_lines")
        batch_tables = JournalTables.from_frames(spark, uploads=commits, strategy_slots=strategy_slots, export_lines=lines)
        raw = ingest_raw(batch_tables)
        return {"journal": raw.journal.select(*JOURNAL_COLUMNS), "outcomes": raw.outcomes}

    _run(source, t, state_dir, "file_id", refresh)
    return read_output(spark, state_dir, "journal")


def apply_edits_stream(source: DataFrame, t: JournalTables, state_dir: str) -> DataFrame:
    """Edit batches applied to the journals as they arrive (trade_edits' schema).

    The edits that count are refreshed per account from all its logged edits, in
    (edited_at, batch_id) order, so batches arriving out of order or split over micro-batches
    end up as if applied in order, and a replayed micro-batch changes nothing. They are kept
    by file and ticket and merged into the journals' rows when these are read, so no
    micro-batch writes the journals again.
    """
    journals = all_journals(t)
    loaded = materialize(loaded_uploads(t), "stream_loaded")

    def refresh(rows: DataFrame, keys: DataFrame) -> dict[str, DataFrame]:
        rows = materialize(rows, "stream_edit_rows")
        targets = materialize(edits.edit_targets(rows, loaded, journals), "stream_targets")
        latest = edits.latest_edits(edits.restore_profit(rows), targets)
        accounts = targets.where(F.col("status") == "applied").select("file_id", "account_id").distinct()
        return {"edits": latest.join(accounts, "file_id"), "rejected": targets.where(F.col("status") != "applied")}

    _run(source, t, state_dir, "account_id", refresh)
    latest = read_output(t.spark, state_dir, "edits").drop("account_id")
    return edits.merge_edits(journals, latest).drop("Amount")
