"""Building journals: from export rows to cleaned, tagged journal rows.

One uploaded file is one journal. Rows of a file depend only on that file and on its
account's strategy-slot saves, so reruns give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.operators.clean import process_trades
from pnlspark.operators.filters import timed_trades
from pnlspark.operators.sizing import broadcast_within
from pnlspark.operators.tagging import aggregate_by_strategy, slots_at, tag_with_slots
from pnlspark.schema import JOURNAL_COLUMNS
from pnlspark.sources.tables import JournalTables


def build_journal(exports: DataFrame, slots_wide: DataFrame) -> DataFrame:
    """Clean, derive and tag export rows (``file_id``, ``line_no``, ``account_id`` and the
    export columns) with the slot names in force for each file."""
    cleaned = process_trades(exports)
    return tag_with_slots(cleaned, slots_wide).select(*JOURNAL_COLUMNS)


def per_upload(t: JournalTables, side: DataFrame) -> DataFrame:
    """A side table with at most one row per upload, broadcast when uploads are few."""
    return broadcast_within(side, t.upload_count)


def upload_slots(t: JournalTables) -> DataFrame:
    """Slot names in force at each upload (wide: ``slot1``..``slot4``)."""
    return t.memo("upload_slots", lambda: per_upload(t, slots_at(t.uploads, t.strategy_slots)))


def journal_trades(t: JournalTables) -> DataFrame:
    """Journal rows of every file already split into fields (``trade_exports``)."""
    return t.memo("journal_trades", lambda: build_journal(t.trade_exports_raw, upload_slots(t)))


def cleaned_trades(t: JournalTables) -> DataFrame:
    """The rows of :func:`journal_trades` before strategies are assigned, for figures that
    do not read Strategy: no join by file, so a large file stays spread over its tickets."""
    return t.memo("cleaned_trades", lambda: process_trades(t.trade_exports_raw).drop("Strategy"))


def daily_strategy_profit(t: JournalTables) -> DataFrame:
    """(file_id, CloseTime, Strategy, Profit): the timed trades of a journal added up by close
    day and strategy. A day and strategy can have a few rows."""
    return daily_profit(process_trades(t.trade_exports_raw), upload_slots(t))


def daily_profit(trades: DataFrame, slots_wide: DataFrame) -> DataFrame:
    """:func:`daily_strategy_profit` of cleaned trades and the slot names of their files."""
    day = F.to_date("CloseTime").alias("CloseTime")
    return aggregate_by_strategy(timed_trades(trades), slots_wide, [day], F.sum("Profit").alias("Profit"))


def first_strategy_lines(t: JournalTables) -> DataFrame:
    """(file_id, Strategy, line_no): the first lines of each strategy of a journal."""
    return aggregate_by_strategy(process_trades(t.trade_exports_raw), upload_slots(t), [], F.min("line_no").alias("line_no"))


def export_files(t: JournalTables) -> DataFrame:
    """Every file_id of ``trade_exports`` (files whose rows were all dropped included)."""
    return t.trade_exports_raw.select("file_id").distinct()


def file_accounts(t: JournalTables) -> DataFrame:
    """(file_id, account_id, source_file, uploaded_at) of every upload, sized once per run."""
    return t.memo(
        "file_accounts",
        lambda: per_upload(
            t, t.uploads.select("file_id", "account_id", F.col("file_name").alias("source_file"), "uploaded_at")
        ),
    )


def with_source_file(journal: DataFrame, t: JournalTables) -> DataFrame:
    """Journal rows with the upload's file name as ``source_file``."""
    return journal.join(file_accounts(t).select("file_id", "source_file"), "file_id", "left")
