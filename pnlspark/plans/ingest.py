"""The upload job for raw CSV exports, and the set of loaded uploads.

An upload loads when its name ends in '.csv', it has a header, the header has the eight
required columns and every numeric field is a plain number. Loaded files become journals;
a rejected upload leaves the account's previous journal current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.operators.clean import drop_incomplete
from pnlspark.plans.journal import build_journal, export_files, file_accounts, journal_trades, per_upload, upload_slots
from pnlspark.sources import export_lines as el
from pnlspark.sources.snapshot import materialize
from pnlspark.sources.tables import JournalTables


@dataclass
class RawIngest:
    """The pieces of one run of the upload job over ``export_lines``."""

    layout: DataFrame
    parsed: DataFrame
    outcomes: DataFrame
    conformed: DataFrame
    journal: DataFrame


def ingest_raw(t: JournalTables, lines: DataFrame | None = None) -> RawIngest:
    """Detect, parse, validate, conform, clean and tag raw exports (default: all of
    ``export_lines``, once per run).

    The per-file layout and outcomes have one row per upload and are broadcast when
    uploads are few. Lines are split once: the parsed lines are stored, and feed both the
    per-file outcome check and the conformed rows.
    """
    if lines is None:
        return t.memo("ingest_raw", lambda: ingest_raw(t, t.export_lines))
    layout = per_upload(t, materialize(el.detect_layout(lines), "layouts"))
    parsed = materialize(el.parse_lines(lines, layout, keep_layout=True), "parsed-lines")
    outcomes = per_upload(t, materialize(el.upload_outcomes(lines, t.uploads, layout, parsed), "outcomes"))
    accepted = outcomes.where(F.col("accepted")).select("file_id")
    kept = parsed.join(accepted, "file_id", "left_semi")
    conformed = el.conform_rows(kept, file_accounts(t))
    journal = build_journal(conformed, upload_slots(t))
    return RawIngest(layout, parsed, outcomes, conformed, journal)


def all_journals(t: JournalTables, raw: RawIngest | None = None) -> DataFrame:
    """Journal rows of every loaded upload: pre-split exports and accepted raw exports.

    Every file's rows are in exactly one of the two inputs, so the union repeats nothing.
    Without ``raw`` the union is stored once per run, since the jobs that need all
    journals (current journals, account views, edits) read it several times.
    """
    if raw is None:
        return t.memo("all_journals", lambda: materialize(all_journals(t, ingest_raw(t)), "journals"))
    return journal_trades(t).unionByName(raw.journal)


def journal_keys(t: JournalTables, raw: RawIngest | None = None) -> DataFrame:
    """(file_id, Ticket) of every journal row, without building the rows: every ticket of a
    file's complete export rows is one row of its journal."""
    raw = raw or ingest_raw(t)
    parts = [drop_incomplete(rows).select("file_id", "Ticket") for rows in (t.trade_exports_raw, raw.conformed)]
    return parts[0].unionByName(parts[1]).distinct()


def loaded_uploads(t: JournalTables, raw: RawIngest | None = None) -> DataFrame:
    """Uploads that became journals: files of ``trade_exports`` plus accepted raw files,
    with ``account_id``, ``file_name`` and ``uploaded_at``."""
    raw = raw or ingest_raw(t)
    files = export_files(t).unionByName(raw.outcomes.where(F.col("accepted")).select("file_id"))
    return t.uploads.join(files, "file_id", "left_semi").select("file_id", "account_id", "file_name", "uploaded_at")


def current_uploads(loaded: DataFrame) -> DataFrame:
    """Per account, the loaded upload with the greatest uploaded_at (ties: greater file_id)."""
    best = loaded.groupBy("account_id").agg(F.max(F.struct("uploaded_at", "file_id", "file_name")).alias("_c"))
    return best.select(
        "account_id", F.col("_c.file_id").alias("file_id"), F.col("_c.file_name").alias("source_file"),
        F.col("_c.uploaded_at").alias("uploaded_at"),
    )


def current_journals(t: JournalTables, raw: RawIngest | None = None) -> DataFrame:
    """Each account's current journal with its source file name and its row count."""
    raw = raw or ingest_raw(t)
    current = current_uploads(loaded_uploads(t, raw))
    keys = current_journal_rows(t, journal_keys(t, raw), current)
    counts = keys.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_trades"))
    return current.join(counts, "file_id", "left").select(
        "account_id", "file_id", "source_file", "uploaded_at", F.coalesce("n_trades", F.lit(0)).cast("long").alias("n_trades")
    )


def current_journal_rows(t: JournalTables, journals: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of each account's current journal (a semi-join on the current file ids)."""
    return journals.join(per_upload(t, current.select("file_id")), "file_id", "left_semi")
