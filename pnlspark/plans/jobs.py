"""Job entry points: one function per report or pipeline step.

Each takes a SparkSession and the folder holding the input tables (``uploads``,
``export_lines``, ``trade_exports``, ``strategy_slots``, ``trade_edits``, ``accounts`` as
Parquet) and returns a DataFrame. Jobs that write (journals, statements, edited
snapshots) write below the session's shared checkpoint folder, or below ``out_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlspark.config import new_run_dir
from pnlspark.functions.text import digit_label, strip_ws
from pnlspark.operators import changes, clean, distribution, edits, equity, filters, metrics, periods, risk, statement, suggestions, tagging
from pnlspark.operators.asof import asof_join
from pnlspark.operators.tag_history import tag_history
from pnlspark.plans import incremental
from pnlspark.plans import ingest as ing
from pnlspark.plans import report
from pnlspark.plans.journal import (
    cleaned_trades,
    daily_strategy_profit,
    export_files,
    file_accounts,
    first_strategy_lines,
    journal_trades as _journal_trades,
    per_upload,
    upload_slots,
    with_source_file,
)
from pnlspark.schema import JOURNAL_COLUMNS, SLOT_COUNT
from pnlspark.sources import export_lines as el
from pnlspark.sources.snapshot import materialize as reuse
from pnlspark.sources.snapshot import ordered_for_write
from pnlspark.sources.tables import JournalTables

ROW_KEYS = ("file_id", "line_no")


def _tables(spark: SparkSession, root: str) -> JournalTables:
    return JournalTables(spark, root)


TIMED_COLUMNS = ("file_id", "line_no", "Ticket", "CloseTime", "Profit", "Result", "Strategy")


def _timed(t: JournalTables) -> DataFrame:
    """Timed journal rows (the columns series and box plots read), stored once for jobs
    that read them several times."""
    return reuse(filters.timed_trades(_journal_trades(t)).select(*TIMED_COLUMNS))


# ---------------------------------------------------------------- per-row export steps


def drop_incomplete_trades(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with a symbol and both prices (file_id, line_no, Ticket)."""
    t = _tables(spark, root)
    return clean.drop_incomplete(t.trade_exports).select("file_id", "line_no", "Ticket")


def dedupe_tickets(spark: SparkSession, root: str) -> DataFrame:
    """First complete row of every ticket within each file, by file order."""
    t = _tables(spark, root)
    kept = clean.dedupe_tickets(clean.drop_incomplete(t.trade_exports_raw))
    return kept.select("file_id", "line_no", "Ticket")


def parse_trade_times(spark: SparkSession, root: str) -> DataFrame:
    """OpenTime and CloseTime of every export row as wall-clock timestamps."""
    t = _tables(spark, root)
    return clean.parse_trade_times(t.trade_exports).select("file_id", "line_no", "OpenTime", "CloseTime")


def trade_direction(spark: SparkSession, root: str) -> DataFrame:
    """Direction of every export row from its Type."""
    t = _tables(spark, root)
    return clean.trade_direction(t.trade_exports).select("file_id", "line_no", "Dir")


def holding_duration(spark: SparkSession, root: str) -> DataFrame:
    """Holding time of every export row in hours and days."""
    t = _tables(spark, root)
    out = clean.holding_duration(clean.parse_trade_times(t.trade_exports))
    return out.select("file_id", "line_no", "Duration_Hours", "Duration_Days")


def classify_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Win, Loss or Neutral of every export row from comment tags and profit sign."""
    t = _tables(spark, root)
    return clean.classify_outcome(t.trade_exports).select("file_id", "line_no", "Result")


def outcome_from_sign(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every export row from the sign of Profit alone."""
    t = _tables(spark, root)
    return clean.outcome_from_sign(t.trade_exports).select("file_id", "line_no", "Result")


def slots_in_force(spark: SparkSession, root: str) -> DataFrame:
    """The four strategy names in force for each upload."""
    t = _tables(spark, root)
    return tagging.slots_long(upload_slots(t))


def detect_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Strategy detected from each export row's comment with its file's slot names."""
    t = _tables(spark, root)
    rows = tagging.with_slots(t.trade_exports, upload_slots(t))
    names = [F.coalesce(F.col(c), F.lit("")) for c in tagging.SLOT_NAME_COLUMNS]
    return rows.select("file_id", "line_no", tagging.detected_strategy(F.col("Comment"), names).alias("detected"))


def assign_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Final Strategy of each export row."""
    t = _tables(spark, root)
    return tagging.tag_with_slots(t.trade_exports, upload_slots(t)).select("file_id", "line_no", "Strategy")


def profit_factor(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit over gross loss of every export as loaded, without cleaning."""
    t = _tables(spark, root)
    return metrics.profit_factor(t.trade_exports)


def cleaning_rejects(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export rows the cleaning step drops, with the reason, written beside the journal.

    'incomplete' rows lack a symbol or a price; 'duplicate_ticket' rows are complete but
    a complete row of the same file and ticket comes earlier.
    """
    t = _tables(spark, root)
    rows = t.trade_exports
    complete = clean.is_complete()
    survivors = clean.dedupe_tickets(clean.drop_incomplete(t.trade_exports_raw)).select("file_id", "line_no")
    dropped = rows.join(survivors, list(ROW_KEYS), "left_anti")
    out = dropped.select(
        "file_id", "line_no", "Ticket",
        F.when(complete, F.lit("duplicate_ticket")).otherwise(F.lit("incomplete")).alias("reason"),
    )
    target = out_dir or new_run_dir(spark, "cleaning_rejects")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- journals


def journal_trades(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and tag every pre-split export into journal rows and write the journal table.

    The table is written grouped by file_id and sorted by (file_id, line_no), so rows keep
    file order, a large journal spreads over several files, and Parquet statistics let a
    reader of one journal skip the others. Each row carries its ``source_file``.
    """
    t = _tables(spark, root)
    journal = with_source_file(_journal_trades(t), t)
    target = out_dir or new_run_dir(spark, "journal")
    ordered_for_write(journal, *ROW_KEYS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*JOURNAL_COLUMNS)


def timed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Journal rows that have a close time."""
    t = _tables(spark, root)
    return filters.timed_trades(_journal_trades(t)).select(
        "file_id", "line_no", "Ticket", "CloseTime", "Profit", "Result", "Strategy"
    )


def ingest_export_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The upload job over raw CSV exports: journal rows of accepted files, written as a
    journal table, with each file's outcome written beside it."""
    t = _tables(spark, root)
    raw = ing.ingest_raw(t)
    target = out_dir or new_run_dir(spark, "ingest")
    raw.outcomes.write.mode("overwrite").parquet(f"{target}/outcomes")
    journal = with_source_file(raw.journal, t)
    ordered_for_write(journal, *ROW_KEYS).write.mode("overwrite").parquet(f"{target}/journal")
    return spark.read.parquet(f"{target}/journal").select(*JOURNAL_COLUMNS)


def current_journals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each account's current journal, written as the current snapshot per account."""
    t = _tables(spark, root)
    out = ing.current_journals(t)
    target = out_dir or new_run_dir(spark, "current_journals")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def journal_versions(spark: SparkSession, root: str) -> DataFrame:
    """Which loaded upload was each account's journal over which interval."""
    return _journal_versions(_tables(spark, root))


def _journal_versions(t: JournalTables) -> DataFrame:
    loaded = ing.loaded_uploads(t)
    key = F.struct(F.col("uploaded_at").alias("t"), F.col("file_id").alias("f"))
    nxt = asof_join(
        loaded, loaded, keys=["account_id"], left_key=key, right_key=key, right_value=F.col("uploaded_at"),
        out="valid_to", time_field="t", forward=True, strict=True,
    )
    return nxt.select(
        "account_id", "file_id", "file_name", F.col("uploaded_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def _latest_trades(t: JournalTables, journal: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every ticket of an account in the version of its latest upload, as the struct ``_l``."""
    times = file_accounts(t).select("file_id", "uploaded_at")
    rows = journal.where(F.col("Ticket").isNotNull()).join(times, "file_id")
    return rows.groupBy("account_id", "Ticket").agg(
        F.max(F.struct("uploaded_at", "file_id", "line_no", *columns)).alias("_l"), F.count(F.lit(1)).alias("n_files")
    )


def account_trade_history(spark: SparkSession, root: str) -> DataFrame:
    """One trade history per account: each ticket in the version of its latest upload."""
    t = _tables(spark, root)
    latest = _latest_trades(t, _journal_trades(t), ("CloseTime", "Profit", "Result", "Strategy"))
    return latest.select(
        "account_id", "Ticket", "_l.file_id", "_l.line_no", "_l.CloseTime", "_l.Profit", "_l.Result", "_l.Strategy",
        F.col("n_files").cast("long"),
    )


def upload_changes(spark: SparkSession, root: str) -> DataFrame:
    """Trades that each upload added, removed or changed against the journal it replaced."""
    t = _tables(spark, root)
    uploads = changes.previous_uploads(ing.loaded_uploads(t))
    return changes.journal_changes(ing.all_journals(t), uploads)


def trader_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked within their currency by lifetime profit after commission and swap;
    a trade in several uploads counts once, and accounts without trades are listed too."""
    t = _tables(spark, root)
    trades = _latest_trades(t, cleaned_trades(t), ("Profit", "Result", "Commission", "Swap")).select("account_id", "_l.*")
    return metrics.leaderboard(t.accounts, trades)


def peak_exposure(spark: SparkSession, root: str) -> DataFrame:
    """The most trades and the most lots that each trader held open at one moment."""
    t = _tables(spark, root)
    return risk.peak_exposure(_latest_trades(t, cleaned_trades(t), ("OpenTime", "CloseTime", "Lots")).select("account_id", "_l.*"))


def drawdown_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every trader's deepest fall beside the one that 95 % of random orders of the same
    trades stay within."""
    t = _tables(spark, root)
    latest = _latest_trades(t, cleaned_trades(t), ("CloseTime", "Profit"))
    return risk.drawdown_risk(reuse(latest.select("account_id", "Ticket", "_l.CloseTime", "_l.Profit"), "latest-trades"))


def suggest_strategies(spark: SparkSession, root: str) -> DataFrame:
    """A strategy for every unlabelled trade, from the trades that the trader has labelled."""
    t = _tables(spark, root)
    latest = _latest_trades(t, _journal_trades(t), ("Symbol", "Type", "Comment", "Strategy"))
    return suggestions.suggest_strategies(reuse(latest.select("account_id", "Ticket", "_l.*"), "latest-trades"))


def trade_tag_history(spark: SparkSession, root: str) -> DataFrame:
    """What every trade's strategy and comment said through all uploads and table edits."""
    t = _tables(spark, root)
    return tag_history(ing.all_journals(t), per_upload(t, _journal_versions(t)), t.trade_edits, _edit_targets(t))


def retag_current_journals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Re-tag every account's current journal with its latest saved strategy names and
    write the result as a new snapshot."""
    t = _tables(spark, root)
    raw = ing.ingest_raw(t)
    journals = ing.all_journals(t)
    current = ing.current_uploads(ing.loaded_uploads(t, raw))
    rows = ing.current_journal_rows(t, journals, current)
    latest = tagging.slots_at(current.select("file_id", "account_id"), t.strategy_slots, latest_of_all=True)
    saved = t.strategy_slots.select("account_id").distinct().withColumn("_saved", F.lit(True))
    latest = latest.join(saved, "account_id", "left")
    joined = rows.join(per_upload(t, latest.drop("account_id")), "file_id", "left")
    names = [F.coalesce(F.col(c), F.lit("")) for c in tagging.SLOT_NAME_COLUMNS]
    retagged = F.when(
        F.coalesce(F.col("_saved"), F.lit(False)),
        tagging.assigned_strategy(F.col("Comment"), F.col("Strategy"), names),
    ).otherwise(F.col("Strategy"))
    target = out_dir or new_run_dir(spark, "retag")
    joined.withColumn("Strategy", retagged).select(*JOURNAL_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("account_id", "file_id", "line_no", "Ticket", "Strategy")


def equity_entry_slice(spark: SparkSession, root: str) -> DataFrame:
    """From raw exports to every journal's strategy equity curves in one run."""
    t = _tables(spark, root)
    return equity.strategy_equity_curves(filters.timed_trades(_journal_trades(t)))


# ---------------------------------------------------------------- raw exports


def detect_export_layout(spark: SparkSession, root: str) -> DataFrame:
    """Delimiter and header column names of every raw export."""
    t = _tables(spark, root)
    return el.detect_layout(t.export_lines).select("file_id", "delimiter", "n_columns", "columns")


def parse_export_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every kept data line of every raw export split into named text fields."""
    t = _tables(spark, root)
    lines = t.export_lines
    return el.parse_lines(lines, per_upload(t, el.detect_layout(lines)))


def skip_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per raw export: data lines kept, skipped for too many fields, and padded."""
    t = _tables(spark, root)
    lines = t.export_lines
    return el.line_counts(lines, per_upload(t, el.detect_layout(lines)))


def load_csv_fixed_sep(spark: SparkSession, root: str, sep: str = ",") -> DataFrame:
    """Every raw export read with one given delimiter, times typed, no cleaning."""
    t = _tables(spark, root)
    return el.load_fixed_sep(t.export_lines, sep)


def validate_export_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing required columns of every raw export's header."""
    t = _tables(spark, root)
    return el.validate_columns(el.detect_layout(t.export_lines))


def upload_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether each raw export loads and, if not, why."""
    t = _tables(spark, root)
    return ing.ingest_raw(t).outcomes


def conform_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed export rows of accepted raw exports."""
    t = _tables(spark, root)
    return ing.ingest_raw(t).conformed


# ---------------------------------------------------------------- KPIs and filters


def _journal_columns(df: DataFrame) -> DataFrame:
    return df.select("file_id", "line_no", "Ticket", "Symbol", "Strategy", "Result", "Profit")


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs of every journal; files without surviving rows get zeros."""
    t = _tables(spark, root)
    return metrics.kpi_summary(cleaned_trades(t), groups=export_files(t))


def win_loss_split(spark: SparkSession, root: str) -> DataFrame:
    """Wins and losses of every journal as shares of decided trades."""
    t = _tables(spark, root)
    return metrics.win_loss_split(cleaned_trades(t), groups=export_files(t))


def filter_outcome(spark: SparkSession, root: str, outcome: str = "wins") -> DataFrame:
    """Journal rows kept by the quick outcome filter."""
    t = _tables(spark, root)
    return _journal_columns(filters.filter_outcome(_journal_trades(t), outcome))


def filter_symbols(spark: SparkSession, root: str, selection: Sequence[str] = ("EURUSD", "XAUUSD")) -> DataFrame:
    """Journal rows whose symbol is selected."""
    t = _tables(spark, root)
    return _journal_columns(filters.filter_symbols(_journal_trades(t), list(selection)))


def filter_strategies(
    spark: SparkSession, root: str, selection: Sequence[str] = ("Trend", "Unlabeled")
) -> DataFrame:
    """Journal rows whose strategy is selected."""
    t = _tables(spark, root)
    return _journal_columns(filters.filter_strategies(_journal_trades(t), list(selection)))


def filtered_kpis(
    spark: SparkSession, root: str, outcome: str = "all", mode: str = "symbol", selection: Sequence[str] = ("EURUSD",)
) -> DataFrame:
    """KPIs of every journal under the report's controls."""
    t = _tables(spark, root)
    kept = filters.apply_controls(_journal_trades(t), outcome, mode, list(selection))
    return metrics.kpi_summary(kept, groups=export_files(t))


def kpis_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """KPIs of every journal per symbol."""
    t = _tables(spark, root)
    return metrics.kpi_summary(cleaned_trades(t), keys=("file_id", "Symbol"))


def kpis_by_strategy(spark: SparkSession, root: str) -> DataFrame:
    """KPIs of every journal per strategy."""
    t = _tables(spark, root)
    return metrics.kpi_summary(_journal_trades(t), keys=("file_id", "Strategy"))


def account_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPIs of every account's current journal."""
    t = _tables(spark, root)
    raw = ing.ingest_raw(t)
    journals = ing.all_journals(t)
    current = ing.current_uploads(ing.loaded_uploads(t, raw))
    rows = ing.current_journal_rows(t, journals, current)
    kpis = metrics.kpi_summary(rows, groups=current.select("file_id"))
    return current.select("account_id", "file_id").join(kpis, "file_id").select(
        "account_id", "file_id", *metrics.KPI_COLUMNS
    )


def account_monthly_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trades, wins, losses and net profit of every account's current journal."""
    t = _tables(spark, root)
    raw = ing.ingest_raw(t)
    journals = ing.all_journals(t)
    current = ing.current_uploads(ing.loaded_uploads(t, raw))
    rows = filters.timed_trades(ing.current_journal_rows(t, journals, current))
    return (
        rows.groupBy("account_id", F.trunc(F.to_date("CloseTime"), "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("Result") == "Win").alias("wins"),
            F.count_if(F.col("Result") == "Loss").alias("losses"),
            F.sum("Profit").alias("_net"),
        )
        .select(
            "account_id", "month", F.col("trades").cast("long"), F.col("wins").cast("long"),
            F.col("losses").cast("long"), F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("net_pl"),
        )
    )


def symbol_options(spark: SparkSession, root: str) -> DataFrame:
    """Symbol choices of every journal's filter."""
    t = _tables(spark, root)
    return metrics.symbol_options(cleaned_trades(t))


def strategy_options(spark: SparkSession, root: str) -> DataFrame:
    """Strategy choices of every journal's filter."""
    t = _tables(spark, root)
    return metrics.strategy_options(first_strategy_lines(t))


def strategy_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Strategy dropdown of every journal's table: stripped strategies in first-seen
    order, else the file's named slots in slot order, else '1' to '4'."""
    t = _tables(spark, root)
    journal = first_strategy_lines(t)
    value = strip_ws(F.col("Strategy"))
    tier1 = (
        journal.where(F.col("Strategy").isNotNull())
        .select("file_id", value.alias("value"), "line_no")
        .where(F.col("value") != "")
        .groupBy("file_id", "value")
        .agg(F.min("line_no").cast("long").alias("_order"))
        .select("file_id", F.lit(1).alias("_tier"), "_order", "value", digit_label(F.col("value")).alias("label"))
    )
    files = export_files(t)
    slots = tagging.slots_long(upload_slots(t).join(files, "file_id", "left_semi"))
    tier2 = slots.where(F.col("named")).select(
        "file_id", F.lit(2).alias("_tier"), F.col("slot").cast("long").alias("_order"), F.col("name").alias("value"),
        F.col("name").alias("label"),
    )
    defaults = F.explode(F.array(*[F.lit(k) for k in range(1, SLOT_COUNT + 1)]))
    tier3 = files.select("file_id", defaults.alias("_k")).select(
        "file_id", F.lit(3).alias("_tier"), F.col("_k").cast("long").alias("_order"),
        F.col("_k").cast("string").alias("value"), F.concat(F.lit("Strategy "), F.col("_k").cast("string")).alias("label"),
    )
    entries = tier1.unionByName(tier2).unionByName(tier3)
    best = entries.groupBy("file_id").agg(F.min("_tier").alias("_best"))
    chosen = entries.join(best, "file_id").where(F.col("_tier") == F.col("_best"))
    w = Window.partitionBy("file_id").orderBy("_order", "value")
    return chosen.select("file_id", F.row_number().over(w).cast("int").alias("position"), "value", "label")


# ---------------------------------------------------------------- periods


def period_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every journal for day, week and month periods."""
    return periods.period_calendar(_timed(_tables(spark, root)))


def pnl_daily(spark: SparkSession, root: str) -> DataFrame:
    """Win and loss profit of every journal per day."""
    return periods.pnl_by_period(filters.timed_trades(cleaned_trades(_tables(spark, root))), "D")


def pnl_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Win and loss profit of every journal per Tuesday-to-Monday week."""
    return periods.pnl_by_period(filters.timed_trades(cleaned_trades(_tables(spark, root))), "W")


def pnl_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Win and loss profit of every journal per month."""
    return periods.pnl_by_period(filters.timed_trades(cleaned_trades(_tables(spark, root))), "M")


def profit_evolution_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily profit-evolution bars of every journal on the clipped calendar."""
    return periods.profit_evolution(_timed(_tables(spark, root)), "D", clip_edges=True)


def profit_evolution_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly profit-evolution bars of every journal on the clipped calendar."""
    return periods.profit_evolution(_timed(_tables(spark, root)), "W", clip_edges=True)


def profit_evolution_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profit-evolution bars of every journal on the clipped calendar."""
    return periods.profit_evolution(_timed(_tables(spark, root)), "M", clip_edges=True)


def profit_evolution_unclipped(spark: SparkSession, root: str) -> DataFrame:
    """Profit-evolution bars of every journal for all periods, first to last bucket."""
    return periods.profit_evolution_all(_timed(_tables(spark, root)), clip_edges=False)


# ---------------------------------------------------------------- equity


def strategy_daily_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Profit of every journal per close day and strategy."""
    daily = equity.strategy_daily_pnl(daily_strategy_profit(_tables(spark, root)))
    return daily.select("file_id", "day", "Strategy", F.col("pnl").cast("double").alias("pnl"))


def strategy_cumulative_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Running profit of every strategy on the days it traded."""
    return equity.strategy_cumulative_pnl(daily_strategy_profit(_tables(spark, root)))


def strategy_equity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Equity curve of every strategy on every day of its journal's close span."""
    return equity.strategy_equity_curves(reuse(daily_strategy_profit(_tables(spark, root))))


def total_equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all strategies' cumulative profit per journal and day."""
    return equity.total_equity_from_timed(_timed(_tables(spark, root)))


def strategy_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Strategies of every journal ranked by final cumulative profit."""
    return equity.strategy_ranking(daily_strategy_profit(_tables(spark, root)))


def symbol_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Symbols of every journal ranked by net profit."""
    return equity.symbol_ranking(filters.timed_trades(cleaned_trades(_tables(spark, root))))


def journal_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Maximum drawdown of every journal's total equity curve, next to its final profit."""
    return equity.max_drawdown(filters.timed_trades(cleaned_trades(_tables(spark, root))))


# ---------------------------------------------------------------- box plot


def holding_time_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of holding time per journal and outcome."""
    return distribution.holding_time_distribution(filters.timed_trades(cleaned_trades(_tables(spark, root))))


def profit_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Exact box-plot statistics of profit per journal and strategy."""
    return distribution.profit_distribution(_timed(_tables(spark, root)))


def approx_profit_distribution(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Box-plot statistics with sketch quartiles, for journals too large for exact ranks."""
    return distribution.approx_profit_distribution(_timed(_tables(spark, root)), accuracy=accuracy)


def profit_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trades drawn as outlier points in every journal's box plot."""
    timed = _timed(_tables(spark, root))
    return distribution.profit_outliers(timed, distribution.boxes(timed)).select("file_id", "line_no", "Ticket", "Strategy", "Profit")


# ---------------------------------------------------------------- trade table


def trade_table(spark: SparkSession, root: str) -> DataFrame:
    """Trade table of every journal."""
    return statement.trade_table(filters.timed_trades(_journal_trades(_tables(spark, root))))


def trade_statement(spark: SparkSession, root: str) -> DataFrame:
    """Trade table with display strings."""
    table = statement.trade_table(filters.timed_trades(_journal_trades(_tables(spark, root))))
    return statement.trade_statement(table).drop("Duration_Days")


def trade_page(spark: SparkSession, root: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of every journal's trade table in file order."""
    table = statement.trade_table(filters.timed_trades(_journal_trades(_tables(spark, root))))
    return statement.trade_page(table, page, size).select(
        "file_id", "position", "line_no", "Ticket", "Symbol", "Profit", "Result", "Strategy"
    )


def trade_statement_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every journal's statement as CSV into a folder and return the rows written."""
    table = statement.trade_table(filters.timed_trades(_journal_trades(_tables(spark, root))))
    stmt = statement.trade_statement(table)
    cols = ["line_no", "Ticket", "Profit", "ProfitStr", "Duration_HoursStr", "Strategy", "Comment"]
    target = out_dir or new_run_dir(spark, "statements")
    statement.write_statements(stmt, target, cols)
    schema = (
        "line_no INT, Ticket BIGINT, Profit DECIMAL(24,8), ProfitStr STRING, Duration_HoursStr STRING, "
        "Strategy STRING, Comment STRING, file_id BIGINT"
    )
    back = statement.read_statements(spark, target, schema)
    return back.select("file_id", *cols)


# ---------------------------------------------------------------- edits


def _edit_bound(t: JournalTables) -> int:
    return t.memo("edit_count", lambda: t.trade_edits.count())


def _edit_targets(t: JournalTables) -> DataFrame:
    """The batches' targets, found from the keys of journals alone."""
    raw = ing.ingest_raw(t)
    return t.memo("edit_targets", lambda: reuse(edits.edit_targets(t.trade_edits, ing.loaded_uploads(t, raw), ing.journal_keys(t, raw))))


def _restored(t: JournalTables) -> DataFrame:
    return edits.restore_profit(t.trade_edits, _edit_bound(t))


def restore_profit(spark: SparkSession, root: str) -> DataFrame:
    """Numeric profit recovered from the display strings of edit batches that sent them."""
    t = _tables(spark, root)
    return (
        edits.restore_profit(t.trade_edits, _edit_bound(t))
        .where(F.col("carries"))
        .select("edit_id", "batch_id", "Ticket", "Profit", "failed")
    )


def edit_targets(spark: SparkSession, root: str) -> DataFrame:
    """The journal each edit batch updates, and whether it applies."""
    return _edit_targets(_tables(spark, root))


def _write_edited(t: JournalTables, out_dir: str | None = None) -> DataFrame:
    """Every journal with its applied edits and all columns, written as a new snapshot; the
    rejected batches are written beside it with their reason."""
    targets = _edit_targets(t)
    others = tuple(c for c in JOURNAL_COLUMNS if c not in edits.MERGED_COLUMNS)
    journals = ing.all_journals(t, ing.ingest_raw(t))
    out = edits.apply_edit_batches(journals, _restored(t), targets, _edit_bound(t), extra=others)
    target = out_dir or new_run_dir(t.spark, "edited")
    targets.where(F.col("status") != "applied").write.mode("overwrite").parquet(f"{target}/rejected")
    out.write.mode("overwrite").parquet(f"{target}/journal")
    return t.spark.read.schema(out.schema).parquet(f"{target}/journal")


def apply_edit_batches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge applied edit batches into the journals; write the edited journals as a new
    snapshot and the rejected batches with their reason beside it."""
    return _write_edited(_tables(spark, root), out_dir).select(*edits.MERGED_COLUMNS)


def carry_edits_forward(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every account's current journal with its earlier applied edits of strategies and
    comments put back, written with all columns as a new snapshot."""
    t = _tables(spark, root)
    raw = ing.ingest_raw(t)
    current = ing.current_uploads(ing.loaded_uploads(t, raw))
    rows = ing.current_journal_rows(t, ing.all_journals(t, raw), current)
    out = edits.carry_forward(rows, t.trade_edits, _edit_targets(t))
    target = out_dir or new_run_dir(spark, "carried")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        "account_id", "file_id", "line_no", "Ticket", "Strategy", "Comment", "edit_id"
    )


def _write_replacements(t: JournalTables, out_dir: str | None = None) -> DataFrame:
    """Batches with no journal to update, written as journals of their own: the rows as sent
    and, as ``Amount``, ``Result`` and ``Symbol``, the columns that a report needs."""
    rows = edits.replacement_rows(_restored(t), _edit_targets(t), _edit_bound(t))
    amount = F.when(F.col("carries"), F.col("Profit").try_cast("decimal(24,8)")).otherwise(F.lit(0))
    out = clean.fill_missing_columns(rows.withColumn("Amount", amount).withColumn("Result", clean.sign_outcome(F.col("Amount"))))
    target = out_dir or new_run_dir(t.spark, "replaced")
    out.write.mode("overwrite").parquet(target)
    return t.spark.read.schema(out.schema).parquet(target)


def replace_with_edits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batches with no journal to update become the account's journal; written as such."""
    return _write_replacements(_tables(spark, root), out_dir).drop("carries", "Amount", "Result", "Symbol")


def fill_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Replacement journals completed as the report does: default Profit, outcome from
    sign, Strategy as sent, Symbol 'Unknown'."""
    rows = _write_replacements(_tables(spark, root))
    profit = F.when(F.col("carries"), F.col("Profit")).otherwise(F.lit(0.0))
    return rows.select("edit_id", "Ticket", profit.alias("Profit"), clean.sign_outcome(profit).alias("Result"), "Strategy", "Symbol")


# ---------------------------------------------------------------- report


def dashboard_report(
    spark: SparkSession,
    root: str,
    outcome: str = "all",
    mode: str = "none",
    selection: Sequence[str] = (),
    period: str = "D",
    file_id: int | None = None,
) -> DataFrame:
    """The dashboard refresh of every journal, or of one, under one set of controls, as one
    long table of figures (file_id, section, bucket, label, value)."""
    t = _tables(spark, root)
    journal, files = _journal_trades(t), export_files(t)
    if file_id is not None:
        journal, files = (df.where(F.col("file_id") == file_id) for df in (journal, files))
    return report.journal_report(reuse(journal), files, outcome, mode, list(selection), period)


def edited_journal_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard refresh of every journal after its table edits, from the stored edited
    journals."""
    edited = _write_edited(_tables(spark, root))
    journal = edited.withColumn("Profit", F.col("Amount"))
    return report.journal_report(journal, journal.select("file_id").distinct())


def replacement_journal_report(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard refresh of accounts whose journal is a sent edit batch, from the stored
    replacement journals. These have no times, so there are no series."""
    keys = ("batch_id", "account_id")
    journal = _write_replacements(_tables(spark, root)).withColumn("Profit", F.col("Amount"))
    return report.journal_report(journal, journal.select(*keys).distinct(), keys=keys, row="edit_id")


def ingest_new_uploads_restartable(
    spark: SparkSession, root: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The upload job run incrementally: runs of up to ``max_files`` pending uploads (by
    default a quarter of all uploads) in upload order until none is pending, each run
    committed atomically. Returns the journal rows of all committed runs; the current
    journals are written beside them under ``state_dir``."""
    t = _tables(spark, root)
    state = state_dir or new_run_dir(spark, "incremental")
    n = max_files or max(1, -(-t.upload_count // 4))
    incremental.run_until_done(t, state, n)
    incremental.current_journals(t, state).write.mode("overwrite").parquet(f"{state}/current")
    return incremental.journal_rows(t, state)
