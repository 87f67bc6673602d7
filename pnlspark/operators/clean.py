"""Cleaning and enrichment of export rows into journal rows.

Every function takes and returns a DataFrame of export rows keyed by ``file_id`` and
``line_no`` (file order); one file is one journal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.functions.times import hours_between, parse_year_first
from pnlspark.schema import EXPORT_TYPES, LOSS, NEUTRAL, REQUIRED_COLUMNS, UNLABELED, WIN


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with a symbol and both prices.

    A null or empty ('' exactly) Symbol, or a null OpenPrice or ClosePrice, drops the row;
    null profit, times, type or ticket do not.
    """
    return df.where(is_complete())


def is_complete() -> Column:
    return (
        F.col("Symbol").isNotNull() & (F.col("Symbol") != "")
        & F.col("OpenPrice").isNotNull() & F.col("ClosePrice").isNotNull()
    )


def dedupe_tickets(df: DataFrame, key: str = "file_id") -> DataFrame:
    """Keep, per ``key`` and Ticket, the row with the lowest line_no.

    All null tickets of a file form one group, so one of them survives. Rows repeated with
    the same (key, line_no) collapse into one. The minimum is taken by an aggregate over a
    struct led by line_no, so Spark combines rows map-side before the shuffle and a file
    or ticket holding a large share of the rows does not land whole in one task.
    """
    others = [c for c in df.columns if c not in (key, "Ticket", "line_no")]
    first = F.min(F.struct(F.col("line_no"), *[F.col(c) for c in others])).alias("_first")
    out = df.groupBy(key, "Ticket").agg(first)
    return out.select(key, "_first.line_no", "Ticket", *[F.col(f"_first.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def parse_trade_times(df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Type whichever of OpenTime and CloseTime exist as TIMESTAMP_NTZ; text that does not
    parse is null. Without ``fmt`` each value is read as a year-first date and time; with
    ``fmt`` (a Spark datetime pattern such as ``dd/MM/yyyy HH:mm``) every value must match
    it."""

    def parse(c: str) -> Column:
        if fmt is None:
            return parse_year_first(F.col(c))
        return F.try_to_timestamp(F.col(c), F.lit(fmt)).cast("timestamp_ntz")

    present = [c for c in ("OpenTime", "CloseTime") if c in df.columns]
    return df.withColumns({c: parse(c) for c in present})


def conform_schema(df: DataFrame) -> DataFrame:
    """Check an export for the eight required columns and type it to the export schema.

    Missing required names raise ``ValueError`` listing them sorted ('missing required
    columns: Profit, Type'). An absent Comment becomes '' and an absent Lots null; extra
    columns are kept as they are. Numeric text that does not parse is null.
    """
    missing = sorted(set(REQUIRED_COLUMNS) - set(df.columns))
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))
    if "Comment" not in df.columns:
        df = df.withColumn("Comment", F.lit(""))
    if "Lots" not in df.columns:
        df = df.withColumn("Lots", F.lit(None).cast("double"))
    typed = {}
    for c, t in EXPORT_TYPES.items():
        if c in df.columns and c not in ("OpenTime", "CloseTime") and df.schema[c].dataType != t:
            typed[c] = F.col(c).cast("string").try_cast(t)
    return df.withColumns(typed)


def trade_direction(df: DataFrame) -> DataFrame:
    """Dir: 1 for Type exactly 'BUY', -1 for exactly 'SELL', else 0 (case and spaces matter)."""
    t = F.col("Type")
    return df.withColumn("Dir", F.when(t == "BUY", 1).when(t == "SELL", -1).otherwise(0).cast("int"))


def holding_duration(df: DataFrame) -> DataFrame:
    """Duration_Hours from open to close (fractional, may be negative) and Duration_Days."""
    hours = hours_between(F.col("OpenTime"), F.col("CloseTime"))
    return df.withColumn("Duration_Hours", hours).withColumn("Duration_Days", F.col("Duration_Hours") / 24.0)


def outcome(comment: Column, profit: Column) -> Column:
    """Win if the lower-cased comment holds the literal '[tp]' or profit > 0; else Loss if
    it holds '[sl]' or profit < 0; else Neutral. Wins are tested first."""
    c = F.lower(F.coalesce(comment, F.lit("")))
    return (
        F.when(c.contains("[tp]") | (profit > 0), F.lit(WIN))
        .when(c.contains("[sl]") | (profit < 0), F.lit(LOSS))
        .otherwise(F.lit(NEUTRAL))
    )


def classify_outcome(df: DataFrame) -> DataFrame:
    """Result from comment tags and the sign of Profit, overwriting any existing Result."""
    return df.withColumn("Result", outcome(F.col("Comment"), F.col("Profit")))


def sign_outcome(profit: Column) -> Column:
    """Win for profit > 0, Loss for < 0, Neutral for zero and null."""
    return F.when(profit > 0, F.lit(WIN)).when(profit < 0, F.lit(LOSS)).otherwise(F.lit(NEUTRAL))


def outcome_from_sign(df: DataFrame) -> DataFrame:
    """Result from the sign of Profit alone, for tables that lack a Result column."""
    return df.withColumn("Result", sign_outcome(F.col("Profit")))


def fill_missing_columns(df: DataFrame) -> DataFrame:
    """Complete a table that lacks columns, in this order: Profit = 0, Result from the sign
    of Profit, Strategy = 'Unlabeled', Symbol = 'Unknown'. Present columns, and null cells
    in them, are left alone."""
    if "Profit" not in df.columns:
        df = df.withColumn("Profit", F.lit(0.0))
    if "Result" not in df.columns:
        df = outcome_from_sign(df)
    if "Strategy" not in df.columns:
        df = df.withColumn("Strategy", F.lit(UNLABELED))
    if "Symbol" not in df.columns:
        df = df.withColumn("Symbol", F.lit("Unknown"))
    return df


def process_trades(df: DataFrame) -> DataFrame:
    """The cleaning job, in order: drop incomplete rows, keep the first row per ticket,
    type the times, then derive Dir, the durations and Result."""
    return (
        df.transform(drop_incomplete)
        .transform(dedupe_tickets)
        .transform(parse_trade_times)
        .transform(trade_direction)
        .transform(holding_duration)
        .transform(classify_outcome)
    )
