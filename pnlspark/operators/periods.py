"""Profit by day, week and month, and the calendar the bars are drawn on.

Weeks run Tuesday to Monday and are labelled by their closing Monday; months are labelled
by their first day. Bucketing goes through ``DateType``, so no time zone plays a part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.schema import LOSS, WIN

PERIODS = ("D", "W", "M")


def bucket_of(day: Column, period: str) -> Column:
    """Bucket date of a day: the day itself ('D'), the Monday closing its Tuesday-to-Monday
    week ('W'), or the first of its month (any other period)."""
    if period == "D":
        return day
    if period == "W":
        return F.next_day(F.date_sub(day, 1), "Mon")
    return F.trunc(day, "month")


def _first_on_or_after(day: Column, period: str) -> Column:
    """First calendar date of the period's kind on or after ``day``."""
    if period == "D":
        return day
    if period == "W":
        return F.next_day(F.date_sub(day, 1), "Mon")
    return F.when(F.dayofmonth(day) == 1, day).otherwise(F.add_months(F.trunc(day, "month"), 1))


def _dates_between(start: Column, end: Column, period: str) -> Column:
    """Array of the period's calendar dates from ``start`` to ``end`` inclusive (may be empty)."""
    first = _first_on_or_after(start, period)
    step = {"D": "INTERVAL 1 DAY", "W": "INTERVAL 7 DAYS"}.get(period, "INTERVAL 1 MONTH")
    return F.when(first <= end, F.sequence(first, end, F.expr(step))).otherwise(F.array().cast("array<date>"))


def pnl_by_period(timed: DataFrame, period: str = "D") -> DataFrame:
    """Per file and bucket holding a timed row: ``win_pl`` and ``loss_pl``, the sums of
    non-null Profit of Win and Loss rows (0 where none; losses not negated)."""
    p = F.col("Profit")
    bucket = bucket_of(F.to_date(F.col("CloseTime")), period).alias("bucket")
    return (
        timed.groupBy("file_id", bucket)
        .agg(
            F.sum(F.when(F.col("Result") == WIN, p)).alias("_w"),
            F.sum(F.when(F.col("Result") == LOSS, p)).alias("_l"),
        )
        .select(
            "file_id",
            "bucket",
            F.coalesce(F.col("_w").cast("double"), F.lit(0.0)).alias("win_pl"),
            F.coalesce(F.col("_l").cast("double"), F.lit(0.0)).alias("loss_pl"),
        )
    )


def close_span(timed: DataFrame) -> DataFrame:
    """Per file: ``start`` = earliest CloseTime truncated to midnight; ``end`` = latest
    CloseTime rounded up to the next midnight (unchanged when already midnight)."""
    return timed.groupBy("file_id").agg(F.min("CloseTime").alias("_lo"), F.max("CloseTime").alias("_hi")).select(
        "file_id",
        F.to_date("_lo").alias("start"),
        F.when(F.col("_hi") == F.to_date("_hi").cast("timestamp_ntz"), F.to_date("_hi"))
        .otherwise(F.date_add(F.to_date("_hi"), 1))
        .alias("end"),
    )


def period_calendar(timed: DataFrame, periods=PERIODS) -> DataFrame:
    """(file_id, period, bucket): every date ('D'), Monday ('W') or first of a month ('M')
    from the file's rounded-down first close to its rounded-up last close."""
    span = close_span(timed)
    parts = [
        span.select("file_id", F.lit(p).alias("period"), F.explode(_dates_between(F.col("start"), F.col("end"), p)).alias("bucket"))
        for p in periods
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _place_on(calendar: DataFrame, buckets: DataFrame, keys: list[str]) -> DataFrame:
    joined = calendar.join(buckets, keys, "left")
    loss = F.coalesce(F.col("loss_pl"), F.lit(0.0))
    return joined.select(
        *keys,
        F.coalesce(F.col("win_pl"), F.lit(0.0)).alias("win_pl"),
        F.when(loss == 0, F.lit(0.0)).otherwise(-F.abs(loss)).alias("loss_pl"),
    )


def profit_evolution(timed: DataFrame, period: str = "D", clip_edges: bool = True) -> DataFrame:
    """Profit-evolution bars per file: buckets on a calendar, gaps as 0, and losses drawn
    down as ``-|loss|``.

    With ``clip_edges`` the calendar runs from the first close rounded down to a day to the
    last close rounded up, and buckets off it are dropped: the first month is lost unless
    the first close falls on the 1st, the last week unless the rounded-up end reaches its
    Monday, and a zero day is appended unless the last close is at midnight. Without it the
    calendar runs from the first bucket to the last, so nothing is lost.
    """
    buckets = pnl_by_period(timed, period)
    if clip_edges:
        span = close_span(timed)
        calendar = span.select("file_id", F.explode(_dates_between(F.col("start"), F.col("end"), period)).alias("bucket"))
    else:
        bounds = buckets.groupBy("file_id").agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
        calendar = bounds.select("file_id", F.explode(_dates_between(F.col("lo"), F.col("hi"), period)).alias("bucket"))
    return _place_on(calendar, buckets, ["file_id", "bucket"])


def profit_evolution_all(timed: DataFrame, clip_edges: bool = False) -> DataFrame:
    """:func:`profit_evolution` for day, week and month together, with a ``period`` column."""
    parts = [
        profit_evolution(timed, p, clip_edges).select("file_id", F.lit(p).alias("period"), "bucket", "win_pl", "loss_pl")
        for p in PERIODS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
