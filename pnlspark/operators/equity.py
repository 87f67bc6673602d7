"""Per-strategy daily profit, running totals, equity curves and the strategy ranking.

Windows here run over daily totals (one row per file, strategy and day), never over
trade rows, so a busy strategy costs one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def strategy_daily_pnl(timed: DataFrame) -> DataFrame:
    """(file_id, day, Strategy, pnl): sum of non-null Profit per close day and strategy,
    all outcomes together (0 when all are null). Null strategies are left out.

    ``pnl`` stays an exact decimal here; callers cast to double at the end.
    """
    return (
        timed.where(F.col("Strategy").isNotNull())
        .groupBy("file_id", F.to_date("CloseTime").alias("day"), "Strategy")
        .agg(F.coalesce(F.sum("Profit"), F.lit(0)).alias("pnl"))
    )


def strategy_cumulative_pnl(timed: DataFrame) -> DataFrame:
    """Running profit of each strategy on the days it traded."""
    daily = strategy_daily_pnl(timed)
    w = Window.partitionBy("file_id", "Strategy").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("file_id", "day", "Strategy", F.sum("pnl").over(w).cast("double").alias("cum_pl"))


def strategy_equity_curves(timed: DataFrame) -> DataFrame:
    """Every strategy of a file on every day from the file's first to its last close day:
    cumulative profit carried over idle days, 0 before the strategy's first trade.

    A running total holds from its day until the strategy's next one, so only finished totals
    are spread over the days, and no row per idle day is ever joined or sorted.
    """
    daily = strategy_daily_pnl(timed)
    curve = Window.partitionBy("file_id", "Strategy").orderBy("day")
    totals = daily.select(
        "file_id", "Strategy", "day", F.sum("pnl").over(curve.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.lag("day").over(curve).isNull().alias("is_first"), F.lead("day").over(curve).alias("next_day"),
    )
    span = daily.groupBy("file_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    start = F.when(F.col("is_first"), F.col("lo")).otherwise(F.col("day"))
    held = totals.join(span, "file_id").withColumn("on", F.explode(_days_until(start, F.col("next_day"), F.col("hi"))))
    value = F.when(F.col("on") < F.col("day"), F.lit(0.0)).otherwise(F.col("cum").cast("double"))
    return held.select("file_id", F.col("on").alias("day"), "Strategy", value.alias("cum_pl"))


def _days_until(start: Column, next_day: Column, last: Column) -> Column:
    """The days from ``start`` to the one before ``next_day``, or to ``last`` if that is null."""
    return F.sequence(start, F.coalesce(F.date_sub(next_day, 1), last), F.expr("INTERVAL 1 DAY"))


def total_equity_curve(curves: DataFrame) -> DataFrame:
    """Per file and day, the sum of all strategies' cumulative profit."""
    return curves.groupBy("file_id", "day").agg(F.sum("cum_pl").alias("total_pl"))


def total_equity_from_timed(timed: DataFrame) -> DataFrame:
    """Total equity curve computed with exact decimal sums throughout."""
    per_day = strategy_daily_pnl(timed).groupBy("file_id", "day").agg(F.sum("pnl").alias("pnl"))
    curve = Window.partitionBy("file_id").orderBy("day")
    totals = per_day.select(
        "file_id", "day", F.sum("pnl").over(curve.rowsBetween(Window.unboundedPreceding, 0)).cast("double").alias("total_pl"),
        F.lead("day").over(curve).alias("next_day"),
    )
    return totals.select("file_id", F.explode(_days_until(F.col("day"), F.col("next_day"), F.col("day"))).alias("day"), "total_pl")


def strategy_ranking(timed: DataFrame) -> DataFrame:
    """Strategies of each file ranked by final cumulative profit, highest first; ties by
    name in code-point order."""
    final = (
        timed.where(F.col("Strategy").isNotNull())
        .groupBy("file_id", "Strategy")
        .agg(F.coalesce(F.sum("Profit"), F.lit(0)).alias("_final"))
    )
    w = Window.partitionBy("file_id").orderBy(F.col("_final").desc(), F.col("Strategy").asc())
    return final.select(
        "file_id", F.row_number().over(w).cast("int").alias("rank"), "Strategy", F.col("_final").cast("double").alias("final_pl")
    )


def max_drawdown(timed: DataFrame) -> DataFrame:
    """Per file, the deepest fall of its running profit from an earlier high, the starting
    0 counted: (file_id, max_drawdown, trough_day, final_pl).

    ``trough_day`` is the earliest day at that depth, null without a fall. Idle days change
    nothing, so only days with a close are looked at. Amounts compare as exact decimals.
    """
    daily = timed.groupBy("file_id", F.to_date("CloseTime").alias("day")).agg(F.coalesce(F.sum("Profit"), F.lit(0)).alias("pnl"))
    so_far = Window.partitionBy("file_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.withColumn("total", F.sum("pnl").over(so_far).cast("decimal(34,8)"))
    falls = totals.withColumn("fall", F.greatest(F.max("total").over(so_far), F.lit(0)) - F.col("total"))
    # Of equal falls the greatest negated day number is the earliest day.
    deepest = F.max(F.struct("fall", (-F.unix_date("day")).alias("back"))).alias("_d")
    out = falls.groupBy("file_id").agg(deepest, F.max_by("total", "day").alias("_final"))
    return out.select(
        "file_id",
        F.col("_d.fall").cast("double").alias("max_drawdown"),
        F.when(F.col("_d.fall") > 0, F.date_from_unix_date(-F.col("_d.back"))).alias("trough_day"),
        F.col("_final").cast("double").alias("final_pl"),
    )


def symbol_ranking(timed: DataFrame) -> DataFrame:
    """Symbols of each file ranked by net profit, highest first, with their trade counts;
    ties by symbol in code-point order. Symbols are compared exactly as stored."""
    net = timed.groupBy("file_id", "Symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("Profit"), F.lit(0)).alias("_net")
    )
    w = Window.partitionBy("file_id").orderBy(F.col("_net").desc(), F.col("Symbol").asc())
    return net.select(
        "file_id", F.row_number().over(w).cast("int").alias("rank"), "Symbol", "trades",
        F.col("_net").cast("double").alias("net_pl"),
    )
