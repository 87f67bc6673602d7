"""The dashboard refresh: every figure of a journal's report under one set of controls.

KPIs and the win/loss split count untimed trades; the period series, equity curves, box
plot and trade table use timed trades only, so the net profit can differ from the equity
total. The report is computed for all given journals at once.

All figures come as one long table (the journal's keys, section, bucket, label, value):

| section | bucket | label | value |
| --- | --- | --- | --- |
| kpi | '' | name of the KPI | the KPI |
| split | '' | wins, losses, win_pct, loss_pct | count or share |
| period | first day of the bar | win_pl, loss_pl | height of the bar |
| equity | day | strategy | its cumulative profit |
| total | day | '' | cumulative profit of all strategies |
| box | n, q1, median, q3, lower_whisker, upper_whisker | strategy | the statistic |
| outlier | row of the trade | strategy | its profit |
| trade | row of the trade | strategy, '' for none | its profit |
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.operators import distribution, equity, filters, metrics, periods

SPLIT_COLUMNS = ("wins", "losses", "win_pct", "loss_pct")
BOX_COLUMNS = ("n", *distribution.QUARTILES, *distribution.WHISKERS)


def _lines(df: DataFrame, keys: Sequence[str], section: str, bucket: Column | str, label: Column | str, value: str) -> DataFrame:
    """One figure per row of ``df``."""
    bucket, label = (F.col(c) if isinstance(c, str) else c for c in (bucket, label))
    return df.select(
        *keys,
        F.lit(section).alias("section"),
        bucket.cast("string").alias("bucket"),
        label.alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _unpivot(df: DataFrame, ids: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per column, its name in ``name``."""
    doubles = [F.col(c).cast("double").alias(c) for c in columns]
    return df.select(*ids, *doubles).unpivot(list(ids), list(columns), "name", "value")


def journal_report(
    journal: DataFrame,
    groups: DataFrame,
    outcome: str = "all",
    mode: str = "none",
    selection: Sequence[str] = (),
    period: str = "D",
    keys: Sequence[str] = ("file_id",),
    row: str = "line_no",
) -> DataFrame:
    """The report of every journal in ``groups`` (its keys); one without rows under these
    controls has KPIs and shares of zero.

    ``row`` names the column that tells the rows of a journal apart. A journal without a
    CloseTime column has no series, and all its rows count as trades of the table. Rows
    with a null Strategy are left out of curves and boxes.
    """
    keys = list(keys)
    none = F.lit("")
    kept = filters.apply_controls(journal, outcome, mode, selection)
    parts = [
        _lines(_unpivot(metrics.kpi_summary(kept, keys, groups), keys, metrics.KPI_COLUMNS), keys, "kpi", none, "name", "value"),
        _lines(_unpivot(metrics.win_loss_split(kept, keys, groups), keys, SPLIT_COLUMNS), keys, "split", none, "name", "value"),
    ]
    if "CloseTime" in journal.columns:
        kept = filters.timed_trades(kept)
        bars = _unpivot(periods.profit_evolution(kept, period), [*keys, "bucket"], ("win_pl", "loss_pl"))
        parts += [
            _lines(bars, keys, "period", "bucket", "name", "value"),
            _lines(equity.strategy_equity_curves(kept), keys, "equity", "day", "Strategy", "cum_pl"),
            _lines(equity.total_equity_from_timed(kept), keys, "total", "day", none, "total_pl"),
        ]
    found = distribution.boxes(kept, [*keys, "Strategy"])
    parts += [
        _lines(_unpivot(found.box, [*keys, "Strategy"], BOX_COLUMNS), keys, "box", "name", "Strategy", "value"),
        _lines(distribution.profit_outliers(kept, found), keys, "outlier", row, "Strategy", "Profit"),
        _lines(kept, keys, "trade", row, F.coalesce("Strategy", none), "Profit"),
    ]
    return reduce(DataFrame.unionByName, parts)
