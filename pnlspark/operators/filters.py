"""Report filters over journal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlspark.schema import LOSS, WIN


def filter_outcome(df: DataFrame, outcome: str = "all") -> DataFrame:
    """'wins' keeps Result = 'Win', 'losses' keeps Result = 'Loss'; any other value keeps all."""
    if outcome == "wins":
        return df.where(F.col("Result") == WIN)
    if outcome == "losses":
        return df.where(F.col("Result") == LOSS)
    return df


def _selection(selection) -> list:
    if selection is None:
        return []
    if isinstance(selection, str):
        return [selection]
    return list(selection)


def filter_symbols(df: DataFrame, selection: Sequence[str] | str | None) -> DataFrame:
    """Rows whose Symbol equals a selected value exactly; an empty selection keeps all.

    The filter is left out when nothing is selected, since ``isin()`` of nothing keeps
    nothing.
    """
    values = _selection(selection)
    return df.where(F.col("Symbol").isin(values)) if values else df


def filter_strategies(df: DataFrame, selection: Sequence[str] | str | None) -> DataFrame:
    """Rows whose Strategy equals a selected value exactly; an empty selection keeps all."""
    values = _selection(selection)
    return df.where(F.col("Strategy").isin(values)) if values else df


def apply_controls(df: DataFrame, outcome: str = "all", mode: str = "none", selection=None) -> DataFrame:
    """The report's controls: the outcome filter, combined with the symbol selection in
    mode 'symbol' or the strategy selection in mode 'strategy'."""
    df = filter_outcome(df, outcome)
    if mode == "symbol":
        return filter_symbols(df, selection)
    if mode == "strategy":
        return filter_strategies(df, selection)
    return df


def timed_trades(df: DataFrame) -> DataFrame:
    """Rows with a parsed CloseTime: the time axis of every series, box plot and table.

    Without a CloseTime column OpenTime is the axis; without either nothing is dropped.
    """
    if "CloseTime" in df.columns:
        return df.where(F.col("CloseTime").isNotNull())
    if "OpenTime" in df.columns:
        return df.where(F.col("OpenTime").isNotNull())
    return df
