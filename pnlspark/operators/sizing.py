"""Broadcast only what is proven small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a per-file or per-account side table may have and still be broadcast. Such tables
# hold a handful of short columns, so this bound keeps them to a few tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_within(df: DataFrame, bound_rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``bound_rows``, a proven upper bound on its row count, is at
    most ``max_rows``; otherwise ``df`` unchanged, joined by shuffle with adaptive
    skew-join splitting.

    Side tables keyed by upload (slot names, layouts, outcomes) have at most one row per
    upload, so the upload table's row count, read from Parquet footers, bounds them
    without computing them.
    """
    return F.broadcast(df) if bound_rows <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs ``df`` once and stops early past the bound; use
    :func:`broadcast_within` when a bound is known from the inputs.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
