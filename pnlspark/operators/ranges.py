"""Positions within groups that are too large for one task.

The rows of a group are split into ranges that follow each other. The rows of the earlier
ranges are added up from one small row per range, so that a window only ever sorts the rows
of one range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_starts(rows: DataFrame, keys: Sequence[str], weight: Column | None = None) -> DataFrame:
    """(keys, range, before, size, total): per range of a group the weight of its earlier
    ranges, its own and that of the whole group; every row weighs 1 by default."""
    size = F.sum(F.lit(1) if weight is None else weight).cast("long")
    sizes = rows.groupBy(*keys, "range").agg(size.alias("size"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(earlier), F.lit(0))
    return sizes.select(*keys, "range", before.alias("before"), "size", F.sum("size").over(group).alias("total"))
