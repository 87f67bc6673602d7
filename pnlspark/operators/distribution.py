"""Box-plot statistics of profit per strategy, and the outlier points.

Quartiles are type-5 quantiles (Hyndman and Fan 1996): with values sorted x1..xn, the
quantile at p sits at 1-based rank h = n*p + 0.5 clamped to [1, n], interpolated between
x_floor(h) and the next value. Whiskers are the furthest values within 1.5 IQR of the box,
never inside it. Values, quartiles and fences are decimals, so that a value exactly on a
fence lies within it.

Equal values of a group are counted first. The counted values are dealt into ranges, sorted
by group and value, and every step works on a group's ranges one by one, however large the
group is. The approximate version takes its quartiles from a sketch instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pnlspark.operators.ranges import range_starts
from pnlspark.sources.snapshot import materialize

QUARTILES = ("q1", "median", "q3")
WHISKERS = ("lower_whisker", "upper_whisker")
WHISKER_REACH = 1.5
BOX_KEYS = ("file_id", "Strategy")


def exact_profit(timed: DataFrame) -> Column:
    """Profit as a decimal; a double counts by its shortest decimal text."""
    kind = timed.schema["Profit"].dataType
    return F.col("Profit") if isinstance(kind, DecimalType) else F.col("Profit").try_cast("decimal(24,8)")


@dataclass
class Boxes:
    """The boxes of all groups as decimals, next to the values that they were taken from."""

    keys: list[str]
    values: DataFrame
    box: DataFrame

    def outlying_values(self) -> DataFrame:
        """(keys, v): the distinct values beyond their group's whiskers."""
        reach = _per_range(self.values, self.box.select(*self.keys, *WHISKERS), self.keys)
        beyond = (F.col("v") < F.col("lower_whisker")) | (F.col("v") > F.col("upper_whisker"))
        return self.values.join(reach, [*self.keys, "range"]).where(beyond).select(*self.keys, "v")


def _per_range(values: DataFrame, box: DataFrame, keys: list[str]) -> DataFrame:
    """``box`` repeated for every range of its group, to be joined without gathering a group."""
    return values.select(*keys, "range").distinct().join(box, keys)


def boxes(timed: DataFrame, keys: Sequence[str] = BOX_KEYS) -> Boxes:
    """Box statistics of non-null Profit per group of non-null ``keys``: n, quartiles, whiskers."""
    keys = list(keys)
    profits = timed.select(*keys, exact_profit(timed).alias("v")).dropna()
    counted = profits.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    values = materialize(counted.repartitionByRange(*keys, "v").withColumn("range", F.spark_partition_id()), "value-ranges")

    # The ranks that a value covers, and four times the ranks of the quartiles.
    starts = range_starts(values, keys, F.col("c"))
    so_far = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = values.join(starts, [*keys, "range"]).withColumn("last", F.col("before") + F.sum("c").over(so_far))
    n = F.col("total")
    rank4 = {q: F.greatest(F.lit(4), F.least(k * n + 2, 4 * n)) for k, q in enumerate(QUARTILES, 1)}
    lower = {q: F.expr("{} div 4".format(f"greatest(4, least({k} * total + 2, 4 * total))")) for k, q in enumerate(QUARTILES, 1)}
    upper = {q: F.least(lower[q] + 1, n) for q in QUARTILES}

    def covers(rank: Column) -> Column:
        return (F.col("last") - F.col("c") < rank) & (rank <= F.col("last"))

    picks = [F.max(F.when(covers(side[q]), F.col("v"))).alias(f"{q}_{name}") for q in QUARTILES for name, side in (("low", lower), ("high", upper))]
    wanted = F.lit(False)
    for q in QUARTILES:
        wanted = wanted | covers(lower[q]) | covers(upper[q])
    at_ranks = ranked.where(wanted).groupBy(*keys).agg(F.max("total").alias("total"), *picks)

    def quartile(q: str) -> Column:
        part = ((rank4[q] % 4).cast("decimal(1,0)") * F.lit(0.25).cast("decimal(2,2)")).cast("decimal(3,2)")
        return F.col(f"{q}_low") + (F.col(f"{q}_high") - F.col(f"{q}_low")) * part

    box = at_ranks.select(*keys, F.col("total").alias("n"), *[quartile(q).alias(q) for q in QUARTILES])
    reach = (F.col("q3") - F.col("q1")) * F.lit(WHISKER_REACH).cast("decimal(2,1)")
    fences = _per_range(values, box.withColumn("low", F.col("q1") - reach).withColumn("high", F.col("q3") + reach), keys)
    v = F.col("v")
    out = (
        values.join(fences, [*keys, "range"])
        .groupBy(*keys, "n", *QUARTILES)
        .agg(F.min(F.when(v >= F.col("low"), v)).alias("low"), F.max(F.when(v <= F.col("high"), v)).alias("high"))
    )
    whiskers = [F.least("low", "q1").alias("lower_whisker"), F.greatest("high", "q3").alias("upper_whisker")]
    return Boxes(keys, values, out.select(*keys, "n", *QUARTILES, *whiskers))


def as_doubles(box: DataFrame, keys: Sequence[str] = BOX_KEYS) -> DataFrame:
    return box.select(*keys, "n", *[F.col(c).cast("double").alias(c) for c in (*QUARTILES, *WHISKERS)])


def profit_distribution(timed: DataFrame, keys: Sequence[str] = BOX_KEYS) -> DataFrame:
    """Exact box statistics of non-null Profit per group: n, q1, median, q3 and whiskers."""
    return as_doubles(boxes(timed, keys).box, keys)


def approx_profit_distribution(timed: DataFrame, keys: Sequence[str] = BOX_KEYS, accuracy: int = 10_000) -> DataFrame:
    """Box statistics with quartiles from ``percentile_approx`` (rank error at most
    n / ``accuracy``); n is exact and the whiskers are exact for the returned quartiles."""
    keys = list(keys)
    values = timed.where(F.col("Profit").isNotNull()).select(*keys, F.col("Profit").cast("double").alias("v"))
    at = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    box = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), at.alias("_q")).select(
        *keys, "n", *[F.col("_q")[i].alias(q) for i, q in enumerate(QUARTILES)]
    )
    reach = WHISKER_REACH * (F.col("q3") - F.col("q1"))
    fences = box.select(*keys, (F.col("q1") - reach).alias("_lf"), (F.col("q3") + reach).alias("_uf"))
    v = F.col("v")
    furthest = (
        values.join(fences, keys)
        .groupBy(*keys)
        .agg(F.min(F.when(v >= F.col("_lf"), v)).alias("_lo"), F.max(F.when(v <= F.col("_uf"), v)).alias("_hi"))
    )
    return box.join(furthest, keys).select(
        *keys, "n", *QUARTILES, F.least("_lo", "q1").alias("lower_whisker"), F.greatest("_hi", "q3").alias("upper_whisker")
    )


def profit_outliers(timed: DataFrame, found: Boxes) -> DataFrame:
    """Rows with non-null Profit below their group's lower whisker or above its upper one.

    They are looked up by group and value, so the rows of a large group stay spread out.
    """
    beyond = found.outlying_values().withColumnRenamed("v", "_v")
    return timed.withColumn("_v", exact_profit(timed)).join(beyond, [*found.keys, "_v"], "left_semi").select(*timed.columns)


def holding_time_distribution(timed: DataFrame) -> DataFrame:
    """Box statistics of holding time in hours per file and outcome.

    The statistics are taken of whole microseconds and turned into hours at the end.
    """
    held = F.timestamp_diff("MICROSECOND", "OpenTime", "CloseTime").cast("decimal(20,0)")
    keys = ("file_id", "Result")
    box = profit_distribution(timed.select(*keys, held.alias("Profit")), keys)
    return box.select(*keys, "n", *[(F.col(c) / 3_600_000_000.0).alias(c) for c in (*QUARTILES, *WHISKERS)])
