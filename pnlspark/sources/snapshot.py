"""Written tables in the shared folder: journal snapshots and intermediate results.

A result that several later steps read is written once as Parquet below the session's
shared checkpoint folder and read back. That computes it once, cuts its lineage (a lost
executor does not force a recompute from the raw input), and gives later readers column
pruning and filter pushdown. Every write goes to a fresh folder, so a plan never
overwrites the files it is reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlspark.config import new_run_dir


def materialize(df: DataFrame, name: str = "reuse") -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and return it read back."""
    spark = df.sparkSession
    target = new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def write_snapshot(df: DataFrame, path: str, source_file: str | None = None, order: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with ``df``, recording ``source_file`` on every row.

    With ``order`` the rows are grouped by its first column and sorted by all of them
    within each written file (see :func:`ordered_for_write`).
    """
    out = df if source_file is None else df.withColumn("source_file", F.lit(source_file))
    if order:
        out = ordered_for_write(out, *order)
    out.write.mode("overwrite").parquet(path)


def ordered_for_write(df: DataFrame, group: str, *order: str) -> DataFrame:
    """Rows grouped by ``group`` into output files and sorted by (``group``, ``order``)
    within each file, so a reader of one group (one journal) finds it in few files, in
    order, and Parquet statistics let other groups be skipped.

    The ``rebalance`` hint hash-partitions by ``group`` and lets adaptive execution split
    a partition that is too large, so a group holding a large share of the rows is
    written by several tasks; no sampling pass over the input is needed.
    """
    return df.hint("rebalance", group).sortWithinPartitions(group, *order)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The table at ``path``; an empty table of ``schema`` when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
