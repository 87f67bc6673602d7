"""Reading a folder of CSV export files into the line table the upload job takes.

Files are read with Spark's line-based text source, split across tasks like any large
input. A line's number within its file is rebuilt without gathering a file into one
task: every (file, split) counts its lines by an aggregate, a window over those per-split
counts (one row per split) gives each split's first line number, and each line adds its
position within its split (from ``monotonically_increasing_id``, which rises within a
task in read order). Quoted fields holding line breaks are not supported by a line-based
read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Export files are CSV files whose extension may be in any case.
CSV_GLOB = "*.[cC][sS][vV]"


def read_exports(spark: SparkSession, path: str, glob: str = CSV_GLOB) -> tuple[DataFrame, DataFrame]:
    """(uploads, export_lines) for every matching file below ``path``.

    ``uploads`` has one row per file with a non-empty first split: ``file_id`` (a hash of
    the path), ``account_id`` (null: a folder does not say), ``file_name`` and
    ``uploaded_at`` (the file's modification time). ``export_lines`` has ``file_id``,
    ``line_no`` (1 = first line) and ``line``.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_mid"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("path", "block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    file_id = F.xxhash64("path")
    lines = raw.join(offsets.select("path", "block", "_first", "_before"), ["path", "block"]).select(
        file_id.alias("file_id"),
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )
    uploads = raw.groupBy("path").agg(F.first("file_name").alias("file_name"), F.max("modified").alias("modified")).select(
        file_id.alias("file_id"),
        F.lit(None).cast("bigint").alias("account_id"),
        "file_name",
        F.col("modified").cast("timestamp_ntz").alias("uploaded_at"),
    )
    return uploads, lines
