"""Keyed refresh of results over a stream, one micro-batch at a time.

Each micro-batch (``foreachBatch``):

1. appends its rows to a row log under ``log/batch=<id>`` (overwritten on replay, so a
   restarted stream never counts a batch twice);
2. finds the keys it touched (e.g. file ids) and reads *all* logged rows of those keys,
   so late rows and rows that replace earlier ones are taken into account;
3. recomputes each named output for the touched keys with ordinary batch operators;
4. writes the recomputed rows and the touched keys as a new version, then a commit marker
   for the batch id.

A reader takes every key's rows from the latest committed version that touched it, so rows
of other keys are never written again. The streaming checkpoint under ``checkpoint/``
records progress so a restart resumes after the last committed batch.

Totals need no recomputing (:func:`run_totals`): a micro-batch writes by how much it changes
them, and a reader adds up the changes of the committed batches. Earlier rows are looked at
only where a row of the micro-batch may take their place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlspark.sources.snapshot import materialize

Refresh = Callable[[DataFrame, DataFrame], dict[str, DataFrame]]


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_output(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """Rows of output ``name``, each key's from the latest committed version that has it."""
    committed = spark.read.parquet(f"{state_dir}/committed")
    touched = spark.read.parquet(f"{state_dir}/keys").join(F.broadcast(committed), "v", "left_semi")
    latest = touched.groupBy(*[c for c in touched.columns if c != "v"]).agg(F.max("v").alias("v"))
    return spark.read.parquet(f"{state_dir}/out/{name}").join(latest, latest.columns, "left_semi").drop("v")


def _write_version(spark: SparkSession, state_dir: str, v: int, outputs: dict[str, DataFrame], keys: DataFrame) -> None:
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{state_dir}/out/{name}/v={v}")
    keys.write.mode("overwrite").parquet(f"{state_dir}/keys/v={v}")
    spark.range(1).select(F.lit(v).alias("batch")).write.mode("overwrite").parquet(f"{state_dir}/committed/v={v}")


def seed(spark: SparkSession, state_dir: str, outputs: dict[str, DataFrame], keys: DataFrame) -> None:
    """Write version -1 of every output (the state before any batch), if not written yet."""
    if _read(spark, f"{state_dir}/committed") is None:
        _write_version(spark, state_dir, -1, outputs, keys)


def keyed_refresh(spark: SparkSession, state_dir: str, key: str, refresh: Refresh, log_schema) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of a keyed refresh.

    ``refresh(rows, keys)`` gets every logged row of the touched keys and the touched keys
    (one column ``key``) and returns the recomputed rows of each output; every output
    carries the ``key`` column. Touched keys have no rows in an output that is left out.

    Only the log is written in the stream's own session, which plans without adaptive
    execution; all else runs in ``spark``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/log/batch={batch_id}")
        log = spark.read.schema(log_schema).parquet(f"{state_dir}/log")
        keys = materialize(log.where(F.col("batch") == batch_id).select(key).distinct(), "touched-keys")
        rows = log.where(F.col("batch") <= batch_id).join(keys, key, "left_semi").drop("batch")
        _write_version(spark, state_dir, batch_id, refresh(rows, keys), keys)

    return apply


def changed_totals(
    spark: SparkSession, state_dir: str, unit: Sequence[str], totals: Callable[[DataFrame], DataFrame], keys: Sequence[str], log_schema
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of totals that are kept by their changes.

    ``totals(rows)`` adds up rows by ``keys``; all its other columns are counts and exact sums.
    Which rows count is settled within each ``unit`` (e.g. file and ticket), so a unit's
    earlier rows are taken into account when the micro-batch has rows of it.
    """

    def same_unit(rows: DataFrame, units: DataFrame) -> DataFrame:
        units = units.toDF(*(f"_{c}" for c in unit))
        return rows.join(units, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in unit)), "left_semi")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/log/batch={batch_id}")
        log = spark.read.schema(log_schema).parquet(f"{state_dir}/log")
        new = log.where(F.col("batch") == batch_id).drop("batch")
        old = log.where(F.col("batch") < batch_id).drop("batch")
        again = same_unit(old.select(*unit), new.select(*unit).distinct().hint("shuffle_hash")).distinct()
        old = materialize(same_unit(old, materialize(again, "units-again")), "rows-again")
        before = totals(old)
        before = before.select(*keys, *[(-F.col(c)).alias(c) for c in before.columns if c not in keys])
        changes = totals(new.unionByName(old)).unionByName(before)
        changes.write.mode("overwrite").parquet(f"{state_dir}/changes/v={batch_id}")
        spark.range(1).select(F.lit(batch_id).alias("batch")).write.mode("overwrite").parquet(f"{state_dir}/committed/v={batch_id}")

    return apply


def run_totals(
    spark: SparkSession, source: DataFrame, state_dir: str, unit: Sequence[str], totals: Callable[[DataFrame], DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Run ``source`` through :func:`changed_totals` until all available input is processed and
    return the totals of everything that has arrived. Keys whose rows have all been replaced
    stay, with counts of 0."""
    nothing = totals(spark.createDataFrame([], source.schema))
    _run(source, state_dir, changed_totals(spark, state_dir, unit, totals, keys, _log_schema(source)))
    committed = _read(spark, f"{state_dir}/committed")
    if committed is None:
        return nothing
    schema = T.StructType([*nothing.schema.fields, T.StructField("v", T.LongType())])
    changes = spark.read.schema(schema).parquet(f"{state_dir}/changes").join(F.broadcast(committed), "v", "left_semi")
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in nothing.columns if c not in keys])


def run_stream(spark: SparkSession, source: DataFrame, state_dir: str, key: str, refresh: Refresh) -> None:
    """Run ``source`` through a keyed refresh until all available input is processed."""
    _run(source, state_dir, keyed_refresh(spark, state_dir, key, refresh, _log_schema(source)))


def _log_schema(source: DataFrame) -> T.StructType:
    return T.StructType([*source.schema.fields, T.StructField("batch", T.LongType())])


def _run(source: DataFrame, state_dir: str, apply: Callable[[DataFrame, int], None]) -> None:
    """Feed ``source`` to ``apply``, one micro-batch after the other.

    ``availableNow`` processes what has arrived, in as many micro-batches as the source's
    rate limit makes, then stops; a scheduler runs it again as input keeps coming, and it
    resumes from its checkpoint.
    """
    query = (
        source.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
