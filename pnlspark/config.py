"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session of the journal jobs should carry: wall-clock times in UTC and
# adaptive execution (runtime coalescing and skew-join splitting). ANSI mode stays on;
# the jobs use try_ functions wherever input may be bad.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: the session's checkpoint folder.

    Jobs that write (journal snapshots, statements, stream state) put their output below
    it, so every executor can read it back and a lost executor loses nothing. The folder
    comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster an unset
    folder is an error, since a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        d = tempfile.mkdtemp(prefix="pnlspark-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pnlspark/{job}/{uuid.uuid4().hex}"
