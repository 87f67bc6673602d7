"""Reading a folder of CSV export files: line numbers survive file splits, and the upload
job on the files gives the golden results. The files are made up for the test."""

import os
import tempfile

from pyspark.sql import functions as F

from pnlspark.plans.ingest import ingest_raw
from pnlspark.sources.files import read_exports
from pnlspark.sources.tables import JournalTables
from tests.test_golden import EXPECTED, GOLDEN, _to_commas


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text + "\n")


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="pnlspark-files-")
    big = "\n".join(f"row {i};{'x' * (i % 37)}" for i in range(1, 30001))
    _write(folder, "big.csv", big)
    _write(folder, "notes.txt", "not an export")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        uploads, lines = read_exports(spark, folder)
        got = lines.select("line_no", "line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert uploads.count() == 1
    assert len(got) == 30000
    assert all(r.line == f"row {r.line_no};{'x' * (r.line_no % 37)}" for r in got)


def test_upload_job_on_files(spark):
    folder = tempfile.mkdtemp(prefix="pnlspark-files-")
    _write(folder, "semi.csv", GOLDEN)
    _write(folder, "COMMA.CSV", _to_commas(GOLDEN))
    _write(folder, "sheet.xlsx", "binary-ish")
    uploads, lines = read_exports(spark, folder)
    uploads = uploads.withColumn("account_id", F.lit(1).cast("bigint"))
    slots = spark.createDataFrame([], "account_id BIGINT, saved_at TIMESTAMP_NTZ, slot INT, name STRING")
    t = JournalTables.from_frames(spark, uploads=uploads, export_lines=lines, strategy_slots=slots)
    raw = ingest_raw(t)
    assert sorted(r.accepted for r in raw.outcomes.collect()) == [True, True]
    rows = raw.journal.collect()
    assert len(rows) == 2 * len(EXPECTED)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_id, {})[r.Ticket] = (r.Result, r.Strategy, r.line_no)
    a, b = by_file.values()
    assert a == b
    assert {k: v[0] for k, v in a.items()} == {k: v[3] for k, v in EXPECTED.items()}
    assert all(v[1] == "Unlabeled" for v in a.values())
