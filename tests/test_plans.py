"""Plan checks: built-in expressions only, no single-task exchange, filters reach scans."""

import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from pnlspark.operators import equity
from pnlspark.plans import jobs

WRITING = {"journal_trades", "ingest_export_files", "current_journals", "cleaning_rejects", "retag_current_journals",
           "trade_statement_export", "apply_edit_batches", "replace_with_edits", "ingest_new_uploads_restartable"}
# Random orders of trades have no built-in expression; they are drawn per account in pandas.
SIMULATING = {"drawdown_risk"}
BATCH_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and name not in WRITING
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, name
    assert ("FlatMapGroupsInPandas" in plan) == (name in SIMULATING), name
    assert "SinglePartition" not in plan, name


def test_journal_filter_reaches_parquet_scan(spark, sf0001):
    out = tempfile.mkdtemp(prefix="pnlspark-journal-")
    jobs.journal_trades(spark, sf0001, out_dir=out)
    one = spark.read.parquet(out).where(F.col("file_id") == 5000000000).select("line_no", "Profit")
    plan = _plan(one)
    assert "PushedFilters: [IsNotNull(file_id), EqualTo(file_id,5000000000)]" in plan
    assert "ReadSchema: struct<file_id:bigint,line_no:int,Profit:decimal(24,8)>" in plan


def test_idle_days_of_curves_are_never_shuffled(spark):
    rows = [(1, "2024-01-01", "A", 5), (1, "2024-01-04", "A", -2), (1, "2024-01-03", "B", 1)]
    timed = spark.createDataFrame(rows, "file_id long, CloseTime string, Strategy string, Profit int")
    timed = timed.selectExpr("file_id", "cast(CloseTime as timestamp_ntz) CloseTime", "Strategy", "cast(Profit as decimal(24,8)) Profit")
    curves, total = equity.strategy_equity_curves(timed), equity.total_equity_from_timed(timed)
    for df in (curves, total):
        plan = _plan(df)
        assert plan.index("Generate") < plan.index("Exchange")
    got = {name: [r.cum_pl for r in curves.where(F.col("Strategy") == name).orderBy("day").collect()] for name in "AB"}
    assert got == {"A": [5.0, 5.0, 5.0, 3.0], "B": [0.0, 0.0, 1.0, 1.0]}
    assert [r.total_pl for r in total.orderBy("day").collect()] == [5.0, 5.0, 6.0, 4.0]
