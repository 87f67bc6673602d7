"""Statements written as CSV read back to exactly the statement rows."""

import os
import tempfile
from pnlspark.plans import jobs


def test_statement_csv_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="pnlspark-statements-")
    back = jobs.trade_statement_export(spark, sf001, out_dir=out)
    want = jobs.trade_statement(spark, sf001).select(*back.columns)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0
    assert want.exceptAll(back).count() == 0
    folders = [d for d in os.listdir(out) if d.startswith("file_id=")]
    assert len(folders) == want.select("file_id").distinct().count()
    again = jobs.trade_statement_export(spark, sf001, out_dir=out)
    assert again.count() == want.count()
