"""Each job with a reference statement returns the same rows as DuckDB at sf0.01."""

import pytest

from pnlspark.plans import jobs
from pnlspark.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    quoted = [f'"{c}"' for c in df.columns]
    want = duckdb_rows(REFERENCE_SQL[name], sf001, quoted)
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
