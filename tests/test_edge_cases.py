"""Edge cases of single operators, on small rows built here (all made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pnlspark.functions.csv import field_value, raw_fields
from pnlspark.functions.times import parse_year_first
from pnlspark.operators import clean, distribution, filters, periods
from pnlspark.operators.asof import asof_join
from pnlspark.plans.jobs import TIMED_COLUMNS
from pnlspark.schema import NULL_TOKENS

TIMED_SCHEMA = "file_id BIGINT, line_no INT, Ticket BIGINT, CloseTime TIMESTAMP_NTZ, Profit DECIMAL(24,8), Result STRING, Strategy STRING"


def test_null_tokens_and_quotes(spark):
    rows = [(t,) for t in NULL_TOKENS] + [("keep me",), (" NA",)]
    got = spark.createDataFrame(rows, "f STRING").select(field_value(F.col("f")).alias("v")).collect()
    assert [r.v for r in got] == [None] * len(NULL_TOKENS) + ["keep me", " NA"]
    line = spark.createDataFrame([('1;"a;""b";;x',)], "line STRING")
    fields = line.select(F.transform(raw_fields(F.col("line"), ";"), field_value).alias("f")).first().f
    assert fields == ["1", 'a;"b', None, "x"]


def test_year_first_times(spark):
    cases = {
        "2024-01-29 10:30:00": dt.datetime(2024, 1, 29, 10, 30),
        "2024.01.29 10:30": dt.datetime(2024, 1, 29, 10, 30),
        "2024/01/29": dt.datetime(2024, 1, 29),
        "2024-01-29T10:30:00": dt.datetime(2024, 1, 29, 10, 30),
        "2024-02-30": None,
        "2023-02-30 10:00:00": None,
        "31/12/2023 23:59": None,
        "not-a-date": None,
        "NaT": None,
        "": None,
        "0000-01-01 00:00:00": None,
        "2024.01-29 10:30": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s STRING")
    got = {r.s: r.t for r in df.select("s", parse_year_first(F.col("s")).alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_fill_missing_columns_on_bare_table(spark):
    df = clean.fill_missing_columns(spark.createDataFrame([(1,)], "Ticket BIGINT")).first()
    assert (df.Profit, df.Result, df.Strategy, df.Symbol) == (0.0, "Neutral", "Unlabeled", "Unknown")


def test_empty_selection_keeps_all(spark):
    df = spark.createDataFrame([("A", "x"), ("B", "y")], "Symbol STRING, Strategy STRING")
    assert filters.filter_symbols(df, []).count() == 2
    assert filters.filter_symbols(df, "A").count() == 1
    assert filters.filter_strategies(df, ["y", "z"]).count() == 1


def _timed(spark, closes, profits, strategy="S"):
    rows = [(1, i, i, c, Decimal(p), "Win", strategy) for i, (c, p) in enumerate(zip(closes, profits), 1)]
    return spark.createDataFrame(rows, TIMED_SCHEMA)


def test_month_clipping(spark):
    closes = [dt.datetime(2024, 3, d, 12) for d in (5, 10, 20)]
    timed = _timed(spark, closes, [1, 2, 3])
    assert periods.profit_evolution(timed, "M", clip_edges=True).count() == 0
    rows = periods.profit_evolution(timed, "M", clip_edges=False).collect()
    assert [(r.bucket, r.win_pl) for r in rows] == [(dt.date(2024, 3, 1), 6.0)]


def test_week_bucket_is_closing_monday(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, 29),), (dt.date(2024, 1, 30),), (dt.date(2024, 2, 4),)], "d DATE")
    got = [r.b for r in days.select(periods.bucket_of(F.col("d"), "W").alias("b")).collect()]
    assert got == [dt.date(2024, 1, 29), dt.date(2024, 2, 5), dt.date(2024, 2, 5)]


@pytest.mark.parametrize("approx", [False, True])
def test_quartiles_and_whiskers(spark, approx):
    fn = distribution.approx_profit_distribution if approx else distribution.profit_distribution
    closes = [dt.datetime(2024, 1, 2)] * 8
    timed = _timed(spark, closes, [1, 2, 3, 4, 5, 6, 7, 12])
    box = fn(timed).first()
    if not approx:
        assert (box.q1, box.median, box.q3) == (2.5, 4.5, 6.5)
        assert (box.lower_whisker, box.upper_whisker) == (1.0, 12.0)
    assert distribution.profit_outliers(timed, distribution.boxes(timed)).count() == 0
    timed13 = _timed(spark, closes, [1, 2, 3, 4, 5, 6, 7, 13])
    box13 = distribution.profit_distribution(timed13).first()
    assert box13.upper_whisker == 7.0
    assert [float(r.Profit) for r in distribution.profit_outliers(timed13, distribution.boxes(timed13)).collect()] == [13.0]


def test_type5_quartiles_against_brute_force(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for g in range(12):
        n = rng.randint(1, 40)
        vals = [rng.choice([rng.randint(-50, 50), 0, 7]) for _ in range(n)]
        for i, v in enumerate(vals):
            rows.append((g, i, i, dt.datetime(2024, 1, 1), v, "Win", "S"))
        s = sorted(vals)

        def q(p):
            h = min(max(n * p + 0.5, 1), n)
            lo = int(h)
            hi = min(lo + 1, n)
            return s[lo - 1] + (h - lo) * (s[hi - 1] - s[lo - 1])

        want[g] = (q(0.25), q(0.5), q(0.75))
    df = spark.createDataFrame(rows, TIMED_SCHEMA.replace("DECIMAL(24,8)", "INT")).withColumn(
        "Profit", F.col("Profit").cast("decimal(24,8)")
    )
    got = {r.file_id: (r.q1, r.median, r.q3) for r in distribution.profit_distribution(df).collect()}
    for g, w in want.items():
        assert got[g] == pytest.approx(w)


def test_asof_join_against_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    left = [(i, rng.randint(1, 3), base + dt.timedelta(hours=rng.randint(0, 120))) for i in range(60)]
    right = [(rng.randint(1, 3), base + dt.timedelta(hours=rng.randint(0, 120)), j) for j in range(40)]
    ldf = spark.createDataFrame(left, "id INT, k INT, t TIMESTAMP_NTZ")
    rdf = spark.createDataFrame(right, "k INT, t2 TIMESTAMP_NTZ, val INT")
    for forward in (False, True):
        for strict in (False, True):
            got = asof_join(ldf, rdf, ["k"], F.col("t"), F.col("t2"), F.col("val"), "m", forward=forward, strict=strict)
            got = {r.id: r.m for r in got.collect()}
            for i, k, t in left:
                cands = [
                    (t2, v) for kk, t2, v in right
                    if kk == k and ((t2 > t if strict else t2 >= t) if forward else (t2 < t if strict else t2 <= t))
                ]
                want = (min(cands) if forward else max(cands))[1] if cands else None
                assert got[i] == want, (i, forward, strict)


def test_timed_columns_cover_reports():
    assert set(TIMED_COLUMNS) >= {"file_id", "line_no", "CloseTime", "Profit", "Result", "Strategy"}


def test_window_by_file_never_over_trade_rows_in_dedupe(spark, sf001):
    from pnlspark.sources.tables import JournalTables

    t = JournalTables(spark, sf001)
    plan = clean.dedupe_tickets(t.trade_exports_raw)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_conform_schema(spark):
    from pnlspark.operators.clean import conform_schema

    base = "Ticket STRING, Symbol STRING, OpenPrice STRING, ClosePrice STRING, OpenTime STRING, CloseTime STRING"
    with pytest.raises(ValueError, match="Profit, Type"):
        conform_schema(spark.createDataFrame([], base))
    df = spark.createDataFrame(
        [("1", "EURUSD", "BUY", "1.5", "x", "2024-01-01", "2024-01-02", "12.5", "keep")],
        base.replace("Symbol STRING,", "Symbol STRING, Type STRING,") + ", Profit STRING, Magic STRING",
    )
    row = conform_schema(df).first()
    assert (row.Ticket, row.OpenPrice, row.ClosePrice, float(row.Profit)) == (1, 1.5, None, 12.5)
    assert (row.Comment, row.Lots, row.Magic) == ("", None, "keep")


def test_explicit_time_format(spark):
    df = spark.createDataFrame([("31/12/2023 23:59", "2023-12-31 23:59:00")], "OpenTime STRING, CloseTime STRING")
    row = clean.parse_trade_times(df, fmt="dd/MM/yyyy HH:mm").first()
    assert row.OpenTime == dt.datetime(2023, 12, 31, 23, 59) and row.CloseTime is None
    assert clean.parse_trade_times(df).first().OpenTime is None


def test_snapshot_round_trip(spark):
    import tempfile

    from pnlspark.sources.snapshot import read_snapshot, write_snapshot

    path = tempfile.mkdtemp(prefix="pnlspark-snap-") + "/journal"
    assert read_snapshot(spark, path, "Ticket BIGINT").count() == 0
    df = spark.createDataFrame([(2, 1), (1, 2)], "file_id BIGINT, line_no INT")
    write_snapshot(df, path, source_file="a.csv", order=("file_id", "line_no"))
    back = read_snapshot(spark, path)
    assert sorted((r.file_id, r.line_no, r.source_file) for r in back.collect()) == [(1, 2, "a.csv"), (2, 1, "a.csv")]
    write_snapshot(df.limit(1), path, source_file="b.csv")
    assert read_snapshot(spark, path).count() == 1


def test_exact_quartiles_of_large_groups(spark):
    rng = random.Random(23)
    rows, want = [], {}
    for g in range(3):
        n = rng.randint(600, 2500)
        vals = [rng.choice([rng.randint(-500, 500), rng.randint(-5, 5), 10**6]) for _ in range(n)]
        for i, v in enumerate(vals):
            rows.append((g, i, i, dt.datetime(2024, 1, 1), v, "Win", "S"))
        s = sorted(vals)

        def q(p):
            h = min(max(n * p + 0.5, 1), n)
            lo = int(h)
            hi = min(lo + 1, n)
            return s[lo - 1] + (h - lo) * (s[hi - 1] - s[lo - 1])

        want[g] = (q(0.25), q(0.5), q(0.75))
    df = spark.createDataFrame(rows, TIMED_SCHEMA.replace("DECIMAL(24,8)", "INT")).withColumn(
        "Profit", F.col("Profit").cast("decimal(24,8)")
    )
    got = {r.file_id: (r.q1, r.median, r.q3) for r in distribution.profit_distribution(df).collect()}
    for g, w in want.items():
        assert got[g] == pytest.approx(w)


def test_values_on_a_fence_are_inside(spark):
    profits = ["-0.2", "0.1", "0.1", "0.2", "0.2", "0.3", "0.3", "0.3"]
    timed = _timed(spark, [dt.datetime(2024, 1, 2)] * 8, profits)
    found = distribution.boxes(timed)
    assert distribution.as_doubles(found.box).first().lower_whisker == -0.2
    assert distribution.profit_outliers(timed, found).count() == 0


def test_a_group_with_most_rows_is_split_into_ranges(spark):
    rows = spark.range(20_000).selectExpr(
        "if(id % 5 = 0, 2L, 1L) as file_id", "'S' as Strategy", "cast(id * 7919 % 20011 as decimal(24,8)) as Profit"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # keep the small ranges of this table apart
    try:
        found = distribution.boxes(rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in found.values.where("file_id = 1").groupBy("range").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 8_000
    for file_id, n in ((1, 16_000), (2, 4_000)):
        values = sorted(i * 7919 % 20011 for i in range(20_000) if (i % 5 == 0) == (file_id == 2))
        box = found.box.where(F.col("file_id") == file_id).first()
        assert (box.n, float(box.median)) == (n, (values[n // 2 - 1] + values[n // 2]) / 2)
