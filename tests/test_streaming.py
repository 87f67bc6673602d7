"""Keyed refresh of results over a stream. The rows are made up for the tests."""

from pyspark.sql import functions as F

from pnlspark.config import new_run_dir
from pnlspark.plans import jobs
from pnlspark.sources.tables import JournalTables
from pnlspark.streaming import jobs as streams
from pnlspark.streaming import microbatch


def _arriving(spark, parts):
    folder = new_run_dir(spark, "test-arrivals")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(parts[0].schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_version_has_only_the_keys_that_its_batch_touched(spark):
    parts = [spark.createDataFrame(rows, "k bigint, x bigint") for rows in ([(1, 1), (2, 5)], [(2, 7)], [(3, 4)])]
    state = new_run_dir(spark, "test-state")

    def refresh(rows, keys):
        return {"sums": rows.groupBy("k").agg(F.sum("x").alias("total"))}

    microbatch.seed(spark, state, refresh(parts[0].limit(0), None), parts[0].select("k").limit(0))
    microbatch.run_stream(spark, _arriving(spark, parts), state, "k", refresh)
    assert sorted(map(tuple, microbatch.read_output(spark, state, "sums").collect())) == [(1, 1), (2, 12), (3, 4)]
    written = spark.read.parquet(f"{state}/out/sums").select("v", "k", "total").collect()
    assert sorted(map(tuple, written)) == [(0, 1, 1), (0, 2, 5), (1, 2, 12), (2, 3, 4)]


def test_the_edit_stream_keeps_edits_and_never_writes_the_journals_again(spark, sf0001):
    t = JournalTables(spark, sf0001)
    parts = [t.trade_edits.where(F.pmod("edit_id", F.lit(2)) == k) for k in range(2)]
    state = new_run_dir(spark, "test-state")
    got = streams.apply_edits_stream(_arriving(spark, parts), t, state)
    want = jobs.apply_edit_batches(spark, sf0001)
    assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))
    assert spark.read.parquet(f"{state}/out/edits").where("v = 1").count() <= t.trade_edits.count() < want.count()


def test_uploads_that_are_not_complete_start_no_upload_job(spark, sf0001):
    line = "'line' as kind, 7L as file_id, null as account_id, null as file_name, null as uploaded_at, {} as line_no, '{}' as line"
    header = "Ticket,Symbol,Type,OpenPrice,ClosePrice,OpenTime,CloseTime,Profit"
    trade = "1,EURUSD,BUY,1.1,1.2,2024-01-02 10:00,2024-01-02 12:00,5.5"
    done = "'upload' as kind, 7L as file_id, 1L as account_id, 'a.csv' as file_name, timestamp_ntz'2024-01-03' as uploaded_at, null as line_no, null as line"
    events = [spark.sql("select " + line.format(1, header) + " union all select " + line.format(2, trade)), spark.sql("select " + done)]
    kinds = spark.createDataFrame([], streams.UPLOAD_EVENT_SCHEMA).schema
    parts = [e.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in kinds]) for e in events]
    state = new_run_dir(spark, "test-state")
    got = streams.ingest_stream(_arriving(spark, parts), JournalTables(spark, sf0001), state)
    assert [(r.file_id, r.Ticket, r.Result) for r in got.collect()] == [(7, 1, "Win")]
    files = spark.read.parquet(f"{state}/out/journal").inputFiles()
    assert any("/v=1/" in f for f in files) and not any("/v=0/" in f for f in files)


def test_the_trade_streams_log_only_what_they_need(spark, sf0001):
    t = JournalTables(spark, sf0001)
    state = new_run_dir(spark, "test-state")
    got = streams.journal_kpis_stream(_arriving(spark, [t.trade_exports]), t, state)
    want = jobs.kpi_summary(spark, sf0001)
    assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))
    logged = {"file_id", "line_no", "Ticket", "complete", "CloseTime", "Profit", "Result", "batch"}
    assert set(spark.read.parquet(f"{state}/log").columns) == logged


def test_trade_streams_write_changes_of_new_and_replaced_rows_only(spark, sf0001):
    t = JournalTables(spark, sf0001)
    row = t.trade_exports_raw.where("Symbol <> '' and OpenPrice is not null and ClosePrice is not null").limit(1)
    made_up = "file_id", "line_no", "Ticket", "Profit", "CloseTime", "Comment"

    def rows(*values):
        given = spark.createDataFrame([(7, *v) for v in values], "file_id bigint, line_no int, Ticket bigint, Profit double, CloseTime string, Comment string")
        return row.drop(*made_up).crossJoin(given).select(*[F.col(f.name).cast(f.dataType) for f in t.trade_exports_raw.schema])

    parts = [
        rows((5, 1, 10.0, "2024-01-02 10:00", ""), (6, 2, -4.0, "2024-01-02 11:00", ""), (7, None, 3.0, "2024-01-05 11:00", "")),
        rows((8, 3, 1.5, "2024-01-03 10:00", "")),
        rows((1, 1, -2.0, "2024-01-04 10:00", ""), (9, 2, 50.0, "2024-01-04 10:00", ""), (2, None, 4.0, "2024-01-05 12:00", "")),
    ]
    state = new_run_dir(spark, "test-state")
    got = streams.daily_pnl_stream(_arriving(spark, parts), t, state).collect()
    assert sorted((str(r.bucket), r.win_pl, r.loss_pl) for r in got) == [
        ("2024-01-02", 0.0, -4.0), ("2024-01-03", 1.5, 0.0), ("2024-01-04", 0.0, -2.0), ("2024-01-05", 4.0, 0.0),
    ]
    changes = spark.read.parquet(f"{state}/changes").where("v = 1").collect()
    assert [(r.trades, float(r.Profit)) for r in changes] == [(1, 1.5)]
    kpis = streams.journal_kpis_stream(_arriving(spark, parts), t, new_run_dir(spark, "test-state")).collect()
    assert [(r.total_trades, r.wins, r.losses, r.net_pl) for r in kpis] == [(4, 2, 2, -0.5)]
