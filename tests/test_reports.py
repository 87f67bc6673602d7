"""Reports of unedited, edited and replacement journals, with rows worked out by hand.

The uploads, trades and edits are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from pnlspark.plans import jobs

LOADED, EDITED = dt.datetime(2024, 2, 10), dt.datetime(2024, 2, 11)
EXPORT = (
    "file_id BIGINT, line_no INT, account_id BIGINT, Ticket BIGINT, Symbol STRING, Type STRING, Lots DOUBLE, OpenPrice DOUBLE, "
    "ClosePrice DOUBLE, OpenTime STRING, CloseTime STRING, Profit DECIMAL(24,8), Commission DOUBLE, Swap DOUBLE, Comment STRING, Strategy STRING"
)


def trade(line: int, ticket: int, profit: str, comment: str, day: int = 5, symbol: str | None = "EURUSD") -> tuple:
    close = f"2024-02-{day:02d} 12:00:00"
    return (7, line, 99, ticket, symbol, "BUY", 1.0, 1.0, 1.1, "2024-02-01 12:00:00", close, Decimal(profit), 0.0, 0.0, comment, None)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    frames = {
        "uploads": ([(7, 99, "a.csv", LOADED)], "file_id BIGINT, account_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ"),
        "trade_exports": (
            [trade(1, 101, "100", "1"), trade(2, 102, "-40", "2", 6), trade(3, 103, "0.5", ""), trade(4, 104, "9", "1", symbol=None)],
            EXPORT,
        ),
        "export_lines": ([], "file_id BIGINT, line_no INT, line STRING"),
        "strategy_slots": (
            [(99, dt.datetime(2024, 1, 1), k, name) for k, name in ((1, "Trend"), (2, "Range"), (3, ""), (4, None))],
            "account_id BIGINT, saved_at TIMESTAMP_NTZ, slot INT, name STRING",
        ),
        "trade_edits": (
            [
                (1, 10, 99, EDITED, 101, None, "x", "$-10.00"),
                (2, 11, 99, EDITED, 999, "S", "unknown ticket", None),
                (3, 12, 50, EDITED, 5, "S", "no upload", "$1,000.25"),
                (4, 12, 50, EDITED, 5, None, "", "$nan"),
                (5, 13, 50, EDITED, None, "S", None, None),
            ],
            "edit_id BIGINT, batch_id BIGINT, account_id BIGINT, edited_at TIMESTAMP_NTZ, Ticket BIGINT, Strategy STRING, Comment STRING, ProfitStr STRING",
        ),
        "accounts": ([(99, "a", "s", "USD", LOADED)], "account_id BIGINT, handle STRING, server STRING, currency STRING, created_at TIMESTAMP_NTZ"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def figures(df, key: str = "file_id") -> dict:
    rows = df.collect()
    found = {(r[key], r.section, r.bucket, r.label): r.value for r in rows}
    assert len(found) == len(rows)
    return found


def section(found: dict, journal: int, name: str) -> dict:
    return {(bucket, label): value for (j, s, bucket, label), value in found.items() if (j, s) == (journal, name)}


def test_dashboard_report(spark, tables):
    found = figures(jobs.dashboard_report(spark, tables))
    kpis = section(found, 7, "kpi")
    assert (kpis["", "total_trades"], kpis["", "net_pl"], kpis["", "avg_loss"]) == (3, 60.5, -40)
    assert section(found, 7, "trade") == {("1", "Trend"): 100, ("2", "Range"): -40, ("3", "Unlabeled"): 0.5}
    assert section(found, 7, "total") == {("2024-02-05", ""): 100.5, ("2024-02-06", ""): 60.5}
    assert section(found, 7, "equity")["2024-02-06", "Trend"] == 100
    assert section(found, 7, "box")["median", "Range"] == -40
    assert section(found, 7, "outlier") == {}


def test_a_journal_that_the_controls_empty_has_zeros(spark, tables):
    found = figures(jobs.dashboard_report(spark, tables, mode="symbol", selection=["XAUUSD"], file_id=7))
    assert {s for _, s, _, _ in found} == {"kpi", "split"} and set(found.values()) == {0}
    assert figures(jobs.dashboard_report(spark, tables, file_id=8)) == {}


def test_edited_journal_report(spark, tables):
    found = figures(jobs.edited_journal_report(spark, tables))
    kpis = section(found, 7, "kpi")
    assert (kpis["", "wins"], kpis["", "net_pl"], kpis["", "avg_loss"], kpis["", "avg_win"]) == (2, -49.5, -25, 0.5)
    assert section(found, 7, "trade") == {("1", ""): -10, ("2", "Range"): -40, ("3", "Unlabeled"): 0.5}
    assert section(found, 7, "total") == {("2024-02-05", ""): 0.5, ("2024-02-06", ""): -39.5}
    assert {label for _, label in section(found, 7, "box")} == {"Range", "Unlabeled"}


def test_replacement_journal_report(spark, tables):
    df = jobs.replacement_journal_report(spark, tables)
    assert df.columns == ["batch_id", "account_id", "section", "bucket", "label", "value"]
    found = figures(df, "batch_id")
    assert {j for j, *_ in found} == {12, 13}
    assert {s for _, s, _, _ in found} == {"kpi", "split", "box", "trade"}
    assert section(found, 12, "trade") == {("3", "S"): 1000.25, ("4", ""): None}
    assert section(found, 13, "trade") == {("5", "S"): 0}
    assert section(found, 12, "kpi")["", "total_trades"] == 2 and section(found, 12, "split")["", "win_pct"] == 100
    assert section(found, 12, "box")["upper_whisker", "S"] == 1000.25


def test_replacement_journals(spark, tables):
    sent = {r.edit_id: (r.Ticket, r.Strategy, r.ProfitStr, r.Profit) for r in jobs.replace_with_edits(spark, tables).collect()}
    assert sent == {3: (5, "S", "$1,000.25", 1000.25), 4: (5, None, "$nan", None), 5: (None, "S", None, None)}
    filled = {r.edit_id: tuple(r)[1:] for r in jobs.fill_missing_columns(spark, tables).collect()}
    assert filled == {
        3: (5, 1000.25, "Win", "S", "Unknown"),
        4: (5, None, "Neutral", None, "Unknown"),
        5: (None, 0.0, "Neutral", "S", "Unknown"),
    }


def test_current_journals_count_tickets(spark, tables):
    assert [tuple(r) for r in jobs.current_journals(spark, tables).collect()] == [(99, 7, "a.csv", LOADED, 3)]


def test_strategies_are_looked_up_after_adding_up(spark, tables):
    """No join by file on single trades feeds an aggregate, with broadcasts off."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        ranks = jobs.strategy_ranking(spark, tables)
        assert [(r.rank, r.Strategy, r.final_pl) for r in ranks.orderBy("rank").collect()] == [
            (1, "Trend", 100), (2, "Unlabeled", 0.5), (3, "Range", -40)
        ]
        catalog = [(r.position, r.value) for r in jobs.strategy_catalog(spark, tables).orderBy("position").collect()]
        assert catalog == [(1, "Trend"), (2, "Range"), (3, "Unlabeled")]
        plan = ranks._jdf.queryExecution().optimizedPlan().toString()
        join = plan.index("Join LeftOuter, (file_id")
        assert "Aggregate [file_id" in plan[join:].split("\n")[1] or "Aggregate [file_id" in plan[join:].split("\n")[2]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
