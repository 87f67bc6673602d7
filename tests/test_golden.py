"""A small export with hand-derived results, run through the whole upload path.

The export is made up for the test. It holds a line with too many fields, a short line,
a row without a symbol, a row without a close price, a repeated ticket, an unparseable
close time, a null profit and tags that conflict with the profit's sign.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pnlspark.operators import equity, filters, periods
from pnlspark.plans.ingest import ingest_raw
from pnlspark.sources.tables import JournalTables

GOLDEN = """Ticket;Symbol;Type;OpenPrice;ClosePrice;OpenTime;CloseTime;Profit;Commission;Comment
101;EURUSD;BUY;1.08;1.09;2024-01-29 08:00:00;2024-01-29 10:30:00;100.00;-2;[1] pullback
102;EURUSD;SELL;1.08;1.09;2024-01-29 22:00:00;2024-01-29 23:45:00;-40.00;-2;[2] range [SL]
103;XAUUSD;BUY;2030;2029;2024-01-29 12:00:00;2024-01-30 00:00:00;-5.00;-2;2 then 1 [TP]
104;XAUUSD;SELL;2040;2037;2024-02-01 09:00:00;2024-02-01 09:15:00;30.00;-2;[sl] trailed 4
105;GBPUSD;buy;1.27;1.27;2024-02-01 10:00:00;2024-02-01 11:00:00;0.00;-2;[sl] 3
106;GBPUSD;SELL;1.27;1.27;2024-02-02 12:00:00;2024-02-02 11:00:00;0.00
107;EURUSD;BUY;1.08;1.09;2024-02-02 08:00:00;not-a-date;60.00;-2;lot 1.5
108;;BUY;148.2;148.9;2024-02-05 07:00:00;2024-02-05 08:00:00;500.00;-2;no symbol
108;USDJPY;BUY;148.2;148.0;2024-02-05 08:00:00;2024-02-05 20:00:00;-20.00;-2;12 s2
101;EURUSD;BUY;1.08;1.09;2024-02-05 08:00:00;2024-02-05 09:00:00;999.00;-2;duplicate
109;USDJPY;SELL;148.5;148.4;2024-02-05 09:00:00;2024-02-06 09:00:00;;-2;[2]
110;EURUSD;BUY;1.07;1.08;2024-02-06 09:00:00;2024-02-06 15:00:00;75.00;-2;#2
111;EURUSD;BUY;1.07;1.08;2024-02-06 09:00:00;2024-02-06 16:00:00;10.00;-2;too;many
112;EURUSD;BUY;1.07;NA;2024-02-06 09:00:00;2024-02-06 17:00:00;10.00;-2;no close price"""

# Ticket -> (Dir, Duration_Hours, Profit, Result, Strategy)
EXPECTED = {
    101: (1, 2.5, 100.0, "Win", "Trend"),
    102: (-1, 1.75, -40.0, "Loss", "Breakout"),
    103: (1, 12.0, -5.0, "Win", "Trend"),
    104: (-1, 0.25, 30.0, "Win", "Scalp"),
    105: (0, 1.0, 0.0, "Loss", "Unlabeled"),
    106: (-1, -1.0, 0.0, "Neutral", "Unlabeled"),
    107: (1, None, 60.0, "Win", "Trend"),
    108: (1, 12.0, -20.0, "Loss", "Unlabeled"),
    109: (-1, 24.0, None, "Neutral", "Breakout"),
    110: (1, 6.0, 75.0, "Win", "Breakout"),
}


def _tables(spark, text: str, file_name: str = "golden.csv") -> JournalTables:
    lines = [(7, i, line) for i, line in enumerate(text.split("\n"), 1)]
    uploads = spark.createDataFrame(
        [(7, 99, file_name, dt.datetime(2024, 2, 10, 12, 0))],
        "file_id BIGINT, account_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ",
    )
    saved = dt.datetime(2024, 2, 1, 9, 0)
    slots = spark.createDataFrame(
        [(99, saved, 1, "Trend"), (99, saved, 2, " Breakout\t"), (99, saved, 3, ""), (99, saved, 4, "Scalp")],
        "account_id BIGINT, saved_at TIMESTAMP_NTZ, slot INT, name STRING",
    )
    export_lines = spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING")
    return JournalTables.from_frames(spark, uploads=uploads, strategy_slots=slots, export_lines=export_lines)


@pytest.fixture(scope="module", params=[";", ","])
def journal(request, spark):
    text = GOLDEN if request.param == ";" else _to_commas(GOLDEN)
    raw = ingest_raw(_tables(spark, text))
    outcome = raw.outcomes.collect()
    assert [(r.accepted, r.reason) for r in outcome] == [(True, None)]
    return raw.journal.cache()


def _to_commas(text: str) -> str:
    out = []
    for line in text.split("\n"):
        fields = line.split(";")
        out.append(",".join(f'"{f}"' if "," in f else f for f in fields))
    return "\n".join(out)


def test_surviving_rows(journal):
    rows = {r.Ticket: r for r in journal.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    for ticket, (d, hours, profit, result, strategy) in EXPECTED.items():
        r = rows[ticket]
        assert r.Dir == d
        assert (r.Duration_Hours is None and hours is None) or r.Duration_Hours == pytest.approx(hours)
        assert (r.Profit is None and profit is None) or float(r.Profit) == pytest.approx(profit)
        assert r.Result == result, ticket
        assert r.Strategy == strategy, ticket
    assert rows[108].line_no == 10 and rows[101].line_no == 2


def _bars(df):
    return {(r.bucket.isoformat(), r.win_pl, r.loss_pl) for r in df.collect() if r.win_pl or r.loss_pl}


def test_profit_evolution(journal):
    timed = filters.timed_trades(journal)
    day = periods.profit_evolution(timed, "D", clip_edges=True)
    days = sorted(r.bucket.isoformat() for r in day.collect())
    assert days[0] == "2024-01-29" and days[-1] == "2024-02-07" and len(days) == 10
    assert _bars(day) == {
        ("2024-01-29", 100.0, -40.0), ("2024-01-30", -5.0, 0.0), ("2024-02-01", 30.0, 0.0),
        ("2024-02-05", 0.0, -20.0), ("2024-02-06", 75.0, 0.0),
    }
    assert len(periods.profit_evolution(timed, "D", clip_edges=False).collect()) == 9
    assert _bars(periods.profit_evolution(timed, "W", clip_edges=True)) == {
        ("2024-01-29", 100.0, -40.0), ("2024-02-05", 25.0, -20.0)
    }
    assert _bars(periods.profit_evolution(timed, "W", clip_edges=False)) == {
        ("2024-01-29", 100.0, -40.0), ("2024-02-05", 25.0, -20.0), ("2024-02-12", 75.0, 0.0)
    }
    assert _bars(periods.profit_evolution(timed, "M", clip_edges=True)) == {("2024-02-01", 105.0, -20.0)}
    assert _bars(periods.profit_evolution(timed, "M", clip_edges=False)) == {
        ("2024-01-01", 95.0, -40.0), ("2024-02-01", 105.0, -20.0)
    }
    zero = [r for r in day.collect() if r.loss_pl == 0.0]
    assert all(str(r.loss_pl) == "0.0" for r in zero)


def test_equity_and_ranking(journal):
    timed = filters.timed_trades(journal)
    curves = equity.strategy_equity_curves(timed)
    assert curves.count() == 36
    total = [r.total_pl for r in equity.total_equity_from_timed(timed).orderBy("day").collect()]
    assert total == pytest.approx([60, 55, 55, 85, 85, 85, 85, 65, 140])
    ranking = [(r.rank, r.Strategy, r.final_pl) for r in equity.strategy_ranking(timed).orderBy("rank").collect()]
    assert ranking == [(1, "Trend", 95.0), (2, "Breakout", 35.0), (3, "Scalp", 30.0), (4, "Unlabeled", -20.0)]
    last = curves.where(F.col("day") == "2024-02-06").collect()
    assert {r.Strategy: r.cum_pl for r in last} == {"Trend": 95.0, "Breakout": 35.0, "Scalp": 30.0, "Unlabeled": -20.0}


def test_rejections(spark):
    no_type = GOLDEN.replace("Ticket;Symbol;Type;", "Ticket;Symbol;Kind;").replace(";Profit;", ";Gain;")
    out = ingest_raw(_tables(spark, no_type)).outcomes.first()
    assert (out.accepted, out.reason, out.missing) == (False, "missing_columns", "Profit, Type")
    comma = GOLDEN.replace(";100.00;", ";100,00;")
    assert ingest_raw(_tables(spark, comma)).outcomes.first().reason == "bad_number"
    assert ingest_raw(_tables(spark, GOLDEN, "golden.xlsx")).outcomes.first().reason == "not_csv"
    assert ingest_raw(_tables(spark, GOLDEN, "GOLDEN.CSV")).outcomes.first().accepted
