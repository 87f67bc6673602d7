"""Upload changes, edits carried to later uploads, drawdowns and complete edited snapshots,
against rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from pnlspark.operators import changes, equity

TRADE = (
    "file_id BIGINT, Ticket BIGINT, Symbol STRING, Type STRING, OpenPrice DOUBLE, ClosePrice DOUBLE, "
    "OpenTime TIMESTAMP_NTZ, CloseTime TIMESTAMP_NTZ, Profit DECIMAL(24,8), Comment STRING"
)


def at(day, second=0):
    return dt.datetime(2024, 1, day, 9, 30, second)


def test_changes_of_each_upload(spark):
    def trade(file_id, ticket, profit, comment="", second=0):
        return (file_id, ticket, "EURUSD", "BUY", 1.0, 2.0, at(1, second), None, Decimal(profit), comment)

    journals = spark.createDataFrame(
        [
            trade(1, 10, 5), trade(1, 11, 6), trade(1, 12, 7, None, 15), trade(1, None, 1),
            trade(2, 11, 8), trade(2, 12, 7), trade(2, 13, 9),
            trade(3, 10, 5),
        ],
        TRADE,
    )
    loaded = spark.createDataFrame([(1, 99, at(2)), (2, 99, at(3)), (3, 98, at(3))], "file_id BIGINT, account_id BIGINT, uploaded_at TIMESTAMP_NTZ")
    got = changes.journal_changes(journals, changes.previous_uploads(loaded)).collect()
    assert {tuple(r) for r in got} == {
        (99, 1, None, 10, "added", None, Decimal(5)),
        (99, 1, None, 11, "added", None, Decimal(6)),
        (99, 1, None, 12, "added", None, Decimal(7)),
        (99, 2, 1, 10, "removed", Decimal(5), None),
        (99, 2, 1, 11, "changed", Decimal(6), Decimal(8)),
        (99, 2, 1, 13, "added", None, Decimal(9)),
        (98, 3, None, 10, "added", None, Decimal(5)),
    }


def test_drawdown_starts_from_zero(spark):
    days = {1: [5, -2, 5, -6, 2], 2: [-4, 5], 3: [1, 0]}
    rows = [(f, at(k + 1), Decimal(p)) for f, profits in days.items() for k, p in enumerate(profits)]
    timed = spark.createDataFrame(rows, "file_id BIGINT, CloseTime TIMESTAMP_NTZ, Profit DECIMAL(24,8)")
    got = {r.file_id: tuple(r)[1:] for r in equity.max_drawdown(timed).collect()}
    assert got == {1: (6.0, dt.date(2024, 1, 4), 4.0), 2: (4.0, dt.date(2024, 1, 1), 1.0), 3: (0.0, None, 1.0)}
