"""Suggested strategies for made-up trades, and on the sample tables."""

from pnlspark.operators.suggestions import suggest_strategies
from pnlspark.plans import jobs

TRADES = "account_id BIGINT, Ticket BIGINT, file_id BIGINT, Symbol STRING, Type STRING, Comment STRING, Strategy STRING"


def test_comments_tell_the_strategy(spark):
    rows = [(1, 100 + k, 5, "EURUSD", "BUY", "range low", "Fade ") for k in range(1, 6)]
    rows += [(1, 200 + k, 5, "EURUSD", "BUY", "breakout", "Trend") for k in range(1, 9)]
    rows += [(1, 301, 6, "EURUSD", "BUY", "Range low", None), (1, 302, 6, "XAUUSD", "SELL", None, " Unlabeled "), (1, 310, 5, "EURUSD", "BUY", "breakout", "Other")]
    rows += [(2, 1, 7, "EURUSD", "BUY", "x", "Only"), (2, 2, 7, None, None, None, ""), (3, 10, 8, "EURUSD", "BUY", "x", "Held"), (3, 11, 8, "EURUSD", "BUY", "x", None)]
    got = {tuple(r) for r in suggest_strategies(spark.createDataFrame(rows, TRADES)).collect()}
    assert got == {(1, 301, False, "Fade "), (1, 302, False, "Trend"), (1, 310, True, "Trend"), (2, 2, False, "Only")}


def test_held_out_trades_are_told_better_than_by_the_commonest_strategy(spark, sf001):
    trades = {(r.account_id, r.Ticket): r.Strategy for r in jobs.account_trade_history(spark, sf001).collect()}
    counts = {}
    for (account, ticket), name in trades.items():
        if ticket % 10 and name.strip() not in ("", "Unlabeled"):
            own = counts.setdefault(account, {})
            own[name] = own.get(name, 0) + 1
    held = jobs.suggest_strategies(spark, sf001).where("held_out").collect()
    right = sum(trades[r.account_id, r.Ticket] == r.suggested for r in held)
    plain = sum(trades[r.account_id, r.Ticket] == max(counts[r.account_id], key=counts[r.account_id].get) for r in held)
    assert right > 1.5 * plain
