"""Suggested strategies for trades that have none, from the trader's own labelled trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.functions.text import strip_ws
from pnlspark.operators.tagging import slots_in_comment
from pnlspark.schema import UNLABELED

HELD_OUT_EVERY = 10
DOUBT = 2


def _clues() -> list[Column]:
    """What a trade has in common with others, most telling first; the last one is common to
    all trades of an account."""
    comment = F.lower(strip_ws(F.coalesce("Comment", F.lit(""))))
    slots = slots_in_comment(F.col("Comment"))
    parts = {
        "comment in journal": ["file_id", comment],
        "comment": [comment],
        "slots in journal": ["file_id", slots],
        "slots": [slots],
        "journal": ["file_id"],
        "symbol": ["Symbol", "Type"],
        "all": [],
    }
    return [F.concat_ws("\n", F.lit(name), *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string") for p in of]) for name, of in parts.items()]


def suggest_strategies(trades: DataFrame) -> DataFrame:
    """(account_id, Ticket, held_out, suggested) of every trade without a strategy, and of
    labelled ones whose Ticket is a multiple of 10, which are held out to measure by.

    The other labelled trades are examples. Each clue (comment, slot numbers, journal, symbol)
    speaks for the commonest strategy among the account's examples that share it, with the
    share of these that have it; few examples weigh less. The strongest clue decides, and ties
    go to the greater name. Accounts without examples get no rows.
    """
    labelled = ~strip_ws(F.coalesce("Strategy", F.lit(""))).isin("", UNLABELED)
    held_out = labelled & (F.col("Ticket") % HELD_OUT_EVERY == 0)
    rows = trades.select(
        "account_id", "Ticket", "Strategy", labelled.alias("labelled"), held_out.alias("held_out"), F.explode(F.array(*_clues())).alias("clue")
    )
    counts = rows.where("labelled and not held_out").groupBy("account_id", "clue", "Strategy").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("account_id", "clue").agg(F.max(F.struct("n", "Strategy")).alias("_b"), F.sum("n").alias("of"))
    rules = best.select("account_id", "clue", F.struct((F.col("_b.n") / (F.col("of") + DOUBT)).alias("share"), "_b.Strategy").alias("rule"))
    asked = rows.where("held_out or not labelled").select("account_id", "Ticket", "held_out", "clue")
    told = asked.join(rules, ["account_id", "clue"]).groupBy("account_id", "Ticket", "held_out").agg(F.max("rule").alias("_r"))
    return told.select("account_id", "Ticket", "held_out", F.col("_r.Strategy").alias("suggested"))
