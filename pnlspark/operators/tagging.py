"""Strategy slots and strategy tagging.

A user names up to four strategy slots; a trade belongs to the lowest named slot whose
number stands as a whole word in its comment.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pnlspark.functions.text import contains_slot_number, strip_ws
from pnlspark.operators.asof import asof_join
from pnlspark.schema import SLOT_COUNT, UNLABELED

SLOT_NAME_COLUMNS = tuple(f"slot{k}" for k in range(1, SLOT_COUNT + 1))


def slot_saves(strategy_slots: DataFrame) -> DataFrame:
    """One row per (account_id, saved_at) save with the four stripped names ``slot1``..
    ``slot4``; a null or missing name is ''. Rows repeated within a save collapse, and of
    different names for one slot the greatest by code point wins."""
    name = strip_ws(F.coalesce(F.col("name"), F.lit("")))
    aggs = [F.coalesce(F.max(F.when(F.col("slot") == k, name)), F.lit("")).alias(c) for k, c in enumerate(SLOT_NAME_COLUMNS, 1)]
    return strategy_slots.groupBy("account_id", "saved_at").agg(*aggs)


def slots_at(uploads: DataFrame, strategy_slots: DataFrame, *, latest_of_all: bool = False) -> DataFrame:
    """Per upload, the slot names in force: the account's latest save at or before
    ``uploaded_at`` (or, with ``latest_of_all``, its latest save at any time).

    Output: ``file_id``, ``account_id``, ``slot1``..``slot4`` ('' when unnamed or unsaved).
    """
    saves = slot_saves(strategy_slots)
    names = F.struct(*[F.col(c) for c in SLOT_NAME_COLUMNS])
    if latest_of_all:
        latest = saves.groupBy("account_id").agg(F.max(F.struct("saved_at", names.alias("names"))).alias("_s"))
        joined = uploads.select("file_id", "account_id").join(latest, "account_id", "left")
        picked = F.col("_s.names")
    else:
        joined = asof_join(
            uploads.select("file_id", "account_id", "uploaded_at"),
            saves,
            keys=["account_id"],
            left_key=F.col("uploaded_at"),
            right_key=F.col("saved_at"),
            right_value=names,
            out="_names",
        )
        picked = F.col("_names")
    return joined.select(
        "file_id", "account_id",
        *[F.coalesce(picked.getField(c), F.lit("")).alias(c) for c in SLOT_NAME_COLUMNS],
    )


def slots_long(slots_wide: DataFrame) -> DataFrame:
    """(file_id, slot, name, named): one row per upload and slot 1..4."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("slot"), F.col(c).alias("name")) for k, c in enumerate(SLOT_NAME_COLUMNS, 1)])
    )
    return (
        slots_wide.select("file_id", stacked.alias("_s"))
        .select("file_id", F.col("_s.slot").cast("int").alias("slot"), F.col("_s.name").alias("name"))
        .withColumn("named", F.col("name") != "")
    )


def detected_strategy(comment: Column, names: list[Column]) -> Column:
    """Name of the lowest named slot whose number stands as a word in ``comment``;
    'Unlabeled' when none does or the comment is null."""
    expr = None
    for k, name in enumerate(names, 1):
        cond = (name != "") & contains_slot_number(comment, k)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(F.lit(UNLABELED))


def any_named(names: list[Column]) -> Column:
    out = None
    for n in names:
        out = (n != "") if out is None else (out | (n != ""))
    return out


def assigned_strategy(comment: Column, supplied: Column, names: list[Column]) -> Column:
    """Final Strategy: detected from the comment when any slot is named, overwriting a
    supplied value; otherwise the supplied value unchanged, or 'Unlabeled' when null."""
    return F.when(any_named(names), detected_strategy(comment, names)).otherwise(
        F.coalesce(supplied, F.lit(UNLABELED))
    )


def with_slots(df: DataFrame, slots_wide: DataFrame, key: str = "file_id") -> DataFrame:
    """Join the per-upload slot names onto rows by ``key``. Pass a side table sized with
    :func:`~pnlspark.operators.sizing.broadcast_if_small` to have it broadcast."""
    side = slots_wide.select(key, *SLOT_NAME_COLUMNS)
    return df.join(side, key, "left")


def tag_with_slots(df: DataFrame, slots_wide: DataFrame, out: str = "Strategy") -> DataFrame:
    """Assign ``out`` for every row from the slot names in force for its file."""
    joined = with_slots(df, slots_wide)
    names = [F.coalesce(F.col(c), F.lit("")) for c in SLOT_NAME_COLUMNS]
    supplied = F.col("Strategy") if "Strategy" in df.columns else F.lit(None).cast("string")
    return joined.withColumn(out, assigned_strategy(F.col("Comment"), supplied, names)).drop(*SLOT_NAME_COLUMNS)


def slots_in_comment(comment: Column) -> Column:
    """The slot numbers that stand as words in ``comment``, one bit each; 0 for null."""
    bits = [F.when(contains_slot_number(comment, k), 1 << (k - 1)).otherwise(0) for k in range(1, SLOT_COUNT + 1)]
    return F.coalesce(sum(bits[1:], bits[0]), F.lit(0)).cast("int")


def aggregate_by_slots(df: DataFrame, keys: list[Column | str], *aggs: Column) -> DataFrame:
    """``aggs`` per file_id, ``keys``, the Strategy as supplied and the slot numbers in Comment."""
    return df.groupBy("file_id", *keys, F.col("Strategy").alias("_supplied"), slots_in_comment(F.col("Comment")).alias("_slots")).agg(*aggs)


def name_slots(parts: DataFrame, slots_wide: DataFrame) -> DataFrame:
    """Rows of :func:`aggregate_by_slots` with the Strategy that they lead to."""
    joined = with_slots(parts, slots_wide)
    names = [F.coalesce(F.col(c), F.lit("")) for c in SLOT_NAME_COLUMNS]
    detected = F.coalesce(*[F.when((name != "") & (F.col("_slots").bitwiseAND(1 << k) != 0), name) for k, name in enumerate(names)], F.lit(UNLABELED))
    strategy = F.when(any_named(names), detected).otherwise(F.coalesce("_supplied", F.lit(UNLABELED)))
    return joined.withColumn("Strategy", strategy).drop("_supplied", "_slots", *SLOT_NAME_COLUMNS)


def aggregate_by_strategy(df: DataFrame, slots_wide: DataFrame, keys: list[Column | str], *aggs: Column) -> DataFrame:
    """``aggs`` per file_id, ``keys`` and Strategy, but with several rows for a Strategy that
    different slot numbers or supplied values lead to.

    The rows of ``df`` have the Strategy as supplied. They are first aggregated by slot
    numbers, and only then joined with their file's slot names, so a large file is never
    gathered by the join.
    """
    return name_slots(aggregate_by_slots(df, keys, *aggs), slots_wide)


def detect_strategy(df: DataFrame, strategies: Mapping[int, str], out: str = "Strategy") -> DataFrame:
    """Tag every row from one fixed set of slot names, e.g. ``{1: "Trend", 2: "Breakout"}``.

    Names are stripped; blank slots are unused. Rows whose comment names no used slot are
    'Unlabeled'.
    """
    names = [F.lit((strategies.get(k) or "").strip()) for k in range(1, max([SLOT_COUNT, *strategies]) + 1)]
    return df.withColumn(out, detected_strategy(F.col("Comment"), names))


def assign_strategy(df: DataFrame, strategies: Mapping[int, str]) -> DataFrame:
    """Strategy from one fixed set of slot names: detected when any is named, else the
    supplied column is kept (or 'Unlabeled' added)."""
    names = [(strategies.get(k) or "").strip() for k in range(1, max([SLOT_COUNT, *strategies]) + 1)]
    if any(names):
        return detect_strategy(df, strategies)
    if "Strategy" in df.columns:
        return df.withColumn("Strategy", F.coalesce(F.col("Strategy"), F.lit(UNLABELED)))
    return df.withColumn("Strategy", F.lit(UNLABELED))
