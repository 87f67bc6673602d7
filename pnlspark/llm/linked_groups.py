"""Groups of linked texts, found through the keys that they share.

Two texts are linked when the intersection of their shingle sets is at least a given share
of their union. Texts that share no key are never compared, so the keys must be such that
linked texts share one. A key may belong to a third of all texts: instead of all pairs of
its texts, every text is compared with a few others of a different group, the groups that
this links are merged, and so on until few new links are found. Only then are all pairs
looked at that share a key, are still apart and may have the needed overlap.

A short mark of every set, one bit for each part of the shingles' range that holds an odd
number of them, tells most other pairs apart before any text is read: two sets differ in
at least as many shingles as their marks differ in bits. A second mark, the outline, has
more parts the larger the set is. It is too long to go with every key, but leaves few pairs
of long texts to be read that are not linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlspark.llm.components import connected_components
from pnlspark.llm.shingles import shingle_lists
from pnlspark.sources.snapshot import materialize

MARK_LONGS = 16
PARTNERS = 2
FEW_LINKS = 0.1


def encoded(column: pa.Array) -> list[bytes]:
    return [(text.as_py() or "").encode() for text in column]


def set_mark(shingles: np.ndarray) -> np.ndarray:
    """For every part of the range of 64-bit numbers, whether the set holds an odd number there."""
    bits = MARK_LONGS * 64
    part = (shingles >> np.uint64(65 - bits.bit_length())).astype(np.int64)
    return np.packbits((np.bincount(part, minlength=bits) & 1).astype(bool)).view(np.int64)


def set_outline(shingles: np.ndarray) -> bytes:
    """As :func:`set_mark`, with one to two parts for every shingle, told by their low bits."""
    parts = 1 << max(3, len(shingles).bit_length())
    held = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((held & 1).astype(bool)).tobytes()


def outlines_differ(one: bytes, other: bytes) -> int:
    """The least number of shingles that only one of two sets with these outlines has."""
    long, short = (np.frombuffer(x, np.uint8) for x in sorted((one, other), key=len, reverse=True))
    while len(long) > len(short):
        long = long[: len(long) // 2] ^ long[len(long) // 2 :]
    return int(np.bitwise_count(long ^ short).sum())


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """The smallest intersection of two sets of these sizes that links them."""
    return F.ceil(percent * (a + b) / (100 + percent))


def marks_differ(x: str, y: str) -> Column:
    """The number of bits that the marks of the rows ``x`` and ``y`` differ in."""
    apart = [F.bit_count(F.col(f"{x}.mark")[k].bitwiseXOR(F.col(f"{y}.mark")[k])) for k in range(MARK_LONGS)]
    return sum(apart[1:], apart[0])


def may_link(x: str, y: str, percent: int) -> Column:
    """Whether the marks and sizes of the rows ``x`` and ``y`` allow the needed overlap."""
    n_x, n_y = F.col(f"{x}.n"), F.col(f"{y}.n")
    return marks_differ(x, y) <= n_x + n_y - 2 * least_overlap(n_x, n_y, percent)


def distinct_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(digest, root) of every set of shingles, with the smallest id that has it, and the
    rows of ``sets`` (id, n, digest, ...) with these ids, written without digest and marks."""
    first = sets.filter("n > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("root"))
    roots = sets.filter("n > 0").join(first, "digest").filter("id = root").dropDuplicates(["digest"])
    return first, materialize(roots.drop("digest", "mark", "outline", "root"), "distinct-sets")


def held_by_several(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key others have too."""
    several = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").drop("rows")
    return rows.join(several, list(key), "left_semi")


def merged_keys(held: DataFrame) -> DataFrame:
    """``held`` (key, id, n, ...) with one key in place of all those that the same texts hold.

    Texts that have a passage in common share a key for many of its shingles, and one is
    enough for them to meet. Of other columns the smallest value of these keys stays.
    """
    holders = F.xxhash64(F.min("id"), F.max("id"), F.count(F.lit(1)), F.bit_xor(F.xxhash64("id")))
    named = held.groupBy("key").agg(holders.alias("holders"))
    others = [F.min(c).alias(c) for c in held.columns if c not in ("key", "id", "n")]
    rows = held.join(named, "key").groupBy(F.col("holders").alias("key"), "id", "n")
    return rows.agg(*others) if others else rows.agg(F.count(F.lit(1))).select("key", "id", "n")


def name_groups(sets: DataFrame, first: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, n_shingles, component) of every row of ``sets``, from the groups of the roots."""
    named = first.join(groups.withColumnRenamed("id", "root"), "root", "left").select(
        "digest", F.coalesce("component", "root").alias("component")
    )
    return sets.join(named, "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )


def near_outlines(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose outlines allow the needed overlap."""
    sides = sets.select("id", "n", "outline")
    both = pairs.join(sides.toDF("a", "n_a", "outline_a"), "a").join(sides.toDF("b", "n_b", "outline_b"), "b")
    most = F.col("n_a") + F.col("n_b") - 2 * least_overlap(F.col("n_a"), F.col("n_b"), percent)
    columns = pairs.columns
    both = both.select(*columns, "outline_a", "outline_b", most.alias("most"))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(batch.column(name).to_pylist() for name in ("outline_a", "outline_b", "most")))
            keep = [outlines_differ(one, other) <= most for one, other, most in sides]
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(near, pairs.schema)


def linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose whole sets of shingles are similar enough.

    Only the texts that a pair names are moved. Their ids are few beside the texts, so
    that Spark can mostly send these around instead of the texts.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(texts.join(named, "id", "left_semi"), "paired-texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    columns = pairs.columns
    both = both.select(*columns, "text_a", "text_b")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                sides = [shingle_lists(encoded(part.column(name)), words) for name in ("text_a", "text_b")]
                keep = []
                for one, other in zip(*sides):
                    one, other = np.unique(one), np.unique(other)
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(one) + len(other) - common))
                yield part.select(columns).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(similar, pairs.schema)


def _open_keys(rows: DataFrame, turn: int) -> DataFrame:
    """The rows whose key is held in several groups, with three members of each such key.

    Keys that mostly the same texts hold name mostly the same members, so that a text of a
    large group of near copies meets a few others, however many keys they share.
    """
    member = F.struct("component", "id", "n")
    members = rows.groupBy("key").agg(
        F.min(member).alias("low"),
        F.max(member).alias("high"),
        F.min_by(member, F.xxhash64("id", F.lit(turn))).alias("some"),
    )
    return rows.drop("low", "high", "some").join(members.filter("low.component < high.component"), "key")


def _met(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b, group_a, group_b): every text b with the members of other groups that its keys name."""
    other = rows.select("id", "n", "component", F.explode(F.array("low", "high", "some")).alias("other"))
    fits = F.col("other.component") != F.col("component")
    fits &= percent * F.greatest("n", "other.n") <= 100 * F.least("n", "other.n")
    met = other.filter(fits).groupBy(F.col("other.id").alias("a"), F.col("id").alias("b"))
    return met.agg(F.max("other.component").alias("group_a"), F.max("component").alias("group_b"))


def _partners(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, group_a, group_b): every text b with the few texts of other groups, among those
    that its keys name, whose marks are the most like its own."""
    met = _met(rows, percent)
    met = met.join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
    best = Window.partitionBy("b").orderBy("unlike", F.xxhash64("a", "b"))
    unlike = (marks_differ("x", "y") / (F.col("x.n") + F.col("y.n"))).alias("unlike")
    met = met.filter(may_link("x", "y", percent)).select("a", "b", unlike, "group_a", "group_b")
    return met.withColumn("k", F.row_number().over(best)).filter(F.col("k") <= PARTNERS).drop("unlike", "k")


def linked_groups(
    held: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    words: int,
    percent: int,
    possible: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """(id, component) of the texts with links: the smallest id that links lead to.

    ``held`` (key, id, n, ...) has the keys that several texts share, ``sets`` (id, n, mark,
    outline) the size and marks of every text and ``docs`` (id, text) the texts. ``possible`` tells
    from two rows of ``held`` with one key whether their texts can be linked.
    """
    with_partners = materialize(held.select("id").distinct(), "partner-ids")
    marks = materialize(sets.select("id", "n", "mark", "outline").join(with_partners, "id", "left_semi"), "partner-marks")
    rows = materialize(merged_keys(held), "merged-keys").withColumn("component", F.col("id"))
    merged = []
    most = 0
    while True:
        rows = materialize(_open_keys(rows, len(merged)), "open-keys")
        pairs = materialize(_partners(rows, marks, percent), "pairs")
        near = materialize(near_outlines(pairs, marks, percent), "near-pairs")
        links = materialize(linked(near, docs, words, percent), "links")
        rows, moved = _merge(rows, links)
        merged.append(moved)
        found = links.count()
        most = max(most, found)
        if found <= FEW_LINKS * most:
            break

    rows = _open_keys(rows, len(merged)).drop("low", "high", "some")
    rows = materialize(rows.join(marks.select("id", "mark"), "id"), "open-keys")
    x, y = rows.alias("x"), rows.alias("y")
    apart = (F.col("x.component") != F.col("y.component")) & (F.col("x.id") < F.col("y.id")) & may_link("x", "y", percent)
    if possible is not None:
        apart &= possible("x", "y")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & apart).select(
        F.col("x.id").alias("a"),
        F.col("y.id").alias("b"),
        F.col("x.component").alias("group_a"),
        F.col("y.component").alias("group_b"),
    )
    near = materialize(near_outlines(materialize(pairs.distinct(), "pairs"), marks, percent), "near-pairs")
    links = linked(near, docs, words, percent)
    steps = links.select("group_a", "group_b").distinct().toDF("a", "b")
    for moved in merged:
        steps = steps.union(moved.toDF("a", "b"))
    return connected_components(steps)


def _merge(rows: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the groups that ``links`` joins merged, and (id, component) of these."""
    moved = connected_components(links.select("group_a", "group_b").toDF("a", "b"))
    renamed = moved.toDF("component", "joined")
    rows = rows.join(renamed, "component", "left").withColumn("component", F.coalesce("joined", "component"))
    return rows.drop("joined"), moved
