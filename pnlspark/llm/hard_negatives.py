"""Hard negatives: rows of other labels that score high, but not as high as a positive.

The rows are dealt into blocks of bounded size, and every block gets a cover tree. Its
vectors are made equally long by one more component, so that a distance tells the inner
product. Every node of the tree knows how far its farthest row lies from its centre; with
the distance of an anchor to the centre that bounds the scores of all rows below. Anchors
descend into the best node first, and later skip the nodes that lie outside their score
windows or below what they already hold. The scores of the leaves' rows are exact.

There are two passes over the trees: the first finds the positives of every anchor, the
second the negatives within the window that each positive sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlspark.sources.snapshot import materialize

BLOCK_ROWS = 65_536
ANCHORS_AT_ONCE = 2_048
LEAF_ROWS = 256
CHILDREN = 8
FIRST_LEAVES = 2
SCALE = 256
EXACT_DOUBLE = 2**53


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label: Column | str = "label") -> DataFrame:
    """(id, label, vector) with every component x as floor(256 * x).

    Rows with a null id, label or vector or with a null or non-finite component are left
    out, as are those with a component of 2**52 or more after scaling.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(SCALE)) * x.cast("double")))
    usable = F.forall(
        F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float(2**52 // SCALE)) & ~F.isnan(x.cast("double"))
    )
    label = F.col(label) if isinstance(label, str) else label
    rows = rows.select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector_col), usable.alias("ok"))
    return rows.filter("ok and id is not null and label is not null").select("id", "label", scaled.alias("vector"))


@dataclass
class Vectors:
    """Rows with whole-number vectors. Vectors that are too short end in zeros."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @staticmethod
    def from_arrow(ids: pa.Array, labels: pa.Array, vectors: pa.Array) -> Vectors:
        """The rows, the first of each id; ids in rising order."""
        lengths = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((len(ids), lengths.max(initial=1)), np.int64)
        values[np.arange(values.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
        unique, at = np.unique(ids.to_numpy(), return_index=True)
        return Vectors(unique, labels.to_numpy()[at], values[at])

    def wide(self, width: int) -> np.ndarray:
        return np.pad(self.values, ((0, 0), (0, width - self.values.shape[1])))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; in doubles where these hold every sum."""
    if a.dtype == b.dtype == np.float64:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class CoverTree:
    """Levels of centres over the rows of a block, each with the radius that covers its rows.

    ``levels`` holds, from the root's children down to the leaves, for every node the row
    of its centre, its radius, the ends of its rows in ``order`` and its parent.
    """

    def __init__(self, rows: Vectors):
        self.rows = rows
        exact = rows.values.astype(np.float64)
        self.squares = (exact**2).sum(1)
        self.longest = self.squares.max(initial=0)
        self.lifted = np.column_stack([exact, np.sqrt(self.longest - self.squares)])
        self.order = np.arange(len(exact))
        self.levels: list[list[np.ndarray]] = []
        nodes = [(0, len(exact), 0)]
        while nodes:
            level, below = [], []
            for start, end, parent in nodes:
                for low, high, centre, radius in self._cover(start, end):
                    if high - low > LEAF_ROWS and radius > 0:
                        below.append((low, high, len(level)))
                    level.append((centre, radius, low, high, parent, high - low <= LEAF_ROWS or radius == 0))
            self.levels.append([np.array(c) for c in zip(*level)])
            nodes = below

    def _cover(self, start: int, end: int) -> Iterator[tuple[int, int, int, float]]:
        """Split a node's rows: centres are taken farthest first, rows go to the nearest."""
        members = self.order[start:end]
        points = self.lifted[members]
        centre = 0
        nearest = np.full(len(points), np.inf)
        owner = np.zeros(len(points), np.int64)
        centres = []
        while len(centres) < CHILDREN:
            away = np.sqrt(((points - points[centre]) ** 2).sum(1))
            owner[away < nearest] = len(centres)
            nearest = np.minimum(nearest, away)
            centres.append(members[centre])
            centre = int(nearest.argmax())
            if nearest[centre] == 0:
                break
        by_owner = np.argsort(owner, kind="stable")
        self.order[start:end] = members[by_owner]
        ends = np.cumsum(np.bincount(owner, minlength=len(centres)))
        radii = np.zeros(len(centres))
        np.maximum.at(radii, owner, nearest)
        for k, centre in enumerate(centres):
            yield start + int(ends[k - 1] if k else 0), start + int(ends[k]), centre, radii[k]

    def leaves(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(start, end) of every leaf's rows and the least and the largest score that each
        anchor can have there, narrowed level by level."""
        squares = (anchors**2).sum(1)[:, None]
        starts, ends, least, most = [], [], [], []
        low = np.full((len(anchors), 1), -np.inf)
        high = np.full((len(anchors), 1), np.inf)
        for centre, radius, start, end, parent, leaf in self.levels:
            inner = anchors @ self.lifted[centre, :-1].T
            away = np.sqrt(np.maximum(squares + self.longest - 2 * inner, 0))
            slack = 1e-6 * (squares + self.longest) + 1
            low = np.maximum(low[:, parent], (squares + self.longest - (away + radius) ** 2) / 2 - slack)
            high = np.minimum(high[:, parent], (squares + self.longest - np.maximum(away - radius, 0) ** 2) / 2 + slack)
            starts.append(start[leaf])
            ends.append(end[leaf])
            least.append(low[:, leaf])
            most.append(high[:, leaf])
        return np.concatenate(starts), np.concatenate(ends), np.hstack(least), np.hstack(most)

    def best(self, anchors: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> pa.RecordBatch:
        """(anchor, window, id, score): the ``most`` best rows of every anchor in each of its
        windows, a column of ``low`` and ``high`` each; scores at both ends count."""
        width = max(self.rows.values.shape[1], anchors.values.shape[1])
        left, right = anchors.wide(width), self.rows.wide(width)
        largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * width
        if largest < EXACT_DOUBLE:
            left, right = left.astype(np.float64), right.astype(np.float64)
        start, end, least_in, most_in = self.leaves(anchors.wide(width)[:, : self.rows.values.shape[1]].astype(np.float64))
        n, windows = low.shape
        floor = np.where(low <= high, low, np.iinfo(np.int64).max)
        found: list[np.ndarray] = []
        held = [np.empty((4, 0), np.int64)]

        def visit(leaf: int, who: np.ndarray) -> None:
            members = self.order[start[leaf] : end[leaf]]
            score = _scores(left[who], right[members])
            wanted = (anchors.labels[who, None] == self.rows.labels[members]) == same_label
            wanted &= anchors.ids[who, None] != self.rows.ids[members]
            for w in range(windows):
                a, b = np.nonzero(wanted & (score >= floor[who, w, None]) & (score <= high[who, w, None]))
                found.append(np.stack([who[a], np.full(len(a), w), -score[a, b], self.rows.ids[members[b]]]))

        def keep_best() -> None:
            rows = np.concatenate(held + found, axis=1)
            found.clear()
            rows = rows[:, np.lexsort(rows[::-1])]
            group = rows[0] * windows + rows[1]
            first = np.searchsorted(group, group)
            rows = rows[:, np.arange(len(group)) - first < most]
            held[0] = rows
            group = rows[0] * windows + rows[1]
            last = np.flatnonzero(np.diff(group, append=-1))
            full = last[last - np.searchsorted(group, group[last]) + 1 == most]
            floor[rows[0, full], rows[1, full]] = -rows[2, full]

        first = np.argsort(-most_in, axis=1, kind="stable")[:, :FIRST_LEAVES]
        for leaf in np.unique(first):
            visit(leaf, np.flatnonzero((first == leaf).any(1)))
        keep_best()
        gathered = 0
        for leaf in np.argsort(-most_in.mean(0), kind="stable"):
            reached = (most_in[:, leaf, None] >= floor) & (least_in[:, leaf, None] <= high)
            who = np.flatnonzero(reached.any(1) & ~(first == leaf).any(1))
            if len(who):
                visit(leaf, who)
                gathered += sum(part.shape[1] for part in found[-windows:])
            if gathered > 20 * n * windows:
                keep_best()
                gathered = 0
        keep_best()
        anchor, window, score, ids = held[0]
        return pa.RecordBatch.from_pydict({"anchor": anchors.ids[anchor], "window": window, "id": ids, "score": -score})


def _search(blocks: DataFrame, anchors: DataFrame, count: int, same_label: bool, most: int) -> DataFrame:
    """(anchor, window, id, score, rank): the best ``most`` rows of all blocks.

    ``blocks`` has (block, id, label, vector); ``anchors`` (id, label, vector, low, high)
    visit every block in groups of bounded size.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block")
    visits = anchors.select(every, F.lit(1).alias("kind"), "id", "label", "vector", "low", "high")
    none = F.array().cast("array<bigint>")
    rows = blocks.select("block", F.lit(0).alias("kind"), "id", "label", "vector", none.alias("low"), none.alias("high"))
    dealt = rows.union(visits).repartition(count, "block").sortWithinPartitions("block", "kind", "id")

    def answers(tree: CoverTree | None, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tree is None or not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        anchors = Vectors.from_arrow(*(table.column(c).combine_chunks() for c in ("id", "label", "vector")))
        low, high = (np.array(table.column(c).to_pylist(), np.int64).reshape(table.num_rows, -1) for c in ("low", "high"))
        at = np.searchsorted(table.column("id").to_numpy(), anchors.ids)
        yield tree.best(anchors, low[at], high[at], same_label, most)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, block, kind, parts, size = None, None, None, [], 0
        for batch in batches:
            marks = 2 * batch.column(0).to_numpy() + batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)] if len(marks) else [0]
            for a, b in zip(edges, edges[1:]):
                here = divmod(int(marks[a]), 2)
                if here != (block, kind):
                    if kind == 0:
                        tree = _tree(parts)
                    elif kind == 1:
                        yield from answers(tree, parts)
                    if here[0] != block:
                        tree = tree if kind == 0 and here[0] == block else None
                    (block, kind), parts, size = here, [], 0
                parts.append(batch.slice(a, b - a))
                size += b - a
                if kind == 1 and size >= ANCHORS_AT_ONCE:
                    yield from answers(tree, parts)
                    parts, size = [], 0
        if kind == 1:
            yield from answers(tree, parts)

    found = dealt.mapInArrow(search, "anchor bigint, window bigint, id bigint, score bigint")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def _tree(parts: list[pa.RecordBatch]) -> CoverTree:
    table = pa.Table.from_batches(parts).combine_chunks()
    return CoverTree(Vectors.from_arrow(*(table.column(c).combine_chunks() for c in ("id", "label", "vector"))))


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` comes from :func:`whole_vectors`; ``anchors`` is a condition on its columns.
    The positives of an anchor are its best other rows of the same label. For each of them
    the best rows of other labels follow whose score is between ``least_percent`` and
    ``most_percent`` percent of the positive's. Scores are inner products, which must fit
    in 63 bits; equal ones are ordered by id. Of rows with the same id one counts. Anchors
    without positives and positives without a row in their window give no rows.
    """
    count = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    blocks = materialize(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), "vector-blocks")
    asked = blocks.filter(anchors).dropDuplicates(["id"])
    any_score = [F.array(F.lit(v).cast("bigint")).alias(name) for name, v in (("low", -(2**63) + 1), ("high", 2**63 - 1))]
    near = materialize(_search(blocks, asked.select("id", "label", "vector", *any_score), count, True, positives), "positives")

    # 100 * score must lie within these percentages of the positive's score.
    by_rank = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    ranges = near.groupBy(F.col("anchor").alias("id")).agg(by_rank.alias("scores"))
    low = F.transform("scores", lambda s: -F.floor(-s * least_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint"))
    high = F.transform("scores", lambda s: F.floor(s * most_percent / F.lit(100).cast("decimal(3,0)")).cast("bigint"))
    windows = asked.join(ranges, "id").select("id", "label", "vector", low.alias("low"), high.alias("high"))
    far = _search(blocks, windows, count, False, negatives)
    pairs = far.withColumn("place", F.col("window") + 1).join(
        near.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        ["anchor", "place"],
    )
    return pairs.select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
