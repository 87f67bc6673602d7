"""Hard negatives against all inner products. The vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pnlspark.llm import hard_negatives


def brute_force(rows: list[tuple], positives: int, negatives: int) -> set[tuple]:
    usable = {}
    for i, vector, label in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = set()
    for i, (vector, label) in usable.items():
        if i % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), j) for j, (other, _) in usable.items() if j != i)
        same = [(-s, j) for s, j in scores if usable[j][1] == label][:positives]
        for best, j in same:
            fits = [(-s, k) for s, k in scores if usable[k][1] != label and 30 * best <= -100 * s <= 90 * best]
            out |= {(i, j, rank, k, best, s) for rank, (s, k) in enumerate(fits[:negatives], 1)}
    return out


def made_up(count: int, spread: float) -> list[tuple]:
    rng = random.Random(count)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = []
    for k in range(count):
        label = rng.randrange(5)
        rows.append((k, [c * rng.choice((0.3, 0.4)) + rng.gauss(0, spread) for c in centres[label]], rng.choice((label, 2))))
    odd = [[None] * 12, None, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], [0.5], [0.0] * 12, [3e5] * 12, [1e9] * 12]
    rows += [(count + 10 * k, vector, k % 2) for k, vector in enumerate(odd)]
    return rows + [(count + 1, [0.5] * 12, None), (None, [0.5] * 12, 1)] + [(count + 200 + k, [0.25] * 12, k % 2) for k in range(40)]


@pytest.mark.parametrize(("count", "block", "spread"), [(3000, 65_536, 0.2), (3000, 1_500, 0.05), (1200, 300, 0.5)])
def test_hard_negatives_equal_all_products(spark, monkeypatch, count, block, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rows = made_up(count, spread)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("id") % 10 == 0, positives=3, negatives=4)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 3, 4)


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("id") % 10 == 0).collect() == []


def test_bounds_of_an_uneven_tree_hold_for_every_row():
    rng = np.random.default_rng(8)
    dense, loose = rng.normal(0, 1, (5000, 6)), rng.normal(900, 300, (40, 6))
    values = np.floor(np.concatenate([dense, loose, np.zeros((700, 6))])).astype(np.int64)
    tree = hard_negatives.CoverTree(hard_negatives.Vectors(np.arange(len(values)), np.zeros(len(values)), values))
    assert len(tree.levels) > 2
    anchors = values[::97].astype(float)
    starts, ends, least, most = tree.leaves(anchors)
    assert sorted(i for a, b in zip(starts, ends) for i in tree.order[a:b]) == list(range(len(values)))
    for k, (a, b) in enumerate(zip(starts, ends)):
        scores = anchors @ values[tree.order[a:b]].T
        assert (scores >= least[:, k, None]).all() and (scores <= most[:, k, None]).all()
