"""Hard-negative mining against a plain search over all rows, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import negatives

VECTORS = "id long, vector array<double>, label int, leaf string, search int, score double"


def expected(rows, positives=5, amount=10):
    """{(anchor, positive): [(negative, score), ...]} by scoring every pair."""
    ids, labels = np.array([row[0] for row in rows]), np.array([row[2] for row in rows])
    own, out = np.array([row[1] for row in rows], float), {}
    for at in np.flatnonzero(ids % 20 == 0):
        scores = own @ own[at]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[at] and i != at][:positives]:
            top = scores[positive]
            fits = [i for i in order if labels[i] != labels[at] and 30 * top <= 100 * scores[i] <= 90 * top][:amount]
            if fits:
                out[ids[at], ids[positive]] = [(ids[i], scores[i]) for i in fits]
    return out


@pytest.mark.parametrize("part_rows", [negatives.PART_ROWS, 40])
def test_negatives_match_a_plain_search(spark, monkeypatch, part_rows):
    monkeypatch.setattr(negatives, "PART_ROWS", part_rows)
    monkeypatch.setattr(negatives, "SEARCH_ROWS", 20 if part_rows < 100 else negatives.SEARCH_ROWS)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12)) * 90
    rows = [(k, np.floor(centres[k % 6] * (k % 3 > 0) + rng.normal(size=12) * 60).tolist(), int(rng.integers(4))) for k in range(500)]
    # A third of all rows share one vector, two are zero.
    rows += [(k, [40.0] * 12, int(rng.integers(4))) for k in range(500, 750)]
    rows += [(760, [0.0] * 12, 1), (761, [0.0] * 12, 2)]
    odd = [(800, None, 1), (820, [1.0, None] * 6, 1), (840, [float("nan")] * 12, 1), (860, [1.0] * 12, None), (None, [1.0] * 12, 2), (880, [], 2), (900, [9.0], 1), (0, [1e6] * 12, 9)]
    table = spark.createDataFrame([(*row, "x", 1, 0.5) for row in rows + odd], VECTORS).repartition(4)
    found = {}
    mined = negatives.hard_negatives(table, "id", "vector", "label", F.col("id") % 20 == 0)
    for row in mined.orderBy("anchor_id", "positive_id", "rank").collect():
        own = found.setdefault((row.anchor_id, row.positive_id), [])
        own.append((row.negative_id, row.negative_score))
        assert row.rank == len(own)
    assert found == expected(rows)


def test_empty_table(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(empty, "id", "vector", "label", F.col("id") == 0).count() == 0


def test_branches_outside_the_ring_are_passed_over():
    rng = np.random.default_rng(7)
    rows = (rng.normal(size=(40, 1, 8)) * 50 + rng.normal(size=(40, 60, 8))).reshape(-1, 8)
    length = float(np.sqrt((rows * rows).sum(axis=1).max()))
    tree = negatives.grow(rows[::3], length)
    leaf, passed = tree.file(rows)
    tree.near, tree.far = (np.full((negatives.LEAVES, negatives.DEPTH, negatives.FANOUT), fill) for fill in (np.inf, 0.0))
    np.minimum.at(tree.near, leaf, passed)
    np.maximum.at(tree.far, leaf, passed)
    scores = rows[:50] @ rows.T
    low, high = np.quantile(scores, 0.97, axis=1), np.quantile(scores, 0.99, axis=1)
    square = length**2 + (rows[:50] ** 2).sum(axis=1)
    open_ = tree.reached(rows[:50], np.sqrt(np.maximum(square - 2 * high, 0)), np.sqrt(square - 2 * low))
    search, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert open_[search, leaf[row]].all()
    assert open_.sum() < 0.8 * 50 * len(np.unique(leaf))
