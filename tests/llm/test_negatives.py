"""Hard negatives, next to a comparison of all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherline.llm import negatives


def plain(rows, take):
    kept = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for i, label, vector in kept:
        if i % 10 == 0:
            order = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in kept if j != i)
            for positive, p, _ in [x for x in order if x[2] == label][:take]:
                fits = [x for x in order if x[2] != label and 80 * -positive <= 100 * -x[0] <= 100 * -positive]
                found |= {(i, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fits[:take], 1)}
    return found


@pytest.mark.parametrize(("most_rows", "sample"), [(1 << 16, 4096), (90, 40)])
def test_negatives_are_exact(spark, monkeypatch, most_rows, sample):
    monkeypatch.setattr(negatives, "MOST_ROWS", most_rows)
    monkeypatch.setattr(negatives, "SAMPLE", sample)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (12, 6))
    vectors = np.concatenate([centres[rng.integers(0, 12, 500)] + rng.normal(0, 0.2, (500, 6)), np.repeat(centres[:1], 150, axis=0)])
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, 1, [1.0, 2.0]), (701, 1, []), (702, None, [1.0]), (703, 1, None), (704, 1, [math.nan] * 6), (710, 1, [None, 1.0]),
             (720, 2, [math.inf]), (None, 1, [1.0]), (730, 9, [1.0] * 6), (740, 1, [-3.0] * 6), rows[20], rows[21]]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>, score STRING")
    found = list(map(tuple, negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert len(found) == len(set(found)) and set(found) == plain(rows, 5)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_siblings_without_rows_in_the_window_are_left_out():
    rng = np.random.default_rng(4)
    centres = rng.integers(-3000, 3000, (8, 5))
    rows = centres[rng.integers(0, 8, 400)] + rng.integers(-20, 20, (400, 5))
    node = negatives.Node.new(negatives.far_apart(rows, 8))
    leaf = node.add(rows)
    anchors = rows[:50]
    scores = anchors @ rows.T
    low, high = (scores.max(axis=1) * 99 // 100)[:, None], scores.max(axis=1)[:, None]
    meets = node.meets(anchors, low, high)
    inside = (scores >= low) & (scores <= high)
    assert all(meets[a, leaf[r]] for a, r in zip(*np.nonzero(inside)))
    assert meets.mean() < 0.6
