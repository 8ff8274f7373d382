"""Hard negatives against a direct search."""

import math

import numpy as np
import pytest
from motionframe.llm import hard_negatives as module
from motionframe.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, slot string"


def direct(rows, anchors, positives, k):
    """Every anchor and positive with its negatives, one pair at a time."""
    whole = {i: (label, np.floor(256 * np.array(vector)).astype(int)) for i, label, vector, _ in rows}
    out = set()
    for a in anchors:
        label, vector = whole[a]
        scored = sorted((-int(vector @ v), i, other == label) for i, (other, v) in whole.items() if i != a)
        for down, p, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and 30 * -down <= 100 * -s[0] <= 90 * -down]
            out |= {(a, p, rank, i, -down, -score) for rank, (score, i, _) in enumerate(near[:k], start=1)}
    return out


@pytest.mark.parametrize("block", [65_536, 50])
def test_equal_to_a_direct_search(spark, monkeypatch, block):
    monkeypatch.setattr(module, "TABLE_BLOCK", block)
    draw = np.random.default_rng(2)
    points = draw.normal(size=(600, 6)).round(1)  # coarse, so that many scores are equal
    points[40:90] = points[40]
    rows = [(k, int(label), p.tolist(), "old") for k, (p, label) in enumerate(zip(points, draw.choice(4, 600, p=[0.6, 0.2, 0.19, 0.01])))]
    odd = [(700, None, [1.0] * 6, "x"), (710, 1, None, "x"), (720, 1, [None] * 6, "x"), (730, 1, [math.nan] * 6, "x"), (740, 1, [math.inf] * 6, "x"), (750, 1, [1.0], "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = hard_negatives(table, "vec_id % 5 = 0", positives=3, k=4).collect()
    expected = direct(rows, range(0, 600, 5), 3, 4)
    assert len(found) == len(expected) > 1000 and {tuple(r) for r in found} == expected


def test_few_rows(spark):
    one_label = spark.createDataFrame([(k, 1, [1.0, float(k)], "") for k in range(4)], SCHEMA)
    assert hard_negatives(one_label, "true").count() == 0
    assert hard_negatives(one_label.where("false"), "true").count() == 0
    pair = spark.createDataFrame([(0, 1, [1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.5], ""), (3, 2, [-1.0], "")], SCHEMA)
    assert [tuple(r) for r in hard_negatives(pair, "vec_id = 0").collect()] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives(pair, "vec_id = 3").count() == 0  # its only positive scores below zero
