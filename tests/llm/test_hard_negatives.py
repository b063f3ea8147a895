"""Hard negatives against scores of all pairs.  All vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import hard_negatives

SCHEMA = "vec_id long, values array<long>, label int"


def all_pairs(rows, anchors):
    """Every score, straight from the definition."""
    found = []
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[1]]
    for key, own, label in rows:
        if key not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), k, other) for k, v, other in rows if k != key)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * score >= 100 * s[0] >= 100 * score]
            found += [(key, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(hard[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize(("scale", "block"), [(60, 1 << 22), (60, 200), (1 << 28, 1 << 22)])
def test_negatives_equal_all_pairs(spark, scale, block):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) * (3 if i < 4 else 0.3) for i in range(20)] for _ in range(3)]
    rows = [(i, [int(scale * (c + rng.gauss(0, 0.5))) for c in rng.choice(centres)], rng.choice([0, 1, 1, 1, 2]))
            for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(30)]  # one common vector
    rows += [(2000, None, 1), (2001, [1] * 19 + [None], 1), (2002, rows[3][1], None), (2003, [0] * 20, 7)]
    table = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_values=block).collect()
    expected = all_pairs(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(expected) > 500
    assert sorted(map(tuple, found)) == expected


def test_without_rows_anchors_or_other_labels(spark):
    rows = spark.createDataFrame([(1, [1, 2], 0), (2, [2, 2], 0)], SCHEMA)
    for table, anchor in ((rows.limit(0), F.lit(True)), (rows, F.lit(False)), (rows, F.lit(True))):
        assert hard_negatives.mine(table, anchor).collect() == []


def test_candidates_are_struck_out_before_all_dimensions_are_read():
    rng = np.random.default_rng(1)
    vectors = np.hstack([rng.normal(0, 100, (5000, 4)), rng.normal(0, 1, (5000, 60))]).round()
    columns, anchor = hard_negatives.Columns(np.arange(5000), vectors.T.copy()), vectors[17]
    looked_at = []

    def possible(low, high):
        looked_at.append(len(low))
        return hard_negatives.highest(5)(low, high)

    ids, scores = hard_negatives.best_first(*columns.scan(anchor, possible))
    assert list(scores[:5]) == sorted(vectors @ anchor, reverse=True)[:5]
    assert len(looked_at) == 8 and looked_at[2] < 500
