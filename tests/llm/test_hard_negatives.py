"""Hard negatives against a comparison of every anchor with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamkeel.llm.hard_negatives import Candidates, Wanted, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, cluster string"


def plain(rows, every, positives=5, negatives=3):
    """Expected (anchor, positive, rank, negative, positive score, negative score)."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, kind) for i, other, kind in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -minus <= 100 * -s[0] <= 95 * -minus]
            out |= {(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits[:negatives], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 0, "x") for i, v, label in rows], SCHEMA)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_equal_to_comparing_all(spark, spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (((centres[i % 6] + rng.normal(size=8)) * math.exp(spread * rng.normal()))).tolist(), int(rng.integers(4)))
            for i in range(3000)]
    # a third of all vectors alike, and odd rows
    rows[:1000] = [(i, rows[0][1], label) for i, _, label in rows[:1000]]
    rows += [(5000, None, 1), (5010, [1.0] * 7 + [None], 1), (5020, [math.nan] * 8, 1), (5030, [math.inf] * 8, 2),
             (5040, [1.0] * 8, None), (5050, [0.0] * 8, 3), (5060, [], 3)]
    found = mine_hard_negatives(table(spark, rows), F.col("vec_id") % 50 == 0)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 50)


def test_few_or_no_rows(spark):
    assert mine_hard_negatives(table(spark, []), F.col("vec_id") % 50 == 0).count() == 0
    one = [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (1, [1.0, 1.0], 2)]
    assert mine_hard_negatives(table(spark, one), F.col("vec_id") % 50 == 0).count() == 0
    two = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.5], 2), (3, [0.25, 0.5], 2)]
    found = mine_hard_negatives(table(spark, two), F.col("vec_id") % 50 == 0).collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 2, 65536, 49152)]


def test_walk_ends_before_the_list_does():
    """Made-up clustered vectors: an anchor stops once no later candidate can enter its list."""
    rng = np.random.default_rng(1)
    centres = np.eye(16)[:8] * 100
    vectors = centres[np.arange(40_000) % 8] + rng.normal(size=(40_000, 16))
    candidates = Candidates(np.arange(len(vectors)), np.zeros(len(vectors)), vectors)
    order, bounds = candidates.sorted_for(np.eye(16)[0], 0.1)
    anchor = Wanted(np.array([-1]), np.zeros(1), centres[:1], np.zeros(1, int), np.array([-np.inf]), np.array([np.inf]))
    near = order[:8192]
    seen = candidates.walk(near, bounds[:8192], anchor, True, 5)
    everything = candidates.walk(order, bounds, anchor, True, 5)
    assert [a.tolist() for a in seen] == [a.tolist() for a in everything]
    assert everything[2][-1] > bounds[8192] * 100
