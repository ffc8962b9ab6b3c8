import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.neighbour_graph import best, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, every, k=5):
    """All cosines of every query, highest first, ties by vec_id."""
    kept = {}
    for i, v, *_ in rows:
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            v = [float(np.float32(x)) for x in v]
            kept[i] = min(kept.get(i, v), v)
    dims = max([0, *map(len, kept.values())])
    ids = np.array(sorted(kept), int)
    vectors = np.array([kept[i] + [0.0] * (dims - len(kept[i])) for i in ids]).reshape(len(ids), dims)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        alike = np.round(vectors @ vectors[q], 9)
        order = [j for j in np.lexsort((ids, -alike)) if j != q][:k]
        out |= {(int(ids[q]), r): (int(ids[j]), alike[j]) for r, j in enumerate(order, 1)}
    return out


def found(spark, rows, every):
    result = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in result}
    assert len(got) == len(result)
    return got


def test_recall_over_several_blocks(spark):
    rng = np.random.default_rng(5)
    middle = rng.normal(size=(40, 16))
    rows = [(i, (middle[i % 40] + rng.normal(size=16)).tolist(), "") for i in range(6000)]
    got, want = found(spark, rows, 50), brute_force(rows, 50)
    assert got.keys() == want.keys()
    hits = {(q, i) for (q, _), (i, _) in got.items()} & {(q, i) for (q, _), (i, _) in want.items()}
    assert len(hits) >= 0.95 * len(want)


def test_small_tables_are_searched_completely(spark):
    """Many equal vectors, parallel ones, repeated and short rows, and vectors that take no part."""
    rows = [(i, [1.0, 2.0, 0.5], "x") for i in range(0, 60)] + [(100 + i, [float(i), 1.0, -i / 2], "y") for i in range(20)]
    rows += [(200, [2.0, 4.0, 1.0], None), (210, [3.0], ""), (220, [3.0, 0.0, 0.0], ""), (230, [1e-30, 2e-30, 0.0], ""), (240, [3e38, 3e38, 1e38], "")]
    rows += [(None, [1.0, 1.0, 1.0], ""), (300, None, ""), (310, [], ""), (320, [0.0, 0.0, 0.0], ""), (330, [1.0, None, 1.0], ""), (340, [float("nan"), 1.0, 1.0], ""), (0, [1.0, 2.0, 0.5], "")]
    assert found(spark, rows, 10) == brute_force(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 1.0], "")], [(0, [1.0, 1.0], ""), (1, [-1.0, 1.0], "")]])
def test_few_rows(spark, rows):
    assert found(spark, rows, 1) == brute_force(rows, 1)


def test_best_links():
    rows, others = np.array([1, 0, 1, 1, 0, 1]), np.array([-7, 2**62, 5, -7, 3, 9])
    scores = np.array([0.5, 0.1, 0.9, 0.5, 0.2, -1.0])
    assert best(rows, others, scores, 2, 1).tolist() == [4, 1, 2, 0]
    assert best(rows[:0], others[:0], scores[:0], 2).tolist() == []
