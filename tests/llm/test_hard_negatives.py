import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm.hard_negatives import mine, quantised, threshold_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, every, positives=5, negatives=10):
    """The same search by scoring all pairs in Python integers."""
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        vector = [float(np.float32(x)) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, vector)), (label, vector))
    kept = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in kept.items()}
    out = set()
    for a, (label, v) in kept.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in kept.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(a, positive, r, i, -p, s) for r, (i, s) in enumerate(hard[:negatives], 1)}
    return out


def found(spark, rows, every):
    result = mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(result) == len(set(map(tuple, result)))
    return set(map(tuple, result))


def test_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(1)
    middle = rng.normal(size=(3, 6))
    rows = [(i, [float(x) for x in (middle[i % 3] + rng.normal(size=6)) / 4], int(rng.integers(0, 4)), "") for i in range(700)]
    want = brute_force(rows, 25)
    assert len(want) > 500
    assert found(spark, rows, 25) == want


def test_blocks_meet_in_separate_partitions(spark):
    """Larger tables keep their shuffle partitions apart; every block still meets all anchors."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=4) / 4], i % 3, "") for i in range(300)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert found(spark, rows, 25) == brute_force(rows, 25)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_odd_rows(spark):
    """Ties, repeated rows, missing and infinite parts, empty and short vectors, negative scores."""
    same = [(i, [0.5, 0.25], i % 2, "x") for i in range(40)]
    odd = [
        (None, [1.0, 1.0], 0, None), (50, None, 0, None), (51, [1.0, None], 0, None), (52, [1.0, float("nan")], 1, None), (53, [float("inf"), 0.0], 1, None),
        (54, [1.0, 0.5], None, None), (60, [], 0, None), (61, [0.75], 1, None), (62, [-1.0, -1.0], 0, None), (63, [-0.5, 0.0], 7, None), (0, [0.5, 0.25], 0, "x"), (3, [9.0, 9.0], 5, "y"),
    ]
    want = brute_force(same + odd, 10)
    assert want
    assert found(spark, same + odd, 10) == want


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0, "")], [(0, [1.0], 0, ""), (1, [1.0], 1, "")]])
def test_nothing_to_find(spark, rows):
    assert found(spark, rows, 1) == set()


def test_search_stops_before_the_end_of_the_lists():
    """Rows far below the best are never scored."""
    rng = np.random.default_rng(2)
    rows = quantised(np.sort(rng.random((20_000, 2)), axis=0)[::-1])
    lists = np.argsort(-rows, axis=0, kind="stable")

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, item):
            if isinstance(item, tuple) and isinstance(item[0], slice):
                Counted.read = max(Counted.read, item[0].stop if item[0].start < 10_000 else 0)
            return np.asarray(super().__getitem__(item))

    window = [np.array([-(2**40)])], [np.array([2**40])]
    [[(best, scores)]] = threshold_search(rows, lists.view(Counted), np.array([[100, 50]]), np.ones((1, len(rows)), bool), *window, 3)
    assert list(scores) == sorted((rows @ [100, 50]), reverse=True)[:3]
    assert Counted.read < 5_000
