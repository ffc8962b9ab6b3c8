"""Benjamini-Hochberg against published adjusted p-values; exact ranks and quantiles."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortspark.operators.multitest import bh_adjust
from cohortspark.operators.ranking import exact_quantiles, ranked
from cohortspark.operators.boxplot import box_stats

# Published p-values and adjusted p-values of a ten-test responder family
# (response and response × time for five populations), three decimals.
PUBLISHED = [
    ("b_cell", "response", 0.359, 0.644), ("b_cell", "resp_time", 0.0164, 0.164),
    ("cd8_t_cell", "response", 0.531, 0.644), ("cd8_t_cell", "resp_time", 0.580, 0.644),
    ("cd4_t_cell", "response", 0.307, 0.644), ("cd4_t_cell", "resp_time", 0.285, 0.644),
    ("nk_cell", "response", 0.884, 0.884), ("nk_cell", "resp_time", 0.412, 0.644),
    ("monocyte", "response", 0.298, 0.644), ("monocyte", "resp_time", 0.482, 0.644),
]


def test_bh_reproduces_published_values(spark):
    df = spark.createDataFrame([(p, t, v) for p, t, v, _ in PUBLISHED], "population string, term string, p_value double")
    got = {(r["population"], r["term"]): r["p_adj"] for r in bh_adjust(df).collect()}
    for p, t, _, adj in PUBLISHED:
        assert round(got[(p, t)], 3) == adj


def test_bh_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 0.01), (2, 0.01), (3, 0.04), (4, None)], "k int, p_value double")
    got = {r["k"]: r["p_adj"] for r in bh_adjust(df).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == got[2] == pytest.approx(0.015)
    assert got[3] == pytest.approx(0.04)


def test_ranked_with_hot_group(spark):
    rng = np.random.default_rng(7)
    groups = np.where(rng.random(3000) < 0.4, "hot", rng.choice(["a", "b", "c"], 3000))
    pdf = pd.DataFrame({"g": groups, "x": rng.integers(0, 50, 3000).astype(float), "id": np.arange(3000)})
    df = spark.createDataFrame(pdf)
    got = ranked(df, ["g"], ["x", "id"], num_partitions=9).toPandas()
    want = pdf.sort_values(["g", "x", "id"]).assign(rank=lambda d: d.groupby("g").cumcount() + 1)
    merged = got.merge(want, on=["g", "x", "id"])
    assert len(merged) == 3000
    assert (merged["_rank"] == merged["rank"]).all()
    assert (merged["_n"] == merged.groupby("g")["id"].transform("count")).all()


def test_exact_median_and_box_quartiles(spark):
    rng = np.random.default_rng(11)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 400)):
        for v in rng.normal(size=n):
            rows.append((g, "yes", float(v)))
    rows.append(("e", "yes", None))
    df = spark.createDataFrame(rows, "population string, response string, percentage double")
    med = {r["population"]: r["m"] for r in exact_quantiles(df, ["population"], "percentage", {"m": 0.5}).collect()}
    pdf = pd.DataFrame(rows, columns=["population", "response", "percentage"])
    for g, s in pdf.dropna().groupby("population")["percentage"]:
        assert med[g] == pytest.approx(s.median())
    box = {r["population"]: r for r in box_stats(df).collect()}
    assert box["e"]["n"] == 0 and box["e"]["q1"] is None
    for g, s in pdf.dropna().groupby("population")["percentage"]:
        x = np.sort(s.values)
        n = len(x)

        def q(p):
            h = min(max(n * p + 0.5, 1), n)
            lo, hi = int(np.floor(h)), int(np.ceil(h))
            return x[lo - 1] + (h - lo) * (x[hi - 1] - x[lo - 1])

        q1, q3 = q(0.25), q(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = box[g]
        assert r["q1"] == pytest.approx(q1) and r["median"] == pytest.approx(q(0.5)) and r["q3"] == pytest.approx(q3)
        inside = x[(x >= lo) & (x <= hi)]
        assert r["whisker_low"] == pytest.approx(inside.min()) and r["whisker_high"] == pytest.approx(inside.max())
        assert r["n_outliers"] == int(((x < lo) | (x > hi)).sum())


@pytest.mark.parametrize("rule", ["linear", "box"])
def test_quantiles_of_large_and_odd_groups(spark, rule):
    """A large group, one with many equal values, tiny ones, and a NULL group; against sorted arrays."""
    rng = np.random.default_rng(4)
    groups = {"large": rng.normal(size=60_000), "ties": np.repeat([1.0, 2.0, 3.0], [20_000, 15_000, 5_000]), "one": np.array([4.0]), "two": np.array([1.0, -2.0]), None: np.arange(7.0)}
    frame = pd.DataFrame({"g": np.repeat(np.array(list(groups), object), [len(v) for v in groups.values()]), "x": np.concatenate(list(groups.values()))})
    df = spark.createDataFrame(frame, "g string, x double").union(spark.createDataFrame([("none", None), ("one", None)], "g string, x double")).repartition(9)
    probs = {"start": 0.0, "low": 0.25, "mid": 0.5, "high": 0.999, "end": 1.0}
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, rule).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        n, ordered = len(values), np.sort(values)
        for name, p in probs.items():
            h = (n - 1) * p + 1 if rule == "linear" else min(max(n * p + 0.5, 1), n)
            want = np.interp(h, np.arange(1, n + 1), ordered)
            assert got[g][name] == pytest.approx(want, rel=1e-12, abs=1e-12)
        assert got[g].n == n
    whole = exact_quantiles(df, [], "x", {"mid": 0.5}).first()
    assert whole.mid == pytest.approx(np.median(frame.x))
