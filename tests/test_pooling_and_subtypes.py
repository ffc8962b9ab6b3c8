"""Pooled effects against a loop, and patient groups against many restarts of plain k-means."""

import math

import numpy as np
import pytest

from cohortspark.operators import subtypes
from cohortspark.operators.meta_analysis import pooled_effects
from cohortspark.plans import model_queries as mq
from cohortspark.schema import PANEL


def test_pooled_effects(spark):
    """Values are made up: projects that disagree, ones that agree, a single one and none."""
    effects = {"far": [(1.0, 0.1), (2.0, 0.2), (-1.0, 0.3)], "near": [(1.0, 1.0), (1.1, 2.0)], "one": [(0.5, 0.25)], "none": []}
    df = spark.createDataFrame([(k, b, s) for k, x in effects.items() for b, s in [*x, (None, 1.0), (3.0, 0.0)]], "k string, coef double, se double")
    got = {r.k: r for r in pooled_effects(df, spark.createDataFrame([(k,) for k in effects], "k string")).collect()}
    assert tuple(got["none"]) == ("none", 0, *[None] * 6)
    for key in ("far", "near", "one"):
        b, s = np.array(effects[key]).T
        w, k = 1 / s**2, len(b)
        q = float((w * (b - (w * b).sum() / w.sum()) ** 2).sum())
        tau2 = max(0.0, (q - k + 1) / (w.sum() - (w**2).sum() / w.sum())) if k > 1 else 0.0
        v = 1 / (s**2 + tau2)
        coef, se = (v * b).sum() / v.sum(), 1 / math.sqrt(v.sum())
        i2 = max(0.0, 1 - (k - 1) / q) if k > 1 else 0.0
        assert tuple(got[key])[1:] == pytest.approx((k, coef, se, math.erfc(abs(coef / se) / math.sqrt(2)), q, tau2, i2))


def test_projects_are_pooled(spark, mid_dir):
    rows = mq.project_meta_analysis(spark, mid_dir).collect()
    assert {(r.population, r.term) for r in rows} == {(p, t) for p in PANEL for t in ("response_yes", "response_yes_time")} and len(rows) == 10
    assert all((r.coef is None) == (r.projects == 0) for r in rows)


def least_cost(z, groups, starts=60):
    rng, best = np.random.default_rng(5), np.inf
    for _ in range(starts):
        centres = z[rng.choice(len(z), 1)]
        while len(centres) < groups:
            d = ((z[:, None] - centres) ** 2).sum(2).min(1)
            centres = np.vstack([centres, z[rng.choice(len(z), p=d / d.sum())]])
        for _ in range(100):
            own = ((z[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([z[own == g].mean(0) if (own == g).any() else centres[g] for g in range(groups)])
        best = min(best, ((z - centres[own]) ** 2).sum())
    return best


def test_subtypes_are_close_groups(spark, mid_dir, tmp_path):
    got = mq.immune_subtypes(spark, mid_dir, str(tmp_path))
    assert got.columns == ["subject_id", "response", "subtype"]
    rows = spark.read.parquet(f"{tmp_path}/subjects").toPandas()
    x = rows[list(PANEL)].to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    centres = np.array([z[rows.subtype == g].mean(0) for g in (1, 2, 3, 4)])
    distance = ((z[:, None] - centres) ** 2).sum(2)
    own = distance[np.arange(len(z)), rows.subtype - 1]
    assert own.sum() <= 1.05 * least_cost(z, 4)
    assert (distance.min(1) < own - 1e-12).mean() <= 0.001
    sizes = rows.subtype.value_counts()
    assert sizes.sort_index().tolist() == sorted(sizes, reverse=True)
    table = spark.read.parquet(f"{tmp_path}/subtypes").toPandas().set_index("subtype")
    assert table.subjects.to_dict() == sizes.to_dict()
    assert table.responders[1] == pytest.approx((rows.response[rows.subtype == 1] == "yes").mean())


def test_few_profiles_and_none(spark):
    """Two distinct profiles with a constant feature; values are made up."""
    df = spark.createDataFrame([("a", 1.0, 3.0), ("b", 2.0, 3.0), ("c", 2.0, 3.0)], "subject_id string, x double, y double")
    assert {r.subject_id: r.subtype for r in subtypes.subtypes(df, ("x", "y")).collect()} == {"a": 2, "b": 1, "c": 1}
    assert subtypes.subtypes(df.limit(0), ("x", "y")).count() == 0
