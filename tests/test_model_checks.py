"""Leave-one-project-out fits, residual shapes and response prediction against dense calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import dense_gee
from cohortspark.operators import influence, prediction
from cohortspark.plans import model_queries as mq
from cohortspark.plans.cohort_queries import cohort_percentages, wide_percentages
from cohortspark.schema import PANEL


@pytest.fixture(scope="module")
def long_frame(spark, mid_dir):
    return cohort_percentages(spark, mid_dir).toPandas()


def test_influence_equals_refits_from_rows(spark, mid_dir, long_frame):
    got = mq.project_influence(spark, mid_dir).toPandas().set_index(["project_id", "population"])
    used = long_frame.dropna(subset=["percentage", "sex", "age"])
    projects = sorted(used.project_id.unique())
    assert len(got) == len(projects) * len(PANEL) and got.index.is_unique
    largest = used.project_id.value_counts().index[0]
    for project in (largest, projects[0], projects[-1]):
        for population in ("b_cell", "monocyte"):
            rest = used[(used.project_id != project) & (used.population == population)]
            want = dense_gee.fit(*dense_gee.full_design(rest))
            row = got.loc[project, population]
            assert row.left_out_subjects == used[used.project_id == project].subject_id.nunique()
            for term, coef, p in (("response_yes", "coef_response", "p_response"), ("response_yes_time", "coef_resp_time", "p_resp_time")):
                assert row[coef] == pytest.approx(want["beta"][term], rel=1e-6)
                assert row[p] == pytest.approx(want["p"][term], rel=1e-5)


def test_influence_without_enough_rows(spark):
    """One project, projects of one subject, and a term that never varies; values are made up."""
    rows = [("a", f"s{i}", float(i % 2), 1.0, float(i * i % 7)) for i in range(12)] + [("b", "t", 1.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "level string, cluster string, x double, same double, y double")
    out = influence.without_each_level(df, {"x": F.col("x"), "same": F.col("same")}, {"y": F.col("y")}, "cluster", "level")
    got = {(r["level"], r["term"]): r for r in out.collect()}
    assert got["a", "x"].coef is None and got["a", "x"].left_out_clusters == 12
    ones, zeros = ([r[4] for r in rows if r[0] == "a" and r[2] == x] for x in (1.0, 0.0))
    assert got["b", "x"].coef == pytest.approx(np.mean(ones) - np.mean(zeros))
    assert all(got[level, "same"].coef is None for level in ("a", "b", None))


def test_residual_shape_equals_dense_residuals(spark, mid_dir, long_frame):
    got = mq.gee_residual_shape(spark, mid_dir).toPandas().set_index("population")
    assert list(got.index) == list(PANEL)
    shape = lambda r: ((r**3).mean() / (r**2).mean() ** 1.5, (r**4).mean() / (r**2).mean() ** 2 - 3)
    for population in ("b_cell", "nk_cell"):
        rows, names, x = dense_gee.full_design(long_frame[long_frame.population == population])
        fit = dense_gee.fit(rows, names, x)
        resid = rows.percentage - x @ np.array([fit["beta"][n] for n in names])
        centred = resid - resid.groupby(rows.subject_id).transform("mean")
        want = [*shape(resid - resid.mean()), *shape(centred - centred.mean())]
        assert got.loc[population].tolist() == pytest.approx(want, rel=1e-6)


def dense_logistic(x, y, steps=60):
    """Coefficients of standardised features, by Newton steps over the full matrix."""
    z = np.column_stack([np.ones(len(x)), (x - x.mean(0)) / x.std(0)])
    held = np.r_[0.0, np.ones(x.shape[1])]
    beta = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ beta))
        beta += np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + np.diag(held), z.T @ (y - p) - held * beta)
    return beta


def test_predictions_equal_dense_fits(spark, mid_dir, tmp_path):
    got = mq.response_prediction(spark, mid_dir, str(tmp_path)).toPandas()
    wide = wide_percentages(spark, mid_dir).toPandas()
    base = wide[wide.time == 0].dropna(subset=["b_cell_pct"])
    profiles = base.groupby(["subject_id", "project_id", "response"])[[f"{p}_pct" for p in PANEL]].mean().reset_index()
    projects = sorted(profiles.project_id.unique(), key=str.encode)
    profiles["fold"] = profiles.project_id.map({p: i % 5 + 1 for i, p in enumerate(projects)})
    assert len(got) == len(profiles) and set(got.subject_id) == set(profiles.subject_id)
    coefs = spark.read.parquet(f"{tmp_path}/coefficients").toPandas().set_index(["fold", "term"]).coef
    got = got.set_index("subject_id")
    for fold, own in profiles.groupby("fold"):
        rest = profiles[profiles.fold != fold]
        x = rest.iloc[:, 3:8].to_numpy()
        beta = dense_logistic(x, (rest.response == "yes").to_numpy(float))
        assert [coefs[fold, t] for t in ("intercept", *PANEL)] == pytest.approx(beta.tolist(), rel=1e-6, abs=1e-8)
        z = (own.iloc[:, 3:8].to_numpy() - x.mean(0)) / x.std(0)
        want = 1 / (1 + np.exp(-beta[0] - z @ beta[1:]))
        assert got.loc[own.subject_id].probability.tolist() == pytest.approx(want.tolist(), rel=1e-7)
        assert (got.loc[own.subject_id].fold == fold).all()
    yes, no = (got[got.response == r].probability.to_numpy() for r in ("yes", "no"))
    area = ((yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2)
    assert spark.read.parquet(f"{tmp_path}/roc_area").first().auc == pytest.approx(area)


def test_prediction_without_both_responses(spark):
    """Of three folds, one is left with responders only; a constant feature is left out.  Values are made up."""
    rows = [("a", 1, "no", 1.0, 5.0), ("b", 1, "yes", 2.0, 5.0), ("c", 2, "yes", 3.0, 5.0), ("d", 3, "yes", 1.5, 5.0)]
    df = spark.createDataFrame(rows, "subject_id string, fold long, response string, x double, same double")
    models = prediction.fit_across_folds(df, F.col("response") == "yes", ("x", "same"))
    assert sorted(models) == [2, 3]
    scored = {r.subject_id: r.probability for r in prediction.predict(df, models, ("x", "same")).collect()}
    assert scored["a"] is None and scored["b"] is None and 0 < scored["d"] < scored["c"] < 1
    table = {(r.fold, r.term): r.coef for r in prediction.coefficient_table(df, models, ("x", "same")).collect()}
    assert table[2, "same"] is None and table[2, "x"] > 0


def test_roc_area_with_ties_and_groups(spark):
    rows = [("g", 1.0, 1), ("g", 1.0, 0), ("g", 2.0, 1), ("g", 0.5, 0), ("g", None, 1), ("h", 1.0, 1)]
    out = prediction.roc_area(spark.createDataFrame(rows, "k string, s double, y int"), "s", F.col("y") == 1, ("k",)).collect()
    assert {r.k: r.auc for r in out} == {"g": 0.875, "h": None}
