"""Distributed GEE against a dense fit that inverts every cluster's correlation matrix."""

import math

import pytest
from pyspark.sql import functions as F

import dense_gee
from cohortspark.operators import design as dsg
from cohortspark.operators.gee import fit_gee
from cohortspark.plans.cohort_queries import cohort_percentages
from cohortspark.plans import model_queries as mq
from fixtures import analysis_store


@pytest.fixture(scope="module")
def long_small(spark, small_dir):
    return cohort_percentages(spark, small_dir)


@pytest.mark.parametrize("structure", ["exchangeable", "independence", "ar1"])
def test_full_model_matches_dense_fit(spark, long_small, structure):
    design = dsg.responder_design(long_small)
    res = fit_gee(long_small, design, ["population"], "subject_id", structure)
    got = res.coefficients.toPandas()
    pdf = long_small.toPandas()
    for pop in ("b_cell", "monocyte"):
        dd, names, X = dense_gee.full_design(pdf[pdf.population == pop])
        ref = dense_gee.fit(dd, names, X, structure)
        g = got[got.population == pop].set_index("term")
        assert set(g.index) == set(names)
        for n in names:
            assert g.loc[n, "coef"] == pytest.approx(ref["beta"][n], rel=1e-7, abs=1e-8)
            assert g.loc[n, "robust_se"] == pytest.approx(ref["robust"][n], rel=1e-7, abs=1e-9)
            assert g.loc[n, "naive_se"] == pytest.approx(ref["naive"][n], rel=1e-7, abs=1e-9)


def test_reduced_model_matches_dense_fit(spark, long_small):
    b = long_small.where(F.col("population") == "b_cell")
    res = fit_gee(b, dsg.reduced_design(), ["population"], "subject_id", "exchangeable")
    got = res.coefficients.toPandas().set_index("term")
    dd, names, X = dense_gee.full_design(b.toPandas(), reduced=True)
    ref = dense_gee.fit(dd, names, X, "exchangeable")
    assert names == ["intercept", "response_yes"]
    for n in names:
        assert got.loc[n, "coef"] == pytest.approx(ref["beta"][n], rel=1e-9)
        assert got.loc[n, "robust_se"] == pytest.approx(ref["robust"][n], rel=1e-8)
    assert res.summary.collect()[0]["dep"] == pytest.approx(ref["dep"], rel=1e-8)


def test_centred_time_equals_day_seven_effect(spark, small_dir):
    day = {r["population"]: r["effect"] for r in mq.effect_at_day(spark, small_dir).collect()}
    centred = mq.centered_robustness(spark, small_dir).collect()
    exch = [r for r in centred if r["structure"] == "Exchangeable"][0]
    assert exch["coef_response"] == pytest.approx(round(day["b_cell"], 4), abs=1.01e-4)


def test_singular_fixture_does_not_crash(spark):
    from cohortspark.operators import cohort, frequencies
    from cohortspark.schema import STUDY

    t = analysis_store(spark)
    wide = cohort.cohort_wide(t["subjects"], t["conditions"], t["treatments"], t["samples"], t["cell_counts"], STUDY)
    long = frequencies.cohort_percentages(wide)
    res = fit_gee(long, dsg.responder_design(long), ["population"], "subject_id", "exchangeable")
    rows = res.coefficients.where(F.col("term") == "response_yes").collect()
    assert len(rows) == 5
    for r in rows:
        if r["p_value"] is not None:
            assert 0.0 <= r["p_value"] <= 1.0
    key = mq.responder_comparison_table(
        spark.createDataFrame(mq._key_terms(res, spark), mq._KEY_SCHEMA)
    ).collect()
    assert [r["population"] for r in key] == ["b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"]


def test_p_values_and_laws(spark, small_dir):
    stats = mq.responder_comparison(spark, small_dir).collect()
    assert len(stats) == 5
    for r in stats:
        for c in ("p_response", "p_resp_time", "p_adj_response", "p_adj_resp_time"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
        if r["p_response"] is not None:
            assert r["p_adj_response"] >= r["p_response"] - 1e-4
    res = mq._full_fit(spark, small_dir, "exchangeable")
    for r in res.coefficients.collect():
        if r["z"] is not None:
            assert r["p_value"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2)))
