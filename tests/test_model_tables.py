"""Values of the model tables and their reports against dense fits and plain pandas."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import dense_gee
from cohortspark.plans import cohort_queries as cq
from cohortspark.plans import model_queries as mq
from cohortspark.schema import PANEL


@pytest.fixture(scope="module")
def long_frame(spark, small_dir):
    return cq.cohort_percentages(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def full(long_frame):
    """The dense exchangeable fit of every population, with its rows."""
    out = {}
    for p in PANEL:
        rows, names, x = dense_gee.full_design(long_frame[long_frame.population == p])
        out[p] = rows, x, dense_gee.fit(rows, names, x)
    return out


@pytest.fixture(scope="module")
def reduced(long_frame):
    """The dense fits of the reduced B-cell model, by structure."""
    rows, names, x = dense_gee.full_design(long_frame[long_frame.population == "b_cell"], reduced=True)
    return rows, {s: dense_gee.fit(rows, names, x, s) for s in ("independence", "exchangeable", "ar1")}


def test_model_summary_and_correlation(spark, small_dir, full):
    got = mq.gee_model_summary(spark, small_dir).toPandas().set_index("population")
    pairs = mq.within_subject_correlation(spark, small_dir).toPandas().set_index("population")
    for p, (rows, _, fit) in full.items():
        sizes = rows.groupby("subject_id").size()
        want = [len(rows), len(sizes), sizes.min(), sizes.max(), sizes.mean(), fit["scale"], fit["dep"]]
        assert got.loc[p].iloc[:7].tolist() == pytest.approx(want, rel=1e-7)
        assert pairs.loc[p].tolist() == pytest.approx([fit["dep"], (sizes * (sizes - 1) // 2).sum()], rel=1e-7)


def test_design_matrix_rows(spark, small_dir, full):
    got = mq.design_matrix(spark, small_dir).where(F.col("population") == "nk_cell").toPandas()
    rows, x, fit = full["nk_cell"]
    want = {(s, t): v for s, line in zip(rows["sample"], x, strict=True) for t, v in zip(fit["beta"], line, strict=True) if v}
    assert {(r.sample, r.term): r.value for r in got.itertuples()} == want


def test_responder_comparison_values(spark, small_dir, full):
    """Rounded effects, the adjustment over the family of ten, and the tables made from them."""
    stats = mq.responder_comparison(spark, small_dir)
    got = {r.population: r for r in stats.collect()}
    tests = [(p, t, round(full[p][2]["p"][t], 4)) for p in PANEL for t in ("response_yes", "response_yes_time")]
    ranked = sorted(tests, key=lambda t: t[2])
    adjusted, least = {}, 1.0
    for place in range(len(ranked), 0, -1):
        p, t, value = ranked[place - 1]
        least = min(least, value * len(ranked) / place)
        adjusted[p, t] = least
    for p in PANEL:
        beta, row = full[p][2]["beta"], got[p]
        want = [beta["response_yes"], beta["response_yes_time"], beta["response_yes"] + 7 * beta["response_yes_time"], adjusted[p, "response_yes"], adjusted[p, "response_yes_time"]]
        assert [row.coef_response, row.coef_resp_time, row.coef_at_day7, row.p_adj_response, row.p_adj_resp_time] == pytest.approx(want, abs=1.01e-4)
        assert (row.sig_response, row.sig_resp_time) == (adjusted[p, "response_yes"] < 0.05, adjusted[p, "response_yes_time"] < 0.05)
    shown = {r.population: r for r in mq.stats_display_table(stats).collect()}
    direction = {r.population: r.direction for r in mq.effect_direction_table(stats).collect()}
    for p, row in got.items():
        assert (shown[p].sig, shown[p].sig_x_time) == (str(row.sig_response), str(row.sig_resp_time))
        assert direction[p] == ("higher" if row.coef_at_day7 > 0 else "lower")


def test_significant_findings_keep_set_flags_only(spark):
    # Made-up statistics: one flag set, one missing.
    columns = "population string, coef_response double, p_adj_response double, sig_response boolean, coef_resp_time double, p_adj_resp_time double, sig_resp_time boolean"
    stats = spark.createDataFrame([("b_cell", 1.5, 0.01, True, 0.1, 0.7, False), ("nk_cell", -1.0, 0.3, False, None, None, None)], columns)
    assert [tuple(r) for r in mq.significant_findings_table(stats).collect()] == [("b_cell", "response", 1.5, 0.01)]


def test_reduced_model_tables(spark, small_dir, reduced):
    rows, fits = reduced
    errors = {r.term: r for r in mq.gee_standard_errors(spark, small_dir).collect()}
    for term, coef in fits["exchangeable"]["beta"].items():
        robust, naive = fits["exchangeable"]["robust"][term], fits["exchangeable"]["naive"][term]
        assert list(errors[term])[1:] == pytest.approx([coef, robust, naive, robust / naive], abs=1e-3)
    for r, fit in zip(mq.structure_comparison(spark, small_dir).collect(), fits.values(), strict=True):
        assert [r.coef, r.robust_se, r.p_value] == pytest.approx([fit["beta"]["response_yes"], fit["robust"]["response_yes"], fit["p"]["response_yes"]], abs=1e-4)
    rho, alpha = fits["exchangeable"]["dep"], fits["ar1"]["dep"]
    for r in mq.working_correlation(spark, small_dir).collect():
        want = {"independence": 0.0, "exchangeable": rho, "ar1": alpha ** abs(r.i - r.j)}[r.structure]
        assert r.corr == pytest.approx(1.0 if r.i == r.j else want, rel=1e-6)


def test_residuals_and_normal_quantiles(spark, small_dir, reduced):
    rows, fits = reduced
    beta = fits["exchangeable"]["beta"]
    fitted = beta["intercept"] + beta["response_yes"] * (rows.response == "yes")
    want = dict(zip(rows["sample"], rows.percentage - fitted, strict=True))
    got = {r.sample: r.resid for r in mq.gee_residuals(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert [got[s] for s in want] == pytest.approx(list(want.values()), abs=1e-7)

    points = mq.qq_points(spark, small_dir).toPandas().sort_values("position")
    n = len(want)
    assert points.resid.tolist() == pytest.approx(sorted(want.values()), abs=1e-7)
    medians = [1 - 0.5 ** (1 / n), *((i - 0.3175) / (n + 0.365) for i in range(2, n)), 0.5 ** (1 / n)]
    assert [0.5 * math.erfc(-x / math.sqrt(2)) for x in points.theoretical] == pytest.approx(medians, abs=1e-9)
    slope, intercept = np.polyfit(points.theoretical, points.resid, 1)
    assert list(mq.qq_line(spark, small_dir).first()) == pytest.approx([slope, intercept, np.corrcoef(points.theoretical, points.resid)[0, 1]])


def test_approximate_medians_stay_within_their_rank_error(spark, mid_dir):
    frame = cq.cohort_percentages(spark, mid_dir).toPandas().dropna(subset=["percentage"])
    got = cq.approx_median_by_response(spark, mid_dir).toPandas()
    value = next(c for c in got.columns if c not in ("population", "response") and got[c].dtype == float)
    assert len(got) == frame.groupby(["population", "response"]).ngroups
    for r in got.to_dict("records"):
        own = frame[(frame.population == r["population"]) & (frame.response == r["response"])].percentage
        assert own.quantile(0.48) <= r[value] <= own.quantile(0.52)
