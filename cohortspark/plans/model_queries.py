"""Repeated-measures responder models and their reports, over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.stats import round_half_even
from cohortspark.operators import design as dsg
from cohortspark.operators import diagnostics, influence, meta_analysis, prediction
from cohortspark.operators import subtypes as grouping
from cohortspark.operators.gee import fit_gee
from cohortspark.operators.multitest import bh_adjust
from cohortspark.plans.cohort_queries import cohort_percentages, wide_percentages
from cohortspark.schema import PANEL
from cohortspark.session import checkpoint_root, scratch_path


def _long(spark: SparkSession, root: str) -> DataFrame:
    return cohort_percentages(spark, root)


def full_fit(long: DataFrame, structure: str = "exchangeable", center: float = 0.0, population: str | None = None):
    """The responder model per population (or for one population) on a long cohort frame."""
    if population is not None:
        long = long.where(F.col("population") == F.lit(population))
    design = dsg.responder_design(long, center=center)
    return fit_gee(long, design, ["population"], "subject_id", structure)


def reduced_fit(long: DataFrame, structure: str = "exchangeable", population: str = "b_cell"):
    """percentage ~ response for one population; returns its rows and the fit."""
    rows = long.where(F.col("population") == F.lit(population))
    return rows, fit_gee(rows, dsg.reduced_design(), ["population"], "subject_id", structure)


def _full_fit(spark: SparkSession, root: str, structure: str = "exchangeable", center: float = 0.0, population: str | None = None):
    return full_fit(_long(spark, root), structure, center, population)


def _reduced_fit(spark: SparkSession, root: str, structure: str = "exchangeable", population: str = "b_cell"):
    return reduced_fit(_long(spark, root), structure, population)


def design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return dsg.design_matrix(_long(spark, root))


def _coef_table(result) -> DataFrame:
    return result.coefficients.select("population", "term", "coef", "robust_se", "naive_se")


def gee_exchangeable(spark: SparkSession, root: str) -> DataFrame:
    return _coef_table(_full_fit(spark, root, "exchangeable"))


def gee_independence(spark: SparkSession, root: str) -> DataFrame:
    return _coef_table(_full_fit(spark, root, "independence"))


def gee_ar1(spark: SparkSession, root: str) -> DataFrame:
    res = _full_fit(spark, root, "ar1")
    alpha = res.summary.select("population", F.col("dep").alias("alpha"))
    return _coef_table(res).join(alpha, "population", "left")


def gee_coefficients(spark: SparkSession, root: str) -> DataFrame:
    res = _full_fit(spark, root, "exchangeable")
    return res.coefficients.select("population", "term", "coef", "robust_se", "z", "p_value", "ci_low", "ci_high")


def gee_model_summary(spark: SparkSession, root: str) -> DataFrame:
    res = _full_fit(spark, root, "exchangeable")
    return res.summary.select(
        "population", "n_obs", "n_clusters", "min_cluster", "max_cluster", "mean_cluster", "scale",
        F.col("dep").alias("rho"), "iterations",
    )


def within_subject_correlation(spark: SparkSession, root: str) -> DataFrame:
    res = _full_fit(spark, root, "exchangeable")
    return res.summary.select("population", F.col("dep").alias("rho"), "n_pairs")


def _key_terms(res, spark: SparkSession, panel: tuple[str, ...] = PANEL) -> list[tuple]:
    coefs = {(r["population"], r["term"]): r for r in res.coefficients.collect()}
    rows = []
    for pop in panel:
        a = coefs.get((pop, "response_yes"))
        b = coefs.get((pop, "response_yes_time"))
        rows.append((
            pop,
            a["coef"] if a else None, a["p_value"] if a else None,
            b["coef"] if b else None, b["p_value"] if b else None,
        ))
    return rows


_KEY_SCHEMA = "population string, coef_response double, p_response double, coef_resp_time double, p_resp_time double"


def key_terms_table(spark: SparkSession, res) -> DataFrame:
    return spark.createDataFrame(_key_terms(res, spark), _KEY_SCHEMA)


def gee_by_population(spark: SparkSession, root: str) -> DataFrame:
    return key_terms_table(spark, _full_fit(spark, root, "exchangeable"))


def effect_at_day(spark: SparkSession, root: str, day: int = 7) -> DataFrame:
    key = gee_by_population(spark, root)
    return key.select(
        "population", F.lit(day).cast("long").alias("day"),
        (F.col("coef_response") + F.lit(float(day)) * F.col("coef_resp_time")).alias("effect"),
    )


def _family(key: DataFrame) -> DataFrame:
    """The ten responder tests, p-values rounded half-to-even to 4 decimals first."""
    stacked = key.select(
        "population",
        F.inline(F.array(
            F.struct(F.lit("response").alias("term"), F.col("p_response").alias("p")),
            F.struct(F.lit("resp_time").alias("term"), F.col("p_resp_time").alias("p")),
        )),
    )
    return stacked.select("population", "term", F.bround("p", 4).alias("p_value"))


def bh_fdr(spark: SparkSession, root: str) -> DataFrame:
    return bh_adjust(_family(gee_by_population(spark, root)), "p_value").select(
        "population", "term", "p_value", "p_adj", "significant"
    )


def responder_comparison_table(key: DataFrame, day: int = 7) -> DataFrame:
    """The statistics table from the key terms: rounded effects, day effect, FDR and flags."""
    adj = bh_adjust(_family(key), "p_value")
    pivot = adj.groupBy("population").agg(
        F.max(F.when(F.col("term") == "response", F.col("p_adj"))).alias("_adj_r"),
        F.max(F.when(F.col("term") == "resp_time", F.col("p_adj"))).alias("_adj_t"),
    )
    t = key.join(pivot, "population", "left")
    order = F.array_position(F.array(*[F.lit(p) for p in PANEL]), F.col("population"))
    return t.select(
        "population",
        F.bround("coef_response", 4).alias("coef_response"),
        F.bround("p_response", 4).alias("p_response"),
        F.bround("coef_resp_time", 4).alias("coef_resp_time"),
        F.bround("p_resp_time", 4).alias("p_resp_time"),
        F.bround(F.col("coef_response") + F.lit(float(day)) * F.col("coef_resp_time"), 4).alias("coef_at_day7"),
        F.bround("_adj_r", 4).alias("p_adj_response"),
        F.bround("_adj_t", 4).alias("p_adj_resp_time"),
        (F.col("_adj_r") < 0.05).alias("sig_response"),
        (F.col("_adj_t") < 0.05).alias("sig_resp_time"),
    ).orderBy(order)


def responder_comparison(spark: SparkSession, root: str) -> DataFrame:
    return responder_comparison_table(gee_by_population(spark, root))


def responder_comparison_ar1(spark: SparkSession, root: str) -> DataFrame:
    """The statistics table refitted under AR(1), to check that conclusions do not depend on the structure."""
    return responder_comparison_table(key_terms_table(spark, _full_fit(spark, root, "ar1")))


def significant_findings_table(stats: DataFrame) -> DataFrame:
    rows = stats.select(
        "population",
        F.inline(F.array(
            F.struct(F.lit("response").alias("term"), F.col("coef_response").alias("coef"),
                     F.col("p_adj_response").alias("p_adj"), F.col("sig_response").alias("_sig")),
            F.struct(F.lit("resp_time").alias("term"), F.col("coef_resp_time").alias("coef"),
                     F.col("p_adj_resp_time").alias("p_adj"), F.col("sig_resp_time").alias("_sig")),
        )),
    )
    return rows.where(F.coalesce(F.col("_sig"), F.lit(False))).select("population", "term", "coef", "p_adj")


def significant_findings(spark: SparkSession, root: str) -> DataFrame:
    return significant_findings_table(responder_comparison(spark, root))


def effect_direction_table(stats: DataFrame) -> DataFrame:
    label = F.when(F.col("coef_at_day7") > 0, F.lit("higher")).otherwise(F.lit("lower"))
    return stats.select("population", "coef_at_day7", label.alias("direction"))


def effect_direction(spark: SparkSession, root: str) -> DataFrame:
    return effect_direction_table(responder_comparison(spark, root))


def stats_display_table(stats: DataFrame) -> DataFrame:
    def flag(c):
        return F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("True")).otherwise(F.lit("False"))

    return stats.select(
        "population",
        F.col("coef_response").alias("coef_day0"),
        F.col("p_response").alias("p"),
        F.col("p_adj_response").alias("p_adj"),
        flag("sig_response").alias("sig"),
        F.col("coef_resp_time").alias("coef_x_time"),
        F.col("p_resp_time").alias("p_x_time"),
        F.col("p_adj_resp_time").alias("p_adj_x_time"),
        flag("sig_resp_time").alias("sig_x_time"),
        F.col("coef_at_day7").alias("coef_day7"),
    )


def stats_display(spark: SparkSession, root: str) -> DataFrame:
    return stats_display_table(responder_comparison(spark, root))


# -- reduced B-cell model and diagnostics -------------------------------------

def _r4(x):
    return round_half_even(x, 4)


def gee_standard_errors(spark: SparkSession, root: str) -> DataFrame:
    return standard_errors_table(spark, _long(spark, root))


def standard_errors_table(spark: SparkSession, long: DataFrame) -> DataFrame:
    _, res = reduced_fit(long, "exchangeable")
    rows = []
    for r in res.coefficients.collect():
        ratio = r["robust_se"] / r["naive_se"] if r["robust_se"] is not None and r["naive_se"] else None
        rows.append((r["term"], _r4(r["coef"]), _r4(r["robust_se"]), _r4(r["naive_se"]), round_half_even(ratio, 3)))
    return spark.createDataFrame(rows, "term string, coef double, robust_se double, naive_se double, ratio double")


STRUCTURE_LABELS = {"independence": "Independence", "exchangeable": "Exchangeable", "ar1": "AR(1)"}


def structure_comparison(spark: SparkSession, root: str) -> DataFrame:
    return structure_comparison_table(spark, _long(spark, root))


def structure_comparison_table(spark: SparkSession, long: DataFrame) -> DataFrame:
    rows = []
    for structure, label in STRUCTURE_LABELS.items():
        _, res = reduced_fit(long, structure)
        r = [x for x in res.coefficients.collect() if x["term"] == "response_yes"]
        if not r:
            rows.append((label, None, None, None, None, None))
            continue
        r = r[0]
        ratio = r["robust_se"] / r["naive_se"] if r["robust_se"] is not None and r["naive_se"] else None
        rows.append((label, _r4(r["coef"]), _r4(r["robust_se"]), _r4(r["naive_se"]), round_half_even(ratio, 3), _r4(r["p_value"])))
    return spark.createDataFrame(rows, "correlation string, coef double, robust_se double, naive_se double, ratio double, p_value double")


def working_correlation(spark: SparkSession, root: str, visits: int = 3) -> DataFrame:
    return working_correlation_table(spark, _long(spark, root), visits)


def working_correlation_table(spark: SparkSession, long: DataFrame, visits: int = 3) -> DataFrame:
    deps = {}
    for structure in ("exchangeable", "ar1"):
        _, res = reduced_fit(long, structure)
        row = res.summary.collect()
        deps[structure] = row[0]["dep"] if row else None
    rows = []
    for i in range(1, visits + 1):
        for j in range(1, visits + 1):
            rows.append(("independence", i, j, 1.0 if i == j else 0.0))
            rho = deps["exchangeable"]
            rows.append(("exchangeable", i, j, 1.0 if i == j else rho))
            alpha = max(deps["ar1"], 0.0) if deps["ar1"] is not None else None
            rows.append(("ar1", i, j, 1.0 if i == j else (alpha ** abs(i - j) if alpha is not None else None)))
    return spark.createDataFrame(rows, "structure string, i bigint, j bigint, corr double")


def gee_residuals(spark: SparkSession, root: str) -> DataFrame:
    return residuals_table(_long(spark, root))


def residuals_table(long: DataFrame) -> DataFrame:
    long, res = reduced_fit(long, "exchangeable")
    coefs = {r["term"]: r["coef"] for r in res.coefficients.collect()}
    b0 = coefs.get("intercept") or 0.0
    b1 = coefs.get("response_yes") or 0.0
    return diagnostics.reduced_residuals(long, b0, b1)


def qq_points(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.qq_points(gee_residuals(spark, root))


def qq_line(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.qq_line(qq_points(spark, root))


def centered_robustness(spark: SparkSession, root: str, center: float = 7.0, population: str = "b_cell") -> DataFrame:
    return centered_robustness_table(spark, _long(spark, root), center, population)


def centered_robustness_table(spark: SparkSession, long: DataFrame, center: float = 7.0, population: str = "b_cell") -> DataFrame:
    rows = []
    for structure in ("exchangeable", "independence"):
        res = full_fit(long, structure, center=center, population=population)
        c = {r["term"]: r for r in res.coefficients.collect()}
        a, b = c.get("response_yes"), c.get("response_yes_time")
        rows.append((
            STRUCTURE_LABELS[structure],
            _r4(a["coef"]) if a else None, _r4(a["robust_se"]) if a else None, _r4(a["p_value"]) if a else None,
            _r4(b["coef"]) if b else None, _r4(b["robust_se"]) if b else None, _r4(b["p_value"]) if b else None,
        ))
    return spark.createDataFrame(rows, "structure string, coef_response double, se_response double, p_response double, "
                                       "coef_resp_time double, se_resp_time double, p_resp_time double")


def _fit_by_project(spark: SparkSession, root: str):
    long = _long(spark, root)
    return fit_gee(long, dsg.responder_design(long, project=False), ["project_id", "population"], "subject_id", "exchangeable")


def responder_comparison_by_project(spark: SparkSession, root: str) -> DataFrame:
    res = _fit_by_project(spark, root)
    summ = res.summary.select("project_id", "population", "n_clusters", "full_rank", "n_terms")
    key = res.coefficients.groupBy("project_id", "population").agg(
        F.max(F.when(F.col("term") == "response_yes", F.col("coef"))).alias("coef_response"),
        F.max(F.when(F.col("term") == "response_yes", F.col("p_value"))).alias("p_response"),
        F.max(F.when(F.col("term") == "response_yes_time", F.col("coef"))).alias("coef_resp_time"),
        F.max(F.when(F.col("term") == "response_yes_time", F.col("p_value"))).alias("p_resp_time"),
    )
    t = summ.join(key, ["project_id", "population"], "left")
    ok = F.col("full_rank") & (F.col("n_clusters") >= F.col("n_terms"))
    return t.select(
        "project_id", "population", "n_clusters",
        *[F.when(ok, F.col(c)).alias(c) for c in ("coef_response", "p_response", "coef_resp_time", "p_resp_time")],
    )


def gee_residual_shape(spark: SparkSession, root: str) -> DataFrame:
    """Skewness and kurtosis of each responder model's residuals, raw and centred within subjects."""
    return diagnostics.residual_shape(wide_percentages(spark, root), _full_fit(spark, root).coefficients)


def project_influence(spark: SparkSession, root: str) -> DataFrame:
    """The key terms of each responder model without each project in turn, to see whether one site drives a finding."""
    checkpoint_root(spark)
    rows = wide_percentages(spark, root).where(F.col(f"{PANEL[0]}_pct").isNotNull() & F.col("sex").isNotNull() & F.col("age").isNotNull())
    found = influence.without_each_level(rows, dsg.slope_terms(rows), {p: F.col(f"{p}_pct") for p in PANEL}, "subject_id", "project_id")
    value = lambda term, column: F.max(F.when(F.col("term") == term, F.col(column)))
    return found.where("level IS NOT NULL").groupBy(F.col("level").alias("project_id"), F.col("outcome").alias("population")).agg(
        F.max("left_out_clusters").alias("left_out_subjects"),
        value("response_yes", "coef").alias("coef_response"), value("response_yes", "p_value").alias("p_response"),
        value("response_yes_time", "coef").alias("coef_resp_time"), value("response_yes_time", "p_value").alias("p_resp_time"),
    )


def response_prediction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each patient's chance to respond, from the baseline profile, by a model that never saw the patient's project.

    Writes the predictions, every model's coefficients and the area under the
    ROC curve as tables under ``out_dir``; returns the predictions.
    """
    out_dir = out_dir or scratch_path(spark, "response-prediction")
    checkpoint_root(spark)
    profiles = prediction.deal_projects(prediction.baseline_profiles(wide_percentages(spark, root))).checkpoint()
    responds = F.col("response") == "yes"
    models = prediction.fit_across_folds(profiles, responds)
    scored = prediction.predict(profiles, models).select("subject_id", "project_id", "response", "fold", "probability")
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions")
    prediction.coefficient_table(profiles, models).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    prediction.roc_area(scored, "probability", responds).write.mode("overwrite").parquet(f"{out_dir}/roc_area")
    return scored


def project_meta_analysis(spark: SparkSession, root: str, least_subjects: int = 40) -> DataFrame:
    """The responder effects of all projects pooled per population, and how far the projects disagree.

    Projects of fewer than ``least_subjects`` subjects take no part: their robust errors are unreliable.
    """
    res = _fit_by_project(spark, root)
    sound = res.summary.where(F.col("full_rank") & (F.col("n_clusters") >= F.greatest("n_terms", F.lit(least_subjects)))).select("project_id", "population")
    effects = res.coefficients.join(sound, ["project_id", "population"]).select("population", "term", "coef", F.col("robust_se").alias("se"))
    expected = spark.createDataFrame([(p, t) for p in PANEL for t in ("response_yes", "response_yes_time")], "population string, term string")
    return meta_analysis.pooled_effects(effects, expected)


def immune_subtypes(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Patients grouped by baseline profile, without regard to response.

    Writes the groups and, per group, its centre in percentages, size and
    share of responders as tables under ``out_dir``; returns the groups.
    """
    out_dir = out_dir or scratch_path(spark, "immune-subtypes")
    checkpoint_root(spark)
    profiles = prediction.baseline_profiles(wide_percentages(spark, root)).checkpoint()
    typed = grouping.subtypes(profiles)
    typed.write.mode("overwrite").parquet(f"{out_dir}/subjects")
    typed = spark.read.parquet(f"{out_dir}/subjects")
    grouping.subtype_table(typed).write.mode("overwrite").parquet(f"{out_dir}/subtypes")
    return typed.select("subject_id", "response", "subtype")
