"""Model diagnostics: fitted values, residuals and normal Q-Q data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.functions.stats import normal_quantile
from cohortspark.operators.design import response_yes
from cohortspark.operators.ranking import ranked
from cohortspark.schema import PANEL


def reduced_residuals(rows: DataFrame, intercept: float, response_coef: float) -> DataFrame:
    """fitted = β₀ + β₁·[response = yes] and resid = percentage − fitted, per row."""
    fitted = F.lit(intercept) + F.lit(response_coef) * response_yes()
    return rows.where(F.col("percentage").isNotNull()).select(
        "sample", "subject_id", "response", "percentage", fitted.alias("fitted"),
        (F.col("percentage") - fitted).alias("resid"),
    )


def qq_points(resid: DataFrame, value_col: str = "resid") -> DataFrame:
    """Sorted values against normal quantiles at Filliben's order-statistic medians.

    Positions come from the distributed ranking, so no single task sorts
    all residuals.
    """
    vals = resid.where(F.col(value_col).isNotNull()).select(
        F.col(value_col).alias("resid"), F.xxhash64(*[F.col(c) for c in resid.columns]).alias("_tb")
    )
    r = ranked(vals, [], ["resid", "_tb"], rank_col="position", size_col="_n")
    n = F.col("_n").cast("double")
    i = F.col("position").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(F.col("_n") == 1, F.lit(0.5))
        .when(F.col("position") == F.col("_n"), last)
        .when(F.col("position") == 1, F.lit(1.0) - last)
        .otherwise((i - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    return r.select("position", normal_quantile(m).alias("theoretical"), "resid")


def qq_line(points: DataFrame) -> DataFrame:
    """Least-squares line of resid on theoretical, and their correlation."""
    return points.agg(
        F.regr_slope("resid", "theoretical").alias("slope"),
        F.regr_intercept("resid", "theoretical").alias("intercept"),
        F.corr("theoretical", "resid").alias("r"),
    )


def residual_shape(wide: DataFrame, coefficients: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Skewness and excess kurtosis of each full model's residuals, raw and less each subject's mean.

    ``wide`` is the wide cohort with percentages and ``coefficients`` the
    table of the fitted models (population, term, coef).  Moments have
    divisor n; both are NULL where the residuals do not vary.  All models
    share one pass over the rows.
    """
    coef = {(r["population"], r["term"]): r["coef"] or 0.0 for r in coefficients.where(~F.col("term").startswith("project_")).collect()}
    effects = coefficients.where(F.col("term").startswith("project_")).groupBy(F.expr("substr(term, 9)").alias("project_id")).agg(
        *(F.max(F.when(F.col("population") == p, F.col("coef"))).alias(f"_{p}") for p in panel)
    )
    time = F.col("time").cast("double")
    values = {"intercept": F.lit(1.0), "response_yes": response_yes(), "time": time, "response_yes_time": response_yes() * time, "age": F.col("age").cast("double")}
    values |= {t: (F.col("sex") == t[4:]).cast("double") for _, t in coef if t.startswith("sex_")}
    rows = wide.where(F.col(f"{panel[0]}_pct").isNotNull() & F.col("sex").isNotNull() & F.col("age").isNotNull()).join(effects, "project_id", "left")
    fitted = {p: sum((F.lit(coef.get((p, t), 0.0)) * x for t, x in values.items()), F.coalesce(f"_{p}", F.lit(0.0))) for p in panel}
    rows = rows.select("subject_id", *((F.col(f"{p}_pct") - fitted[p]).alias(p) for p in panel))
    subject = Window.partitionBy("subject_id")
    rows = rows.select(*panel, *((F.col(p) - F.avg(p).over(subject)).alias(f"{p}_centered") for p in panel))
    shape = rows.agg(*(F.array(*(f(f"{p}{end}") for end in ("", "_centered") for f in (F.skewness, F.kurtosis))).alias(p) for p in panel))
    names = ("skew", "kurtosis", "centered_skew", "centered_kurtosis")
    return shape.unpivot([], list(panel), "population", "_s").select("population", *(F.col("_s")[i].alias(c) for i, c in enumerate(names)))
