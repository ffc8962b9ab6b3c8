"""Group summaries of cohorts: counts, central tendency, spread and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.operators.ranking import exact_median, exact_quantiles, ranked
from cohortspark.schema import PANEL


def count_by(df: DataFrame, group_col: str, count_col: str, label: str) -> DataFrame:
    """Non-NULL ``count_col`` values per non-NULL ``group_col`` value."""
    return df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.count(count_col).alias(label))


def distinct_subjects(rows: DataFrame) -> DataFrame:
    """One row per subject with its subject-level attributes and row count."""
    return rows.groupBy("subject_id").agg(
        F.min("response").alias("response"),
        F.min("sex").alias("sex"),
        F.min("age").alias("age"),
        F.min("project_id").alias("project_id"),
        F.count(F.lit(1)).alias("samples"),
    )


def baseline_by_project(baseline: DataFrame) -> DataFrame:
    return count_by(baseline, "project_id", "sample_id", "sample_count")


def _baseline_subjects(baseline: DataFrame) -> DataFrame:
    return baseline.groupBy("subject_id").agg(F.min("response").alias("response"), F.min("sex").alias("sex"))


def baseline_by_response(baseline: DataFrame) -> DataFrame:
    return count_by(_baseline_subjects(baseline), "response", "subject_id", "subject_count")


def baseline_by_sex(baseline: DataFrame) -> DataFrame:
    return count_by(_baseline_subjects(baseline), "sex", "subject_id", "subject_count")


def mean_count(rows: DataFrame, count_col: str = "b_cell", digits: int = 2, out_col: str = "avg_b_cell") -> DataFrame:
    """One row: mean of ``count_col`` rounded half away from zero; NULL if no rows."""
    return rows.agg(F.round(F.avg(F.col(count_col).cast("double")), digits).alias(out_col))


def cohort_kpis(long: DataFrame) -> DataFrame:
    """Distinct subjects, responders, non-responders, samples and projects."""
    per_sample = long.select("sample", "subject_id", "response", "project_id").dropDuplicates()
    return per_sample.agg(
        F.countDistinct("subject_id").alias("subjects"),
        F.countDistinct(F.when(F.col("response") == "yes", F.col("subject_id"))).alias("responders"),
        F.countDistinct(F.when(F.col("response") == "no", F.col("subject_id"))).alias("non_responders"),
        F.countDistinct("sample").alias("samples"),
        F.countDistinct("project_id").alias("projects"),
    )


def _groups(long: DataFrame, group_cols: list[str]) -> DataFrame:
    return long.select(*group_cols).distinct()


def median_by_response(long: DataFrame) -> DataFrame:
    """Exact median percentage per (population, response); NULL when all values are NULL."""
    med = exact_median(long, ["population", "response"], "percentage", "median_pct").drop("n")
    return _groups(long, ["population", "response"]).join(med, ["population", "response"], "left")


def descriptive_summary(long: DataFrame, digits: int = 2) -> DataFrame:
    """Mean, exact median and sample standard deviation per (population, response), rounded."""
    keys = ["population", "response"]
    moments = long.groupBy(*keys).agg(
        F.avg("percentage").alias("_mean"), F.stddev_samp("percentage").alias("_std")
    )
    med = exact_median(long, keys, "percentage", "_median").drop("n")
    out = moments.join(med, keys, "left")
    return out.select(
        *keys,
        F.bround("_mean", digits).alias("mean"),
        F.bround("_median", digits).alias("median"),
        F.bround("_std", digits).alias("std"),
    )


def time_trend(long: DataFrame) -> DataFrame:
    """Count, mean, sample std and standard error per (population, response, time)."""
    g = long.groupBy("population", "response", "time").agg(
        F.avg("percentage").alias("mean"),
        F.stddev_samp("percentage").alias("std"),
        F.count("percentage").alias("count"),
    )
    return g.select(
        "population", "response", "time", "mean", "std", "count",
        (F.col("std") / F.sqrt(F.col("count").cast("double"))).alias("sem"),
    )


def distribution_profile(long: DataFrame) -> DataFrame:
    """Min, max, mean, exact median and bias-adjusted skewness per population."""
    g = long.groupBy("population").agg(
        F.min("percentage").alias("min"),
        F.max("percentage").alias("max"),
        F.avg("percentage").alias("mean"),
        F.count("percentage").alias("_n"),
        F.var_pop("percentage").alias("_m2"),
        F.skewness("percentage").alias("_g1"),
    )
    n = F.col("_n").cast("double")
    adjust = F.sqrt(n * (n - 1)) / (n - 2)
    skew = F.when((F.col("_n") >= 3) & (F.col("_m2") > 0), F.col("_g1") * adjust)
    med = exact_median(long, ["population"], "percentage", "median").drop("n")
    return g.join(med, "population", "left").select("population", "min", "max", "mean", "median", skew.alias("skew"))


def cohort_attrition(subjects: DataFrame, samples: DataFrame, roster: DataFrame) -> DataFrame:
    """Store totals against the cohort's subjects, samples and response groups (one row)."""
    totals = subjects.agg(F.countDistinct("subject_id").alias("subjects_total")).collect()[0]
    n_samples = samples.count()
    kept = roster.agg(
        F.countDistinct("subject_id").alias("cohort_subjects"),
        F.count(F.lit(1)).alias("cohort_samples"),
        F.countDistinct(F.when(F.col("response") == "yes", F.col("subject_id"))).alias("responders"),
        F.countDistinct(F.when(F.col("response") == "no", F.col("subject_id"))).alias("non_responders"),
    )
    return kept.select(
        F.lit(totals["subjects_total"]).cast("long").alias("subjects_total"),
        F.lit(n_samples).cast("long").alias("samples_total"),
        "cohort_subjects", "cohort_samples", "responders", "non_responders",
    )


def time_points(roster: DataFrame) -> DataFrame:
    return roster.groupBy("time").agg(F.count(F.lit(1)).alias("samples"))


def cluster_sizes(roster: DataFrame) -> DataFrame:
    """Subjects per number of distinct time points."""
    per_subject = roster.select("subject_id", "time").distinct().groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("n_time_points")
    )
    return per_subject.groupBy("n_time_points").agg(F.count(F.lit(1)).alias("subject_count"))


def subgroup_counts(
    subjects: DataFrame, conditions: DataFrame, treatments: DataFrame, samples: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Subjects, samples and samples with counts per (condition, treatment, sex, response)."""
    has_counts = cell_counts.select("sample_id").distinct().withColumn("_has", F.lit(1))
    per_subject = (
        samples.select("sample_id", "subject_id")
        .join(has_counts, "sample_id", "left")
        .groupBy("subject_id")
        .agg(F.count(F.lit(1)).alias("_samples"), F.count("_has").alias("_with_counts"))
    )
    named = (
        subjects.join(conditions.select("condition_id", "condition_name"), "condition_id", "left")
        .join(treatments.select("treatment_id", "treatment_name"), "treatment_id", "left")
        .join(per_subject, "subject_id", "left")
    )
    return named.groupBy("condition_name", "treatment_name", "sex", "response").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.coalesce(F.sum("_samples"), F.lit(0)).cast("long").alias("samples"),
        F.coalesce(F.sum("_with_counts"), F.lit(0)).cast("long").alias("samples_with_counts"),
    )


def project_frequency_summary(
    subjects: DataFrame, samples: DataFrame, cell_counts: DataFrame, panel: tuple[str, ...] = PANEL
) -> DataFrame:
    """Per (project, population): samples, mean and exact median percentage.

    Over all samples with counts and a non-zero total.
    """
    from cohortspark.operators.frequencies import percent_of, total_count, unpivot_panel

    wide = (
        samples.select("sample_id", "subject_id")
        .join(cell_counts, "sample_id", "inner")
        .join(subjects.select("subject_id", "project_id"), "subject_id", "inner")
        .withColumn("_total", total_count(panel))
        .where(F.col("_total") != 0)
    )
    wide = wide.withColumns({p: percent_of(F.col(p), F.col("_total")) for p in panel})
    long = unpivot_panel(wide, ["project_id", "sample_id"], "pct", panel)
    keys = ["project_id", "population"]
    g = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("samples"), F.avg("pct").alias("mean_pct"))
    med = exact_median(long, keys, "pct", "median_pct").drop("n")
    return g.join(med, keys, "left")


def subject_timeline(samples: DataFrame) -> DataFrame:
    """Every sample with its 1-based visit index within its subject (time, then sample id)."""
    base = samples.select(
        "subject_id", "sample_id", F.col("time_from_treatment_start").alias("time"), "sample_type"
    )
    r = ranked(base, ["subject_id"], ["time", "sample_id"], rank_col="visit_index")
    return r.select("subject_id", "sample_id", "time", "sample_type", "visit_index")


def approx_median_by_response(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per (population, response) from a mergeable quantile sketch.

    Rank error is at most n / ``accuracy``.
    """
    return long.groupBy("population", "response").agg(
        F.count("percentage").alias("n"),
        F.percentile_approx("percentage", 0.5, accuracy).alias("median_approx"),
    )


def approx_box_stats(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per (population, response); rank error at most n / ``accuracy``."""
    g = long.groupBy("population", "response").agg(
        F.count("percentage").alias("n"),
        F.percentile_approx("percentage", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return g.select("population", "response", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


__all__ = [
    "count_by", "distinct_subjects", "baseline_by_project", "baseline_by_response", "baseline_by_sex",
    "mean_count", "cohort_kpis", "median_by_response", "descriptive_summary", "time_trend",
    "distribution_profile", "cohort_attrition", "time_points", "cluster_sizes", "subgroup_counts",
    "project_frequency_summary", "subject_timeline", "approx_median_by_response", "approx_box_stats",
    "exact_quantiles",
]


def visit_gaps(samples: DataFrame) -> DataFrame:
    """One row per subject and visit day with the day before it and the gap; both NULL at the first visit."""
    day = F.col("visit_day")
    visits = samples.select("subject_id", F.col("time_from_treatment_start").alias("visit_day")).distinct()
    before = F.lag(day).over(Window.partitionBy("subject_id").orderBy(day))
    return visits.withColumn("previous_day", before).withColumn("gap_days", day - F.col("previous_day"))


def change_from_baseline(long: DataFrame) -> DataFrame:
    """Mean percentage per subject, population and day after 0, against the subject's own mean at day 0."""
    values = (
        long.where(F.col("percentage").isNotNull())
        .groupBy("subject_id", "response", "population", "time").agg(F.avg("percentage").alias("value"))
    )
    start = F.max(F.when(F.col("time") == 0, F.col("value"))).over(Window.partitionBy("subject_id", "population"))
    return values.withColumn("baseline", start).where("time > 0").select(
        "subject_id", "response", "population", "time", "baseline", "value", (F.col("value") - F.col("baseline")).alias("change")
    )
