"""Report jobs: each computes a family of tables over one shared cohort and writes them.

A job materialises its cohort once (a checkpoint in the session's shared
checkpoint folder), derives every table from it, writes each table as
Parquet under ``out_dir`` and returns its headline table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import boxplot, cohort, diagnostics, frequencies, summaries
from cohortspark.plans import model_queries as mq
from cohortspark.schema import BASELINE, STUDY, Cohort
from cohortspark.session import checkpoint_root, scratch_path
from cohortspark.sources.tables import read_store


def _write(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    counts = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        counts[name] = df.sparkSession.read.parquet(f"{out_dir}/{name}").count()
    return counts


def _written(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count bigint")


def _study_long(spark: SparkSession, root: str, study: Cohort = STUDY) -> DataFrame:
    checkpoint_root(spark)
    t = read_store(spark, root)
    wide = cohort.cohort_wide(t.subjects, t.conditions, t.treatments, t.samples, t.cell_counts, study)
    return frequencies.cohort_percentages(wide, study.panel).checkpoint(eager=True)


def frequency_report(spark: SparkSession, root: str, out_dir: str | None = None, width: float = 1.0) -> DataFrame:
    """Frequency table of every sample with counts, its density histogram and its row count."""
    out_dir = out_dir or scratch_path(spark, "frequency-report")
    t = read_store(spark, root)
    freq = frequencies.cell_frequencies(t.samples, t.cell_counts).checkpoint(eager=True)
    counts = _write({"frequencies": freq, "density_histogram": frequencies.density_histogram(freq, width)}, out_dir)
    _write({"row_count": _written(spark, {"frequencies": counts["frequencies"]})}, out_dir)
    return spark.read.parquet(f"{out_dir}/frequencies")


def responder_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Statistics table, descriptive summary, findings, effect directions and box plots of the study cohort."""
    out_dir = out_dir or scratch_path(spark, "responder-report")
    long = _study_long(spark, root)
    res = mq.full_fit(long, "exchangeable")
    stats = mq.responder_comparison_table(mq.key_terms_table(spark, res)).checkpoint(eager=True)
    _write(
        {
            "statistics": stats,
            "descriptive_summary": summaries.descriptive_summary(long),
            "significant_findings": mq.significant_findings_table(stats),
            "effect_direction": mq.effect_direction_table(stats),
            "box_stats": boxplot.box_stats(long),
        },
        out_dir,
    )
    order = F.array_position(F.array(*[F.lit(p) for p in STUDY.panel]), F.col("population"))
    return spark.read.parquet(f"{out_dir}/statistics").orderBy(order)


def baseline_report(spark: SparkSession, root: str, out_dir: str | None = None, subset: Cohort = BASELINE) -> DataFrame:
    """Baseline samples per project, subjects per response and sex, and mean B cells of male responders."""
    t = read_store(spark, root)
    base = cohort.baseline_samples(t.subjects, t.conditions, t.treatments, t.samples, subset).checkpoint(eager=True)
    males = cohort.cohort_wide(
        t.subjects, t.conditions, t.treatments, t.samples, t.cell_counts,
        Cohort(subset.condition, subset.treatment, subset.sample_type, ("yes",), subset.time, subset.panel),
    ).where(F.col("sex") == "M")
    parts = [
        summaries.baseline_by_project(base).select(F.lit("by_project").alias("summary"), F.col("project_id").alias("group_value"), F.col("sample_count").cast("double").alias("value")),
        summaries.baseline_by_response(base).select(F.lit("by_response").alias("summary"), F.col("response").alias("group_value"), F.col("subject_count").cast("double").alias("value")),
        summaries.baseline_by_sex(base).select(F.lit("by_sex").alias("summary"), F.col("sex").alias("group_value"), F.col("subject_count").cast("double").alias("value")),
        summaries.mean_count(males).select(F.lit("avg_b_cell").alias("summary"), F.lit(None).cast("string").alias("group_value"), F.col("avg_b_cell").alias("value")),
    ]
    report = reduce(DataFrame.unionByName, parts)
    if out_dir:
        _write({"baseline_summary": report}, out_dir)
        return spark.read.parquet(f"{out_dir}/baseline_summary")
    return report


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every table behind the cohort dashboard, from one shared cohort; returns what was written."""
    out_dir = out_dir or scratch_path(spark, "dashboard")
    t = read_store(spark, root)
    long = _study_long(spark, root)
    freq = frequencies.cell_frequencies(t.samples, t.cell_counts)
    res = mq.full_fit(long, "exchangeable")
    stats = mq.responder_comparison_table(mq.key_terms_table(spark, res))
    base = cohort.baseline_samples(t.subjects, t.conditions, t.treatments, t.samples, BASELINE)
    tables = {
        "kpis": summaries.cohort_kpis(long),
        "overview_median": summaries.median_by_response(long),
        "time_trend": summaries.time_trend(long),
        "statistics_display": mq.stats_display_table(stats),
        "box_stats": boxplot.box_stats(long),
        "box_stats_baseline": boxplot.box_stats(long.where(F.col("time") == 0)),
        "frequencies": freq,
        "density_histogram": frequencies.density_histogram(freq),
        "baseline_by_project": summaries.baseline_by_project(base),
        "baseline_by_response": summaries.baseline_by_response(base),
        "baseline_by_sex": summaries.baseline_by_sex(base),
    }
    return _written(spark, _write(tables, out_dir))


def model_diagnostics_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Attrition, distributions, structure comparison, residuals, Q-Q data and centred-time robustness."""
    out_dir = out_dir or scratch_path(spark, "diagnostics")
    t = read_store(spark, root)
    long = _study_long(spark, root)
    roster = cohort.cohort_roster(t.subjects, t.conditions, t.treatments, t.samples, STUDY)
    resid = mq.residuals_table(long).checkpoint(eager=True)
    points = diagnostics.qq_points(resid)
    tables = {
        "cohort_attrition": summaries.cohort_attrition(t.subjects, t.samples, roster),
        "time_points": summaries.time_points(roster),
        "cluster_sizes": summaries.cluster_sizes(roster),
        "distribution_profile": summaries.distribution_profile(long),
        "structure_comparison": mq.structure_comparison_table(spark, long),
        "working_correlation": mq.working_correlation_table(spark, long),
        "residuals": resid,
        "qq_points": points,
        "qq_line": diagnostics.qq_line(points),
        "centered_robustness": mq.centered_robustness_table(spark, long),
    }
    return _written(spark, _write(tables, out_dir))
