"""Cohort, frequency and summary queries over a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import boxplot, cohort, frequencies, markers, ordering, summaries
from cohortspark.schema import BASELINE, PANEL, STUDY, Cohort
from cohortspark.sources.tables import read_store


def _store(spark: SparkSession, root: str):
    return read_store(spark, root)


def raw_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return cohort.raw_counts(t.samples, t.cell_counts)


def cohort_wide(spark: SparkSession, root: str, study: Cohort = STUDY) -> DataFrame:
    t = _store(spark, root)
    return cohort.cohort_wide(t.subjects, t.conditions, t.treatments, t.samples, t.cell_counts, study)


def baseline_samples(spark: SparkSession, root: str, subset: Cohort = BASELINE) -> DataFrame:
    t = _store(spark, root)
    return cohort.baseline_samples(t.subjects, t.conditions, t.treatments, t.samples, subset)


def cohort_roster(spark: SparkSession, root: str, study: Cohort = STUDY) -> DataFrame:
    t = _store(spark, root)
    return cohort.cohort_roster(t.subjects, t.conditions, t.treatments, t.samples, study)


def subject_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return cohort.subject_profile(t.subjects, t.conditions, t.treatments)


def wide_percentages(spark: SparkSession, root: str, study: Cohort = STUDY) -> DataFrame:
    return frequencies.wide_percentages(cohort_wide(spark, root, study), study.panel)


def unpivot_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return frequencies.unpivot_counts(t.samples, t.cell_counts)


def cell_frequencies(spark: SparkSession, root: str, panel: tuple[str, ...] = PANEL) -> DataFrame:
    t = _store(spark, root)
    return frequencies.cell_frequencies(t.samples, t.cell_counts, panel)


def cohort_percentages(spark: SparkSession, root: str, study: Cohort = STUDY) -> DataFrame:
    return frequencies.cohort_percentages(cohort_wide(spark, root, study), study.panel)


def frequency_closure(spark: SparkSession, root: str) -> DataFrame:
    return frequencies.frequency_closure(cell_frequencies(spark, root))


def density_histogram(spark: SparkSession, root: str, width: float = 1.0) -> DataFrame:
    return frequencies.density_histogram(cell_frequencies(spark, root), width)


def baseline_by_project(spark: SparkSession, root: str) -> DataFrame:
    return summaries.baseline_by_project(baseline_samples(spark, root))


def baseline_by_response(spark: SparkSession, root: str) -> DataFrame:
    return summaries.baseline_by_response(baseline_samples(spark, root))


def baseline_by_sex(spark: SparkSession, root: str) -> DataFrame:
    return summaries.baseline_by_sex(baseline_samples(spark, root))


def avg_male_responder_b_cells(spark: SparkSession, root: str, subset: Cohort = BASELINE) -> DataFrame:
    t = _store(spark, root)
    males = Cohort(subset.condition, subset.treatment, subset.sample_type, ("yes",), subset.time, subset.panel)
    rows = cohort.cohort_wide(t.subjects, t.conditions, t.treatments, t.samples, t.cell_counts, males)
    return summaries.mean_count(rows.where(F.col("sex") == "M"), "b_cell", 2, "avg_b_cell")


def distinct_subjects(spark: SparkSession, root: str) -> DataFrame:
    return summaries.distinct_subjects(cohort_wide(spark, root))


def cohort_kpis(spark: SparkSession, root: str) -> DataFrame:
    return summaries.cohort_kpis(cohort_percentages(spark, root))


def median_by_response(spark: SparkSession, root: str) -> DataFrame:
    return summaries.median_by_response(cohort_percentages(spark, root))


def descriptive_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.descriptive_summary(cohort_percentages(spark, root))


def time_trend(spark: SparkSession, root: str) -> DataFrame:
    return summaries.time_trend(cohort_percentages(spark, root))


def trend_series(spark: SparkSession, root: str, population: str = "b_cell") -> DataFrame:
    trend = summaries.time_trend(cohort_percentages(spark, root))
    return (
        trend.where(F.col("population") == F.lit(population))
        .select("response", "time", "mean", "sem", "count")
        .orderBy("response", "time")
    )


def distribution_profile(spark: SparkSession, root: str) -> DataFrame:
    return summaries.distribution_profile(cohort_percentages(spark, root))


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return summaries.cohort_attrition(t.subjects, t.samples, cohort_roster(spark, root))


def time_points(spark: SparkSession, root: str) -> DataFrame:
    return summaries.time_points(cohort_roster(spark, root))


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return summaries.cluster_sizes(cohort_roster(spark, root))


def subgroup_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return summaries.subgroup_counts(t.subjects, t.conditions, t.treatments, t.samples, t.cell_counts)


def project_frequency_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _store(spark, root)
    return summaries.project_frequency_summary(t.subjects, t.samples, t.cell_counts)


def subject_timeline(spark: SparkSession, root: str) -> DataFrame:
    return summaries.subject_timeline(_store(spark, root).samples)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return boxplot.box_stats(cohort_percentages(spark, root))


def box_stats_baseline(spark: SparkSession, root: str) -> DataFrame:
    return boxplot.box_stats(cohort_percentages(spark, root, STUDY.at(0)))


def box_outliers(spark: SparkSession, root: str) -> DataFrame:
    return boxplot.box_outliers(cohort_percentages(spark, root))


def approx_median_by_response(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_median_by_response(cohort_percentages(spark, root))


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_box_stats(cohort_percentages(spark, root))


def preview_head(spark: SparkSession, root: str) -> DataFrame:
    return ordering.preview_head(cell_frequencies(spark, root))


def preview_tail(spark: SparkSession, root: str) -> DataFrame:
    return ordering.preview_tail(cell_frequencies(spark, root))


def browse_frequencies(
    spark: SparkSession, root: str, population: str = "cd4_t_cell", page: int = 2, page_size: int = 15
) -> DataFrame:
    return ordering.browse_frequencies(cell_frequencies(spark, root), population, page, page_size)


def subject_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive visits of each subject, to audit adherence to the visit plan."""
    return summaries.visit_gaps(_store(spark, root).samples)


def change_from_baseline(spark: SparkSession, root: str) -> DataFrame:
    """How far each patient's populations have moved from day 0 at every later visit."""
    return summaries.change_from_baseline(cohort_percentages(spark, root))


def response_markers(spark: SparkSession, root: str) -> DataFrame:
    """How well each population alone tells responders from non-responders at each visit, and its best cutoff."""
    return markers.response_markers(cohort_percentages(spark, root))


def dropout_bias(spark: SparkSession, root: str) -> DataFrame:
    """Whether patients who stop coming differ from those who return, which would bias the repeated-measures models."""
    return markers.dropout_bias(cohort_percentages(spark, root), _store(spark, root).samples)
