"""Cohort selection: joins from the store's foreign keys to its primary keys.

All joins are inner equi-joins.  Dictionary filters (condition and treatment
by exact name) become semi-joins against the matching ids, so a repeated
dictionary row can never duplicate a subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.schema import PANEL, Cohort


def _ids_named(dictionary: DataFrame, id_col: str, name_col: str, name: str) -> DataFrame:
    # At most the rows carrying this exact name: a dictionary of unique names.
    return F.broadcast(dictionary.where(F.col(name_col) == F.lit(name)).select(id_col).distinct())


def cohort_subjects(subjects: DataFrame, conditions: DataFrame, treatments: DataFrame, cohort: Cohort) -> DataFrame:
    """Stored subjects on the cohort's condition and treatment (names exact)."""
    subs = subjects.join(
        _ids_named(conditions, "condition_id", "condition_name", cohort.condition), "condition_id", "left_semi"
    ).join(_ids_named(treatments, "treatment_id", "treatment_name", cohort.treatment), "treatment_id", "left_semi")
    if cohort.responses is not None:
        subs = subs.where(F.col("response").isin(*cohort.responses))
    return subs


def cohort_sample_rows(
    subjects: DataFrame,
    conditions: DataFrame,
    treatments: DataFrame,
    samples: DataFrame,
    cohort: Cohort,
) -> DataFrame:
    """Cohort samples with their subject's attributes (no counts required).

    Columns: sample_id, subject_id, sample_type, time_from_treatment_start,
    project_id, age, sex, response.
    """
    smp = samples.where(F.col("sample_type") == F.lit(cohort.sample_type))
    if cohort.time is not None:
        smp = smp.where(F.col("time_from_treatment_start") == F.lit(cohort.time))
    subs = cohort_subjects(subjects, conditions, treatments, cohort).select(
        "subject_id", "project_id", "age", "sex", "response"
    )
    return smp.join(subs, "subject_id", "inner")


def cohort_wide(
    subjects: DataFrame,
    conditions: DataFrame,
    treatments: DataFrame,
    samples: DataFrame,
    cell_counts: DataFrame,
    cohort: Cohort,
) -> DataFrame:
    """Cohort samples that have counts, one row each, in wide form.

    Columns: sample, subject_id, response, sex, age, project_id, time and the
    panel's counts.
    """
    rows = cohort_sample_rows(subjects, conditions, treatments, samples, cohort)
    joined = rows.join(cell_counts, "sample_id", "inner")
    return joined.select(
        F.col("sample_id").alias("sample"),
        "subject_id",
        "response",
        "sex",
        "age",
        "project_id",
        F.col("time_from_treatment_start").alias("time"),
        *cohort.panel,
    )


def baseline_samples(
    subjects: DataFrame, conditions: DataFrame, treatments: DataFrame, samples: DataFrame, cohort: Cohort
) -> DataFrame:
    """Samples of a cohort slice without a counts join: subject_id, project_id, response, sex, sample_id."""
    rows = cohort_sample_rows(subjects, conditions, treatments, samples, cohort)
    return rows.select("subject_id", "project_id", "response", "sex", "sample_id")


def cohort_roster(
    subjects: DataFrame, conditions: DataFrame, treatments: DataFrame, samples: DataFrame, cohort: Cohort
) -> DataFrame:
    """Cohort membership without counts: subject_id, response, sample_id, time."""
    rows = cohort_sample_rows(subjects, conditions, treatments, samples, cohort)
    return rows.select(
        "subject_id", "response", "sample_id", F.col("time_from_treatment_start").alias("time")
    )


def subject_profile(subjects: DataFrame, conditions: DataFrame, treatments: DataFrame) -> DataFrame:
    """Every stored subject with condition and treatment names decoded.

    The dictionaries are small fixed tables; adaptive execution broadcasts
    them at run time when their measured size allows.
    """
    cond = conditions.select("condition_id", "condition_name")
    treat = treatments.select("treatment_id", "treatment_name")
    return (
        subjects.join(cond, "condition_id", "left")
        .join(treat, "treatment_id", "left")
        .select("subject_id", "project_id", "condition_name", "treatment_name", "age", "sex", "response")
    )


def raw_counts(samples: DataFrame, cell_counts: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Stored samples joined to their counts; samples without counts drop out."""
    return samples.join(cell_counts, "sample_id", "inner").select(
        F.col("sample_id").alias("sample"),
        "subject_id",
        "sample_type",
        "time_from_treatment_start",
        *panel,
    )
