"""Relative frequencies: per-sample totals, percentages and the long form.

The wide-to-long step is ``DataFrame.unpivot``, which plans as a single
``Expand`` inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.schema import PANEL


def total_count(panel: tuple[str, ...] = PANEL) -> Column:
    """Row-wise sum of the panel's counts."""
    return reduce(lambda a, b: a + b, [F.col(p) for p in panel])


def percent_of(count: Column, total: Column) -> Column:
    """count / total × 100, in that order; NULL when the total is 0."""
    return F.try_divide(count.cast("double"), total.cast("double")) * F.lit(100.0)


def with_percentages(wide: DataFrame, panel: tuple[str, ...] = PANEL, suffix: str = "_pct") -> DataFrame:
    """Add ``total_count`` and one unrounded ``<population><suffix>`` column per population."""
    out = wide.withColumn("total_count", total_count(panel))
    return out.withColumns({f"{p}{suffix}": percent_of(F.col(p), F.col("total_count")) for p in panel})


def unpivot_panel(
    df: DataFrame,
    ids: list[str],
    value_name: str,
    panel: tuple[str, ...] = PANEL,
    suffix: str = "",
) -> DataFrame:
    """Wide to long: one row per (id columns, population) in panel order."""
    staged = df.select(*ids, *[F.col(f"{p}{suffix}").alias(p) for p in panel])
    return staged.unpivot(ids, list(panel), "population", value_name)


def cell_frequencies(samples: DataFrame, cell_counts: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """The frequency table for every sample with counts.

    Columns: sample, total_count, population, count, percentage (rounded
    half-to-even to 4 decimals; NULL for a zero total).
    """
    wide = samples.select("sample_id").join(cell_counts, "sample_id", "inner")
    wide = wide.withColumn("total_count", total_count(panel))
    long = unpivot_panel(wide.withColumnRenamed("sample_id", "sample"), ["sample", "total_count"], "count", panel)
    return long.select(
        "sample",
        "total_count",
        "population",
        "count",
        F.bround(percent_of(F.col("count"), F.col("total_count")), 4).alias("percentage"),
    )


def unpivot_counts(samples: DataFrame, cell_counts: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Raw counts in long form: sample, subject_id, time, population, count."""
    wide = samples.join(cell_counts, "sample_id", "inner").select(
        F.col("sample_id").alias("sample"),
        "subject_id",
        F.col("time_from_treatment_start").alias("time"),
        *panel,
    )
    return unpivot_panel(wide, ["sample", "subject_id", "time"], "count", panel)


COHORT_IDS = ["sample", "subject_id", "response", "sex", "age", "project_id", "time"]


def wide_percentages(wide: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Cohort in wide form with total_count and unrounded ``<population>_pct`` columns."""
    out = with_percentages(wide, panel)
    return out.select(*COHORT_IDS, "total_count", *[f"{p}_pct" for p in panel])


def cohort_percentages(wide: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """The long cohort frame: cohort ids, population, unrounded percentage."""
    out = with_percentages(wide, panel)
    return unpivot_panel(out, COHORT_IDS, "percentage", panel, suffix="_pct")


def frequency_closure(frequencies: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per sample, the sum of its rounded percentages and whether it is 100 within ``tolerance``."""
    sums = frequencies.groupBy("sample").agg(F.sum("percentage").alias("pct_sum"))
    return sums.withColumn("closes", F.abs(F.col("pct_sum") - F.lit(100.0)) <= F.lit(tolerance))


def density_histogram(frequencies: DataFrame, width: float = 1.0) -> DataFrame:
    """Per population, counts and densities of percentages in bins of ``width``.

    Bin b holds values in [b·w, (b+1)·w); density = count / (n × w) with n
    the population's non-NULL values.  Counting is a partial/final
    aggregation; the per-population total is a window over the small
    binned table.
    """
    from pyspark.sql.window import Window

    binned = (
        frequencies.where(F.col("percentage").isNotNull())
        .withColumn("_bin", F.floor(F.col("percentage") / F.lit(width)))
        .groupBy("population", "_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    n = F.sum("count").over(Window.partitionBy("population"))
    return binned.select(
        "population",
        (F.col("_bin") * F.lit(width)).cast("double").alias("bin_start"),
        (F.col("_bin") * F.lit(width) + F.lit(width)).cast("double").alias("bin_end"),
        "count",
        (F.col("count") / (n * F.lit(width))).alias("density"),
    )
