"""Box-plot statistics as tables: quartiles, whiskers, fences and outliers.

Quartiles interpolate linearly at 1-based rank n·p + 0.5 (clamped to 1..n)
over each group's sorted non-NULL values.  Whiskers end at the most extreme
values inside the fences q1 − 1.5·IQR and q3 + 1.5·IQR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.ranking import exact_quantiles

WHISKER = 1.5


def box_fences(long: DataFrame, group_cols: Sequence[str], value_col: str = "percentage") -> DataFrame:
    """Per group with values: n, q1, median, q3 and both fences."""
    q = exact_quantiles(long, group_cols, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, rule="box")
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_low", F.col("q1") - F.lit(WHISKER) * iqr).withColumn("_high", F.col("q3") + F.lit(WHISKER) * iqr)


def box_stats(long: DataFrame, group_cols: Sequence[str] = ("population", "response"), value_col: str = "percentage") -> DataFrame:
    """One row per group present: n, q1, median, q3, whiskers and outlier count.

    The fence table has one row per group and is broadcast back to the rows
    for the whisker pass; groups here are a panel population by response.
    """
    keys = list(group_cols)
    fences = box_fences(long, keys, value_col)
    x = F.col(value_col)
    tagged = long.where(x.isNotNull()).join(F.broadcast(fences.select(*keys, "_low", "_high")), keys, "inner")
    inside = (x >= F.col("_low")) & (x <= F.col("_high"))
    ends = tagged.groupBy(*keys).agg(
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.count(F.when(~inside, F.lit(1))).alias("n_outliers"),
    )
    groups = long.select(*keys).distinct()
    out = groups.join(fences, keys, "left").join(ends, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "q1", "median", "q3", "whisker_low", "whisker_high",
        F.when(F.col("n").isNotNull(), F.coalesce(F.col("n_outliers"), F.lit(0))).otherwise(F.lit(None)).cast("long").alias("n_outliers"),
    )


def box_outliers(
    long: DataFrame,
    group_cols: Sequence[str] = ("population", "response"),
    value_col: str = "percentage",
    extra_cols: Sequence[str] = ("sample", "time"),
) -> DataFrame:
    """Every row outside its group's fences, with side 'low' or 'high'."""
    keys = list(group_cols)
    fences = box_fences(long, keys, value_col).select(*keys, "_low", "_high")
    x = F.col(value_col)
    tagged = long.where(x.isNotNull()).join(F.broadcast(fences), keys, "inner")
    side = F.when(x < F.col("_low"), F.lit("low")).when(x > F.col("_high"), F.lit("high"))
    out = tagged.withColumn("side", side).where(F.col("side").isNotNull())
    return out.select(extra_cols[0], *keys, *extra_cols[1:], value_col, "side")
