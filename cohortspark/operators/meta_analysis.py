"""Random-effects pooling of one effect that many projects estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.stats import normal_p


def pooled_effects(effects: DataFrame, expected: DataFrame) -> DataFrame:
    """Pool the ``effects`` (keys, coef, se) of each key into one estimate, by the method of DerSimonian and Laird.

    ``expected`` lists the keys to report.  Returns for each: projects (their
    number), coef, se and p_value of the pooled effect, ``q`` (weighted squared
    distances from the common mean), ``tau2`` (variance between projects) and
    ``i2`` (share of variation that chance does not explain).  Without
    projects these are NULL.  Estimates without a positive error are left out.
    """
    keys = expected.columns
    used = effects.where("coef IS NOT NULL AND se > 0").select(*keys, "coef", "se", F.expr("1 / (se * se)").alias("w"))
    fixed = used.groupBy(*keys).agg(F.count(F.lit(1)).alias("projects"), F.sum("w").alias("sw"), F.sum(F.expr("w * w")).alias("sw2"), F.expr("sum(w * coef) / sum(w)").alias("mean"))
    spread = used.join(fixed, keys).groupBy(*keys, "projects", "sw", "sw2").agg(F.sum(F.expr("w * pow(coef - mean, 2)")).alias("q"))
    spread = spread.select(
        *keys, "projects", F.expr("if(projects = 1, 0D, q)").alias("q"),
        F.expr("if(projects = 1, 0D, greatest(0D, (q - projects + 1) / (sw - sw2 / sw)))").alias("tau2"),
    )
    pooled = used.join(spread, keys).withColumn("v", F.expr("1 / (se * se + tau2)")).groupBy(*keys, "projects", "q", "tau2").agg(
        F.expr("sum(v * coef) / sum(v)").alias("coef"), F.expr("1 / sqrt(sum(v))").alias("se")
    )
    return expected.join(pooled, keys, "left").select(
        *keys, F.coalesce("projects", F.lit(0)).cast("long").alias("projects"), "coef", "se", normal_p(F.col("coef") / F.col("se")).alias("p_value"), "q", "tau2",
        F.expr("CASE WHEN q = 0 THEN 0D WHEN q > 0 THEN greatest(0D, 1 - (projects - 1) / q) END").alias("i2"),
    )
