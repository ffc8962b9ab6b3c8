"""Groups of patients with similar baseline profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.schema import PANEL

STARTS = 12
MAX_STEPS = 300


def subtypes(profiles: DataFrame, features: tuple[str, ...] = PANEL, groups: int = 4) -> DataFrame:
    """``profiles`` with ``subtype``, a number from 1 (the largest group) to ``groups``.

    Features are standardised by their mean and deviation (divisor n); a
    constant one counts as 0.  K-means runs from ``STARTS`` starting points,
    and the run with the least sum of squared distances wins.  With fewer
    distinct profiles than groups, each is a group.  ``profiles`` is read many
    times, so pass a written or checkpointed table.
    """
    stats = profiles.agg(*(f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("dev", F.stddev_pop), ("low", F.min), ("high", F.max)))).first()
    scaled = [(F.col(c) - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] and stats[f"low_{c}"] < stats[f"high_{c}"] else F.lit(0.0) for c in features]
    rows = profiles.withColumn("_z", F.array(*scaled))
    if rows.select("_z").distinct().limit(groups + 1).count() <= groups:
        found = rows.withColumn("_group", F.xxhash64("_z"))
    else:
        rows = rows.withColumn("_v", array_to_vector("_z"))
        points = rows.select("_v").persist()
        runs = (KMeans(featuresCol="_v", predictionCol="_group", k=groups, maxIter=MAX_STEPS, tol=1e-9, seed=n).fit(points) for n in range(STARTS))
        best = min(runs, key=lambda model: model.summary.trainingCost)
        points.unpersist()
        found = best.transform(rows)
    sizes = found.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    numbered = sizes.select("_group", F.row_number().over(Window.orderBy(F.desc("_size"), "_group")).cast("long").alias("subtype"))  # ``groups`` rows
    return found.join(F.broadcast(numbered), "_group").select(*profiles.columns, "subtype")


def subtype_table(typed: DataFrame, features: tuple[str, ...] = PANEL) -> DataFrame:
    """Each subtype's size, share of responders and centre in the features' own units."""
    return typed.groupBy("subtype").agg(
        F.count(F.lit(1)).alias("subjects"), F.avg((F.col("response") == "yes").cast("double")).alias("responders"), *(F.avg(c).alias(c) for c in features)
    )
