"""Exact ranks and quantiles without putting a whole group into one task.

A window ``row_number() over (partition by g order by x)`` sends every row of
a group to one task, so a group holding a third of the data becomes a third
of the job on one core.  ``ranked`` instead range-partitions on
``(group, order, tiebreak)``: a hot group is split over many partitions.
Each row's position within its partition comes from
``monotonically_increasing_id`` after a within-partition sort; a small table
of per-(partition, group) counts then gives every group's offset in every
partition, and one join adds the exact rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.session import checkpoint_root

_SKETCH_ACCURACY = 10_000  # a sketch's ranks are right within n / accuracy
_BRACKET = 5 / _SKETCH_ACCURACY
_FEW = 2 * _SKETCH_ACCURACY
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    if not cols:
        raise ValueError("join needs at least one key")
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, how)
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in cols])


def ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "_rank",
    size_col: str = "_n",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based rank of each row within its group, and the group size.

    Ranks follow ascending ``order_cols`` (NULLs first, as Spark sorts);
    give a unique tiebreak as the last order column for a deterministic
    order.  The range-partitioned input is checkpointed to the session's
    checkpoint folder, so both passes see the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [*group_cols, *order_cols]
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_mid", F.monotonically_increasing_id())
        .withColumn("_rk_pid", F.shiftright("_rk_mid", _LOCAL_BITS))
        .withColumn("_rk_loc", F.col("_rk_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_rk_mid")
        .checkpoint(eager=True)
    )
    parts = staged.groupBy("_rk_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_rk_cnt"), F.min("_rk_loc").alias("_rk_first")
    )
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    parts = parts.withColumn(
        "_rk_start",
        F.coalesce(
            F.sum("_rk_cnt").over(by_group.orderBy("_rk_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).withColumn(size_col, F.sum("_rk_cnt").over(by_group))
    out = _null_safe_join(staged, parts, ["_rk_pid", *group_cols])
    out = out.withColumn(rank_col, (F.col("_rk_start") + F.col("_rk_loc") - F.col("_rk_first") + 1).cast("long"))
    return out.drop("_rk_pid", "_rk_loc", "_rk_cnt", "_rk_first", "_rk_start")


def _rank_position(n: Column, p: float, rule: str) -> Column:
    if rule == "linear":
        # Interpolation between order statistics: h = (n − 1)·p + 1.
        return (n - 1) * F.lit(p) + 1
    if rule == "box":
        # Box-plot quartiles: h = n·p + 0.5, clamped to 1..n.
        return F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
    raise ValueError(f"unknown quantile rule {rule!r}")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    rule: str = "linear",
    n_col: str = "n",
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, interpolating between ranks.

    ``rule='linear'`` interpolates at 1-based rank (n − 1)p + 1, so p = 0.5 is
    the median (mean of the two middle values for even n).  ``rule='box'``
    uses rank n·p + 0.5 clamped to 1..n.  NULL values are ignored.  Returns
    one row per group that has at least one non-NULL value: the group
    columns, ``n_col`` and one column per entry of ``probs``.

    Nothing is sorted as a whole.  A quantile sketch first gives each
    quantile a lower and an upper bound; a second pass counts the values
    below and orders only those between the bounds, about a thousandth.
    """
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, "_all"]
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.lit(0).alias("_all"), F.col(value_col).cast("double").alias("_x")).checkpoint()
    around = [min(1.0, max(0.0, p + side * _BRACKET)) for p in probs.values() for side in (-1, 1)]
    bounds = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_x", around, _SKETCH_ACCURACY).alias("_bounds"))
    # In a group of few values a bound could miss the next rank, so all its values count as near.
    whole = F.array(F.lit(float("-inf")), F.lit(float("inf")))
    within = F.array(*(F.when(F.col("_n") < _FEW, whole).otherwise(F.slice("_bounds", 2 * i + 1, 2)) for i in range(len(probs))))
    near = _null_safe_join(vals, bounds, keys).select(
        *keys, "_n", "_x", F.posexplode(within).alias("_i", "_b")
    )
    # Values below the lower bound count as one NULL value, which sorts first.
    near = near.where(F.col("_x") <= F.col("_b")[1]).withColumn("_x", F.when(F.col("_x") >= F.col("_b")[0], F.col("_x")))
    near = near.groupBy(*keys, "_n", "_i", "_x").agg(F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "_i").orderBy("_x"))
    near = near.withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_count") + 1)

    cols, aggs = [*group_cols, F.col("_n").alias(n_col)], []
    for i, (name, p) in enumerate(probs.items()):
        h = _rank_position(F.col("_n"), p, rule)
        for end, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            aggs.append(F.max(F.when((F.col("_i") == i) & rank.between(F.col("_first"), F.col("_last")), F.col("_x"))).alias(f"_{name}_{end}"))
        found = lambda end, name=name: F.coalesce(f"_{name}_{end}", F.raise_error(F.lit(f"the sketch missed quantile {name}")).cast("double"))
        frac = h - F.floor(h)
        cols.append(F.when(frac == 0, found("lo")).otherwise(found("lo") + frac * (found("hi") - found("lo"))).alias(name))
    return near.groupBy(*keys, "_n").agg(*aggs).select(*cols)


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts)."""
    return exact_quantiles(df, group_cols, value_col, {out_col: 0.5}, rule="linear")
