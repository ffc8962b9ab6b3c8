"""False-discovery-rate control (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def bh_adjust(df: DataFrame, p_col: str = "p_value", family_cols: Sequence[str] = (), alpha: float = 0.05) -> DataFrame:
    """Add ``p_adj`` and ``significant`` (p_adj < alpha) within each family.

    Rows with a NULL p-value are left out of the family.  With p(1) ≤ … ≤
    p(m), p_adj(k) = min over j ≥ k of p(j)·m / j, capped at 1; equal
    p-values get equal adjusted values.  A family is one model run's
    tests (a few per population), so each family is ranked in one window.
    """
    fam = list(family_cols)
    base = Window.partitionBy(*fam) if fam else Window.partitionBy(F.lit(0))
    kept = df.where(F.col(p_col).isNotNull())
    ranked = kept.withColumn("_j", F.row_number().over(base.orderBy(F.col(p_col).asc()))).withColumn(
        "_m", F.count(F.lit(1)).over(base)
    )
    scaled = F.col(p_col) * F.col("_m") / F.col("_j")
    suffix = base.orderBy(F.col("_j").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = ranked.withColumn("p_adj", F.least(F.min(scaled).over(suffix), F.lit(1.0)))
    return out.withColumn("significant", F.col("p_adj") < F.lit(alpha)).drop("_j", "_m")
