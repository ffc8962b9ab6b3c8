"""The responder model's design: response × time, sex, age and project terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.operators.gee import Design, Term


def response_yes():
    return F.when(F.col("response") == "yes", F.lit(1.0)).otherwise(F.lit(0.0))


def sex_levels(long: DataFrame) -> list[str]:
    """Distinct sex values of the rows (a handful, by the store's CHECK rule)."""
    return sorted(r[0] for r in long.where(F.col("sex").isNotNull()).select("sex").distinct().collect())


def responder_design(
    long: DataFrame,
    time_col: str = "time",
    center: float = 0.0,
    covariates: bool = True,
    project: bool = True,
) -> Design:
    """percentage ~ response × time (+ sex + age + project).

    Time may be centred (``time − center``).  Sex and project enter as
    indicators against their first level in byte order within each fitted
    group; rows missing sex or age are dropped when covariates are used.
    """
    t = F.col(time_col).cast("double") - F.lit(float(center))
    resp = response_yes()
    terms = [
        Term("intercept", F.lit(1.0)),
        Term("response_yes", resp),
        Term("time", t),
        Term("response_yes_time", resp * t),
    ]
    required: tuple[str, ...] = ()
    if covariates:
        terms += [
            Term(f"sex_{lv}", F.when(F.col("sex") == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)), family="sex", level=lv)
            for lv in sex_levels(long)
        ]
        terms.append(Term("age", F.col("age").cast("double")))
        required = ("sex", "age")
    return Design(
        response="percentage",
        terms=tuple(terms),
        required=required,
        factor="project_id" if (covariates and project) else None,
        factor_prefix="project_",
    )


def slope_terms(rows: DataFrame) -> dict[str, Column]:
    """The full design without intercept and project indicators, for models that eliminate these."""
    terms = responder_design(rows, project=False).terms[1:]
    first = min((t.level for t in terms if t.family == "sex"), default=None)
    return {t.name: t.expr for t in terms if t.family != "sex" or t.level != first}


def reduced_design() -> Design:
    """percentage ~ response."""
    return Design(response="percentage", terms=(Term("intercept", F.lit(1.0)), Term("response_yes", response_yes())))


def design_matrix(long: DataFrame) -> DataFrame:
    """The full design in sparse long form: population, sample, term, value (non-zero only).

    Indicator levels are taken per population from its kept rows; the first
    level in byte order is the reference and gets no column.
    """
    kept = long.where(F.col("percentage").isNotNull() & F.col("sex").isNotNull() & F.col("age").isNotNull())
    # One row per population: its reference levels.
    firsts = kept.groupBy("population").agg(F.min("sex").alias("_sex0"), F.min("project_id").alias("_proj0"))
    t = kept.join(F.broadcast(firsts), "population", "inner")
    resp = response_yes()
    time = F.col("time").cast("double")
    def entry(name, value):
        return F.struct(name.alias("term"), value.cast("double").alias("value"))

    entries = F.array(
        entry(F.lit("intercept"), F.lit(1.0)),
        entry(F.lit("response_yes"), resp),
        entry(F.lit("time"), time),
        entry(F.lit("response_yes_time"), resp * time),
        entry(F.concat(F.lit("sex_"), F.col("sex")), F.when(F.col("sex") != F.col("_sex0"), 1.0).otherwise(0.0)),
        entry(F.concat(F.lit("project_"), F.col("project_id")), F.when(F.col("project_id") != F.col("_proj0"), 1.0).otherwise(0.0)),
        entry(F.lit("age"), F.col("age")),
    )
    out = t.select("population", "sample", F.inline(entries))
    return out.where(F.col("value") != 0).select("population", "sample", "term", "value")
