"""Audits of the store and the feed: keys, references, copies and conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.parse import blank_to_null, null_to_blank, parse_int
from cohortspark.operators.ingest import counted_copies
from cohortspark.schema import PANEL


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, every row counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def key_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, distinct non-NULL keys, keys on more than one row and NULL keys."""
    per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count("_k").alias("distinct_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_rows") > 1), F.lit(1))).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_keys"),
    )


STORE_KEY_COLUMNS = (
    ("projects", "project_id"),
    ("conditions", "condition_id"),
    ("conditions", "condition_name"),
    ("treatments", "treatment_id"),
    ("treatments", "treatment_name"),
    ("subjects", "subject_id"),
    ("samples", "sample_id"),
    ("cell_counts", "sample_id"),
    ("cell_count_feed", "sample"),
)


def key_uniqueness(tables: dict[str, DataFrame], keys=STORE_KEY_COLUMNS) -> DataFrame:
    return reduce(DataFrame.unionByName, [key_profile(tables[t], t, k) for t, k in keys])


def _orphans(child: DataFrame, child_table: str, child_key: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    parents = parent.select(F.col(parent_key).alias(fk)).distinct()
    missing = child.select(child_key, fk).join(parents, fk, "left_anti")
    return missing.select(
        F.lit(child_table).alias("child_table"),
        F.col(child_key).alias("child_key"),
        F.lit(fk).alias("fk_column"),
        F.col(fk).cast("string").alias("fk_value"),
    )


def foreign_key_orphans(t: dict[str, DataFrame]) -> DataFrame:
    """Every stored row whose referenced parent row does not exist."""
    return reduce(
        DataFrame.unionByName,
        [
            _orphans(t["subjects"], "subjects", "subject_id", "project_id", t["projects"], "project_id"),
            _orphans(t["subjects"], "subjects", "subject_id", "condition_id", t["conditions"], "condition_id"),
            _orphans(t["subjects"], "subjects", "subject_id", "treatment_id", t["treatments"], "treatment_id"),
            _orphans(t["samples"], "samples", "sample_id", "subject_id", t["subjects"], "subject_id"),
            _orphans(t["cell_counts"], "cell_counts", "sample_id", "sample_id", t["samples"], "sample_id"),
        ],
    )


def feed_duplicate_lines(feed: DataFrame) -> DataFrame:
    """Lines delivered more than once with identical content, and their copies."""
    return counted_copies(feed).where("_copies >= 2").select("feed_file", "line_no", F.col("_copies").alias("copies"))


def feed_repeated_samples(feed: DataFrame) -> DataFrame:
    """Sample ids sent on two or more distinct lines, with how the sendings differ."""
    distinct = feed.dropDuplicates()
    rows = distinct.where(F.col("sample").isNotNull() & (F.col("sample") != ""))
    # Distinct count tuples: NULL-safe by encoding each raw text with a marker.
    count_key = F.concat_ws(
        "\u0000", *[F.when(F.col(c).isNull(), F.lit("\u0001N")).otherwise(F.concat(F.lit("\u0001V"), F.col(c))) for c in PANEL]
    )
    g = rows.groupBy("sample").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(null_to_blank(F.col("subject"))).alias("subjects"),
        F.countDistinct(count_key).alias("count_sets"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return g.where(F.col("lines") >= 2)


def subject_attribute_conflicts(feed: DataFrame) -> DataFrame:
    """Subjects whose repeated attributes disagree across their feed lines."""
    rows = feed.where(F.col("subject").isNotNull() & (F.col("subject") != ""))
    parsed = rows.select(
        "subject",
        parse_int(blank_to_null(F.col("age"))).alias("age"),
        blank_to_null(F.col("sex")).alias("sex"),
        blank_to_null(F.col("response")).alias("response"),
        null_to_blank(F.col("project")).alias("project"),
        null_to_blank(F.col("condition")).alias("condition"),
        null_to_blank(F.col("treatment")).alias("treatment"),
    )
    g = parsed.groupBy("subject").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.countDistinct(c).alias(f"n_{c}") for c in ("age", "sex", "response", "project", "condition", "treatment")],
    )
    counts = ["n_age", "n_sex", "n_response", "n_project", "n_condition", "n_treatment"]
    return g.where(reduce(lambda a, b: a | b, [F.col(c) > 1 for c in counts]))


def approx_distinct_subjects_by_project(feed: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Exact lines and approximate distinct subjects per project text.

    A HyperLogLog++ sketch (relative standard deviation ``rsd``) estimates
    each project's distinct non-empty subjects.  Projects whose estimate is
    under ``exact_below`` are recounted exactly, which is cheap for them, so
    small projects are always exact.
    """
    rows = feed.select(null_to_blank(F.col("project")).alias("project"), F.col("subject"))
    subj = F.when(F.col("subject") != "", F.col("subject"))
    est = rows.groupBy("project").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(subj, rsd).alias("_approx")
    )
    small = est.where(F.col("_approx") < exact_below).select("project")
    exact = (
        rows.join(small, "project", "left_semi")
        .where(subj.isNotNull())
        .select("project", "subject")
        .distinct()
        .groupBy("project")
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = est.join(small.withColumn("_small", F.lit(True)), "project", "left").join(exact, "project", "left")
    value = F.when(F.col("_small"), F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_approx"))
    return out.select("project", "lines", value.cast("long").alias("subjects_approx"))


def arrival_by_day(feed: DataFrame) -> DataFrame:
    """Lines and distinct non-empty samples per (UTC landing day, project)."""
    rows = feed.select(
        F.to_date("received_at").alias("landing_day"),
        null_to_blank(F.col("project")).alias("project"),
        F.when(F.col("sample") != "", F.col("sample")).alias("sample"),
    )
    return rows.groupBy("landing_day", "project").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("sample").alias("samples")
    )


def resent_count_corrections(cell_counts: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored counts that differ from those on the sample's last fully numeric feed line."""
    sent = feed.select("sample", "received_at", "feed_file", "line_no", *[parse_int(F.col(c)).alias(c) for c in PANEL]).dropna(subset=list(PANEL))
    last = sent.groupBy(F.col("sample").alias("sample_id")).agg(
        F.max(F.struct("received_at", "feed_file", "line_no", *PANEL)).alias("last")
    )
    pairs = [F.struct(F.lit(c).alias("population"), F.col(c).alias("stored_count"), F.col(f"last.{c}").alias("sent_count")) for c in PANEL]
    return (
        cell_counts.join(last, "sample_id")
        .select("sample_id", F.inline(F.array(*pairs)), "last.feed_file", "last.line_no", "last.received_at")
        .where("not stored_count <=> sent_count").distinct()
    )
