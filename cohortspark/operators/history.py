"""Versions of cell counts and of subject attributes over the deliveries of a feed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.parse import parse_int
from cohortspark.operators.ingest import landing_order
from cohortspark.schema import AGE_MAX_EXCLUSIVE, AGE_MIN_EXCLUSIVE, PANEL, RESPONSES, SEXES


def count_history(cell_counts: DataFrame, feed: DataFrame, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Every version of each sample's counts, numbered from 1.

    The stored counts come first, then each feed line, in landing order, whose
    counts all parse and differ from the version before.  ``valid_from``,
    ``feed_file`` and ``line_no`` name the line that started a version and are
    NULL for stored counts; ``valid_to`` is NULL for the latest version.
    """
    sent = feed.where("sample <> ''").select(
        F.col("sample").alias("sample_id"), F.lit(1).alias("_sent"), F.col("received_at").alias("valid_from"), "feed_file", "line_no",
        *(parse_int(F.col(p)).alias(p) for p in panel),
    ).where(reduce(lambda a, b: a & b, (F.col(p).isNotNull() for p in panel)))
    nothing = [F.lit(None).cast(sent.schema[c].dataType).alias(c) for c in ("valid_from", "feed_file", "line_no")]
    stored = cell_counts.where("sample_id IS NOT NULL").select("sample_id", F.lit(0).alias("_sent"), *nothing, *panel)
    order = Window.partitionBy("sample_id").orderBy("_sent", "valid_from", "feed_file", "line_no", *panel)
    counts = F.struct(*panel)
    versions = stored.union(sent).withColumn("_before", F.lag(counts).over(order)).where(~counts.eqNullSafe(F.col("_before")))
    return versions.select(
        "sample_id", F.row_number().over(order).cast("long").alias("version"), *panel,
        "valid_from", F.lead("valid_from").over(order).alias("valid_to"), "feed_file", "line_no",
    )


def counts_at(history: DataFrame, moment: dt.datetime, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """The counts of every sample (sample_id and the panel) as they stood at ``moment``, from a ``count_history`` table."""
    at = F.lit(moment)
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("sample_id", *panel)


def recoverable_subjects(subjects: DataFrame, loaded: DataFrame, feed: DataFrame) -> DataFrame:
    """Subjects of ``feed`` that the store lacks, or whose gaps later lines could fill.

    A subject's stored row is that of ``subjects``, or else that of ``loaded``,
    the subjects that a load of the feed stores.  On offer is each attribute's
    last valid value in landing order.  Returns subject_id, stored, and age,
    sex and response as stored or, where NULL, as offered.
    """
    age = parse_int(F.col("age"))
    valid: dict[str, tuple[Column, Column]] = {
        "age": (age, (age > AGE_MIN_EXCLUSIVE) & (age < AGE_MAX_EXCLUSIVE)),
        "sex": (F.col("sex"), F.col("sex").isin(*SEXES)),
        "response": (F.col("response"), F.col("response").isin(*RESPONSES)),
    }
    offers = feed.where("subject <> ''").groupBy(F.col("subject").alias("subject_id")).agg(
        *(F.max_by(value, F.when(ok, landing_order())).alias(f"{name}_offer") for name, (value, ok) in valid.items())
    )
    known = subjects.select("subject_id", F.lit(0).alias("source"), *valid).union(loaded.select("subject_id", F.lit(1), *valid))
    stored = known.groupBy("subject_id").agg(F.min(F.struct("source", *valid)).alias("row"))
    both = offers.join(stored, "subject_id", "left")
    gaps = (F.col(f"row.{name}").isNull() & F.col(f"{name}_offer").isNotNull() for name in valid)
    return both.where(reduce(lambda a, b: a | b, gaps, F.col("row").isNull())).select(
        "subject_id", F.col("row").isNotNull().alias("stored"), *(F.coalesce(f"row.{name}", f"{name}_offer").alias(name) for name in valid)
    )
