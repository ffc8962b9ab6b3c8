"""Exact copies of texts, found by merging sorted runs of digests.

Each input partition makes one run: its distinct text digests in order, each
with the largest doc_id and the number of rows.  Runs then merge in rounds,
``FAN_IN`` neighbours at a time, keeping one entry per digest at each level,
until a single run is left.  A digest shared by a third of all rows is thus
one entry per run from the start, whatever its number of rows.  Texts never
move; only digests do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.session import checkpoint_root

FAN_IN = 8
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGEST = ("text_sha256", "text_check")


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; every other character stays. NULL is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.when(text.rlike("[A-Z]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(text)


def copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (doc_id, text).

    Texts are equal when they are identical after lower-casing A-Z only.  The
    row with the largest doc_id stays; of repeated rows with that doc_id, one.
    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  NULL counts as an empty text.  A row without a doc_id stays
    only if no row of its group has one.  Digests are checked with a second,
    independent hash.
    """
    checkpoint_root(docs.sparkSession)
    text = normalised(docs["text"])
    rows = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("_text"))
        .select("doc_id", F.sha2("_text", 256).alias("text_sha256"), F.xxhash64("_text").alias("text_check"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("run", F.shiftright("row", 33))
        .checkpoint()
    )
    best = F.max(F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), "row")).alias("best")
    leaves = rows.groupBy("run", *_DIGEST).agg(best, F.count(F.lit(1)).alias("n"))
    level, runs = leaves, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        level = (
            level.withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("run", *_DIGEST)
            .agg(F.max("best").alias("best"), F.sum("n").alias("n"))
        )
        runs = -(-runs // FAN_IN)
    merged = level.select(*_DIGEST, "best", F.col("n").alias("group_size"))
    by_run = leaves.select("run", *_DIGEST).join(merged, list(_DIGEST))
    return rows.join(by_run, ["run", *_DIGEST]).select(
        "doc_id",
        F.when(F.col("best.id") != -(2**63), F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    digest = F.sha2(normalised(docs["text"]), 256)
    kept = copies(docs).where("kept").select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_id"), F.col("text_sha256").alias("_digest"))
    keyed = docs.withColumn("_digest", digest).withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    return keyed.join(kept, ["_id", "_digest"], "left_semi").dropDuplicates(["_id", "_digest"]).select(*docs.columns)
