"""Streaming monitor of the landing feed: lines and distinct samples per landing day and project.

Each micro-batch is pre-aggregated to (landing day, project, sample) line
counts and written under its batch id, so a re-run batch overwrites its own
output and nothing is counted twice.  The monitor's table is the final
aggregation over those partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.parse import null_to_blank
from cohortspark.sources.files import Files
from cohortspark.streaming.ingest_stream import read_landing


def _partials(batch: DataFrame) -> DataFrame:
    rows = batch.select(
        # The UTC day, whatever the session's time zone.
        F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("received_at") / 86400).cast("int")).alias("landing_day"),
        null_to_blank(F.col("project")).alias("project"),
        F.when(F.col("sample") != "", F.col("sample")).alias("sample"),
    )
    return rows.groupBy("landing_day", "project", "sample").agg(F.count(F.lit(1)).alias("lines"))


def start_arrival_monitor(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    stream = read_landing(spark, landing_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _partials(batch).write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id:010d}")

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def arrival_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monitor's current table from the committed partial rows."""
    parts = [f"{state_dir}/{d}" for d in Files(spark).names(state_dir) if d.startswith("batch=")]
    if not parts:
        return spark.createDataFrame([], "landing_day date, project string, lines bigint, samples bigint")
    partial = spark.read.parquet(*parts)
    return partial.groupBy("landing_day", "project").agg(
        F.sum("lines").cast("long").alias("lines"), F.countDistinct("sample").alias("samples")
    )


def arrival_by_day(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1) -> DataFrame:
    query = start_arrival_monitor(spark, landing_dir, state_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return arrival_table(spark, state_dir)
