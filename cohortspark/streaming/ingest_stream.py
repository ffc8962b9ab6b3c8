"""Streaming ingest of landing feed files into the store, exactly once per line.

The file source picks up new files oldest first (by modification time, i.e.
landing order).  Each micro-batch is resolved against the committed store
with the same rules as the incremental load, and committed as one store
load named after the stream and the batch id:

* a batch re-run after a failure finds its commit and changes nothing, or
  overwrites its own uncommitted folders;
* the subjects whose defining line an earlier batch of this stream saw are
  carried in the store's decision table, so first-wins decisions follow
  landing order across batches exactly as in one pass over the whole feed;
* a stream is known by its checkpoint folder, so a new one never takes the
  commits or decisions of another for its own.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cohortspark.plans.load_jobs import apply_feed
from cohortspark.schema import FEED_SCHEMA, STORE_TABLES
from cohortspark.sources.store import DECISIONS, Store


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of feed lines, whole files per micro-batch in landing order."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def stream_name(checkpoint_dir: str) -> str:
    return f"stream-{sha256(checkpoint_dir.rstrip('/').encode()).hexdigest()[:16]}-"


def ingest_batch(spark: SparkSession, store: Store, batch: DataFrame, batch_id: int, stream: str) -> dict[str, int]:
    """Apply one micro-batch to the store as load ``<stream><batch_id>``."""
    gen = store.ensure()
    decided = store.read(DECISIONS, gen, stream) if store.has(DECISIONS, gen, stream) else None
    return apply_feed(spark, store, batch, f"{stream}{batch_id:010d}", decided)


def start_stream_ingest(
    spark: SparkSession, landing_dir: str, store: Store, checkpoint_dir: str, files_per_batch: int = 1
):
    """Start the streaming ingest; it runs until stopped (or until the landed files are done)."""
    stream = read_landing(spark, landing_dir, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, store, batch, batch_id, stream_name(checkpoint_dir))

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_ingest(
    spark: SparkSession, landing_dir: str, store: Store, checkpoint_dir: str, files_per_batch: int = 1
) -> DataFrame:
    """Ingest every landed file and report rows_before, rows_added and rows_after per store table.

    ``rows_before`` is the committed store when the stream starts; a restart
    with the same checkpoint folder resumes after the last committed batch.
    """
    gen = store.ensure()
    before = {name: store.read(name, gen).count() for name in STORE_TABLES}
    query = start_stream_ingest(spark, landing_dir, store, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    after = {name: store.read(name).count() for name in STORE_TABLES}
    rows = [(n, int(before[n]), int(after[n] - before[n]), int(after[n])) for n in STORE_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")
