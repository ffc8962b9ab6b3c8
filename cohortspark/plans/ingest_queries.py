"""Feed parsing, normalisation and audit queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import audit, history, ingest
from cohortspark.schema import FEED_TABLE, STORE_TABLES
from cohortspark.session import scratch_path, written
from cohortspark.sources.tables import read_feed, read_store


def _full_resolution(spark: SparkSession, root: str) -> ingest.Resolution:
    return ingest.resolve(ingest.distinct_lines(read_feed(spark, root)))


def _rejected(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of a full load; steps that several of its joins share are written once."""
    return ingest.resolve(written(ingest.distinct_lines(read_feed(spark, root))), materialize=written).rejected


def feed_typed_parse(spark: SparkSession, root: str) -> DataFrame:
    return ingest.typed_feed(read_feed(spark, root))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return ingest.check_constraints(read_feed(spark, root))


def dim_projects(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).projects


def dim_conditions(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).conditions


def dim_treatments(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).treatments


def load_subjects(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).subjects


def load_samples(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).samples


def load_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return _full_resolution(spark, root).cell_counts


def feed_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of a full load to a new folder, and return its rows."""
    path = scratch_path(spark, "quarantine")
    _rejected(spark, root).write.parquet(path)
    return spark.read.parquet(path).drop("received_at", "project")


def rejected_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected_reason_counts(_rejected(spark, root))


def quarantine_by_project(spark: SparkSession, root: str) -> DataFrame:
    """Rejected and skipped feed lines per project text, to find sites that send broken data."""
    return ingest.quarantine_by_project(read_feed(spark, root), _rejected(spark, root))


def load_audit_by_file(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_audit_by_file(read_feed(spark, root), _rejected(spark, root))


def feed_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return audit.feed_duplicate_lines(read_feed(spark, root))


def feed_repeated_samples(spark: SparkSession, root: str) -> DataFrame:
    return audit.feed_repeated_samples(read_feed(spark, root))


def subject_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audit.subject_attribute_conflicts(read_feed(spark, root))


def approx_distinct_subjects_by_project(spark: SparkSession, root: str) -> DataFrame:
    return audit.approx_distinct_subjects_by_project(read_feed(spark, root))


def _store_and_feed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = read_store(spark, root).as_dict()
    tables[FEED_TABLE] = read_feed(spark, root)
    return tables


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return audit.foreign_key_orphans(read_store(spark, root).as_dict())


def key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    return audit.key_uniqueness(_store_and_feed(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    tables = _store_and_feed(spark, root)
    return audit.table_row_counts({n: tables[n] for n in (*STORE_TABLES, FEED_TABLE)})


def resent_count_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Counts that sites sent again with other values, which a load never applies to stored samples."""
    return audit.resent_count_corrections(read_store(spark, root).cell_counts, read_feed(spark, root))


def count_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each sample's counts as a table, so that a past analysis can be repeated.

    ``history.counts_at`` gives back the counts of any moment from it.
    """
    path = f"{out_dir}/count_history" if out_dir else scratch_path(spark, "count-history")
    history.count_history(read_store(spark, root).cell_counts, read_feed(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def recoverable_subjects(spark: SparkSession, root: str) -> DataFrame:
    """Patients that a load loses or stores with gaps, with the values that their other lines offer."""
    return history.recoverable_subjects(read_store(spark, root).subjects, load_subjects(spark, root), read_feed(spark, root))
