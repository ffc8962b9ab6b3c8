"""Reading store tables and the raw feed from a folder of Parquet tables.

A folder holds one Parquet table per name, either as ``<name>.parquet`` or as
a directory ``<name>/``.  Reads are lazy, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.schema import FEED_FIELDS, FEED_META, FEED_SCHEMA, FEED_TABLE, STORE_SCHEMAS, STORE_TABLES


def table_path(root: str, name: str) -> str:
    single = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in root or os.path.exists(single):
        return single
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table, bound by column name to the store's layout."""
    df = spark.read.parquet(table_path(root, name))
    if name in STORE_SCHEMAS:
        schema = STORE_SCHEMAS[name]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class StoreTables:
    """The six store tables of one folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str, names: tuple[str, ...] = STORE_TABLES):
        self.spark = spark
        self.root = root
        self._names = names
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._names:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self._names}


def read_store(spark: SparkSession, root: str) -> StoreTables:
    return StoreTables(spark, root)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed table: line identity, landing time and fifteen raw strings."""
    df = spark.read.parquet(table_path(root, FEED_TABLE))
    return bind_feed(df)


def bind_feed(df: DataFrame) -> DataFrame:
    """Select the feed's columns by name with all-string CSV fields."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields if f.name in FEED_META]
    cols += [F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in FEED_FIELDS]
    return df.select(*cols)


def read_feed_csv(
    spark: SparkSession, path: str, file_name: Column | None = None, landed: Column | None = None, line_breaks: bool = True,
) -> DataFrame:
    """Read delivered header CSV files, every field as a string.

    Each file's fields are bound by its own header, so files may order their
    columns differently; an empty or missing field is ``''`` and a column that
    a file lacks is NULL.  ``feed_file`` and ``line_no`` identify each line (file
    name and 1-based record number within the file); ``received_at`` is the
    file's modification time.  Deliveries kept in folders such as
    ``landed=.../name=...`` can give ``file_name`` and ``landed`` as
    expressions over these.  Quoted fields may hold line breaks; then one task
    reads a file.  Without ``line_breaks`` a large file is read and numbered
    in many tasks: only the row counts of its splits are put in order.
    """
    start = F.col("_metadata.file_block_start")
    texts = spark.read.text(path).where(start == 0).select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"))
    tops = texts.groupBy("path").agg(F.min_by("value", "place").alias("top"))
    width = tops.agg(F.max(F.size(F.split("top", ",")))).first()[0] or 1
    cells = [f"c{n}" for n in range(width)]
    rows = (
        spark.read.schema(", ".join(f"{c} string" for c in cells))
        .option("escape", '"')
        .option("multiLine", line_breaks)
        .csv(path)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            (F.col("_metadata.file_name") if file_name is None else file_name).alias("feed_file"),
            (F.col("_metadata.file_modification_time") if landed is None else landed).alias("received_at"),
            start.alias("_split"),
            F.monotonically_increasing_id().alias("_pos"),
            F.array(*cells).alias("_cells"),
        )
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        rows.groupBy("_path", "_split")
        .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"), F.min_by("_cells", "_pos").alias("_top"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .withColumn("_header", F.first("_top").over(Window.partitionBy("_path").orderBy("_split")))
        .withColumn("_header", F.transform("_header", F.trim))
        .select("_path", "_split", "_first", "_before", F.array(*[F.array_position("_header", F.lit(c)) for c in FEED_FIELDS]).alias("_places"))
    )
    # A row for each split of a file is no more than Spark holds to plan the read.
    lines = rows.join(F.broadcast(splits), ["_path", "_split"]).withColumn("line_no", F.col("_pos") - F.col("_first") + F.col("_before"))

    # One expression for all fields: one for each makes a method too long for Java to compile.
    lines = lines.withColumn("_fields", F.transform("_places", lambda at: F.when(at > 0, F.coalesce(F.get("_cells", (at - 1).cast("int")), F.lit("")))))
    fields = [F.get("_fields", F.lit(n)).alias(c) for n, c in enumerate(FEED_FIELDS)]
    return bind_feed(lines.where("line_no > 0").select("feed_file", "line_no", "received_at", *fields))
