"""Vectors in Arrow columns as NumPy matrices, and which rows hold a usable one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def one_per_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """One row for each vec_id that is not NULL, with ``columns``: of repeated ones the smallest in column order."""
    rows = vectors.where("vec_id IS NOT NULL").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return rows.agg(F.min(F.struct(*columns)).alias("_row")).select("vec_id", "_row.*")


def block_count(spark: SparkSession, rows: int, most: int) -> int:
    """Into how many blocks to deal rows: ``most`` rows in each at the most, and some for every core."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-rows // most))


def width(*columns: pa.ChunkedArray) -> int:
    """The length of the longest vector."""
    return max([0, *(pc.max(pc.list_value_length(c)).as_py() or 0 for c in columns)])


def matrix(vectors: pa.ChunkedArray, columns: int) -> np.ndarray:
    """One row of doubles for each vector; shorter vectors end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), columns))
    out[np.arange(columns) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out
