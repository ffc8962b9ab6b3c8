"""Ordered views of the frequency table: head, tail and browsable pages.

Each is a top-k (``orderBy`` + ``limit``, optionally ``offset``), which Spark
runs as a per-partition top-k followed by a small merge, not a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.schema import PANEL


def panel_position(panel: tuple[str, ...] = PANEL):
    """1-based position of ``population`` in the panel (0 when absent)."""
    return F.array_position(F.array(*[F.lit(p) for p in panel]), F.col("population"))


FREQ_COLS = ["sample", "total_count", "population", "count", "percentage"]


def _number(rows: DataFrame, order, first_position) -> DataFrame:
    # ``rows`` is already cut to at most one page, so this window is tiny.
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.row_number().over(w) + F.lit(first_position - 1)).cast("long"))


def preview_head(frequencies: DataFrame, n: int = 10, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """First ``n`` rows in (sample, panel) order, with the table's row count on each."""
    order = [F.col("sample").asc(), panel_position(panel).asc()]
    total = frequencies.count()
    head = frequencies.orderBy(*order).limit(n)
    out = _number(head, order, 1)
    return out.select("position", *FREQ_COLS, F.lit(total).cast("long").alias("total_rows"))


def preview_tail(frequencies: DataFrame, n: int = 10, panel: tuple[str, ...] = PANEL) -> DataFrame:
    """Last ``n`` rows in (sample, panel) order, each with its position in the full order."""
    order = [F.col("sample").asc(), panel_position(panel).asc()]
    total = frequencies.count()
    tail = frequencies.orderBy(F.col("sample").desc(), panel_position(panel).desc()).limit(n)
    kept = min(n, total)
    out = _number(tail, order, total - kept + 1)
    return out.select("position", *FREQ_COLS)


def browse_frequencies(
    frequencies: DataFrame, population: str = "cd4_t_cell", page: int = 2, page_size: int = 15
) -> DataFrame:
    """One page of one population's rows, by percentage descending (NULL last), then sample."""
    order = [F.col("percentage").desc_nulls_last(), F.col("sample").asc()]
    rows = frequencies.where(F.col("population") == F.lit(population)).orderBy(*order)
    page_rows = rows.offset(page * page_size).limit(page_size)
    out = _number(page_rows, order, page * page_size + 1)
    return out.select("position", *FREQ_COLS)
