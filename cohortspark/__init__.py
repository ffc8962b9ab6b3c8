"""Longitudinal cohort analytics on Spark.

The package loads flat per-sample immune-cell count feeds into a validated,
normalised store, selects study cohorts, turns counts into relative
frequencies, summarises them, and compares responders with non-responders
with distributed generalized estimating equations (GEE), false-discovery-rate
control and model diagnostics.  Every operator is a function from DataFrames
to DataFrames; the work runs as Spark joins, aggregations and windows.
"""

from cohortspark.schema import PANEL, STORE_TABLES

__all__ = ["PANEL", "STORE_TABLES"]
