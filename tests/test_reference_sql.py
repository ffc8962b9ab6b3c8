"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from cohortspark.plans import cohort_queries, ingest_queries, model_queries, reports
from cohortspark.plans.reference_sql import reference_sql
from compare import assert_same_rows, duckdb_over

SQL = reference_sql()
MODULES = (cohort_queries, ingest_queries, model_queries, reports)
# Results rounded to 4 decimals may differ by one unit in the last place at a decimal tie.
ROUNDED = {"cell_frequencies", "frequency_closure", "density_histogram", "preview_head", "preview_tail",
           "browse_frequencies", "descriptive_summary", "avg_male_responder_b_cells"}


def query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    from conftest import data_dir

    folder = data_dir(scale)
    got = query(name)(spark, folder).toPandas()
    want = duckdb_over(folder).execute(SQL[name]).df()
    assert_same_rows(got, want, tol=1.0001e-4 if name in ROUNDED else 0.0)
