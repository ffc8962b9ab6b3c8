"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is standalone DuckDB SQL over views named after
the store and feed tables.  It states what the Spark query must return and
serves as an independent check of it; it is not used to run the queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("cohortspark.plans").joinpath("sql")
    out: dict[str, str] = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
