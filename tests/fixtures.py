"""Small hand-made tables for unit tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortspark.schema import FEED_SCHEMA, STORE_SCHEMAS

# Each patient: project, condition id, response, sex, age, and the visits as
# (sample, type, day, five counts in panel order).  All are on miraclib.
PATIENTS = {
    "ada": ("north", 1, "no", "F", 33, [("k01", "PBMC", 0, 40, 60, 80, 15, 5), ("k02", "PBMC", 7, 90, 30, 45, 60, 75)]),
    "bo": ("south", 1, "yes", "M", 61, [("k03", "PBMC", 0, 120, 10, 30, 20, 20), ("k04", "WB", 0, 7, 9, 11, 13, 10)]),
    "cy": ("south", 1, "yes", "M", 29, [("k05", "PBMC", 0, 36, 64, 50, 25, 25), ("k06", "PBMC", 14, 41, 59, 33, 27, 40)]),
    "di": ("north", 1, "no", "M", 70, [("k07", "PBMC", 0, 12, 48, 90, 30, 20)]),
    "ed": ("south", 1, "yes", "F", 44, [("k08", "PBMC", 14, 55, 45, 35, 25, 40)]),
    "flo": ("north", 2, None, "F", 51, [("k09", "PBMC", 0, 66, 44, 22, 11, 7)]),
    "gus": ("south", 1, "no", "M", 38, [("k10", "PBMC", 0, 81, 19, 37, 43, 20)]),
    "hal": ("south", 1, "yes", "F", 57, [("k11", "PBMC", 0, 72, 28, 61, 9, 30)]),
}


def analysis_store(spark: SparkSession) -> dict[str, DataFrame]:
    visits = [(subject, *v) for subject, p in PATIENTS.items() for v in p[5]]
    rows = {
        "projects": [("north",), ("south",)],
        "conditions": [(1, "melanoma"), (2, "healthy")],
        "treatments": [(1, "miraclib"), (2, "placebo")],
        "subjects": [(s, project, condition, 1, age, sex, response) for s, (project, condition, response, sex, age, _) in PATIENTS.items()],
        "samples": [(sample, subject, kind, day) for subject, sample, kind, day, *_ in visits],
        "cell_counts": [(sample, *counts) for _, sample, _, _, *counts in visits],
    }
    return {name: spark.createDataFrame(data, STORE_SCHEMAS[name]) for name, data in rows.items()}


T0 = dt.datetime(2026, 3, 1, 9, 0, 0)

# A deliberately dirty delivery, made up for the tests: bad ages, a subject that
# fails its CHECK rules, a bad sample type, a negative time, an unparseable count,
# a repeated sample id and a negative count.
DIRTY_FEED = [
    # subject, condition, age, sex, response, sample, type, time, b_cell
    ("A", "melanoma", "50", "M", "yes", "s1", "PBMC", "0", "10"),
    ("A", "melanoma", "abc", "F", "no", "s2", "PBMC", "7", "10"),
    ("A", "melanoma", "50", "M", "yes", "s1", "WB", "14", "99"),
    ("B", "melanoma", "x", "F", "no", "s3", "PBMC", "0", "10"),
    ("B", "melanoma", "40", "F", "", "s4", "PBMC", "7", "10"),
    ("C", "healthy", "200", "M", "yes", "s5", "PBMC", "0", "10"),
    ("C", "healthy", "60", "M", "yes", "s6", "PBMC", "7", "10"),
    ("A", "melanoma", "50", "M", "yes", "s7", "BLOOD", "0", "10"),
    ("A", "melanoma", "50", "M", "yes", "s8", "PBMC", "-1", "10"),
    ("A", "melanoma", "50", "M", "yes", "s9", "PBMC", "14", "1.5"),
    ("A", "melanoma", "50", "M", "yes", "s10", "PBMC", "21", "-5"),
]


def feed_rows(rows, feed_file: str = "site01_batch00001.csv", start: dt.datetime = T0, first_line: int = 1):
    out = []
    for k, (subject, cond, age, sex, resp, sample, stype, time, b) in enumerate(rows):
        out.append((
            feed_file, first_line + k, start + dt.timedelta(milliseconds=k),
            "prj1", cond, "miraclib", subject, age, sex, resp, sample, stype, time, b, "10", "10", "10", "10",
        ))
    return out


def dirty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(feed_rows(DIRTY_FEED), FEED_SCHEMA)
