"""Count versions, recoverable subjects and dropout against plain loops."""

import datetime as dt
import math

import pytest

from cohortspark.operators import history
from cohortspark.plans import cohort_queries as cq
from cohortspark.plans import ingest_queries as iq
from cohortspark.plans.reference_sql import reference_sql
from cohortspark.schema import PANEL
from compare import duckdb_over


def test_counts_as_they_stood_at_a_time(spark):
    """Three sendings of one sample, the last with the first one's counts; values are made up."""
    day = lambda n: dt.datetime(2026, 1, n)
    stored = spark.createDataFrame([("s", 1, 1, 1, 1, 1), ("t", 5, 5, 5, 5, 5)], f"sample_id string, {', '.join(f'{p} long' for p in PANEL)}")
    lines = [("s", day(2), "f", 1, "1"), ("s", day(3), "f", 2, " 2"), ("s", day(4), "f", 3, "x"), ("s", day(5), "g", 1, "1"), ("u", day(5), "g", 2, "7"), ("", day(5), "g", 3, "7"), (None, day(5), "g", 4, "7")]
    feed = spark.createDataFrame([(*r[:4], *[r[4]] * 5) for r in lines], f"sample string, received_at timestamp, feed_file string, line_no long, {', '.join(f'{p} string' for p in PANEL)}")
    table = history.count_history(stored, feed)
    assert sorted((r.sample_id, r.version, r.b_cell, r.line_no) for r in table.collect()) == [("s", 1, 1, None), ("s", 2, 2, 2), ("s", 3, 1, 1), ("t", 1, 5, None), ("u", 1, 7, 2)]
    for moment, want in ((1, {"s": 1, "t": 5}), (3, {"s": 2, "t": 5}), (4, {"s": 2, "t": 5}), (6, {"s": 1, "t": 5, "u": 7})):
        assert {r.sample_id: r.monocyte for r in history.counts_at(table, day(moment)).collect()} == want


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_recoverable_subjects_equal_a_loop(spark, request, scale):
    folder = request.getfixturevalue(scale)
    con = duckdb_over(folder)
    stored = {}
    for query in (reference_sql()["load_subjects"], "SELECT * FROM subjects"):
        rows = con.execute(f"SELECT subject_id, age, sex, response FROM ({query}) ORDER BY ALL DESC NULLS LAST").fetchall()
        stored |= {r[0]: r[1:] for r in rows}
    offers = {}
    for subject, age, sex, response in con.execute("SELECT subject, age, sex, response FROM cell_count_feed WHERE subject <> '' ORDER BY received_at, feed_file, line_no").fetchall():
        offer = offers.setdefault(subject, [None] * 3)
        try:
            number = int(age or "")
        except ValueError:
            number = 0
        for i, (value, ok) in enumerate(((number, 0 < number < 150), (sex, sex in ("M", "F", "O")), (response, response in ("yes", "no")))):
            offer[i] = value if ok else offer[i]
    want = {}
    for subject, offer in offers.items():
        row = stored.get(subject)
        if row is None or any(a is None and b is not None for a, b in zip(row, offer)):
            want[subject] = (row is not None, *(b if a is None else a for a, b in zip(row or [None] * 3, offer)))
    got = iq.recoverable_subjects(spark, folder).collect()
    assert len(got) == len(want) > 0
    assert {r.subject_id: tuple(r)[1:] for r in got} == want


def test_dropout_equals_plain_means(spark, mid_dir):
    long = cq.cohort_percentages(spark, mid_dir).toPandas().dropna(subset=["percentage"])
    values = long[long.time < 14].groupby(["time", "response", "population", "subject_id"]).percentage.mean().reset_index()
    samples = spark.read.parquet(f"{mid_dir}/samples.parquet").where("sample_type = 'PBMC'").toPandas()
    latest = samples.groupby("subject_id").time_from_treatment_start.max()
    values["back"] = values.subject_id.map(latest) > values.time
    got = {(r.time, r.response, r.population): r for r in cq.dropout_bias(spark, mid_dir).collect()}
    groups = values.groupby(["time", "response", "population"])
    assert len(got) == len(groups)
    tested = 0
    for key, rows in groups:
        back, lost = rows[rows.back].percentage, rows[~rows.back].percentage
        row = got[key]
        assert (row.returned, row.lost) == (len(back), len(lost))
        if len(back) > 1 and len(lost) > 1:
            difference = lost.mean() - back.mean()
            z = difference / math.sqrt(back.var() / len(back) + lost.var() / len(lost))
            assert [row.difference, row.p_value] == pytest.approx([difference, math.erfc(abs(z) / math.sqrt(2))])
            tested += 1
        else:
            assert row.p_value is None
    assert tested
