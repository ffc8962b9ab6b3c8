"""Feed parsing and first-wins normalisation against the sequential statement of the rules."""

import pytest
from pyspark.sql import functions as F

from brute_force import load
from cohortspark.operators import audit, ingest
from cohortspark.schema import FEED_SCHEMA
from cohortspark.session import written
from cohortspark.sources.tables import read_feed
from fixtures import DIRTY_FEED, dirty_feed, feed_rows


def resolve_all(feed):
    return ingest.resolve(ingest.distinct_lines(feed))


def test_dirty_feed_outcomes(spark):
    res = resolve_all(dirty_feed(spark))
    assert res.projects.count() == 1
    assert sorted(tuple(r) for r in res.conditions.collect()) == [(1, "melanoma"), (2, "healthy")]
    assert res.treatments.count() == 1
    subjects = {r["subject_id"]: r for r in res.subjects.collect()}
    assert set(subjects) == {"A", "B"}
    assert subjects["A"]["age"] == 50 and subjects["A"]["sex"] == "M"
    assert subjects["B"]["response"] is None
    samples = {r["sample_id"]: r for r in res.samples.collect()}
    assert set(samples) == {"s1", "s2", "s4", "s9", "s10"}
    assert samples["s1"]["sample_type"] == "PBMC"
    counts = {r["sample_id"]: r for r in res.cell_counts.collect()}
    assert set(counts) == {"s1", "s2", "s4", "s10"}
    assert counts["s10"]["b_cell"] == -5
    rejected = res.rejected.toPandas()
    assert int(rejected["counted"].sum()) == 6
    reasons = dict(zip(rejected["line_no"], rejected["reason"]))
    assert reasons == {3: "repeat", 4: "age", 6: "subject", 7: "subject", 8: "sample", 9: "sample", 10: "counts"}


def test_exact_copies_each_get_a_quarantine_row(spark):
    rows = feed_rows(DIRTY_FEED[:1]) * 3 + feed_rows(DIRTY_FEED[3:4], first_line=2) * 2
    res = resolve_all(spark.createDataFrame(rows, FEED_SCHEMA))
    rej = res.rejected.toPandas()
    assert res.samples.count() == 1
    assert sorted(zip(rej["line_no"], rej["reason"])) == [(1, "repeat"), (1, "repeat"), (2, "age"), (2, "age")]


def test_typed_parse_rules(spark):
    texts = [" 52", "+48", "07", "1_000", "45.0", "12e3", "NaN", "4 5", "", None, "1__0", "99999999999999999999"]
    rows = feed_rows([("A", "m", "50", "M", "yes", "s", "PBMC", t, "1") for t in texts])
    parsed = ingest.typed_feed(spark.createDataFrame(rows, FEED_SCHEMA)).orderBy("line_no").collect()
    got = [r["time_from_treatment_start"] for r in parsed]
    assert got == [52, 48, 7, 1000, None, None, None, None, None, None, None, None]
    assert parsed[0]["bad_fields"] == []
    assert parsed[4]["bad_fields"] == ["time_from_treatment_start"]


def test_constraint_cases(spark):
    rows = feed_rows([
        ("A", "m", "50", "M", "yes", "s1", "BLOOD", "0", "1"),
        ("A", "m", "50", "M", "maybe", "s2", "PBMC", "0", "1"),
        ("A", "m", "200", "M", "yes", "s3", "PBMC", "0", "1"),
        ("A", "m", "50", "M", "", "s4", "PBMC", "0", "1"),
        ("A", "m", "50", "M", "yes", "s5", "PBMC", "-1", "1"),
    ])
    failed = {r["line_no"]: r["failed"] for r in ingest.check_constraints(spark.createDataFrame(rows, FEED_SCHEMA)).collect()}
    assert failed == {1: ["sample_type"], 2: ["response"], 3: ["age_range"], 5: ["time_range"]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_sequential_rules(spark, scale):
    from conftest import data_dir

    feed = read_feed(spark, data_dir(scale))
    expected = load([r.asDict() for r in feed.collect()])
    res = resolve_all(feed)
    assert {r[0] for r in res.projects.collect()} == expected["projects"]
    assert {r[1]: r[0] for r in res.conditions.collect()} == expected["conditions"]
    assert {r[1]: r[0] for r in res.treatments.collect()} == expected["treatments"]
    assert {r[0]: tuple(r[1:]) for r in res.subjects.collect()} == expected["subjects"]
    assert {r[0]: tuple(r[1:]) for r in res.samples.collect()} == expected["samples"]
    assert {r[0]: tuple(r[1:]) for r in res.cell_counts.collect()} == expected["cell_counts"]
    got = sorted(tuple(r) for r in res.rejected.drop("received_at", "project").collect())
    assert got == sorted(expected["rejected"])
    # Per project: lines, rejected lines and skipped lines, from the sequential rules.
    rows = [r.asDict() for r in feed.collect()]
    project_of = {(r["feed_file"], r["line_no"]): (r["project"] or "") for r in rows}
    want = {}
    for r in rows:
        want.setdefault(r["project"] or "", [0, 0, 0])[0] += 1
    for ff, ln, _, _, _, counted in expected["rejected"]:
        entry = want[project_of[(ff, ln)]]
        entry[1] += 1
        entry[2] += int(counted)
    by_project = {r["project"]: [r["lines"], r["rejected"], r["skipped"]] for r in ingest.quarantine_by_project(feed, res.rejected).collect()}
    assert by_project == want


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    feed = read_feed(spark, small_dir)
    a = resolve_all(feed).samples
    b = resolve_all(feed.repartition(7, F.rand(3))).samples
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_only_repeated_lines_are_shuffled_to_count_copies(spark, monkeypatch):
    rows = feed_rows(DIRTY_FEED) + feed_rows(DIRTY_FEED[:2]) * 2
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    lines = ingest.distinct_lines(feed)
    once, repeated = lines._jdf.queryExecution().sparkPlan().toString().split("LeftSemi")
    assert "LeftAnti" in once and "count(1)" not in once.split("LeftAnti")[1].split("HashAggregate")[0]
    assert sorted(r["_copies"] for r in lines.collect()) == [1] * (len(DIRTY_FEED) - 2) + [3, 3]
    monkeypatch.setattr(ingest, "MOST_REPEATS", 0)
    assert sorted(map(str, ingest.distinct_lines(feed).collect())) == sorted(map(str, lines.collect()))


def test_duplicate_lines_are_found_without_grouping_all_lines(spark, monkeypatch):
    rows = feed_rows(DIRTY_FEED) + feed_rows(DIRTY_FEED[:2]) * 2
    found = audit.feed_duplicate_lines(spark.createDataFrame(rows, FEED_SCHEMA))
    grouped = found._jdf.queryExecution().sparkPlan().toString().split("HashAggregate")[-1]
    assert "LeftSemi" in grouped
    assert sorted(map(tuple, found.collect())) == [(rows[0][0], 1, 3), (rows[0][0], 2, 3)]
    monkeypatch.setattr(ingest, "MOST_REPEATS", 0)
    again = audit.feed_duplicate_lines(spark.createDataFrame(rows, FEED_SCHEMA))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("stored", [False, True])
def test_a_load_joins_only_lines_that_others_bear_on(spark, monkeypatch, stored):
    """Made-up lines: those of the dirty feed, some of them twice, and 40 patients of one sample each."""
    rows = feed_rows(DIRTY_FEED + [(f"P{n}", "melanoma", "50", "M", "yes", f"x{n}", "PBMC" if n % 9 else "BLOOD", "0", "1" if n % 7 else "") for n in range(40)])
    lines = written(ingest.distinct_lines(spark.createDataFrame(rows + rows[:2] + rows[-2:-1], FEED_SCHEMA)))
    kept = []

    def keep(df):
        kept.append(written(df))
        return kept[-1]

    def load(some, store=None):
        kept.clear()
        found = vars(ingest.resolve(some, store, materialize=keep))
        return found, max(df.count() for df in kept if "_reaches" in df.columns)

    store = None
    if stored:
        names = ("projects", "conditions", "treatments", "subjects", "samples", "cell_counts")
        store = {name: written(df) for name, df in load(lines.where("_ord.line_no between 7 and 20"))[0].items() if name in names}
        store["cell_counts"] = store["cell_counts"].where("sample_id <> 'x5'")
    found, joined = load(lines, store)
    assert joined < 25 < lines.count()
    monkeypatch.setattr(ingest, "MOST_REPEATS", 0)  # all lines are joined
    want, joined = load(lines, store)
    assert joined == lines.count()
    for name in want:
        assert sorted(map(str, found[name].select(want[name].columns).collect())) == sorted(map(str, want[name].collect())), name
