"""Frequencies, cohort selection and baseline summaries on the small analysis fixture."""

from pyspark.sql import functions as F

from cohortspark.operators import cohort, frequencies, summaries
from cohortspark.schema import BASELINE, STUDY
from fixtures import PATIENTS, analysis_store


def test_every_sample_gets_five_shares(spark):
    t = analysis_store(spark)
    found = {(r["sample"], r["population"]): r for r in frequencies.cell_frequencies(t["samples"], t["cell_counts"]).collect()}
    expected = {}
    for *_, visits in PATIENTS.values():
        for sample, _, _, *counts in visits:
            for population, count in zip(("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte"), counts):
                expected[sample, population] = (sum(counts), count, round(100 * count / sum(counts), 4))
    assert {k: (r["total_count"], r["count"], r["percentage"]) for k, r in found.items()} == expected


def test_zero_total_gives_null_percentage(spark):
    from cohortspark.schema import STORE_SCHEMAS

    samples = spark.createDataFrame([("z1", "s", "PBMC", 0), ("z2", "s", "PBMC", 7)], STORE_SCHEMAS["samples"])
    counts = spark.createDataFrame([("z1", 0, 0, 0, 0, 0), ("z2", -5, 10, 0, 0, 0)], STORE_SCHEMAS["cell_counts"])
    freq = frequencies.cell_frequencies(samples, counts).toPandas()
    assert freq[freq["sample"] == "z1"]["percentage"].isna().all()
    neg = freq[(freq["sample"] == "z2") & (freq["population"] == "b_cell")]["percentage"].iloc[0]
    assert neg == -100.0
    closure = frequencies.frequency_closure(frequencies.cell_frequencies(samples, counts)).toPandas().set_index("sample")
    assert closure.loc["z1"].isna().all()
    assert bool(closure.loc["z2", "closes"])


def test_cohort_leaves_out_blood_and_other_conditions(spark):
    t = analysis_store(spark)
    wide = cohort.cohort_wide(t["subjects"], t["conditions"], t["treatments"], t["samples"], t["cell_counts"], STUDY)
    rows = frequencies.cohort_percentages(wide).select("sample", "time").distinct().collect()
    assert {r["sample"] for r in rows} == {f"k{n:02d}" for n in (1, 2, 3, 5, 6, 7, 8, 10, 11)}


def test_baseline_counts(spark):
    t = analysis_store(spark)
    base = cohort.baseline_samples(t["subjects"], t["conditions"], t["treatments"], t["samples"], BASELINE)
    assert dict(map(tuple, summaries.baseline_by_project(base).collect())) == {"north": 2, "south": 4}
    assert dict(map(tuple, summaries.baseline_by_response(base).collect())) == {"no": 3, "yes": 3}
    assert dict(map(tuple, summaries.baseline_by_sex(base).collect())) == {"F": 2, "M": 4}
    counts = cohort.cohort_wide(t["subjects"], t["conditions"], t["treatments"], t["samples"], t["cell_counts"], BASELINE)
    men = counts.where((F.col("sex") == "M") & (F.col("response") == "yes"))
    assert summaries.mean_count(men).first()[0] == (120 + 36) / 2


def test_names_compare_exactly(spark):
    from cohortspark.schema import STORE_SCHEMAS

    t = analysis_store(spark)
    t["conditions"] = spark.createDataFrame([(1, "Melanoma"), (2, "healthy")], STORE_SCHEMAS["conditions"])
    wide = cohort.cohort_wide(t["subjects"], t["conditions"], t["treatments"], t["samples"], t["cell_counts"], STUDY)
    assert wide.count() == 0
