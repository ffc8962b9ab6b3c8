"""Store loads: deterministic rebuilds, idempotent reloads, invisible partial loads, streaming restarts."""

import csv
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from cohortspark.schema import FEED_SCHEMA
from cohortspark.sources.tables import read_feed_csv
from cohortspark.streaming.arrival import arrival_by_day
from fixtures import T0, feed_rows


# Three landing files, made up for the test.  Subject P is defined in the first file
# and sends a line with bad age in the second; subject Q fails its CHECK rule in the
# first file and sends a valid line in the third; sample s9 gets counts only later.
FILES = [
    [("P", "melanoma", "50", "M", "yes", "s1", "PBMC", "0", "10"),
     ("Q", "melanoma", "300", "F", "no", "s2", "PBMC", "0", "10"),
     ("P", "melanoma", "50", "M", "yes", "s9", "PBMC", "7", "x")],
    [("P", "melanoma", "abc", "M", "yes", "s3", "PBMC", "7", "10"),
     ("R", "healthy", "", "", "", "s4", "WB", "0", "10")],
    [("Q", "melanoma", "40", "F", "no", "s5", "PBMC", "7", "10"),
     ("P", "melanoma", "50", "M", "yes", "s9", "PBMC", "7", "12")],
]


def _landing(spark, folder, files, first_hour=0):
    os.makedirs(folder, exist_ok=True)
    rows = []
    for k, lines in enumerate(files, first_hour):
        start = T0 + dt.timedelta(hours=k)
        part = feed_rows(lines, feed_file=f"site01_batch{k:05d}.csv", start=start)
        rows += part
        tmp = tempfile.mkdtemp()
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(tmp)
        dst = f"{folder}/{k:04d}.parquet"
        os.rename(glob.glob(f"{tmp}/part-*.parquet")[0], dst)
        ts = start.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(dst, (ts, ts))
    return rows


def test_arrival_days_are_utc(spark):
    landing = tempfile.mkdtemp()
    _landing(spark, landing, FILES)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        rows = arrival_by_day(spark, landing, tempfile.mkdtemp() + "/state", tempfile.mkdtemp()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    stored = spark.read.parquet(landing).selectExpr("date_format(min(received_at), 'yyyy-MM-dd')").first()[0]
    assert {str(r["landing_day"]) for r in rows} == {stored}


def test_csv_lines_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/long.csv", "w") as f:
        f.write("subject,sample\n" + "".join(f"p{n},s{n}\n" for n in range(1, 3001)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_feed_csv(spark, folder, line_breaks=False).select("line_no", "sample", "project").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_no, r.sample, r.project) for r in rows) == [(n, f"s{n}", None) for n in range(1, 3001)]
