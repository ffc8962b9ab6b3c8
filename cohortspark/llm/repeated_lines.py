"""Runs of lines that repeat in the corpus, removed from all but the first place.

Each document is a sequence of line IDs.  The suffixes of all sequences are
ranked line by line: the rank by the first k + 1 lines follows from the ranks by
k lines at a place and at the next.  Suffixes of equal rank
share their first lines; where these are at least ``RUN`` lines or more than
``WORDS`` words long, all but the first such run go.  Overlapping finds join to maximal runs.  Lines that occur once
end every run, so only repeated lines take part.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.llm.components import written
from cohortspark.operators.ranking import ranked

RUN = 3
#: Fewer lines than a run's least number count too if they hold more words than this.
WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _longer(suffixes: DataFrame) -> DataFrame:
    """Rank suffixes (key, id, pos, words, total, rank) by one more line: by their rank and that of the next place.

    ``total`` is the number of words in the ranked lines.  Suffixes that end
    before the next place are left out.
    """
    own = Window.partitionBy("key").orderBy("pos").rangeBetween(1, 1)
    pairs = suffixes.withColumn("next", F.first("rank").over(own)).withColumn("total", F.col("words") + F.first("total").over(own)).where("next is not null")
    distinct = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank", "next")
    new = ranked(distinct, [], ["rank", "next"], rank_col="_new", size_col="_all").select("rank", "next", "_new")
    return pairs.join(new, ["rank", "next"]).select("key", "id", "pos", "words", "total", F.col("_new").alias("rank"))


def _later(suffixes: DataFrame, length: int) -> DataFrame:
    """Places (key, pos, stop) of all but the first of the suffixes of equal rank."""
    firsts = suffixes.groupBy("rank").agg(F.min(F.struct("id", "key", "pos")).alias("first"))
    later = suffixes.join(firsts, "rank").where(F.struct("id", "key", "pos") != F.col("first"))
    return later.select("key", "pos", (F.col("pos") + length).alias("stop"))


def repeated_runs(keyed: DataFrame, run: int = RUN) -> DataFrame:
    """Maximal runs (key, start, stop) of ``keyed`` (key, doc_id, text) that occur at an earlier place."""
    lines = keyed.select("key", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    lines = lines.select("key", "id", "pos", F.xxhash64("line").alias("rank"), F.regexp_count("line", F.lit("[^\\x20\\x09-\\x0D]+")).alias("words"))
    lines = written(lines, "lines")  # texts are split once, whatever the number of steps
    repeated = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("rank")
    suffixes, known = written(lines.join(repeated, "rank").select("key", "id", "pos", "words", "rank").distinct(), "repeated-lines"), 1
    suffixes = suffixes.withColumn("total", F.col("words"))
    later = None
    while True:
        found = _later(suffixes.where("words > 0" if known == run else f"words > 0 and total > {WORDS}"), known)
        later = found if later is None else later.union(found)
        if known == run:
            break
        suffixes, known = written(_longer(suffixes), "suffixes"), known + 1
    by_place = Window.partitionBy("key").orderBy("pos", "stop")
    before = F.max("stop").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.withColumn("new", (F.col("pos") > F.coalesce(before, F.lit(-1))).cast("int"))
    return (
        opened.withColumn("n", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "n").agg(F.min("pos").alias("start"), F.max("stop").alias("stop")).select("key", "start", "stop")
    )


def without_repeated_lines(docs: DataFrame, run: int = RUN) -> DataFrame:
    """Cut repeated runs of at least ``run`` lines, or of over ``WORDS`` words, from every row of ``docs`` (doc_id, text).

    The run in the document of smallest doc_id stays, there the first one; a
    row without a doc_id comes last.  A run starts with a line that holds a
    word, so blank lines alone are no run.  Repeated rows count as one document.
    Returns doc_id, text (what is left), n_lines, n_removed and n_runs.  NULL
    counts as an empty text, which has one line.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(keyed, run).groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("runs"))
    left = F.filter(F.col("lines"), lambda _, n: ~F.exists(F.col("runs"), lambda r: (n >= r["start"]) & (n < r["stop"])))
    return (
        keyed.join(runs, "key", "left")
        .select("doc_id", "text", _lines(F.col("text")).alias("lines"), "runs")
        .select(
            "doc_id",
            F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["stop"] - r["start"]), F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce(F.size("runs"), F.lit(0)).cast("long").alias("n_runs"),
        )
        .withColumn("n_runs", F.greatest("n_runs", F.lit(0)))
    )
