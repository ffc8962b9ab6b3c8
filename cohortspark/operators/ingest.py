"""Normalising the flat feed into the store with first-wins rules.

A delivered line goes through project, condition, treatment, subject, sample
and counts in turn, and a failure abandons the rest of that line.  With the
landing order ``ord = (received_at, feed_file, line_no)`` the same outcome
follows without a row loop:

1. Dictionaries (projects, conditions, treatments) come from every line.
2. A subject's defining line is its first line whose age is empty or integer
   text.  The subject is stored only if that line passes the CHECK rules;
   lines before it are rejected.
3. A sample is the first line with its id that reaches the sample step (its
   subject stored, the line at or after the defining line) with integer
   time ≥ 0 and type PBMC or WB.
4. Its counts come from the first line with the same id, at or after the
   sample's line, that reaches the sample step and whose time and five
   counts all parse.

Each rule is a ``min`` over a struct that starts with ``ord``, which Spark
aggregates partially on the map side, so a hot key (a blank subject, a
busy project) never gathers its rows in one task.  Exact copies of a line
are collapsed first and expanded again only in the quarantine.  Only lines
whose hash comes more than once are grouped for this; the others stay where
they are.

Most lines need no look at others.  If a subject is stored from its first line
on, all its lines reach the sample step.  If a sample is on one line only and
not in the store, that line alone decides it.  A load finds the hashes of all
other subjects and samples first, and only their lines take part in joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.functions.parse import blank_to_null, is_empty, null_to_blank, parse_int
from cohortspark.schema import (
    AGE_MAX_EXCLUSIVE,
    AGE_MIN_EXCLUSIVE,
    FEED_FIELDS,
    FEED_META,
    PANEL,
    RESPONSES,
    SAMPLE_TYPES,
    SEXES,
)
from cohortspark.session import written

TIME = "time_from_treatment_start"
NUMERIC_FIELDS = (TIME, *PANEL)
TEXT_FIELDS = ("project", "condition", "treatment", "subject", "sample", "sample_type")
ORD = "_ord"
MOST_REPEATS = 4_000_000  # hashes of repeated lines or keys that every task can hold; with more of them all lines are shuffled


def landing_order() -> Column:
    return F.struct(F.col("received_at"), F.col("feed_file"), F.col("line_no"))


# ---------------------------------------------------------------------------
# Typed parsing and line-level rules


def typed_feed(feed: DataFrame) -> DataFrame:
    """Every feed line with typed fields and the names of fields that fail to parse.

    Text fields read NULL as ''.  Age, sex and response are NULL when empty.
    Time and counts must parse (empty fails); a non-empty age must parse.
    """
    age_bad = ~is_empty(F.col("age")) & parse_int(F.col("age")).isNull()
    bad = [F.when(age_bad, F.lit("age"))]
    bad += [F.when(parse_int(F.col(c)).isNull(), F.lit(c)) for c in NUMERIC_FIELDS]
    return feed.select(
        *FEED_META,
        *[null_to_blank(F.col(c)).alias(c) for c in ("project", "condition", "treatment", "subject")],
        parse_int(blank_to_null(F.col("age"))).alias("age"),
        blank_to_null(F.col("sex")).alias("sex"),
        blank_to_null(F.col("response")).alias("response"),
        null_to_blank(F.col("sample")).alias("sample"),
        null_to_blank(F.col("sample_type")).alias("sample_type"),
        *[parse_int(F.col(c)).alias(c) for c in NUMERIC_FIELDS],
        F.filter(F.array(*bad), lambda x: x.isNotNull()).alias("bad_fields"),
    )


def _age_rule_ok(age: Column) -> Column:
    return age.isNull() | ((age > AGE_MIN_EXCLUSIVE) & (age < AGE_MAX_EXCLUSIVE))


def _enum_ok(value: Column, allowed: tuple[str, ...]) -> Column:
    return value.isNull() | value.isin(*allowed)


# Store rules checked one line at a time, in report order.
CHECK_RULES = ("age_type", "age_range", "sex", "response", "sample_type", "time_type", "time_range", "count_type")


def check_constraints(feed: DataFrame) -> DataFrame:
    """Lines breaking at least one store rule, judged alone: feed_file, line_no, failed."""
    age_text, sex, resp = F.col("age"), blank_to_null(F.col("sex")), blank_to_null(F.col("response"))
    age_int = parse_int(age_text)
    time_int = parse_int(F.col(TIME))
    rules = {
        "age_type": ~is_empty(age_text) & age_int.isNull(),
        "age_range": age_int.isNotNull() & ~_age_rule_ok(age_int),
        "sex": ~_enum_ok(sex, SEXES),
        "response": ~_enum_ok(resp, RESPONSES),
        "sample_type": ~F.coalesce(F.col("sample_type").isin(*SAMPLE_TYPES), F.lit(False)),
        "time_type": time_int.isNull(),
        "time_range": time_int.isNotNull() & (time_int < 0),
        "count_type": reduce(lambda a, b: a | b, [parse_int(F.col(c)).isNull() for c in PANEL]),
    }
    failed = F.filter(F.array(*[F.when(rules[r], F.lit(r)) for r in CHECK_RULES]), lambda x: x.isNotNull())
    return feed.select("feed_file", "line_no", failed.alias("failed")).where(F.size("failed") > 0)


# ---------------------------------------------------------------------------
# Distinct lines with parsed values


def counted_copies(feed: DataFrame) -> DataFrame:
    """The distinct lines of ``feed`` with their number of copies."""
    columns = (*FEED_META, *FEED_FIELDS)

    def grouped(lines: DataFrame) -> DataFrame:
        return lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))

    hashed = feed.select(*columns, F.xxhash64(*columns).alias("_hash"))
    repeats = written(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"), "repeated-lines")
    if repeats.count() > MOST_REPEATS:
        return grouped(feed)
    once = hashed.join(F.broadcast(repeats), "_hash", "left_anti").select(*columns, F.lit(1).cast("long").alias("_copies"))
    return once.unionByName(grouped(hashed.join(F.broadcast(repeats), "_hash", "left_semi")))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per distinct line with its number of copies and parsed values."""
    lines = counted_copies(feed)
    counts = {f"_n_{c}": parse_int(F.col(c)) for c in PANEL}
    return lines.select(
        landing_order().alias(ORD),
        "_copies",
        *[null_to_blank(F.col(c)).alias(f"_{c}") for c in TEXT_FIELDS],
        (is_empty(F.col("age")) | parse_int(F.col("age")).isNotNull()).alias("_age_ok"),
        parse_int(blank_to_null(F.col("age"))).alias("_age"),
        blank_to_null(F.col("sex")).alias("_sex"),
        blank_to_null(F.col("response")).alias("_response"),
        parse_int(F.col(TIME)).alias("_time"),
        *[e.alias(n) for n, e in counts.items()],
    ).withColumn(
        "_counts_ok", reduce(lambda a, b: a & b, [F.col(f"_n_{c}").isNotNull() for c in PANEL])
    )


# ---------------------------------------------------------------------------
# Dictionaries


def new_projects(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Project texts not yet stored."""
    found = lines.select(F.col("_project").alias("project_id")).distinct()
    if existing is not None:
        found = found.join(existing.select("project_id"), "project_id", "left_anti")
    return found


def new_dictionary(
    lines: DataFrame, text_col: str, id_col: str, name_col: str, existing: DataFrame | None = None
) -> DataFrame:
    """Names not yet stored, numbered after the current maximum id by first appearance."""
    first = lines.groupBy(F.col(text_col).alias(name_col)).agg(F.min(ORD).alias("_first"))
    offset = 0
    if existing is not None:
        first = first.join(existing.select(name_col), name_col, "left_anti")
        offset = existing.agg(F.max(id_col)).collect()[0][0] or 0
    # One row per distinct name: the dictionary is tiny next to the feed, so
    # numbering it in a single ordered window costs nothing and stays lazy.
    order = Window.orderBy(F.col("_first"), F.col(name_col))
    return first.select((F.row_number().over(order) + F.lit(offset)).cast("long").alias(id_col), name_col)


# ---------------------------------------------------------------------------
# First-wins resolution


@dataclass
class Resolution:
    """Outcome of one load over a set of distinct feed lines."""

    projects: DataFrame
    conditions: DataFrame
    treatments: DataFrame
    subjects: DataFrame
    samples: DataFrame
    cell_counts: DataFrame
    rejected: DataFrame
    decisions: DataFrame
    sample_lines: DataFrame


def _hashes(keys: DataFrame, column: str) -> DataFrame:
    return keys.select(F.xxhash64(column).alias("_hash"))


def _among(rows: DataFrame, column: str, hashes: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` has one of ``hashes``, or with ``left_anti`` all others; no row moves."""
    return rows.join(F.broadcast(hashes), F.xxhash64(rows[column]) == hashes["_hash"], how)


def _subject_rules_ok(d: str) -> Column:
    return (
        _age_rule_ok(F.col(f"{d}._age"))
        & _enum_ok(F.col(f"{d}._sex"), SEXES)
        & _enum_ok(F.col(f"{d}._response"), RESPONSES)
    )


def resolve(
    lines: DataFrame,
    store: dict[str, DataFrame] | None = None,
    decided: DataFrame | None = None,
    materialize=None,
    sample_lines: DataFrame | None = None,
) -> Resolution:
    """Apply the load rules to distinct feed lines, starting from ``store``.

    ``store`` holds the already stored tables (empty for a full rebuild);
    stored rows are never changed.  ``materialize`` (for example
    ``written``) is applied to what several tables reuse: the new dictionary rows, the
    subject decisions, and the lines, first lines and counts of samples that joins decide.
    With it, lines that decide alone are kept out of these joins.  ``decided`` lists subjects whose
    defining line an earlier part of the same load already saw
    (``subject``, ``_def`` landing-order struct, ``_stored``), so a load
    split into landing batches decides exactly as one pass over all lines.
    ``sample_lines`` (``sample_id``, ``_line`` landing-order struct) names the line
    that each stored sample came from; earlier lines never give it counts, so a
    feed loaded twice adds nothing.
    """
    store = store or {}
    has_store = bool(store)

    # 1. Dictionaries from every line.
    projects = new_projects(lines, store.get("projects"))
    conditions = new_dictionary(lines, "_condition", "condition_id", "condition_name", store.get("conditions"))
    treatments = new_dictionary(lines, "_treatment", "treatment_id", "treatment_name", store.get("treatments"))
    if materialize is not None:
        conditions, treatments = materialize(conditions), materialize(treatments)
    all_conditions = conditions if not has_store else store["conditions"].select("condition_id", "condition_name").unionByName(conditions)
    all_treatments = treatments if not has_store else store["treatments"].select("treatment_id", "treatment_name").unionByName(treatments)

    # 2. Subject decisions.
    defining = F.struct(ORD, "_project", "_condition", "_treatment", "_age", "_sex", "_response")
    dec = lines.groupBy(F.col("_subject").alias("subject")).agg(F.min(F.when(F.col("_age_ok"), defining)).alias("_d"), F.min(F.when(~F.col("_age_ok"), F.col(ORD))).alias("_bad"))
    if has_store:
        known = store["subjects"].select(F.col("subject_id").alias("subject"), F.lit(True).alias("_in_store"))
        dec = dec.join(known, "subject", "left")
    else:
        dec = dec.withColumn("_in_store", F.lit(None).cast("boolean"))
    if decided is not None:
        prior = decided.select("subject", F.col("_def").alias("_prior_def"), F.col("_stored").alias("_prior_stored"))
        dec = dec.join(prior, "subject", "left")
    else:
        dec = dec.withColumn("_prior_def", F.lit(None).cast(dec.schema["_d"].dataType[ORD].dataType)).withColumn(
            "_prior_stored", F.lit(None).cast("boolean")
        )
    has_prior = F.col("_prior_def").isNotNull()
    dec = dec.select(
        "subject",
        "_d",
        F.least(F.col(f"_d.{ORD}"), "_bad").alias("_first"),
        "_prior_def",
        F.when(has_prior, F.col("_prior_def")).otherwise(F.col(f"_d.{ORD}")).alias("_def"),
        F.when(has_prior, F.col("_prior_stored"))
        .when(F.col("_in_store"), F.lit(True))
        .when(F.col("_d").isNotNull(), _subject_rules_ok("_d"))
        .alias("_stored"),
        (~has_prior & F.coalesce(~F.col("_in_store"), F.lit(True)) & F.col("_d").isNotNull() & _subject_rules_ok("_d")).alias("_new"),
    ).withColumn("_whole", F.coalesce(F.col("_stored") & (F.col("_first") >= F.col("_def")), F.lit(False))).drop("_first")

    if materialize is not None:
        dec = materialize(dec)
    cond_ids = all_conditions.select(F.col("condition_name").alias("_cname"), "condition_id")
    treat_ids = all_treatments.select(F.col("treatment_name").alias("_tname"), "treatment_id")
    subjects = (
        dec.where("_new")
        .select(
            F.col("subject").alias("subject_id"),
            F.col("_d._project").alias("project_id"),
            F.col("_d._condition").alias("_cname"),
            F.col("_d._treatment").alias("_tname"),
            F.col("_d._age").alias("age"),
            F.col("_d._sex").alias("sex"),
            F.col("_d._response").alias("response"),
        )
        .join(cond_ids, "_cname", "left")
        .join(treat_ids, "_tname", "left")
        .select("subject_id", "project_id", "condition_id", "treatment_id", "age", "sex", "response")
    )
    # Decisions first made by these lines, for later batches of the same load.
    decisions = dec.where(F.col("_def").isNotNull() & F.col("_prior_def").isNull()).select("subject", "_def", "_stored")

    # 3. Lines that reach the sample step.
    def tag(some: DataFrame, decisions: DataFrame) -> DataFrame:
        return some.join(decisions.select(F.col("subject").alias("_subject"), "_def", "_stored"), "_subject", "left").withColumn(
            "_reaches", F.coalesce(F.col("_stored") & (F.col(ORD) >= F.col("_def")), F.lit(False))
        )

    lines = lines.drop("_condition", "_treatment", "_age_ok", "_age", "_sex", "_response")
    alone = None  # lines that no other line and no stored row bears on
    if materialize is None:
        tagged = tag(lines, dec)
    else:
        partly = materialize(_hashes(dec.where("not _whole"), "subject"))
        if partly.count() > MOST_REPEATS:
            tagged = materialize(tag(lines, dec))
        else:
            whole = _among(lines, "_subject", partly, "left_anti").withColumns({"_def": F.col(ORD), "_stored": F.lit(True), "_reaches": F.lit(True)})
            tagged = whole.unionByName(materialize(tag(_among(lines, "_subject", partly), _among(dec, "subject", partly))))
        ids = _hashes(lines, "_sample")
        if has_store:
            ids = ids.unionByName(_hashes(store["samples"], "sample_id"))
        shared = materialize(ids.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash"))
        if shared.count() <= MOST_REPEATS:
            alone = _among(tagged, "_sample", shared, "left_anti")
            tagged = materialize(_among(tagged, "_sample", shared))
            store = store | {name: _among(store[name], "sample_id", shared) for name in ("samples", "cell_counts") if has_store}
            sample_lines = sample_lines if sample_lines is None else _among(sample_lines, "sample_id", shared)
    valid_sample = (F.col("_time") >= 0) & F.col("_sample_type").isin(*SAMPLE_TYPES)
    is_sample = F.col("_reaches") & F.col("_time").isNotNull() & valid_sample
    sample_struct = F.struct(ORD, "_subject", "_sample_type", "_time")
    firsts = tagged.where(is_sample).groupBy("_sample").agg(F.min(sample_struct).alias("_s"))
    if has_store:
        firsts = firsts.join(store["samples"].select(F.col("sample_id").alias("_sample")), "_sample", "left_anti")
    if materialize is not None:
        firsts = materialize(firsts)
    all_firsts = firsts if alone is None else firsts.unionByName(alone.where(is_sample).select("_sample", sample_struct.alias("_s")))
    samples = all_firsts.select(
        F.col("_sample").alias("sample_id"),
        F.col("_s._subject").alias("subject_id"),
        F.col("_s._sample_type").alias("sample_type"),
        F.col(f"_s._time").alias(TIME),
    )

    # Every sample a line can attach counts to: new ones from their own line
    # on, stored ones that have no counts yet likewise, or from any line where
    # their own is unknown.
    targets = firsts.select(
        "_sample",
        F.col(f"_s.{ORD}").alias("_sample_ord"),
        F.lit(False).alias("_old"),
        F.lit(False).alias("_had_counts"),
        F.col(f"_s.{ORD}").alias("_from"),
    )
    if has_store:
        ord_type = targets.schema["_sample_ord"].dataType
        with_counts = store["cell_counts"].select(F.col("sample_id").alias("_sample")).distinct().withColumn("_hc", F.lit(True))
        old = (
            store["samples"].select(F.col("sample_id").alias("_sample")).distinct()
            .join(with_counts, "_sample", "left")
        )
        if sample_lines is None:
            old = old.withColumn("_line", F.lit(None).cast(ord_type))
        else:
            old = old.join(sample_lines.select(F.col("sample_id").alias("_sample"), "_line"), "_sample", "left")
        targets = targets.unionByName(
            old.select(
                "_sample",
                F.lit(None).cast(ord_type).alias("_sample_ord"),
                F.lit(True).alias("_old"),
                F.coalesce(F.col("_hc"), F.lit(False)).alias("_had_counts"),
                F.col("_line").alias("_from"),
            )
        )

    # 4. Counts: first qualifying line at or after the sample's own line.
    t2 = tagged.join(targets, "_sample", "inner")
    qualifies = (
        F.col("_reaches")
        & F.col("_time").isNotNull()
        & F.col("_counts_ok")
        & ~F.col("_had_counts")
        & (F.col("_from").isNull() | (F.col(ORD) >= F.col("_from")))
    )
    count_struct = F.struct(ORD, *[F.col(f"_n_{c}").alias(c) for c in PANEL])
    counts_first = t2.where(qualifies).groupBy("_sample").agg(F.min(count_struct).alias("_c"))
    if materialize is not None:
        counts_first = materialize(counts_first)
    has_both = is_sample & F.col("_counts_ok")
    all_counts = counts_first if alone is None else counts_first.unionByName(alone.where(has_both).select("_sample", count_struct.alias("_c")))
    cell_counts = all_counts.select(F.col("_sample").alias("sample_id"), *[F.col(f"_c.{c}").alias(c) for c in PANEL])

    # 5. Quarantine: every line that stored nothing, copies included.
    src = targets.select("_sample", "_sample_ord", "_old").join(
        counts_first.select("_sample", F.col(f"_c.{ORD}").alias("_counts_ord")), "_sample", "left"
    )
    t3 = tagged.join(src, "_sample", "left")
    if alone is not None:
        t3 = t3.unionByName(alone.withColumns({"_sample_ord": F.when(is_sample, F.col(ORD)), "_old": F.lit(False), "_counts_ord": F.when(has_both, F.col(ORD))}))
    reason = (
        F.when(F.col("_def").isNull() | (F.col(ORD) < F.col("_def")), F.lit("age"))
        .when(~F.col("_stored"), F.lit("subject"))
        .when(F.col("_time").isNull(), F.lit("time"))
        .when(~valid_sample, F.lit("sample"))
        .when(~F.col("_counts_ok"), F.lit("counts"))
        .otherwise(F.lit("repeat"))
    )
    accepted = F.coalesce(
        ((F.col(ORD) == F.col("_sample_ord")) & F.col("_counts_ok")) | (F.col(ORD) == F.col("_counts_ord")),
        F.lit(False),
    )
    stored_earlier = F.coalesce(F.col("_old"), F.lit(False)) | F.coalesce(F.col("_sample_ord") < F.col(ORD), F.lit(False))
    counted = (
        F.when(F.col("_reason").isin("age", "subject", "time", "counts"), F.lit(True))
        .when(F.col("_reason") == "sample", ~stored_earlier)
        .otherwise(F.lit(False))
    )
    rejected = (
        t3.withColumn("_reason", reason)
        .withColumn("_emit", F.col("_copies") - F.when(accepted, F.lit(1)).otherwise(F.lit(0)))
        .where(F.col("_emit") > 0)
        .withColumn("_k", F.explode(F.sequence(F.lit(1), F.col("_emit").cast("int"))))
        .select(
            F.col(f"{ORD}.feed_file"),
            F.col(f"{ORD}.line_no"),
            F.col("_subject").alias("subject"),
            F.col("_sample").alias("sample"),
            F.col("_reason").alias("reason"),
            counted.alias("counted"),
            F.col(f"{ORD}.received_at"),
            F.col("_project").alias("project"),
        )
    )
    own_lines = all_firsts.select(F.col("_sample").alias("sample_id"), F.col(f"_s.{ORD}").alias("_line"))
    return Resolution(projects, conditions, treatments, subjects, samples, cell_counts, rejected, decisions, own_lines)


def rejected_reason_counts(rejected: DataFrame) -> DataFrame:
    """Lines per rejection reason and how many of them count as skipped."""
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("counted"), F.lit(1))).alias("counted_lines")
    )


def quarantine_by_project(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per project text (NULL read as ''): feed lines, rejected lines and lines counted as skipped."""
    lines = feed.groupBy(null_to_blank(F.col("project")).alias("project")).agg(F.count(F.lit(1)).alias("lines"))
    rej = rejected.groupBy("project").agg(
        F.count(F.lit(1)).alias("rejected"), F.count(F.when(F.col("counted"), F.lit(1))).alias("skipped")
    )
    out = lines.join(rej, "project", "left")
    return out.select(
        "project",
        "lines",
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
    )


def load_audit_by_file(feed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per delivered file: lines, rejected lines, lines counted as skipped, landing time."""
    lines = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("landed_at"))
    rej = rejected.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rejected"), F.count(F.when(F.col("counted"), F.lit(1))).alias("skipped")
    )
    out = lines.join(rej, "feed_file", "left")
    return out.select(
        "feed_file",
        "lines",
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("skipped", F.lit(0)).cast("long").alias("skipped"),
        "landed_at",
    )
