"""Table layouts, the measurement panel and the default study cohort."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The five immune-cell populations of the panel, in report order.
PANEL: tuple[str, ...] = ("b_cell", "cd8_t_cell", "cd4_t_cell", "nk_cell", "monocyte")

# The six tables of the normalised store, parents before children.
STORE_TABLES: tuple[str, ...] = (
    "projects",
    "conditions",
    "treatments",
    "subjects",
    "samples",
    "cell_counts",
)

FEED_TABLE = "cell_count_feed"

# The fifteen delivered CSV fields, in file order.
FEED_FIELDS: tuple[str, ...] = (
    "project",
    "condition",
    "treatment",
    "subject",
    "age",
    "sex",
    "response",
    "sample",
    "sample_type",
    "time_from_treatment_start",
    *PANEL,
)

# Columns that identify one delivered line and its landing time.
FEED_META: tuple[str, ...] = ("feed_file", "line_no", "received_at")

# Landing order of feed lines.
LANDING_ORDER: tuple[str, ...] = ("received_at", "feed_file", "line_no")

# Values allowed by the store's CHECK rules.
SEXES: tuple[str, ...] = ("M", "F", "O")
RESPONSES: tuple[str, ...] = ("yes", "no")
SAMPLE_TYPES: tuple[str, ...] = ("PBMC", "WB")
AGE_MIN_EXCLUSIVE = 0
AGE_MAX_EXCLUSIVE = 150

STORE_SCHEMAS: dict[str, T.StructType] = {
    "projects": T.StructType([T.StructField("project_id", T.StringType(), False)]),
    "conditions": T.StructType(
        [
            T.StructField("condition_id", T.LongType(), False),
            T.StructField("condition_name", T.StringType(), False),
        ]
    ),
    "treatments": T.StructType(
        [
            T.StructField("treatment_id", T.LongType(), False),
            T.StructField("treatment_name", T.StringType(), False),
        ]
    ),
    "subjects": T.StructType(
        [
            T.StructField("subject_id", T.StringType(), False),
            T.StructField("project_id", T.StringType(), False),
            T.StructField("condition_id", T.LongType(), False),
            T.StructField("treatment_id", T.LongType(), False),
            T.StructField("age", T.LongType(), True),
            T.StructField("sex", T.StringType(), True),
            T.StructField("response", T.StringType(), True),
        ]
    ),
    "samples": T.StructType(
        [
            T.StructField("sample_id", T.StringType(), False),
            T.StructField("subject_id", T.StringType(), False),
            T.StructField("sample_type", T.StringType(), False),
            T.StructField("time_from_treatment_start", T.LongType(), False),
        ]
    ),
    "cell_counts": T.StructType(
        [T.StructField("sample_id", T.StringType(), False)]
        + [T.StructField(p, T.LongType(), False) for p in PANEL]
    ),
}

STORE_KEYS: dict[str, str] = {
    "projects": "project_id",
    "conditions": "condition_id",
    "treatments": "treatment_id",
    "subjects": "subject_id",
    "samples": "sample_id",
    "cell_counts": "sample_id",
}

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
    + [T.StructField(f, T.StringType(), True) for f in FEED_FIELDS]
)


@dataclass(frozen=True)
class Cohort:
    """Selection of samples for an analysis.

    Names compare exactly (case and spaces matter).  ``responses`` of None
    keeps every response, NULL included; ``time`` of None keeps all visits.
    """

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "PBMC"
    responses: tuple[str, ...] | None = ("yes", "no")
    time: int | None = None
    panel: tuple[str, ...] = field(default=PANEL)

    def at(self, time: int | None) -> "Cohort":
        return Cohort(self.condition, self.treatment, self.sample_type, self.responses, time, self.panel)

    def any_response(self) -> "Cohort":
        return Cohort(self.condition, self.treatment, self.sample_type, None, self.time, self.panel)


# The responder study: melanoma patients on miraclib, PBMC samples, known response.
STUDY = Cohort()
# The baseline subset: the same patients at day 0, any response.
BASELINE = Cohort(responses=None, time=0)
