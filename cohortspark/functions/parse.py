"""Parsing raw feed text into typed values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding whitespace, an optional sign, ASCII digits
# with single underscores allowed between digits.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$"


def parse_int(text: Column) -> Column:
    """Text to a 64-bit integer, NULL when the text is not integer text.

    Out-of-range values give NULL as well (``try_cast``).  A text that its number
    is written back as needs no pattern, which saves most of the time.
    """
    number = text.try_cast("long")
    cleaned = F.regexp_replace(text, r"[\s_]", "")
    return F.when(number.cast("string") == text, number).when(text.rlike(INTEGER_TEXT), cleaned.try_cast("long"))


def is_int_text(text: Column) -> Column:
    """True when ``text`` parses as a 64-bit integer; False for NULL."""
    return F.coalesce(parse_int(text).isNotNull(), F.lit(False))


def blank_to_null(text: Column) -> Column:
    """'' becomes NULL; other text is kept exactly."""
    return F.when(text != "", text)


def null_to_blank(text: Column) -> Column:
    """NULL becomes '', as an empty CSV field reads."""
    return F.coalesce(text, F.lit(""))


def is_empty(text: Column) -> Column:
    return text.isNull() | (text == "")
