"""Strict date parsing and calendar features for statement dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekofyear, when

SUNDAY = 6

# Stricter than Spark's cast, which accepts padding, single-digit months and trailing times. Year 0000 is invalid.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(column: str) -> Column:
    """Parse a date in exact ``yyyy-MM-dd`` format, returning null for malformed or invalid dates."""
    date_str = col(column).cast("string")
    return when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date"))


def is_day_of_week(column: str, weekday: int = SUNDAY) -> Column:
    """Check whether the date falls on the given day of the week (Monday = 0)."""
    return F.weekday(column) == weekday


def extract_calendar_features(column: str) -> list[Column]:
    """Return the day of the week (Monday = 0), the ISO 8601 week number and a Sunday flag."""
    return [
        F.weekday(column).alias("day_of_week"),
        weekofyear(column).alias("iso_week"),
        is_day_of_week(column).alias("is_sunday"),
    ]
