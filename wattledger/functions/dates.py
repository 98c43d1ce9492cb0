"""Strict date and timestamp parsing, and calendar arithmetic. The session time zone must be UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import months_between, trunc

from wattledger.functions import ColumnLike
from wattledger.functions.text import parse_padded

DATE_PATTERN = r"(?!0000)\d{4}-\d{1,2}-\d{1,2}"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
# Exclude a trailing " UTC" after the time from the capture group, so the cast avoids a time zone lookup per value.
_TIMESTAMP_PATTERN = rf"({DATE_PATTERN}(?:{_TIME_PATTERN}(?:(?:Z|[+-]\d\d:\d\d)(?! UTC))?|(?! UTC)))(?: UTC)?"


def parse_date(text: ColumnLike) -> Column:
    """Parse a ``yyyy-m-d`` date. Invalid dates, year-only values and values with a time component return null."""
    return parse_padded(text, f"({DATE_PATTERN})", "date")


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a date with optional time, fractional seconds and time zone (default UTC). Other formats return null."""
    return parse_padded(text, _TIMESTAMP_PATTERN, "timestamp")


def month_start(value: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(value, "month")


def months_apart(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Return the signed difference in calendar months between two dates, ignoring the day of the month."""
    return months_between(month_start(later), month_start(earlier)).cast("bigint")
