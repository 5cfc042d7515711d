"""Timezone-naive date and timestamp helpers, unaffected by the session time zone or daylight saving time."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_lit(value: datetime) -> Column:
    """Return `value` as a timestamp_ntz literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_lit(value: date) -> Column:
    """Return `value` as a date literal. Unlike `lit`, this supports years before 1000."""
    return F.expr(f"DATE '{value.isoformat()}'")


def purchase_month() -> Column:
    """Truncate the order purchase timestamp to the first day of the month."""
    return F.trunc("order_purchase_timestamp", "month")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return timestamp.cast("string").substr(1, len("yyyy-MM"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds between two timestamp columns; negative if `end` is before `start`."""
    return (F.col(end) - F.col(start)).cast("decimal(18,6)")
