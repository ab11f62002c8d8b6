"""Formatting, bucketing and truncation of dates and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, get, lit, substring, trunc

PERIOD_KINDS = ("day", "month", "year")


def format_time(timestamp: Column) -> Column:
    """Format the time as ``HH:mm:ss``. Avoids ``date_format``, which shifts times in the session zone's DST gap."""
    return substring(timestamp.cast("string"), 12, 8)


def time_of_day(hour: Column) -> Column:
    """Bucket an hour into one of four six-hour periods. A null or out-of-range hour defaults to night."""
    bucket_labels = lit(["night", "morning", "afternoon", "evening"])
    return coalesce(get(bucket_labels, floor(hour / 6).cast("int")), lit("night"))


def period_start(date: Column, granularity: str) -> Column:
    """Truncate a date to the start of its day, month or year."""
    if granularity not in PERIOD_KINDS:
        raise ValueError(
            f"Unknown period {granularity!r}; choose from {', '.join(PERIOD_KINDS)}"
        )
    return date if granularity == "day" else trunc(date, granularity)
