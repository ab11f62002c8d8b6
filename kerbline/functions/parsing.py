"""Strict parsers for the numbers, dates and times that the sources store as strings.

Malformed input returns null and never fails a job. Every parser validates the format before casting,
because Spark's casts accept far more than the source formats allow and a failed cast incurs the cost of
an exception. Timestamps are ``timestamp_ntz``, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    length,
    lit,
    lpad,
    nanvl,
    nullif,
    overlay,
    regexp_extract,
    substring,
    substring_index,
    timestamp_add,
    when,
)

# Dates outside this range are placeholders such as 88880808.
EARLIEST_DATE = "1677-09-22"
LATEST_DATE = "2262-04-11"

_INTEGER_PATTERN = r"-?\d{1,18}(?:\.0)?"
_DECIMAL_PATTERN = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
# Matches any valid month and day, including February 29. {0} is the separator.
_MONTH_DAY_PATTERN = (
    r"(?!02{0}3|(?:0[469]|11){0}31)(?:0[1-9]|1[0-2]){0}(?:[12]\d|0[1-9]|3[01])"
)
_ISO_DATE_PATTERN = rf"\d{{4}}-{_MONTH_DAY_PATTERN.format('-')}"
_ISO_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"{_ISO_DATE_PATTERN}(?:[T ]{_ISO_TIME_PATTERN}(?:\.\d{{3}})?)?"
)
_US_TIMESTAMP_PATTERN = rf"{_MONTH_DAY_PATTERN.format('/')}/\d{{4}}(?: (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)?"
_TICKET_TIME_PATTERN = r"(1[0-2]|0[1-9]|[1-9])([0-5]\d|\d)[APap]"
_FOUR_DIGIT_TIME_PATTERN = r"(?:0\d|1[0-2])[0-5]\d[APap]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def number(text: Column) -> Column:
    """Parse an integer of up to 18 digits. Both ``0014`` and ``14.0`` parse as 14."""
    return when(
        is_full_match(text, _INTEGER_PATTERN), substring_index(text, ".", 1)
    ).cast("long")


def zero_to_null(value: Column) -> Column:
    """Replace 0, the sentinel value for "unknown", with null."""
    return nullif(value, lit(0))


def decimal_number(text: Column) -> Column:
    """Parse a number with an optional fraction and exponent as a double."""
    return when(is_full_match(text, _DECIMAL_PATTERN), text).cast("double")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return nanvl(value, lit(None))


def parse_timestamp_date(text: Column) -> Column:
    """Parse the date from an ISO (``2021-03-28T11:30:00.000``) or US (``03/28/2021 11:30:00 AM``) timestamp."""
    us_as_iso = concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
    iso_date = when(
        is_full_match(text, _ISO_TIMESTAMP_PATTERN), substring(text, 1, 10)
    ).when(is_full_match(text, _US_TIMESTAMP_PATTERN), us_as_iso)
    return _cast_date_in_range(iso_date)


def moment(text: Column) -> Column:
    """Parse a timestamp in ISO or US format. The time is optional and defaults to midnight."""
    us_hour = _to_24_hour(substring(text, 12, 2), text.endswith("PM"))
    time = (
        when(length(text) == 10, "00:00")
        .when(
            is_full_match(text, _US_TIMESTAMP_PATTERN),
            concat(us_hour.cast("string"), substring(text, 14, 6)),
        )
        .otherwise(substring(text, 12, 12))
    )
    return concat(parse_timestamp_date(text).cast("string"), lit(" "), time).try_cast(
        "timestamp_ntz"
    )


def plain_moment(text: Column) -> Column:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``, the format used in messages."""
    in_range = substring(text, 1, 10).between(EARLIEST_DATE, LATEST_DATE)
    return when(
        is_full_match(text, f"{_ISO_DATE_PATTERN} {_ISO_TIME_PATTERN}") & in_range, text
    ).try_cast("timestamp_ntz")


def compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date."""
    in_range = text.between(
        EARLIEST_DATE.replace("-", ""), LATEST_DATE.replace("-", "")
    )
    matches_format = is_full_match(text, rf"\d{{4}}{_MONTH_DAY_PATTERN.format('')}")
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(in_range & matches_format, iso_date).try_cast("date")


def is_valid_ticket_time(text: Column) -> Column:
    """Check whether `parse_ticket_minutes` can parse the string."""
    return is_full_match(_normalize_zero_hour(text), _TICKET_TIME_PATTERN)


def parse_ticket_minutes(text: Column) -> Column:
    """Parse a ticket time as minutes since midnight: ``0143P`` and ``143p`` are 13:43, ``0030A`` is 00:30."""
    normalized = _normalize_zero_hour(text)
    padded = concat(
        *(
            lpad(regexp_extract(normalized, _TICKET_TIME_PATTERN, group), 2, "0")
            for group in (1, 2)
        )
    )
    hhmm = when(
        is_full_match(text, _FOUR_DIGIT_TIME_PATTERN), substring(text, 1, 4)
    ).when(is_full_match(normalized, _TICKET_TIME_PATTERN), padded)
    hour = _to_24_hour(substring(hhmm, 1, 2), text.endswith("P") | text.endswith("p"))
    return hour * 60 + substring(hhmm, 3, 2).cast("int")


def combine_date_and_time(date: Column, clock: Column) -> Column:
    """Combine a date and a ticket time string into a timestamp, or null if either is missing or invalid."""
    return timestamp_add(
        "MINUTE", parse_ticket_minutes(clock), date.cast("timestamp_ntz")
    )


def clock_text(clock: Column) -> Column:
    """Format a ticket time as ``HH:mm:00``, which sorts and compares chronologically."""
    minutes = parse_ticket_minutes(clock)
    hour, minute = (
        lpad(part.cast("string"), 2, "0")
        for part in (floor(minutes / 60), minutes % 60)
    )
    return concat(hour, lit(":"), minute, lit(":00"))


def _normalize_zero_hour(clock: Column) -> Column:
    return when(clock.startswith("00"), overlay(clock, lit("12"), 1)).otherwise(clock)


def _to_24_hour(hour_12: Column, is_pm: Column) -> Column:
    return hour_12.cast("int") % 12 + is_pm.cast("int") * 12


def _cast_date_in_range(iso_date: Column) -> Column:
    return when(iso_date.between(EARLIEST_DATE, LATEST_DATE), iso_date).try_cast("date")
