"""Column expressions that derive fields from raw tickets, referencing source columns by their schema names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    length,
    lit,
    rpad,
    translate,
    upper,
    when,
    zeroifnull,
)

from kerbline.codes import PLATE_TYPES, WEEKDAYS
from kerbline.functions.boroughs import county_borough, is_known_county
from kerbline.functions.parsing import (
    combine_date_and_time,
    parse_ticket_minutes,
    compact_date,
    is_valid_ticket_time,
    is_full_match,
    parse_timestamp_date,
    zero_to_null,
    number,
)

LATEST_MODEL_YEAR = 2024
UNKNOWN_PLATE_TYPE = " "
PARKING_DAY_FLAGS = tuple(f"parking_{weekday}" for weekday in WEEKDAYS)


def borough() -> Column:
    """Return the borough code, or null if the county spelling is unknown."""
    return county_borough(col("violation_county"))


def has_borough() -> Column:
    """Check whether `borough` is not null."""
    return is_known_county(col("violation_county"))


def street_code() -> Column:
    """Return the first non-null, non-zero code among the street and its two cross streets."""
    return expr(
        "coalesce(nullif(street_code1, 0), nullif(street_code2, 0), nullif(street_code3, 0))"
    )


def issue_day() -> Column:
    """Parse the issue date, regardless of whether the violation time is valid."""
    return parse_timestamp_date(col("issue_date"))


def issue_time() -> Column:
    """Combine the issue date and violation time into a timestamp, or null if either is invalid."""
    return combine_date_and_time(issue_day(), col("violation_time"))


def timed_issue_day() -> Column:
    """Return the date of `issue_time` without the cost of computing the full timestamp."""
    return when(is_valid_ticket_time(col("violation_time")), issue_day())


def issue_hour() -> Column:
    """Return the hour of the violation time, from 0 to 23."""
    return floor(parse_ticket_minutes(col("violation_time")) / 60).cast("int")


def first_observed() -> Column:
    """Return the timestamp when the vehicle was first observed, or null if the date or time is invalid."""
    return combine_date_and_time(
        compact_date(col("date_first_observed")), col("time_first_observed")
    )


def plate_id() -> Column:
    """Return the uppercased plate ID, or null unless it is five to eight alphanumeric characters."""
    plate = upper("plate_id")
    return when(is_full_match(plate, "[A-Z0-9]{5,8}"), plate)


def plate_category() -> Column:
    """Return the plate type as a categorical feature. Unknown types share one level and nulls are preserved."""
    plate_type = col("plate_type")
    return when(~plate_type.isin(PLATE_TYPES), UNKNOWN_PLATE_TYPE).otherwise(plate_type)


def vehicle_year(max_year: int = LATEST_MODEL_YEAR) -> Column:
    """Parse the model year, returning null if it is unknown or later than ``max_year``."""
    year = zero_to_null(number(col("vehicle_year")))
    return when(year <= max_year, year)


def number_or_zero(column_name: str) -> Column:
    """Parse a string column as an integer, defaulting to 0 for missing or invalid values."""
    return zeroifnull(number(col(column_name)))


def is_unregistered() -> Column:
    """Check whether the vehicle was unregistered, which the source encodes as 0."""
    return col("unregistered_vehicle").eqNullSafe("0")


def parking_days() -> Column:
    """Return the days the parking rule applies as ``Y``/``B`` flags, Monday first, padded to at least seven."""
    days = translate(coalesce("days_parking_in_effect", lit("")), " ", "B")
    return rpad(days, greatest(length(days), lit(len(WEEKDAYS))), "B")


def parking_day_flags() -> dict[str, Column]:
    """Return indicator columns ``parking_monday`` to ``parking_sunday``: 1 if the rule applies that day, else 0."""
    return {
        flag: expr(f"int(substring(days_parking_in_effect, {position}, 1) <=> 'Y')")
        for position, flag in enumerate(PARKING_DAY_FLAGS, start=1)
    }
