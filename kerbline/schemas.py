"""Schema definitions for the source tables and the ticket message."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_MOMENT = TimestampNTZType()


def _build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order. Columns are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


TICKETS = _build_schema(
    """
    summons_number plate_id registration_state plate_type issue_date violation_code vehicle_body_type
    vehicle_make issuing_agency street_code1 street_code2 street_code3 vehicle_expiration_date
    violation_location violation_precinct issuer_precinct issuer_code issuer_command issuer_squad
    violation_time time_first_observed violation_county violation_in_front_of_or_opposite house_number
    street_name intersecting_street date_first_observed law_section sub_division violation_legal_code
    days_parking_in_effect from_hours_in_effect to_hours_in_effect vehicle_color unregistered_vehicle
    vehicle_year meter_number feet_from_curb violation_post_code violation_description
    no_standing_or_stopping_violation hydrant_violation double_parking_violation data_year
    """,
    summons_number=_LONG,
    violation_code=_LONG,
    street_code1=_LONG,
    street_code2=_LONG,
    street_code3=_LONG,
    data_year=_INT,
)

STREET_CODE_COLUMNS = ("street_code1", "street_code2", "street_code3")

# Time-of-day columns that are merged into their corresponding date columns during cleaning.
MERGED_CLOCK_COLUMNS = ("violation_time", "time_first_observed")

# Integer values stored as strings, where 0 means "unknown".
NUMERIC_TEXT_COLUMNS = (
    "violation_precinct",
    "issuer_precinct",
    "issuer_code",
    "law_section",
    "vehicle_year",
    "feet_from_curb",
)

_MESSAGE_EXCLUDED_COLUMNS = (*STREET_CODE_COLUMNS, *MERGED_CLOCK_COLUMNS, "data_year")
MESSAGE_FIELDS = (
    *(name for name in TICKETS.names if name not in _MESSAGE_EXCLUDED_COLUMNS),
    "street_code",
    "latitude",
    "longitude",
)

TICKET_LINES = _build_schema("file_name line_no line_text", line_no=_LONG)

TICKET_MESSAGES = _build_schema(
    "message_id sent_at payload", message_id=_LONG, sent_at=_MOMENT
)

STREET_DICTIONARY = _build_schema("line_text")

STREET_SEGMENTS = _build_schema(
    "segment_id street street_key vertices",
    segment_id=_LONG,
    vertices=ArrayType(_build_schema("x y", x=_DOUBLE, y=_DOUBLE)),
)

STREET_LOCATIONS = _build_schema(
    "borough street_code street_names longitude latitude",
    street_code=_LONG,
    longitude=_DOUBLE,
    latitude=_DOUBLE,
)

BUSINESSES = _build_schema("""
    dca_license_number license_type license_status industry business_name business_name_2
    address_street_name borough_code longitude latitude location_text
    """)

ATTRACTIONS = _build_schema(
    "attraction_id tourist_spot address zipcode", attraction_id=_LONG
)

SCHOOLS = _build_schema(
    "school_name boro primary_address_line_1 bus subway total_students city data_year",
    total_students=_LONG,
    data_year=_INT,
)

PARK_EVENTS = _build_schema(
    "event_name date_and_time borough venue attendance", attendance=_LONG
)

PERMITTED_EVENTS = _build_schema(
    """
    event_id event_name start_date_time end_date_time event_type event_borough event_location
    community_board police_precinct
    """,
    event_id=_LONG,
)

WEATHER_MEASURES = ("temp_c", "dwpt", "rhum", "prcp", "wdir", "wspd", "pres", "coco")

# Snow depth, wind gusts and sunshine, which the weather stations rarely report.
SPARSE_WEATHER_MEASURES = ("snow", "wpgt", "tsun")

WEATHER_HOURS = _build_schema(
    "observed_at borough temp_c dwpt rhum prcp snow wdir wspd wpgt pres tsun coco",
    observed_at=_MOMENT,
    **dict.fromkeys(WEATHER_MEASURES + SPARSE_WEATHER_MEASURES, _DOUBLE),
)

ADDRESS_FIXES = _build_schema("match_text applies_to fixed_address")

SOURCE_SCHEMAS = {
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "ticket_messages": TICKET_MESSAGES,
    "street_dictionary": STREET_DICTIONARY,
    "street_segments": STREET_SEGMENTS,
    "businesses": BUSINESSES,
    "attractions": ATTRACTIONS,
    "schools": SCHOOLS,
    "park_events": PARK_EVENTS,
    "permitted_events": PERMITTED_EVENTS,
    "weather_hours": WEATHER_HOURS,
    "address_fixes": ADDRESS_FIXES,
}


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def validate_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
