"""DuckDB reference queries for the cleaning jobs."""

from kerbline.codes import PLATE_TYPES, REGISTRATION_STATES
from kerbline.functions.expressions_sql import (
    TICKETS_WITH_BOROUGH,
    clock,
    compact_date,
    parse_integer,
    quoted,
)

CLEANED_TICKETS = f"""
    SELECT * EXCLUDE (
        street_code1, street_code2, street_code3, violation_time, time_first_observed, violation_location,
        borough, issue_day, issue_time
    ) REPLACE (
        borough AS violation_county,
        issue_time AS issue_date,
        {compact_date("date_first_observed")} + {clock("time_first_observed")} AS date_first_observed,
        {compact_date("vehicle_expiration_date")} AS vehicle_expiration_date,
        CAST({clock("from_hours_in_effect")} AS VARCHAR) AS from_hours_in_effect,
        CAST({clock("to_hours_in_effect")} AS VARCHAR) AS to_hours_in_effect,
        nullif(violation_code, 0) AS violation_code,
        nullif({parse_integer("violation_precinct")}, 0) AS violation_precinct,
        nullif({parse_integer("issuer_precinct")}, 0) AS issuer_precinct,
        nullif({parse_integer("issuer_code")}, 0) AS issuer_code,
        nullif({parse_integer("law_section")}, 0) AS law_section,
        if({parse_integer("vehicle_year")} <= 2024, nullif({parse_integer("vehicle_year")}, 0), NULL) AS vehicle_year,
        coalesce({parse_integer("feet_from_curb")}, 0) AS feet_from_curb,
        upper(vehicle_make) AS vehicle_make,
        if(regexp_full_match(upper(plate_id), '[A-Z0-9]{{5,8}}'), upper(plate_id), NULL) AS plate_id,
        if(registration_state IN {quoted(REGISTRATION_STATES)}, registration_state, NULL) AS registration_state,
        if(plate_type IN {quoted(PLATE_TYPES)}, plate_type, NULL) AS plate_type,
        nullif(nullif(meter_number, '0'), '-') AS meter_number,
        coalesce(unregistered_vehicle = '0', false) AS unregistered_vehicle,
        concat(
            replace(days_parking_in_effect, ' ', 'B'), repeat('B', 7 - coalesce(length(days_parking_in_effect), 0))
        ) AS days_parking_in_effect
    )
    FROM {TICKETS_WITH_BOROUGH}
"""

COLLAPSED_MAKES = """
    SELECT summons_number, vehicle_make,
        CASE WHEN vehicle_make IS NULL THEN NULL
             WHEN count(*) OVER (PARTITION BY upper(vehicle_make)) >= 100 THEN upper(vehicle_make)
             ELSE 'OTHER' END AS collapsed_make
    FROM tickets
"""
