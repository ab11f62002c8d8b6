"""DuckDB SQL equivalents of the event jobs."""

from kerbline.functions.expressions_sql import (
    parse_borough_code,
    parse_timestamp,
    standardize_street_name,
)
from kerbline.plans.dictionary_sql import ENTRIES

_ONE_DAY_PERMITS = f"""(
    SELECT *, CAST(starts AS DATE) AS event_date, strftime(starts, '%H:%M:%S') AS event_time,
        {parse_borough_code("event_borough", "name")} AS borough,
        string_split(lower(event_location), ' between')[1] AS place
    FROM (SELECT *, {parse_timestamp("start_date_time")} AS starts, {parse_timestamp("end_date_time")} AS ends FROM permitted_events)
    WHERE event_date = CAST(ends AS DATE) AND year(starts) >= 2014
)"""

LOCATED_EVENTS = f"""
    SELECT event_id, event_name, event_type, police_precinct, event_date, event_time, borough, street_code, address_name
    FROM (SELECT *, {standardize_street_name("place")} AS address_name FROM {_ONE_DAY_PERMITS})
    JOIN {ENTRIES} USING (borough, address_name)
"""

EVENTS_ON_PARK_FIELDS = f"""
    SELECT event_id, event_type, event_date, borough, street_code, address_name
    FROM (SELECT *, {standardize_street_name("string_split(place, ':')[1]")} AS address_name FROM {_ONE_DAY_PERMITS})
    JOIN {ENTRIES} USING (borough, address_name)
    WHERE place LIKE '%:%'
"""

EARLIEST_EVENTS = f"""
    SELECT CAST(row_number() OVER in_order AS INT) AS rank_no,
        event_date, event_time, event_id, borough, street_code, address_name
    FROM ({LOCATED_EVENTS})
    WINDOW in_order AS (ORDER BY event_date, event_time, event_id, borough, street_code, address_name)
    QUALIFY rank_no <= 100
"""

LOCATED_PARK_EVENTS = f"""
    SELECT event_name, attendance, CAST(starts AS DATE) AS event_date, strftime(starts, '%H:%M:%S') AS event_time,
        entry.*
    FROM (SELECT *, {parse_timestamp("date_and_time")} AS starts, {standardize_street_name("venue")} AS name FROM park_events) AS event
    LEFT JOIN address_fixes ON applies_to = 'venue' AND match_text = name
    JOIN {ENTRIES} AS entry
        ON entry.borough = {parse_borough_code("event.borough", "name")} AND address_name = coalesce(fixed_address, name)
"""
