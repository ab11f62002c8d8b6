"""DuckDB SQL reference queries for the feature tables."""

from kerbline.codes import PLATE_TYPES, WEEKDAYS
from kerbline.functions.expressions_sql import (
    TICKETS_WITH_BOROUGH,
    PARSED_TICKETS,
    compact_date,
    parse_integer,
    quoted,
)
from kerbline.plans.events_sql import LOCATED_EVENTS
from kerbline.plans.weather_sql import HOURLY_WEATHER

_CALENDAR_FEATURES = "CAST(isodow(ticket_date) - 1 AS INT) AS day_of_week, CAST(month(ticket_date) AS INT) AS month_no"
_HIGH_TICKET_LABEL = (
    "CAST(ticket_count > median(ticket_count) OVER () AS INT) AS high_ticket_day"
)
_PLATE_CATEGORY = f"if(plate_type NOT IN {quoted(PLATE_TYPES)}, ' ', plate_type)"
_PARKING_DAYS = ", ".join(
    f"if(days_parking_in_effect[{position}] = 'Y', 1, 0) AS parking_{day}"
    for position, day in enumerate(WEEKDAYS, 1)
)

DAILY_CONTEXT = f"""
    SELECT *,
        (SELECT count(*) FROM ({LOCATED_EVENTS}) WHERE borough = daily.borough AND event_date = ticket_date)
            AS event_count,
        EXISTS (FROM ({HOURLY_WEATHER}) WHERE borough = daily.borough AND weather_date = ticket_date AND prcp > 0)
            AS is_rainy
    FROM (
        SELECT borough, CAST(issue_time AS DATE) AS ticket_date, count(*) AS ticket_count
        FROM {TICKETS_WITH_BOROUGH} WHERE issue_time IS NOT NULL GROUP BY ALL
    ) AS daily
"""

HIGH_TICKET_FEATURES = f"""
    SELECT borough, ticket_date,
        if(borough = 'K', 1, 0) AS county_k, if(borough = 'NY', 1, 0) AS county_ny,
        if(borough = 'Q', 1, 0) AS county_q, if(borough = 'R', 1, 0) AS county_r,
        {_CALENDAR_FEATURES}, event_count, CAST(is_rainy AS INT) AS is_rainy, {_HIGH_TICKET_LABEL}
    FROM ({DAILY_CONTEXT})
"""

CITYWIDE_HIGH_TICKET_FEATURES = f"""
    SELECT *, {_CALENDAR_FEATURES}, {_HIGH_TICKET_LABEL}
    FROM (SELECT issue_day AS ticket_date, count(*) AS ticket_count FROM {PARSED_TICKETS} GROUP BY ALL)
    WHERE ticket_date IS NOT NULL
"""

VIOLATION_CODE_FEATURES = f"""
    SELECT summons_number, borough, {_PLATE_CATEGORY} AS plate_type, street_code, model_year AS vehicle_year,
        if(unregistered_vehicle = '0', 1, 0) AS unregistered_vehicle,
        coalesce({parse_integer("feet_from_curb")}, 0) AS feet_from_curb,
        CAST(isodow(issue_time) - 1 AS INT) AS day_of_week, CAST(hour(issue_time) AS INT) AS issue_hour,
        if(expires < issue_time, 1, 0) AS is_expired, {_PARKING_DAYS}, violation_code
    FROM (
        SELECT *, {parse_integer("vehicle_year")} AS model_year, {compact_date("vehicle_expiration_date")} AS expires
        FROM {TICKETS_WITH_BOROUGH} WHERE plate_type IS NOT NULL
    )
    WHERE street_code IS NOT NULL AND issue_time IS NOT NULL AND expires IS NOT NULL
        AND violation_code <> 0 AND model_year <> 0 AND model_year <= 2024
"""

VIOLATION_CONTEXT_FEATURES = f"""
    SELECT summons_number, borough, coalesce({parse_integer("violation_precinct")}, 0) AS violation_precinct,
        if(count(*) OVER (PARTITION BY street_name) < 100, 'OTHER', street_name) AS street_name,
        CAST(isodow(issue_time) - 1 AS INT) AS day_of_week,
        CASE WHEN hour(issue_time) >= 18 THEN 'evening' WHEN hour(issue_time) >= 12 THEN 'afternoon'
             WHEN hour(issue_time) >= 6 THEN 'morning' ELSE 'night' END AS time_of_day,
        if(count(*) OVER (PARTITION BY upper(vehicle_make)) < 100, 'OTHER', upper(vehicle_make)) AS vehicle_make,
        violation_code
    FROM {TICKETS_WITH_BOROUGH}
    WHERE issue_time IS NOT NULL AND violation_code <> 0 AND street_name IS NOT NULL AND vehicle_make IS NOT NULL
"""

CATEGORY_VOCABULARIES = " UNION ALL ".join(
    f"""
    SELECT '{column_name}' AS column_name, level_text, row_number() OVER (ORDER BY level_text) - 1 AS level_index,
        level_index > 0 AS has_indicator, tickets
    FROM (SELECT {level_expr} AS level_text, count(*) AS tickets FROM {TICKETS_WITH_BOROUGH} GROUP BY ALL)
    WHERE level_text IS NOT NULL
    """
    for column_name, level_expr in (
        ("borough", "borough"),
        ("plate_type", _PLATE_CATEGORY),
        ("vehicle_make", "upper(vehicle_make)"),
        ("street_name", "street_name"),
    )
)
