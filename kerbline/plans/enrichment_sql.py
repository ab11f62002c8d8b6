"""DuckDB SQL equivalents of the enrichment jobs."""

from kerbline.functions.expressions_sql import TICKETS_WITH_BOROUGH
from kerbline.plans.attractions_sql import LOCATED_ATTRACTIONS
from kerbline.plans.businesses_sql import LOCATED_BUSINESSES
from kerbline.plans.events_sql import LOCATED_EVENTS
from kerbline.plans.schools_sql import LOCATED_SCHOOLS
from kerbline.plans.weather_sql import HOURLY_WEATHER

_SIDE_JOINS = {
    "events": (LOCATED_EVENTS, "event_date = CAST(issue_time AS DATE)"),
    "schools": (
        LOCATED_SCHOOLS,
        "schools.street_code = ticket.street_code AND schools.data_year = ticket.data_year",
    ),
    "attractions": (
        LOCATED_ATTRACTIONS,
        "attractions.street_code = ticket.street_code",
    ),
    "businesses": (LOCATED_BUSINESSES, "businesses.street_code = ticket.street_code"),
    "weather": (
        HOURLY_WEATHER,
        "weather_date = CAST(issue_time AS DATE) AND weather_hour = hour(issue_time)",
    ),
}


def _build_enrichment_query(columns: str, *sides: str) -> str:
    match_flags = ", ".join(
        f"{side}.borough IS NOT NULL AS matched_{side}" for side in sides
    )
    join_clauses = " ".join(
        f"LEFT JOIN ({_SIDE_JOINS[side][0]}) AS {side} ON {side}.borough = ticket.borough AND {_SIDE_JOINS[side][1]}"
        for side in sides
    )
    return f"""
        SELECT summons_number, ticket.borough AS violation_county, ticket.street_code, issue_time AS issue_date,
            {columns}, {match_flags}
        FROM {TICKETS_WITH_BOROUGH} AS ticket {join_clauses}
    """


TICKETS_WITH_BUSINESSES = _build_enrichment_query(
    "dca_license_number, license_type, industry, business_name, address_name",
    "businesses",
)
TICKETS_WITH_ATTRACTIONS = _build_enrichment_query(
    "attraction_id, tourist_spot, address_name", "attractions"
)
TICKETS_WITH_SCHOOLS = _build_enrichment_query(
    "ticket.data_year, school_name, total_students, address_name", "schools"
)
TICKETS_WITH_EVENTS = _build_enrichment_query(
    "event_id, event_type, police_precinct, event_time", "events"
)
TICKETS_WITH_WEATHER = _build_enrichment_query(
    "temp_c, dwpt, rhum, prcp, wdir, wspd, pres, coco", "weather"
)
TICKETS_WITH_ALL_SIDES = _build_enrichment_query(
    """
    ticket.data_year, event_id, event_type, school_name, total_students, attraction_id, tourist_spot,
    dca_license_number, industry, temp_c, prcp
    """,
    *_SIDE_JOINS,
)

RAW_TICKETS_WITH_BUSINESSES = f"""
    WITH business AS ({LOCATED_BUSINESSES})
    SELECT summons_number, violation_county, join_code, dca_license_number, industry, address_name
    FROM (
        SELECT *, street_code1 AS join_code
        FROM tickets LEFT JOIN business ON street_code = street_code1 AND borough = violation_county
        WHERE street_code1 <> 0
        UNION
        SELECT *, street_code2
        FROM tickets LEFT JOIN business ON street_code = street_code2 AND borough = violation_county
        WHERE street_code1 = 0
    )
"""
