"""DuckDB SQL equivalents of the side table reports, computed from row-level joins without pre-aggregation."""

from kerbline.functions.expressions_sql import (
    TICKETS_WITH_BOROUGH,
    rank_by_measure,
    split_tokens,
)
from kerbline.plans import enrichment_sql as pairs
from kerbline.plans.attractions_sql import LOCATED_ATTRACTIONS
from kerbline.plans.businesses_sql import LOCATED_BUSINESSES
from kerbline.plans.locations_sql import STREET_LOCATIONS
from kerbline.plans.schools_sql import LOCATED_SCHOOLS

_JOIN_QUERIES = {
    "businesses": pairs.TICKETS_WITH_BUSINESSES,
    "attractions": pairs.TICKETS_WITH_ATTRACTIONS,
    "schools": pairs.TICKETS_WITH_SCHOOLS,
    "events": pairs.TICKETS_WITH_EVENTS,
    "weather": pairs.TICKETS_WITH_WEATHER,
}


def _most_frequent_query(side_name: str, group_col: str) -> str:
    counts_query = f"SELECT {group_col}, count(*) AS pairs FROM ({_JOIN_QUERIES[side_name]}) WHERE {group_col} IS NOT NULL GROUP BY ALL"
    return rank_by_measure(counts_query, group_col, "pairs")


def _count_rows_on_street(query: str) -> str:
    return f"(SELECT count(*) FROM ({query}) WHERE borough = street.borough AND street_code = street.street_code)"


TOP_INDUSTRIES = _most_frequent_query("businesses", "industry")
TOP_EVENT_TYPES = _most_frequent_query("events", "event_type")

TOP_PRECINCT_SPANS = rank_by_measure(
    f"""
    SELECT CAST(coalesce(len({split_tokens("police_precinct")}), 0) AS INT) AS precinct_count, count(*) AS pairs
    FROM ({pairs.TICKETS_WITH_EVENTS}) GROUP BY ALL
    """,
    "precinct_count",
    "pairs",
)

TOP_TOURIST_SPOTS = rank_by_measure(
    f"SELECT tourist_spot, count(tourist_spot) AS pairs FROM ({pairs.TICKETS_WITH_ATTRACTIONS}) GROUP BY ALL",
    "tourist_spot",
    "pairs",
)

TICKETS_AND_STUDENTS = f"""
    SELECT violation_county AS borough, count(*) AS pairs,
        CAST(coalesce(sum(total_students), 0) AS BIGINT) AS total_students
    FROM ({pairs.TICKETS_WITH_SCHOOLS}) WHERE matched_schools GROUP BY ALL
"""

ENRICHMENT_COVERAGE = " UNION ALL ".join(f"""
    SELECT '{side_name}' AS side, tickets, joined_rows, matched_rows,
        tickets - (joined_rows - matched_rows) AS matched_tickets
    FROM (
        SELECT (SELECT count(*) FROM {TICKETS_WITH_BOROUGH}) AS tickets, count(*) AS joined_rows,
            count(*) FILTER (matched_{side_name}) AS matched_rows
        FROM ({join_query})
    )
    """ for side_name, join_query in _JOIN_QUERIES.items())

STREET_CONTEXT = f"""
    SELECT street.*,
        {_count_rows_on_street(LOCATED_BUSINESSES)} AS business_rows,
        {_count_rows_on_street(LOCATED_ATTRACTIONS)} AS attraction_rows,
        {_count_rows_on_street(LOCATED_SCHOOLS)} AS school_rows,
        latitude, longitude
    FROM (
        SELECT borough, street_code, count(*) AS tickets
        FROM {TICKETS_WITH_BOROUGH} WHERE street_code IS NOT NULL GROUP BY ALL
    ) AS street
    LEFT JOIN ({STREET_LOCATIONS}) USING (borough, street_code)
"""
