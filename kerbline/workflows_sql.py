"""DuckDB reference SQL for the end-to-end workflows: each job's SQL, rewritten to read the delivered ticket lines."""

from kerbline.learning.features_sql import HIGH_TICKET_FEATURES
from kerbline.plans import side_reports_sql as sides
from kerbline.plans import ticket_reports_sql as tickets
from kerbline.plans.ingest_sql import rewrite_for_delivered_tickets


def _build_ranking_sql(query_suffix: str, label: str, measure: str) -> str:
    return f"SELECT CAST(row_number() OVER (ORDER BY {measure} DESC, {label}) AS INT), {label}, {measure}, {query_suffix}"


_RANKED_QUERIES = {
    "industry": sides.TOP_INDUSTRIES,
    "event_type": sides.TOP_EVENT_TYPES,
    "precinct_span": sides.TOP_PRECINCT_SPANS,
    "tourist_spot": sides.TOP_TOURIST_SPOTS,
    "cross_street": tickets.TOP_CROSS_STREETS,
}
_REPORT_QUERIES = {
    **{
        name: f"SELECT #1, CAST(#2 AS VARCHAR), #3, NULL FROM ({query})"
        for name, query in _RANKED_QUERIES.items()
    },
    "students": _build_ranking_sql(
        f"total_students FROM ({sides.TICKETS_AND_STUDENTS})", "borough", "pairs"
    ),
    "clock_hour": _build_ranking_sql(
        f"NULL FROM ({tickets.TICKETS_BY_CLOCK_HOUR})",
        "hour_text || half_day",
        "tickets",
    ),
}

REPORTS_OF_DELIVERED_TICKETS = rewrite_for_delivered_tickets(
    f"""
    SELECT report, rank_no, label, tickets AS row_count, CAST(NULL AS BIGINT) AS total_students
    FROM ({tickets.TICKET_OVERVIEW})
    """
    + " ".join(
        f"UNION ALL SELECT '{name}', * FROM ({query})"
        for name, query in _REPORT_QUERIES.items()
    )
)

HIGH_TICKET_FEATURES_OF_DELIVERED_TICKETS = rewrite_for_delivered_tickets(
    HIGH_TICKET_FEATURES
)
