"""DuckDB SQL equivalents of the reports on the raw tickets."""

from kerbline.functions.expressions_sql import rank_by_measure, split_tokens


def _most_frequent_query(expr: str, alias: str, limit: int | None = 10) -> str:
    return rank_by_measure(
        f"SELECT {expr} AS {alias}, count(*) AS tickets FROM tickets GROUP BY 1",
        alias,
        "tickets",
        limit,
    )


TICKETS_PER_YEAR = _most_frequent_query("data_year", "data_year", limit=None)
TOP_VEHICLE_MAKES = _most_frequent_query("vehicle_make", "vehicle_make")
TOP_VIOLATION_TYPES = _most_frequent_query(
    "violation_description", "violation_description"
)
TOP_STREETS = _most_frequent_query("street_name", "street_name")

TICKET_OVERVIEW = f"""
    SELECT 'total' AS report, 1 AS rank_no, CAST(NULL AS VARCHAR) AS label, count(*) AS tickets FROM tickets
    UNION ALL SELECT 'year', * FROM ({_most_frequent_query("CAST(data_year AS VARCHAR)", "label", limit=None)})
    UNION ALL SELECT 'make', * FROM ({TOP_VEHICLE_MAKES})
    UNION ALL SELECT 'violation', * FROM ({TOP_VIOLATION_TYPES})
    UNION ALL SELECT 'street', * FROM ({TOP_STREETS})
"""

TOP_CROSS_STREETS = rank_by_measure(
    f"""
    SELECT cross_street, count(*) AS tickets
    FROM (SELECT {split_tokens("intersecting_street")}[-2] AS cross_street FROM tickets WHERE street_name = 'Broadway')
    WHERE cross_street IS NOT NULL GROUP BY ALL
    """,
    "cross_street",
    "tickets",
)

TICKETS_BY_CLOCK_HOUR = " UNION ALL ".join(f"""
    SELECT '{am_pm}' AS half_day, left(violation_time, 2) AS hour_text, count(*) AS tickets
    FROM tickets WHERE violation_time LIKE '%{am_pm}%' GROUP BY ALL
    """ for am_pm in "AP")
