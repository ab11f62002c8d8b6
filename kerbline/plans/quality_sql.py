"""DuckDB SQL equivalents of the data profiling and quality checks on the raw tickets."""

from kerbline.functions.expressions_sql import (
    TICKETS_WITH_BOROUGH,
    PARSED_TICKETS,
    clock,
    compact_date,
    parse_integer,
)
from kerbline.schemas import TICKETS

MAX_TEXT_LENGTHS = " UNION ALL ".join(f"""
    SELECT data_year, '{field.name}' AS column_name, CAST(max(length({field.name})) AS INT) AS max_length
    FROM tickets GROUP BY data_year
    """ for field in TICKETS if field.dataType.typeName() == "string")

NON_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS filled_rows FROM tickets WHERE street_code1 <> 0"
    for name in TICKETS.names
)

DISTINCT_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS distinct_values, count({name}) < count(*) AS has_null
    FROM (SELECT DISTINCT {name} FROM tickets)
    """ for name in TICKETS.names)

NULL_RATE_CHANGE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS total_rows,
        count(*) - count({raw_expr}) AS nulls_before,
        count(*) - count({parse(name)}) AS nulls_after,
        100 * nulls_before / nullif(total_rows, 0) AS percent_before,
        100 * nulls_after / nullif(total_rows, 0) AS percent_after,
        100 * (nulls_after - nulls_before) / nullif(total_rows, 0) AS percent_lost
    FROM tickets
    """
    for name, raw_expr, parse in (
        ("time_first_observed", "time_first_observed", clock),
        (
            "date_first_observed",
            "nullif(nullif(date_first_observed, '0'), '0001-01-03T12:00:00.000')",
            compact_date,
        ),
        ("vehicle_expiration_date", "vehicle_expiration_date", compact_date),
    )
)

VIOLATION_LOCATION_COUNTS = f"""
    SELECT CAST(nullif({parse_integer("violation_location")}, 0) AS VARCHAR) AS violation_location, count(*) AS tickets
    FROM tickets GROUP BY 1
"""

LOCATION_PRECINCT_MISMATCHES = f"""
    SELECT count(*) AS total_rows,
        count(*) FILTER (location IS DISTINCT FROM precinct) AS mismatches,
        count(*) FILTER ((location IS NULL) <> (precinct IS NULL)) AS one_sided
    FROM (
        SELECT nullif({parse_integer("violation_location")}, 0) AS location,
            nullif({parse_integer("violation_precinct")}, 0) AS precinct
        FROM tickets
    )
"""

COUNTY_SPELLING_AUDIT = f"""
    SELECT violation_county, borough,
        CASE WHEN borough IS NOT NULL THEN borough
             WHEN violation_county = 'K   F' THEN 'K'
             WHEN violation_county NOT IN ('A', 'F', 'ABX', '108', '00000') THEN violation_county END AS lenient_county,
        count(*) AS tickets
    FROM {PARSED_TICKETS} GROUP BY ALL
"""

# Exact baselines for the two approximate jobs.
EXACT_DISTINCT_BY_YEAR = f"""
    SELECT data_year, borough, count(*) AS tickets,
        count(DISTINCT upper(plate_id)) FILTER (regexp_full_match(upper(plate_id), '[A-Z0-9]{{5,8}}')) AS plates,
        count(DISTINCT nullif({parse_integer("issuer_code")}, 0)) AS issuers,
        count(DISTINCT street_name) AS street_names
    FROM {TICKETS_WITH_BOROUGH} GROUP BY ALL
"""

TICKETS_PER_STREET_DAY = f"""
    SELECT borough, count(*) AS tickets FROM {TICKETS_WITH_BOROUGH}
    WHERE street_code IS NOT NULL AND issue_day IS NOT NULL
    GROUP BY borough, street_code, issue_day
"""
