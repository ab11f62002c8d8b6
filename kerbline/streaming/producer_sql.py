"""DuckDB SQL equivalents of the producer jobs."""

from kerbline.codes import BOROUGHS
from kerbline.functions.expressions_sql import PARSED_TICKETS, clock, compact_date
from kerbline.plans.locations_sql import LOCATED_TICKETS, STREET_LOCATIONS

DISTINCT_TICKETS = "SELECT DISTINCT * FROM tickets"

SENT_TICKETS = f"""(
    SELECT DISTINCT * FROM {LOCATED_TICKETS}
    WHERE summons_number IS NOT NULL AND year(issue_time) BETWEEN 2013 AND 2024
)"""

PUBLISHED_TICKETS = f"""
    SELECT summons_number, strftime(issue_time, '%Y-%m-%d %H:%M:%S') AS issue_date,
        strftime({compact_date("date_first_observed")} + {clock("time_first_observed")}, '%Y-%m-%d %H:%M:%S')
            AS date_first_observed,
        list_position({[borough.code for borough in BOROUGHS]}, borough) AS violation_county,
        street_code, latitude, longitude, plate_id, violation_code, street_name
    FROM {SENT_TICKETS}
"""

VALIDATION_OUTCOME_COUNTS = f"""
    SELECT
        CASE WHEN summons_number IS NULL THEN 'no_summons'
             WHEN street_code IS NULL THEN 'no_street'
             WHEN issue_time IS NULL THEN 'no_time'
             WHEN borough IS NULL THEN 'no_borough'
             WHEN latitude IS NULL THEN 'not_located'
             WHEN year(issue_time) NOT BETWEEN 2013 AND 2024 THEN 'out_of_range'
             ELSE 'fit' END AS outcome,
        count(*) AS row_count,
        100 * count(*) / sum(count(*)) OVER () AS percent_of_rows
    FROM {PARSED_TICKETS} LEFT JOIN ({STREET_LOCATIONS}) USING (borough, street_code)
    GROUP BY outcome
"""
