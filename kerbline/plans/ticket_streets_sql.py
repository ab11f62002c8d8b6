"""DuckDB SQL equivalents of the ticket street name matching jobs."""

from kerbline.functions.expressions_sql import (
    TICKETS_WITH_BOROUGH,
    apply_rewrites,
    standardize_street_name,
)
from kerbline.functions.streets import TICKET_ABBREVIATIONS
from kerbline.plans.dictionary_sql import ENTRIES, with_similar_entries

_TICKETS_WITH_MATCH_NAME = f"""(
    SELECT data_year, summons_number, street_name, street_code AS ticket_code, borough,
        {apply_rewrites(standardize_street_name("street_name"), TICKET_ABBREVIATIONS)} AS address_name
    FROM {TICKETS_WITH_BOROUGH}
)"""

_STANDARD_NAMES = f"""
    SELECT borough, {standardize_street_name("street_name")} AS standard_name, count(*) AS tickets
    FROM {TICKETS_WITH_BOROUGH} GROUP BY ALL
"""

RECOVERED_STREET_CODES = f"""
    SELECT * EXCLUDE (data_year) RENAME (street_code AS recovered_code)
    FROM {_TICKETS_WITH_MATCH_NAME} JOIN {ENTRIES} USING (borough, address_name)
"""

UNMATCHED_TICKET_STREETS = f"""
    SELECT borough, address_name AS match_name, count(*) AS tickets, count(DISTINCT street_name) AS spellings
    FROM {_TICKETS_WITH_MATCH_NAME} ANTI JOIN {ENTRIES} USING (borough, address_name)
    WHERE street_name IS NOT NULL
    GROUP BY ALL
"""

STREET_CODE_AGREEMENT = f"""
    SELECT data_year, count(*) AS tickets, count(codes) AS named, count(*) FILTER (ticket_code IN codes) AS agreeing
    FROM {_TICKETS_WITH_MATCH_NAME}
    LEFT JOIN (SELECT borough, address_name, list(street_code) AS codes FROM {ENTRIES} GROUP BY ALL)
        USING (borough, address_name)
    GROUP BY ALL
"""

SIMILAR_TICKET_STREETS = f"""
    SELECT borough, standard_name, street_code, address_name, score, standard_name <> address_name AS inexact, tickets
    FROM {with_similar_entries(_STANDARD_NAMES, "standard_name")}
"""
