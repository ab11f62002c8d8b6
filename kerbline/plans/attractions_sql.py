"""DuckDB reference queries for the attraction jobs."""

from kerbline.functions.expressions_sql import (
    WHITESPACE_PATTERN,
    normalize_text,
    apply_rewrites,
)
from kerbline.functions.streets import ATTRACTION_REWRITES, BOROUGH_KEYWORDS
from kerbline.plans.dictionary_sql import ENTRIES, with_similar_entries

_PARSED_ATTRACTIONS = rf"""
    WITH cut AS (SELECT *, regexp_replace(address, '(?s)\d{{5}}.*', '') AS head FROM attractions),
    worded AS (SELECT *, list_filter({list(BOROUGH_KEYWORDS)}, lambda word: contains(head, word))[1] AS word FROM cut),
    spelt AS (
        SELECT *, {apply_rewrites("lower(coalesce(left(head, instr(head, word) - 1), head))", ATTRACTION_REWRITES)} AS text
        FROM worded
    )
    SELECT attraction_id, tourist_spot, (MAP {BOROUGH_KEYWORDS})[word] AS borough,
        trim({normalize_text(f"regexp_replace(coalesce(fixed_address, text), '^{WHITESPACE_PATTERN}*[0-9]*', '')")}, ' ') AS street_text,
        fixed_address IS NOT NULL AS corrected
    FROM spelt LEFT JOIN address_fixes ON applies_to = 'attraction' AND match_text = tourist_spot
"""

ATTRACTION_ADDRESSES = f"SELECT attraction_id, borough, street_text, corrected FROM ({_PARSED_ATTRACTIONS})"

LOCATED_ATTRACTIONS = f"""
    SELECT attraction_id, tourist_spot, borough, street_code, address_name, score
    FROM {with_similar_entries(_PARSED_ATTRACTIONS, "street_text")}
"""

ATTRACTIONS_PER_STREET = f"""
    SELECT borough, street_code, address_name, count(*) AS attraction_count FROM ({LOCATED_ATTRACTIONS}) GROUP BY ALL
"""

UNMATCHED_ATTRACTIONS = f"""
    SELECT attraction_id, tourist_spot, borough, street_text,
        CASE WHEN street_text IS NULL THEN 'no_address'
             WHEN borough IS NULL THEN 'no_borough'
             ELSE 'no_street' END AS reason
    FROM ({_PARSED_ATTRACTIONS})
    WHERE attraction_id NOT IN (SELECT attraction_id FROM ({LOCATED_ATTRACTIONS}))
"""

ADDRESS_CANDIDATES = f"""
    SELECT attraction_id, tourist_spot, borough, street_text, street_code, address_name
    FROM ({_PARSED_ATTRACTIONS}) JOIN {ENTRIES} USING (borough)
    WHERE street_text LIKE '%museum%' AND address_name LIKE '%american%' AND address_name LIKE '%museum%'
"""
