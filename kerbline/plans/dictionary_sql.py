"""DuckDB reference queries for parsing the street dictionary and matching names against it."""

from kerbline.functions.expressions_sql import (
    parse_borough_code,
    normalize_text,
    standardize_street_name,
)

DICTIONARY_ENTRIES = rf"""
    SELECT {parse_borough_code("line_text[37]", "digit")} AS borough,
        try_cast(line_text[38:42] AS BIGINT) AS street_code,
        trim({normalize_text("line_text[3:34]")}, ' ') AS address_name,
        try_cast(line_text[37] AS INT) AS borough_digit,
        min(nullif(line_text[36], ' ')) AS name_flag,
        count(*) AS line_count
    FROM street_dictionary
    WHERE regexp_full_match(line_text[37:42], '[1-5]\d{{5}}') AND address_name <> ''
    GROUP BY ALL
"""
ENTRIES = f"(SELECT borough, street_code, address_name FROM ({DICTIONARY_ENTRIES}))"

STANDARD_STREET_NAMES = f"""
    SELECT source, raw_name, {standardize_street_name("raw_name")} AS standard_name, count(*) AS row_count
    FROM (
        SELECT 'tickets' AS source, street_name AS raw_name FROM tickets
        UNION ALL SELECT 'businesses', address_street_name FROM businesses
        UNION ALL SELECT 'park_events', venue FROM park_events
    )
    WHERE raw_name IS NOT NULL
    GROUP BY source, raw_name
"""


def with_similar_entries(query: str, name_col: str) -> str:
    """Build a subquery that joins the rows of ``query`` to similar entries in the same borough, with their scores.

    All pairs of keys whose lengths differ by at most one are compared. This is sufficient because names of up to
    32 characters can only match if they are at most one insertion or deletion apart.
    """
    return f"""(
        SELECT probe.* EXCLUDE (key, other_length), street_code, address_name,
            CAST(floor(100 * (1 - abs(length(probe.key) - other_length) / (length(probe.key) + other_length)) + 0.5)
                AS INT) AS score
        FROM (
            SELECT *, length(key) + unnest([-1, 0, 1]) AS other_length
            FROM (SELECT *, {_token_sort_key(name_col)} AS key FROM ({query})) WHERE key <> ''
        ) AS probe
        JOIN (SELECT *, {_token_sort_key("address_name")} AS key FROM {ENTRIES}) AS entry
            ON probe.borough = entry.borough AND other_length = length(entry.key)
        WHERE CASE WHEN length(probe.key) = other_length THEN probe.key = entry.key
                   WHEN length(probe.key) + other_length >= 40 THEN levenshtein(probe.key, entry.key) = 1 END
    )"""


def _token_sort_key(name_col: str) -> str:
    return f"array_to_string(list_sort(regexp_extract_all(lower({name_col}), '[a-z0-9]+')), ' ')"
