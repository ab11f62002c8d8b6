"""DuckDB SQL equivalents of the school jobs."""

from kerbline.functions.expressions_sql import (
    parse_borough_code,
    normalize_text,
    apply_rewrites,
)
from kerbline.functions.streets import SCHOOL_REWRITES
from kerbline.plans.dictionary_sql import ENTRIES, with_similar_entries

_SCHOOLS = f"""
    SELECT *, {parse_borough_code("boro", "letter", "name", "code")} AS borough,
        if(address LIKE ' %', address, array_to_string(string_split(address, ' ')[2:], ' ')) AS street_text
    FROM (SELECT *, {apply_rewrites(normalize_text("primary_address_line_1"), SCHOOL_REWRITES)} AS address FROM schools)
"""

LOCATED_SCHOOLS = f"""
    SELECT school_name, bus, subway, total_students, city, data_year, borough, street_code, address_name
    FROM {with_similar_entries(_SCHOOLS, "street_text")}
"""

SCHOOLS_PER_STREET = f"""
    SELECT borough, street_code, address_name, matched_name, data_year, coalesce(schools, 0) AS school_count
    FROM {ENTRIES} LEFT JOIN (
        SELECT borough, street_code, address_name AS matched_name, data_year, count(*) AS schools
        FROM ({LOCATED_SCHOOLS}) WHERE data_year IS NOT NULL GROUP BY ALL
    ) USING (borough, street_code)
"""

SCHOOL_MATCHES_PER_YEAR = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS school FROM ({_SCHOOLS}))
    SELECT numbered.data_year,
        count(DISTINCT numbered.school) AS school_rows,
        count(DISTINCT found.school) AS matched_schools,
        count(found.school) AS matches,
        count(*) FILTER (found.street_text <> address_name) AS inexact_matches
    FROM numbered LEFT JOIN {with_similar_entries("FROM numbered", "street_text")} AS found
        ON found.school = numbered.school
    GROUP BY ALL
"""
