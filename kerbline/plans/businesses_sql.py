"""DuckDB reference queries for the business jobs."""

from kerbline.functions.expressions_sql import (
    parse_borough_code,
    standardize_street_name,
)
from kerbline.plans.dictionary_sql import ENTRIES

_LICENCES = f"""(
    SELECT *, {parse_borough_code("borough_code", "digit")} AS borough, {standardize_street_name("address_street_name")} AS address_name
    FROM businesses
)"""

LOCATED_BUSINESSES = f"""
    SELECT dca_license_number, license_type, industry, business_name, business_name_2,
        borough, street_code, address_name
    FROM {_LICENCES} JOIN {ENTRIES} USING (borough, address_name)
    WHERE license_status = 'Active'
"""

BUSINESSES_PER_STREET = f"""
    SELECT borough, street_code, address_name, count(*) FILTER (license_status = 'Active') AS num_businesses
    FROM {ENTRIES} LEFT JOIN {_LICENCES} USING (borough, address_name)
    GROUP BY ALL
"""

UNMATCHED_BUSINESS_STREETS = f"""
    SELECT borough_code, address_name AS standard_name, count(*) AS row_count
    FROM {_LICENCES} ANTI JOIN {ENTRIES} USING (borough, address_name)
    WHERE borough_code IS NOT NULL AND address_name IS NOT NULL
    GROUP BY ALL
"""
