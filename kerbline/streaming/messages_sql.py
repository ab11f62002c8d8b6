"""DuckDB SQL equivalent of message decoding."""

from kerbline.functions.expressions_sql import (
    parse_borough_code,
    parse_timestamp,
    parse_integer,
)


def _build_field_sql(name: str) -> str:
    return f"nullif(nullif(nullif(json_extract_string(record, '$.{name}'), 'NaN'), 'nan'), 'None')"


DECODED_MESSAGES = rf"""
    WITH parsed AS (
        SELECT message_id,
            CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{{') THEN payload END AS record
        FROM ticket_messages
    ),
    typed AS MATERIALIZED (
        SELECT message_id, record,
            {parse_integer(_build_field_sql("summons_number"))} AS summons_number,
            if({_build_field_sql("issue_date")} LIKE '____-__-__ __:__:__', {parse_timestamp(_build_field_sql("issue_date"))}, NULL) AS issue_date,
            {parse_borough_code(parse_integer(_build_field_sql("violation_county")), "digit")} AS borough,
            nullif({parse_integer(_build_field_sql("street_code"))}, 0) AS street_code,
            try_cast({_build_field_sql("latitude")} AS DOUBLE) AS north,
            try_cast({_build_field_sql("longitude")} AS DOUBLE) AS east,
            if(abs(north) <= 90 AND abs(east) <= 180, north, NULL) AS latitude,
            if(abs(north) <= 90 AND abs(east) <= 180, east, NULL) AS longitude,
            {parse_integer(_build_field_sql("violation_code"))} AS violation_code,
            {_build_field_sql("plate_id")} AS plate_id,
            {_build_field_sql("street_name")} AS street_name
        FROM parsed
    ),
    checked AS (
        SELECT message_id,
            CASE WHEN record IS NULL THEN 'bad_json' WHEN summons_number IS NULL THEN 'bad_summons'
                 WHEN issue_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
        FROM typed
    )
    SELECT checked.*, typed.* EXCLUDE (message_id, record, north, east)
    FROM checked LEFT JOIN typed ON checked.message_id = typed.message_id AND status = 'ok'
"""
