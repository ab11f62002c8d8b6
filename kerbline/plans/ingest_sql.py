"""DuckDB SQL equivalents of the ingest jobs."""

from kerbline.functions.expressions_sql import parse_timestamp, parse_integer
from kerbline.schemas import NUMERIC_TEXT_COLUMNS, TICKETS

_INTEGER_TYPES = {
    field.name: field.dataType.simpleString()
    for field in TICKETS
    if field.dataType.typeName() != "string"
}

_NUMERIC_CASTS = ", ".join(
    f"coalesce({parse_integer(name)}, 0) AS {name}" for name in NUMERIC_TEXT_COLUMNS
)
_TYPED_COLUMNS = f"{parse_timestamp('issue_date')} AS issue_date, {_NUMERIC_CASTS}"

_QUOTED_PATTERN = '"(?:[^"]|"")*"'
_FIELD_PATTERN = f'{_QUOTED_PATTERN}(?:[^",][^,]*)?|[^",][^,]*|'
_SPLIT_LINES = f"""(
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        regexp_full_match(line_text || ',', '(({_FIELD_PATTERN}),)*') AS well_quoted,
        list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda field: replace(regexp_extract(field, '^{_QUOTED_PATTERN}')[2:-2], '""', '"')
                || regexp_replace(field, '^{_QUOTED_PATTERN}', '')
        ) AS fields
    FROM ticket_lines
)"""

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(titles, '{name.replace('_', '')}')], '') AS {name}"
    for name in TICKETS.names
)
_INTEGER_CASTS = {
    name: f"try_cast({parse_integer(f'records.{name}')} AS {sql_type})"
    for name, sql_type in _INTEGER_TYPES.items()
}
_TYPED_INTEGERS = ", ".join(
    f"{cast_expr} AS {name}" for name, cast_expr in _INTEGER_CASTS.items()
)
_BAD_INTEGER_CASES = " ".join(
    f"WHEN records.{name} IS NOT NULL AND {cast_expr} IS NULL THEN '{name} is not a number'"
    for name, cast_expr in _INTEGER_CASTS.items()
)

TYPED_TICKETS = f"SELECT * REPLACE ({_TYPED_COLUMNS}) FROM tickets"

_VALIDATED_LINES = f"""(
    WITH lines AS {_SPLIT_LINES},
    headers AS (
        SELECT file_name,
            list_transform(fields, lambda title: regexp_replace(lower(title), '[^a-z0-9]', '', 'g')) AS titles
        FROM lines WHERE is_header
    ),
    records AS (
        SELECT file_name, well_quoted, len(fields) = len(titles) AS complete, {_FIELDS_BY_HEADER}
        FROM lines JOIN headers USING (file_name)
        WHERE NOT is_header AND line_text <> ''
    )
    SELECT * EXCLUDE (well_quoted, complete) REPLACE ({_TYPED_INTEGERS}),
        CASE WHEN NOT well_quoted THEN 'unclosed quote' WHEN NOT complete THEN 'field count' {_BAD_INTEGER_CASES}
             ELSE 'accepted' END AS outcome
    FROM records
)"""

_ACCEPTED_LINES = (
    f"(SELECT * EXCLUDE (outcome) FROM {_VALIDATED_LINES} WHERE outcome = 'accepted')"
)

ACCEPTED_TICKET_LINES = f"SELECT * REPLACE ({_TYPED_COLUMNS}) FROM {_ACCEPTED_LINES}"

TICKET_LINE_OUTCOMES = f"SELECT file_name, outcome, count(*) AS line_count FROM {_VALIDATED_LINES} GROUP BY ALL"

FILES_BY_HEADER = f"""
    SELECT file_name, array_to_string(fields, '|') AS header, CAST(len(fields) AS INT) AS column_count,
        min(file_name) OVER (PARTITION BY fields) AS group_file,
        count(*) OVER (PARTITION BY fields) AS group_size
    FROM {_SPLIT_LINES} WHERE is_header
"""


def rewrite_for_delivered_tickets(query: str) -> str:
    """Rewrite a query on ``tickets`` to read from the accepted CSV lines instead."""
    return f"WITH tickets AS MATERIALIZED (SELECT * EXCLUDE (file_name) FROM {_ACCEPTED_LINES}) FROM ({query})"
