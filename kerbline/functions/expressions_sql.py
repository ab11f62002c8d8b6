"""DuckDB SQL equivalents of the column expressions, used by the ``*_sql`` modules to define each job's expected output.

They share reference data with the Spark expressions, but are implemented independently.
"""

from collections.abc import Iterable

from kerbline.codes import BOROUGHS, COUNTY_SPELLINGS
from kerbline.functions import streets

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def quoted(values: Iterable[str]) -> str:
    """Format values as a list of string literals for an ``IN`` clause."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def parse_integer(text: str) -> str:
    """Parse an integer string as a BIGINT."""
    return rf"try_cast(nullif(regexp_extract({text}, '^(-?\d{{1,18}})(\.0)?$', 1), '') AS BIGINT)"


def parse_timestamp(text: str) -> str:
    """Parse a timestamp in ISO or US format."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?"
    us_pattern = r"\d\d/\d\d/\d{4}( \d\d:\d\d:\d\d [AP]M)?"
    return _null_if_out_of_range(
        f"""CASE WHEN regexp_full_match({text}, '{iso_pattern}') THEN try_cast({text} AS TIMESTAMP)
                 WHEN regexp_full_match({text}, '{us_pattern}')
                 THEN try_strptime({text}, ['%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p']) END"""
    )


def compact_date(text: str) -> str:
    """Parse a ``yyyyMMdd`` date."""
    parsed = rf"CASE WHEN regexp_full_match({text}, '\d{{8}}') THEN try_strptime({text}, '%Y%m%d') END"
    return f"CAST({_null_if_out_of_range(parsed)} AS DATE)"


def clock(text: str) -> str:
    """Parse a ticket time string such as ``0143P`` as a TIME."""
    normalized = f"regexp_replace(upper({text}), '^00', '12')"
    pattern = "^(1[0-2]|0[1-9]|[1-9])([0-5][0-9]|[0-9])([AP])$"
    formatted = rf"regexp_replace({normalized}, '{pattern}', '\1:\2 \3M')"
    parsed = f"try_strptime({formatted}, '%I:%M %p')"
    return f"CAST(CASE WHEN regexp_matches({normalized}, '{pattern}') THEN {parsed} END AS TIME)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def split_tokens(text: str) -> str:
    """Split text on whitespace into non-empty tokens."""
    return f"list_filter(regexp_split_to_array({text}, '{WHITESPACE_PATTERN}'), lambda piece: piece <> '')"


def parse_borough_code(value: str, *formats: str) -> str:
    """Map a value in any of the given formats (`Borough` field names) to its borough code."""
    return _recode(
        value,
        {
            borough.code: [getattr(borough, fmt) for fmt in formats]
            for borough in BOROUGHS
        },
    )


def normalize_text(text: str) -> str:
    """Lowercase text and collapse each run of whitespace to a single space."""
    return f"regexp_replace(lower({text}), '{WHITESPACE_PATTERN}+', ' ', 'g')"


def apply_rewrites(text: str, rewrites: Iterable[streets.Rewrite]) -> str:
    """Apply rewrite rules in order. DuckDB lacks regex lookarounds, so those rules use capture groups instead."""
    for rule in rewrites:
        for pattern, replacement in _LOOKAROUND_FREE_REWRITES.get(rule, [rule]):
            text = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
    return text


def standardize_street_name(text: str) -> str:
    """Standardize a street name to the street dictionary's spelling."""
    return apply_rewrites(normalize_text(text), streets.STANDARD_REWRITES)


def rank_by_measure(
    query: str, label: str, measure: str, limit: int | None = 10
) -> str:
    """Return a query's top rows by descending measure with a ``rank_no`` column, breaking ties by label."""
    rank = (
        f"CAST(row_number() OVER (ORDER BY {measure} DESC, {label} NULLS LAST) AS INT)"
    )
    return (
        f"SELECT {rank} AS rank_no, * FROM ({query}) ORDER BY 1 LIMIT {limit or 'ALL'}"
    )


def _null_if_out_of_range(timestamp: str) -> str:
    return f"list_filter([{timestamp}], lambda t: CAST(t AS DATE) BETWEEN '1677-09-22' AND '2262-04-11')[1]"


def _recode(value: str, aliases_by_code: dict) -> str:
    cases = " ".join(
        f"WHEN {value} IN {quoted(aliases)} THEN '{code}'"
        for code, aliases in aliases_by_code.items()
    )
    return f"CASE {cases} END"


_FIFTH, _EIGHT = streets.NUMBER_WORDS
_LOOKAROUND_FREE_REWRITES = {
    streets.ORDINAL_SUFFIX: [(r"(\d)(st|nd|rd|th)", r"\1")],
    _FIFTH: [("(^|[^a-z0-9])fifth($|[^a-z0-9])", r"\15\2")] * 2,
    _EIGHT: [("(^|[^a-z0-9])eight($|[^a-z0-9])", r"\18\2")] * 2,
}

# Raw tickets with derived borough, street_code, issue_day and issue_time columns.
PARSED_TICKETS = f"""(
    SELECT *, issue_day + {clock("violation_time")} AS issue_time
    FROM (
        SELECT *,
            {_recode("violation_county", COUNTY_SPELLINGS)} AS borough,
            list_filter([street_code1, street_code2, street_code3], lambda code: code <> 0)[1] AS street_code,
            CAST({parse_timestamp("issue_date")} AS DATE) AS issue_day
        FROM tickets
    )
)"""
TICKETS_WITH_BOROUGH = f"(SELECT * FROM {PARSED_TICKETS} WHERE borough IS NOT NULL)"
