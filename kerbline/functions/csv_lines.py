"""Parsing of CSV lines whose schema varies between files.

``from_csv`` requires a single schema for all rows and silently repairs malformed quoting, so it can neither
handle schema drift nor identify the lines to quarantine.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from kerbline.functions.parsing import is_full_match

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"[^,]*+|(?:[^",][^,]*+)?+'
_NON_ALPHANUMERIC_PATTERN = "[^a-z0-9]"


def csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or null if a quote is unclosed. Text after a closing quote is kept."""
    terminated_line = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(terminated_line, f"(?:(?:{_FIELD_PATTERN}),)*+"), unquoted_fields
    )


def title_key(title: Column) -> Column:
    """Normalize a header name for comparison, so that ``Street Name`` matches ``street_name``."""
    return regexp_replace(lower(title), _NON_ALPHANUMERIC_PATTERN, "")


def normalize_column_name(name: str) -> str:
    """Apply the same normalization as `title_key` to a Python string."""
    return re.sub(_NON_ALPHANUMERIC_PATTERN, "", name.lower())


def _unquote(field: Column) -> Column:
    quoted_content = regexp_extract(field, f'"({_QUOTED_CONTENT_PATTERN})', 1)
    unquoted = concat(
        replace(quoted_content, lit('""'), lit('"')),
        substr(field, length(quoted_content) + 3),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
