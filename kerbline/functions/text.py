"""Normalization, tokenization and lookup helpers for string columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    str_to_map,
    substring_index,
    try_element_at,
    when,
    zeroifnull,
)


def normalize_text(text: Column) -> Column:
    """Lowercase text and collapse each run of whitespace to a single space, without trimming."""
    return regexp_replace(lower(text), r"\s+", " ")


def split_tokens(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def token_at(text: Column, position: int) -> Column:
    """Return the token at a 1-based position, or null if out of range. Negative positions count from the end."""
    return try_element_at(split_tokens(text), lit(position))


def token_count(text: Column) -> Column:
    """Return the number of tokens, or 0 for null input."""
    return zeroifnull(array_size(split_tokens(text)))


def substring_before(text: Column, delimiter: str) -> Column:
    """Return the text before the first delimiter, or the full text if there is none."""
    return substring_index(text, delimiter, 1)


def contains_all(text: Column, terms: Iterable[str]) -> Column:
    """Check whether the text contains every term, ignoring order and case."""
    lowered = lower(text)
    return reduce(
        operator.and_,
        (lowered.contains(term.lower()) for term in terms),
        text.isNotNull(),
    )


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the text in a small mapping, returning null for unmapped values."""
    serialized_map = "\n".join(f"{key}\t{value}" for key, value in mapping.items())
    return try_element_at(str_to_map(lit(serialized_map), lit("\n"), lit("\t")), text)


def null_unless_in(text: Column, allowed_values: Iterable[str]) -> Column:
    """Return the text if it is an allowed value, otherwise null."""
    return when(text.isin(*allowed_values), text)


def null_if_in(text: Column, placeholders: Iterable[str]) -> Column:
    """Replace placeholder values with null."""
    return when(~text.isin(*placeholders), text)
