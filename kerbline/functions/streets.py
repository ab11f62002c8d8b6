"""Rewrite rules that standardize street names and addresses to match the street dictionary."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_replace,
    split,
    trim,
    when,
)

from kerbline.functions.text import substring_before, normalize_text, recode

# A (regex, replacement) pair. Each rule is applied once, in the order listed, to lowercase text.
Rewrite = tuple[str, str]

ORDINAL_SUFFIX = (r"(?<=\d)(?:st|nd|rd|th)", "")
DOTTED_ST = (r"st\.", "st")

AVENUES_AND_STREETS = (
    (r" ave\. ", " avenue "),
    (" ave ", " avenue "),
    (r" ave\z", " avenue"),
    (" st ", " street "),
    (r" st\z", " street"),
)

DIRECTIONS_AND_SUFFIXES = (
    ("^w ", "west "),
    (r" w\z", " west"),
    ("^e ", "east "),
    ("blvd", "boulevard"),
    (r" rd\z", " road"),
    (" rd ", " road "),
    ("saint", "st"),
    (r" pl\z", " place"),
    ("pkwy", "parkway"),
    (r" dr\z", " drive"),
    ("^s ", "south "),
    (r" cir\z", " circle"),
    (r" ter\z", " terrace"),
    (r" expy\z", " expressway"),
    (r" hwy\z", " highway"),
)

# Abbreviations that appear only in ticket data.
TICKET_ABBREVIATIONS = (
    (" p ", " place "),
    (r" n\z", " north"),
    (r" pk\z", " park"),
    ("^pk ", "park "),
    (" ft ", " fort "),
    (r"plygn\z", "playground"),
    (r"plygrn\z", "playground"),
)

# Abbreviations and spelled-out numbers used in the attractions dataset.
DOTTED_ABBREVIATIONS = (
    (r"st\.\z", "street"),
    (r" st\. ", " street "),
    (r" w\.", " west"),
    (r"^e\. ", "east "),
    (r"blvd\.", "boulevard"),
    (r" rd\.", " road "),
)
NUMBER_WORDS = (
    ("(?<![a-z0-9])fifth(?![a-z0-9])", "5"),
    ("(?<![a-z0-9])eight(?![a-z0-9])", "8"),
)

STANDARD_REWRITES = (
    ORDINAL_SUFFIX,
    *AVENUES_AND_STREETS,
    DOTTED_ST,
    *DIRECTIONS_AND_SUFFIXES,
)
SCHOOL_REWRITES = (ORDINAL_SUFFIX, DOTTED_ST, (r"ave\.", "avenue"))
ATTRACTION_REWRITES = (
    ORDINAL_SUFFIX,
    *AVENUES_AND_STREETS,
    *DOTTED_ABBREVIATIONS,
    *DIRECTIONS_AND_SUFFIXES,
    *NUMBER_WORDS,
)

# Keywords that identify the borough in a postal address, in priority order.
BOROUGH_KEYWORDS = {
    "Manhattan": "NY",
    "New York": "NY",
    "Brooklyn": "K",
    "Bronx": "BX",
    "Queens": "Q",
    "Staten Island": "R",
}

_LITERAL_PATTERN = re.compile("[a-z ]+")


def apply_rewrites(text: Column, rewrites: Iterable[Rewrite]) -> Column:
    """Apply rewrite rules in order. Literal patterns bypass the regex engine."""
    for pattern, replacement in rewrites:
        replace = F.replace if _LITERAL_PATTERN.fullmatch(pattern) else regexp_replace
        text = replace(text, lit(pattern), lit(replacement))
    return text


def standard_name(street: Column) -> Column:
    """A street name as the dictionary spells it: ``W 42nd St`` becomes ``west 42 street``."""
    return apply_rewrites(normalize_text(street), STANDARD_REWRITES)


def ticket_street_name(street: Column) -> Column:
    """Apply `standard_name`, then expand ticket-specific abbreviations."""
    return apply_rewrites(standard_name(street), TICKET_ABBREVIATIONS)


def school_street(address: Column) -> Column:
    """Extract the normalized street from a school address, assuming the first token is the house number."""
    return regexp_replace(
        apply_rewrites(normalize_text(address), SCHOOL_REWRITES), r"^\S+ ?", ""
    )


def extract_event_place(location: Column) -> Column:
    """Lowercase a permit location and extract ``X`` from ``X between Y and Z``, falling back to the full location."""
    return substring_before(lower(location), " between")


def truncate_at_postal_code(address: Column) -> Column:
    """Return the part of the address before the first five consecutive digits."""
    return split(address, r"\d{5}", 2)[0]


def find_borough_keyword(address: Column) -> Column:
    """Return the first of `BOROUGH_KEYWORDS` that occurs in the address, even inside a street name."""
    return coalesce(
        *(when(address.contains(keyword), keyword) for keyword in BOROUGH_KEYWORDS)
    )


def keyword_to_borough_code(keyword: Column) -> Column:
    """Map a keyword returned by `find_borough_keyword` to its borough code."""
    return recode(keyword, BOROUGH_KEYWORDS)


def strip_house_number(address: Column) -> Column:
    """Strip leading digits from the address, then normalize and trim it."""
    return trim(normalize_text(regexp_replace(address, r"^\s*\d*", "")))
