"""Conversions between the borough formats used by the source datasets."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from kerbline.codes import (
    BOROUGHS,
    COUNTY_SPELLINGS,
    AMBIGUOUS_BROOKLYN_CODE,
    INVALID_COUNTY_CODES,
)
from kerbline.functions.text import recode, null_if_in

_BOROUGH_BY_COUNTY = {
    spelling: code
    for code, spellings in COUNTY_SPELLINGS.items()
    for spelling in spellings
}


def parse_borough_code(value: Column, *formats: str) -> Column:
    """Map a value in any of the given formats (`Borough` field names) to its borough code."""
    return recode(
        value,
        {
            getattr(borough, fmt): borough.code
            for fmt in formats
            for borough in BOROUGHS
        },
    )


def format_borough(code: Column, fmt: str) -> Column:
    """Convert a borough code to another format, such as ``digit`` or ``name``."""
    return recode(code, {borough.code: getattr(borough, fmt) for borough in BOROUGHS})


def county_borough(county: Column) -> Column:
    """Map a raw ticket county to its borough code, or null if the spelling is unknown."""
    return recode(county, _BOROUGH_BY_COUNTY)


def is_known_county(county: Column) -> Column:
    """Check whether `county_borough` can map the value. Uses ``isin`` to allow Parquet predicate pushdown."""
    return county.isin(*_BOROUGH_BY_COUNTY)


def lenient_county(county: Column) -> Column:
    """Like `county_borough`, but map the ambiguous Brooklyn code and keep unknown values not listed as invalid."""
    brooklyn_fallback = when(county == AMBIGUOUS_BROOKLYN_CODE, "K")
    return coalesce(
        county_borough(county),
        brooklyn_fallback,
        null_if_in(county, INVALID_COUNTY_CODES),
    )
