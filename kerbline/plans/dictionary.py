"""Parse the street dictionary and look up names in it by exact or fuzzy match.

A street is identified by its borough and street code. An *entry* is one name for one street. A street can have
several names, and several streets in a borough can share a name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnotnull, lit, substring, trim

from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.parsing import is_full_match
from kerbline.functions.streets import standard_name
from kerbline.functions.text import normalize_text, null_if_in
from kerbline.operators.evaluation import (
    with_columns_no_pushdown,
    get_parallelism,
    repartition_to_cores,
)
from kerbline.operators.similarity import SIMILARITY_THRESHOLD, similarity_join
from kerbline.sources.tables import read_source

STREET_KEY = ["borough", "street_code"]
ENTRY_COLUMNS = [*STREET_KEY, "address_name"]
STREET_NAME_KEY = ["borough", "address_name"]

# The 1-based start position and width of each fixed-width field.
FIXED_WIDTH_LAYOUT = {
    "name": (3, 32),
    "flag": (36, 1),
    "digit": (37, 1),
    "code": (38, 5),
}

# The street name column of each source table.
STREET_NAME_COLUMNS = {
    "tickets": "street_name",
    "businesses": "address_street_name",
    "park_events": "venue",
}


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse the entry columns, ``borough_digit`` and ``name_flag`` from lines with a valid name, borough and code."""
    fields = with_columns_no_pushdown(
        lines,
        {
            field: substring("line_text", *span)
            for field, span in FIXED_WIDTH_LAYOUT.items()
        },
    )
    name, flag, digit, code = map(col, FIXED_WIDTH_LAYOUT)
    valid_lines = fields.filter(
        name.rlike(r"\S") & is_full_match(concat(digit, code), r"[1-5]\d{5}")
    )
    entry_fields = {
        "borough": parse_borough_code(digit, "digit"),
        "street_code": code.cast("long"),
        "address_name": trim(normalize_text(name)),
    }
    extra_cols = digit.cast("int").alias("borough_digit"), null_if_in(
        flag, [" "]
    ).alias("name_flag")
    return with_columns_no_pushdown(valid_lines, entry_fields).select(
        *ENTRY_COLUMNS, *extra_cols
    )


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated street dictionary entries."""
    lines = parse_valid_lines(
        repartition_to_cores(read_source(spark, data_dir, "street_dictionary"))
    )
    # An explicit partition count keeps downstream matching on all cores, even though the dictionary is small.
    return (
        lines.select(ENTRY_COLUMNS)
        .repartition(get_parallelism(lines), *ENTRY_COLUMNS)
        .distinct()
    )


def find_similar_entries(
    df: DataFrame,
    entries: DataFrame,
    name_col: str,
    threshold: int = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the similar entries in the same borough, with scores, for each distinct ``borough`` and ``name_col``."""
    names = df.select("borough", name_col).distinct()
    return similarity_join(
        names, entries, name_col, "address_name", ["borough"], threshold=threshold
    )


def load_street_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width street file into entries, with the number of source lines for each."""
    lines = parse_valid_lines(
        repartition_to_cores(read_source(spark, data_dir, "street_dictionary"))
    )
    return lines.groupBy(*ENTRY_COLUMNS, "borough_digit").agg(
        F.min("name_flag").alias("name_flag"), count("*").alias("line_count")
    )


def standardize_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw street name in the tickets, businesses and park events to its standardized name."""
    tickets, businesses, park_events = (
        read_source(spark, data_dir, source).select(
            lit(source).alias("source"), col(column).alias("raw_name")
        )
        for source, column in STREET_NAME_COLUMNS.items()
    )
    raw_names = (
        tickets.union(businesses).union(park_events).filter(isnotnull("raw_name"))
    )
    return raw_names.groupBy("source", "raw_name").agg(
        standard_name(col("raw_name")).alias("standard_name"),
        count("*").alias("row_count"),
    )
