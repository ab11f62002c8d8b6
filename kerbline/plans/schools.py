"""Fuzzy matching of the yearly school directories against the street dictionary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull

from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.streets import school_street
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.joins import lookup_join
from kerbline.operators.similarity import SIMILARITY_THRESHOLD
from kerbline.plans.dictionary import (
    ENTRY_COLUMNS,
    STREET_KEY,
    read_entries,
    find_similar_entries,
)
from kerbline.sources.folders import resolve_output_dir, join_path, checkpoint_rows
from kerbline.sources.sinks import log_table, store, write_csv
from kerbline.sources.tables import read_source

LOCATED_SCHOOLS = "located_schools"
SCHOOL_MATCHES = "school_matches_per_year"

_DETAIL_COLUMNS = [
    "school_name",
    "bus",
    "subway",
    "total_students",
    "city",
    "data_year",
]
_ADDRESS_COLUMNS = ["borough", "street_text"]

log = logging.getLogger(__name__)


def located_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per school, year and fuzzy-matched street dictionary entry in the same borough."""
    return _join_street_matches(*_load_schools_and_matches(spark, data_dir))


def build_schools(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    threshold: int = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Combine the yearly directories, match schools to streets, and report the match counts per year.

    Writes a Parquet table and a CSV copy partitioned by year. Each run overwrites both, so reruns never
    duplicate a year.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    schools, matches = _load_schools_and_matches(spark, data_dir, threshold)
    matches = checkpoint_rows(matches)
    located = store(_join_street_matches(schools, matches), out_dir, LOCATED_SCHOOLS)
    with_year = located.withColumn("year", col("data_year"))
    write_csv(
        with_year, join_path(out_dir, f"{LOCATED_SCHOOLS}_csv"), partition_by=["year"]
    )
    log_table(
        log,
        "Schools read and matched",
        store(_count_matches_per_year(schools, matches), out_dir, SCHOOL_MATCHES),
    )
    return located


def schools_per_street(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write yearly school counts for each dictionary entry's street; entries with no schools get one row with 0."""
    counts = (
        located_schools(spark, data_dir)
        .filter(isnotnull("data_year"))
        .groupBy(*STREET_KEY, col("address_name").alias("matched_name"), "data_year")
        .agg(count("*").alias("school_count"))
    )
    entries = read_entries(spark, data_dir).join(counts, STREET_KEY, "left")
    return store(entries.fillna(0, ["school_count"]), out_dir, "schools_per_street")


def school_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools matched to a street and the inexact matches for each directory year."""
    return _count_matches_per_year(*_load_schools_and_matches(spark, data_dir))


def _load_schools_and_matches(
    spark: SparkSession, data_dir: str, threshold: int = SIMILARITY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    address_exprs = {
        "borough": parse_borough_code(col("boro"), "letter", "name", "code"),
        "street_text": school_street(col("primary_address_line_1")),
    }
    schools = with_columns_no_pushdown(
        read_source(spark, data_dir, "schools"), address_exprs
    )
    return schools, find_similar_entries(
        schools, read_entries(spark, data_dir), "street_text", threshold
    )


def _join_street_matches(schools: DataFrame, matches: DataFrame) -> DataFrame:
    return lookup_join(schools, matches, _ADDRESS_COLUMNS).select(
        *_DETAIL_COLUMNS, *ENTRY_COLUMNS
    )


def _count_matches_per_year(schools: DataFrame, matches: DataFrame) -> DataFrame:
    school_counts = schools.groupBy("data_year", *_ADDRESS_COLUMNS).agg(
        count("*").alias("schools")
    )
    match_counts = matches.groupBy(_ADDRESS_COLUMNS).agg(
        count("*").alias("entries"),
        expr("count_if(street_text != address_name) AS inexact"),
    )
    return (
        school_counts.join(match_counts, _ADDRESS_COLUMNS, "left")
        .fillna(0, ["entries", "inexact"])
        .groupBy("data_year")
        .agg(
            expr("sum(schools) AS school_rows"),
            expr("sum(schools * least(entries, 1)) AS matched_schools"),
            expr("sum(schools * entries) AS matches"),
            expr("sum(schools * inexact) AS inexact_matches"),
        )
    )
