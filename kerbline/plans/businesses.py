"""Match business licences to streets with an exact join on borough and standardized street name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.streets import standard_name
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.joins import lookup_join
from kerbline.plans.dictionary import ENTRY_COLUMNS, STREET_NAME_KEY, read_entries
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_source

LOCATED_BUSINESSES = "located_businesses"

_DETAIL_COLUMNS = (
    "dca_license_number",
    "license_type",
    "industry",
    "business_name",
    "business_name_2",
)


def located_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active licences to dictionary entries on borough and street name, returning one row per match."""
    licences = _with_street_join_keys(_read_active_licences(spark, data_dir))
    return lookup_join(licences, read_entries(spark, data_dir), STREET_NAME_KEY).select(
        *_DETAIL_COLUMNS, *ENTRY_COLUMNS
    )


def build_businesses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich active business licences with street codes and write the result."""
    return store(located_businesses(spark, data_dir), out_dir, LOCATED_BUSINESSES)


def businesses_per_street(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count active licences per dictionary entry, including entries with none, and write the result."""
    counts = (
        _with_street_join_keys(_read_active_licences(spark, data_dir))
        .groupBy(STREET_NAME_KEY)
        .count()
    )
    entries = read_entries(spark, data_dir).join(counts, STREET_NAME_KEY, "left")
    entry_counts = entries.select(
        *ENTRY_COLUMNS, zeroifnull("count").alias("num_businesses")
    )
    return store(entry_counts, out_dir, "businesses_per_street")


def unmatched_business_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List licence street names that are not in the dictionary, to help identify missing rewrite rules."""
    licences = read_source(spark, data_dir, "businesses").dropna(
        subset=["address_street_name", "borough_code"]
    )
    name_counts = (
        _with_street_join_keys(licences)
        .groupBy("borough_code", *STREET_NAME_KEY)
        .count()
    )
    unmatched = name_counts.join(
        read_entries(spark, data_dir), STREET_NAME_KEY, "left_anti"
    )
    return unmatched.selectExpr(
        "borough_code", "address_name AS standard_name", "count AS row_count"
    )


def _read_active_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "businesses").filter(
        "license_status = 'Active'"
    )


def _with_street_join_keys(licences: DataFrame) -> DataFrame:
    join_keys = {
        "borough": parse_borough_code(col("borough_code"), "digit"),
        "address_name": standard_name(col("address_street_name")),
    }
    return with_columns_no_pushdown(licences, join_keys)
