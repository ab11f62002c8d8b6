"""Data profiling and quality checks on the raw tickets, used to define the cleaning rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from kerbline.functions import tickets as ticket
from kerbline.functions.boroughs import lenient_county
from kerbline.functions.parsing import (
    compact_date,
    is_valid_ticket_time,
    zero_to_null,
    number,
)
from kerbline.functions.text import null_if_in
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.profiling import (
    count_distinct_values,
    count_non_nulls,
    get_max_text_lengths,
)
from kerbline.operators.ranking import value_counts
from kerbline.operators.sampling import SEED, sample_exact
from kerbline.sources.tables import read_tickets

# Sentinel values the source system writes to date_first_observed when the vehicle was not observed earlier.
NOT_OBSERVED_PLACEHOLDERS = ("0", "0001-01-03T12:00:00.000")

# A HyperLogLog sketch with 2^15 buckets has a standard error of 0.6%.
_SKETCH_LOG_BUCKETS = 15
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def max_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum length of each string column per data year."""
    return get_max_text_lengths(read_tickets(spark, data_dir), by=["data_year"])


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column for tickets with a non-zero ``street_code1``."""
    return count_non_nulls(read_tickets(spark, data_dir).filter("street_code1 != 0"))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's cardinality to identify those that can be cleaned with a fixed list of values."""
    return count_distinct_values(read_tickets(spark, data_dir))


def null_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the null rates of the date and time columns before and after parsing."""
    observed_time, observed_date, expiration_date = map(
        col, ("time_first_observed", "date_first_observed", "vehicle_expiration_date")
    )
    before_and_after = {
        "time_first_observed": (
            observed_time,
            when(is_valid_ticket_time(observed_time), observed_time),
        ),
        "date_first_observed": (
            null_if_in(observed_date, NOT_OBSERVED_PLACEHOLDERS),
            compact_date(observed_date),
        ),
        "vehicle_expiration_date": (expiration_date, compact_date(expiration_date)),
    }
    metrics = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(before)).alias("nulls_before"),
            count_if(isnull(after)).alias("nulls_after"),
        )
        for name, (before, after) in before_and_after.items()
    )
    counts = (
        read_tickets(spark, data_dir)
        .agg(array(*metrics).alias("columns"))
        .select(inline("columns"))
    )
    return counts.selectExpr(
        "*",
        "try_divide(100 * nulls_before, total_rows) AS percent_before",
        "try_divide(100 * nulls_after, total_rows) AS percent_after",
        "try_divide(100 * (nulls_after - nulls_before), total_rows) AS percent_lost",
    )


def violation_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per violation location, normalizing ``0014``, ``14`` and ``14.0`` to the same value."""
    raw_counts = value_counts(
        read_tickets(spark, data_dir), "violation_location", "tickets"
    )
    location = (
        _parse_precinct("violation_location").cast("string").alias("violation_location")
    )
    return raw_counts.groupBy(location).agg(F.sum("tickets").alias("tickets"))


def location_precinct_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between violation location and precinct; cleaning drops the location as redundant."""
    raw_counts = (
        read_tickets(spark, data_dir)
        .groupBy("violation_location", "violation_precinct")
        .count()
    )
    parsed_counts = raw_counts.select(
        _parse_precinct("violation_location").alias("location"),
        _parse_precinct("violation_precinct").alias("precinct"),
        "count",
    )
    return parsed_counts.selectExpr(
        "sum(count) AS total_rows",
        "sum(count) FILTER (WHERE NOT location <=> precinct) AS mismatches",
        "sum(count) FILTER (WHERE isnull(location) != isnull(precinct)) AS one_sided",
    ).fillna(0)


def county_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw county value with its ticket count and its strict and lenient normalizations."""
    return value_counts(
        read_tickets(spark, data_dir), "violation_county", "tickets"
    ).select(
        "violation_county",
        ticket.borough().alias("borough"),
        lenient_county(col("violation_county")).alias("lenient_county"),
        "tickets",
    )


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct plates, issuers and raw street names per borough and year."""
    tickets = read_tickets(spark, data_dir).filter(ticket.has_borough())
    sketch_inputs = tickets.select(
        "data_year",
        ticket.borough().alias("borough"),
        ticket.plate_id().alias("plates"),
        zero_to_null(number(col("issuer_code"))).alias("issuers"),
        # HLL sketches ignore empty strings, so append a suffix to count them as a distinct value.
        concat("street_name", lit(".")).alias("street_names"),
    )
    estimates = (
        hll_sketch_estimate(hll_sketch_agg(name, _SKETCH_LOG_BUCKETS)).alias(name)
        for name in ("plates", "issuers", "street_names")
    )
    return sketch_inputs.groupBy("data_year", "borough").agg(
        count("*").alias("tickets"), *estimates
    )


def approx_street_day_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's median and upper quantiles of tickets per street and day."""
    keys = {
        "borough": ticket.borough(),
        "street": ticket.street_code(),
        "day": ticket.issue_day(),
    }
    tickets = read_tickets(spark, data_dir).filter(ticket.has_borough())
    street_day_counts = (
        with_columns_no_pushdown(tickets, keys).groupBy(*keys).count().dropna()
    )
    quantiles = percentile_approx("count", list(_QUANTILES.values()))
    return street_day_counts.groupBy("borough").agg(
        count("*").alias("street_days"),
        F.max("count").alias("max_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def sample_tickets_exact(
    spark: SparkSession, data_dir: str, *, size: int = 100_000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``size`` raw tickets for testing cleaning rules."""
    return sample_exact(read_tickets(spark, data_dir), size, seed)


def _parse_precinct(column_name: str) -> Column:
    return zero_to_null(number(col(column_name)))
