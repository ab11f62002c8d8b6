"""Reports on the raw, uncleaned tickets, with null treated as a regular value.

If ``typed_table`` is set, a report reads the table that an ingest job wrote there instead of the source.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    explode,
    isnotnull,
    lit,
    row_number,
    substring,
)

from kerbline.functions.text import token_at
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.ranking import rank_most_frequent, ranking_order, value_counts
from kerbline.plans.ingest import read_uncleaned_tickets
from kerbline.sources.folders import resolve_output_dir
from kerbline.sources.sinks import store, write_concurrently

# Maps each top-N report in the overview to the column it groups by.
TOP_N_COLUMNS = {
    "make": "vehicle_make",
    "violation": "violation_description",
    "street": "street_name",
}
OVERVIEW_REPORTS = ("total", "year", *TOP_N_COLUMNS)


def ticket_overview_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    typed_table: str | None = None,
    reports: Sequence[str] = OVERVIEW_REPORTS,
    limit: int = 10,
) -> DataFrame:
    """Build the overview: total and yearly ticket counts, and the most frequent makes, violations and streets.

    Each of the selected ``reports`` reads only the column it needs and is written to the table ``overview_REPORT``.
    """
    if not reports or not set(reports) <= set(OVERVIEW_REPORTS):
        raise ValueError(
            f"Choose at least one report from {', '.join(OVERVIEW_REPORTS)}, and no others"
        )
    tickets = read_uncleaned_tickets(spark, data_dir, typed_table)
    out_dir = resolve_output_dir(spark, out_dir)

    def write_report(report: str) -> DataFrame:
        report_df = _build_overview_rows(tickets, report, limit).select(
            lit(report).alias("report"), "*"
        )
        return store(report_df, out_dir, f"overview_{report}")

    return reduce(
        DataFrame.union, write_concurrently(spark, write_report, dict.fromkeys(reports))
    )


def tickets_per_year(
    spark: SparkSession, data_dir: str, *, typed_table: str | None = None
) -> DataFrame:
    """Count tickets per data year, ranked by descending count."""
    return _rank_years(
        read_uncleaned_tickets(spark, data_dir, typed_table), "data_year"
    )


def top_vehicle_makes(
    spark: SparkSession,
    data_dir: str,
    *,
    typed_table: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank vehicle makes by ticket count."""
    return rank_most_frequent(
        read_uncleaned_tickets(spark, data_dir, typed_table),
        "vehicle_make",
        "tickets",
        limit,
    )


def top_violation_types(
    spark: SparkSession,
    data_dir: str,
    *,
    typed_table: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank violation descriptions by ticket count."""
    return rank_most_frequent(
        read_uncleaned_tickets(spark, data_dir, typed_table),
        "violation_description",
        "tickets",
        limit,
    )


def top_streets(
    spark: SparkSession,
    data_dir: str,
    *,
    typed_table: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank raw street names by ticket count across all boroughs."""
    return rank_most_frequent(
        read_uncleaned_tickets(spark, data_dir, typed_table),
        "street_name",
        "tickets",
        limit,
    )


def top_cross_streets(
    spark: SparkSession,
    data_dir: str,
    *,
    typed_table: str | None = None,
    street: str = "Broadway",
    limit: int = 10,
) -> DataFrame:
    """Rank the cross streets named on one street's tickets; ``20ft N/of W 42nd St`` counts for ``42nd``."""
    street_tickets = read_uncleaned_tickets(spark, data_dir, typed_table).filter(
        col("street_name") == street
    )
    with_cross_street = with_columns_no_pushdown(
        street_tickets, {"cross_street": token_at(col("intersecting_street"), -2)}
    )
    return rank_most_frequent(
        with_cross_street.filter(isnotnull("cross_street")),
        "cross_street",
        "tickets",
        limit,
    )


def tickets_by_clock_hour(
    spark: SparkSession, data_dir: str, *, typed_table: str | None = None
) -> DataFrame:
    """Count tickets by AM/PM marker and raw hour, including invalid hours."""
    time_counts = value_counts(
        read_uncleaned_tickets(spark, data_dir, typed_table),
        "violation_time",
        "tickets",
    )
    return (
        time_counts.withColumn("half_day", explode(lit(["A", "P"])))
        .filter(contains("violation_time", "half_day"))
        .groupBy("half_day", substring("violation_time", 1, 2).alias("hour_text"))
        .agg(F.sum("tickets").alias("tickets"))
    )


def _build_overview_rows(tickets: DataFrame, report: str, limit: int) -> DataFrame:
    if report == "total":
        return tickets.selectExpr(
            "1 AS rank_no", "string(NULL) AS label", "count(*) AS tickets"
        )
    if report == "year":
        return _rank_years(tickets.selectExpr("string(data_year) AS label"), "label")
    return rank_most_frequent(
        tickets.select(col(TOP_N_COLUMNS[report]).alias("label")),
        "label",
        "tickets",
        limit,
    )


def _rank_years(tickets: DataFrame, year_col: str) -> DataFrame:
    """Rank all years by ticket count. The unpartitioned window is safe because its input has one row per year."""
    rank = row_number().over(Window.orderBy(ranking_order("tickets", year_col)))
    return value_counts(tickets, year_col, "tickets").select(rank.alias("rank_no"), "*")
