"""Ticket counts by join key, a pre-aggregation shared by many jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from kerbline.functions import tickets as ticket
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.plans.cleaning import CLEANED_TICKETS
from kerbline.sources.sinks import read_table
from kerbline.sources.tables import read_tickets

# Side table join keys, as SQL expressions for cleaned tickets and Column builders for raw tickets.
CLEANED_TICKET_KEYS = {
    "borough": "violation_county",
    "street": "street_code",
    "year": "data_year",
    "day": "date(issue_date)",
    "hour": "hour(issue_date)",
}
_RAW_TICKET_KEYS = {
    "borough": ticket.borough,
    "street": ticket.street_code,
    "year": lambda: col("data_year"),
    "day": ticket.timed_issue_day,
    "hour": ticket.issue_hour,
}


def count_tickets_per_key(
    spark: SparkSession,
    data_dir: str,
    keys: Iterable[str],
    stored_dir: str | None = None,
) -> DataFrame:
    """Count ``tickets`` that have a borough, grouped by the given join keys. Null key values are kept.

    Reads the cleaned tickets from ``stored_dir`` if set, and the raw tickets otherwise.
    """
    if stored_dir:
        key_exprs = (expr(CLEANED_TICKET_KEYS[key]).alias(key) for key in keys)
        return (
            read_table(spark, stored_dir, CLEANED_TICKETS)
            .groupBy(*key_exprs)
            .agg(count("*").alias("tickets"))
        )
    tickets = read_tickets(spark, data_dir).filter(ticket.has_borough())
    key_exprs = {key: _RAW_TICKET_KEYS[key]() for key in keys}
    return (
        with_columns_no_pushdown(tickets, key_exprs)
        .groupBy(*key_exprs)
        .agg(count("*").alias("tickets"))
    )
