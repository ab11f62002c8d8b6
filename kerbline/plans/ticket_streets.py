"""Matching of ticket street names against the street dictionary.

Tickets are pre-aggregated by raw street name, so each spelling is normalized and matched once rather than per ticket.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, zeroifnull

from kerbline.functions import tickets as ticket
from kerbline.functions.streets import standard_name, ticket_street_name
from kerbline.operators.evaluation import with_columns_no_pushdown
from kerbline.operators.joins import Lookup
from kerbline.operators.similarity import SIMILARITY_THRESHOLD
from kerbline.plans.dictionary import (
    ENTRY_COLUMNS,
    STREET_NAME_KEY,
    read_entries,
    find_similar_entries,
)
from kerbline.sources.folders import checkpoint_rows
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_tickets

UNMATCHED_STREETS = "unmatched_ticket_streets"

_SPELLING_KEY = ["borough", "street_name"]

log = logging.getLogger(__name__)


def recover_street_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each ticket's street code by street name, for source files with unreliable codes.

    Unmatched names are written to a separate table.
    """
    input_observation = Observation()
    match_observation = Observation()
    total_tickets = zeroifnull(F.sum("tickets")).alias("tickets")
    spelling_counts = _with_match_name(_count_spellings(spark, data_dir))
    joined = checkpoint_rows(
        spelling_counts.observe(input_observation, total_tickets)
        .join(read_entries(spark, data_dir), STREET_NAME_KEY, "left")
        .observe(
            match_observation,
            expr("zeroifnull(sum(if(street_code IS NULL, 0, tickets))) AS rows"),
        )
    )
    log.info(
        "Read %d tickets, which gave %d matched rows",
        input_observation.get.get("tickets", 0),
        match_observation.get["rows"],
    )
    store(
        _aggregate_unmatched_names(joined.filter(isnull("street_code"))),
        out_dir,
        UNMATCHED_STREETS,
    )

    matched = joined.filter(isnotnull("street_code"))
    code_lookup = Lookup.of(
        matched.selectExpr(
            *_SPELLING_KEY, "address_name", "street_code AS recovered_code"
        ),
        _SPELLING_KEY,
    )
    tickets = read_tickets(spark, data_dir).select(
        "summons_number",
        "street_name",
        ticket.street_code().alias("ticket_code"),
        ticket.borough().alias("borough"),
    )
    return code_lookup.join_to(tickets).select(
        *tickets.columns, "address_name", "recovered_code"
    )


def unmatched_ticket_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticket street names missing from the dictionary, with the number of tickets affected by each."""
    spelling_counts = _with_match_name(_count_spellings(spark, data_dir))
    return _aggregate_unmatched_names(
        spelling_counts.join(
            read_entries(spark, data_dir), STREET_NAME_KEY, "left_anti"
        )
    )


def street_code_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often a ticket's street code is consistent with its street name, per data year.

    Of the ``tickets`` with a borough, ``named`` counts those whose street name is in the dictionary, and ``agreeing``
    those whose code also matches an entry with that name. Use `recover_street_codes` for files with low agreement.
    """
    tickets = read_tickets(spark, data_dir).filter(ticket.has_borough())
    keys = (
        "data_year",
        ticket.borough().alias("borough"),
        "street_name",
        ticket.street_code().alias("street_code"),
    )
    counts = _with_match_name(tickets.groupBy(*keys).agg(count("*").alias("tickets")))
    entries = read_entries(spark, data_dir)
    return (
        counts.join(
            entries.selectExpr(*STREET_NAME_KEY, "true AS is_named").distinct(),
            STREET_NAME_KEY,
            "left",
        )
        .join(entries.withColumn("agrees", lit(True)), ENTRY_COLUMNS, "left")
        .groupBy("data_year")
        .agg(
            F.sum("tickets").alias("tickets"),
            expr("sum(if(is_named, tickets, 0)) AS named"),
            expr("sum(if(agrees, tickets, 0)) AS agreeing"),
        )
    )


def fuzzy_match_ticket_streets(
    spark: SparkSession, data_dir: str, *, threshold: int = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all fuzzy matches between standardized ticket street names and dictionary entries."""
    standardized_name = standard_name(col("street_name")).alias("standard_name")
    name_counts = checkpoint_rows(
        _count_spellings(spark, data_dir)
        .groupBy("borough", standardized_name)
        .agg(F.sum("tickets").alias("tickets"))
    )
    matches = find_similar_entries(
        name_counts, read_entries(spark, data_dir), "standard_name", threshold
    )
    return name_counts.join(matches, ["borough", "standard_name"]).selectExpr(
        "borough",
        "standard_name",
        "street_code",
        "address_name",
        "score",
        "standard_name != address_name AS inexact",
        "tickets",
    )


def _count_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = read_tickets(spark, data_dir)
    return tickets.groupBy(ticket.borough().alias("borough"), "street_name").agg(
        count("*").alias("tickets")
    )


def _with_match_name(spelling_counts: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        spelling_counts, {"address_name": ticket_street_name(col("street_name"))}
    )


def _aggregate_unmatched_names(spelling_counts: DataFrame) -> DataFrame:
    grouped = spelling_counts.dropna(subset=_SPELLING_KEY).groupBy(
        "borough", col("address_name").alias("match_name")
    )
    return grouped.agg(F.sum("tickets").alias("tickets"), count("*").alias("spellings"))
