"""Build the cleaned ticket table used as input to enrichment, optionally collapsing rare vehicle makes."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, upper

from kerbline.codes import PLATE_TYPES, REGISTRATION_STATES
from kerbline.functions import tickets as ticket
from kerbline.functions.boroughs import lenient_county
from kerbline.functions.parsing import clock_text, compact_date, zero_to_null, number
from kerbline.functions.text import null_unless_in, null_if_in
from kerbline.operators.categories import RARE_BELOW, collapse_rare, level_counts
from kerbline.operators.evaluation import isolate_codegen
from kerbline.plans.ingest import read_uncleaned_tickets
from kerbline.schemas import MERGED_CLOCK_COLUMNS, STREET_CODE_COLUMNS
from kerbline.sources.folders import settle_measured
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_tickets

CLEANED_TICKETS = "cleaned_tickets"

_TEXT_CODE_COLUMNS = (
    "violation_precinct",
    "issuer_precinct",
    "issuer_code",
    "law_section",
)
_HOURS_IN_EFFECT_COLUMNS = ("from_hours_in_effect", "to_hours_in_effect")
_METER_PLACEHOLDERS = ("0", "-")

log = logging.getLogger(__name__)


def apply_cleaning_rules(
    tickets: DataFrame,
    *,
    lenient: bool = False,
    latest_model_year: int = ticket.LATEST_MODEL_YEAR,
) -> DataFrame:
    """Parse timestamps, derive a single street code, and replace placeholders and invalid codes with null.

    Tickets whose county does not map to a borough are dropped; ``lenient`` keeps those with an unrecognized spelling.
    ``violation_location`` is dropped because it duplicates the precinct. Extra columns pass through unchanged.
    """
    county = lenient_county(col("violation_county")) if lenient else ticket.borough()
    valid_tickets = tickets.filter(
        isnotnull(county) if lenient else ticket.has_borough()
    )
    return valid_tickets.withColumns(
        {
            "violation_county": county,
            "street_code": ticket.street_code(),
            "issue_date": isolate_codegen(ticket.issue_time()),
            "date_first_observed": isolate_codegen(ticket.first_observed()),
            "plate_id": ticket.plate_id(),
            "plate_type": null_unless_in(col("plate_type"), PLATE_TYPES),
            "registration_state": null_unless_in(
                col("registration_state"), REGISTRATION_STATES
            ),
            "vehicle_make": upper("vehicle_make"),
            "vehicle_year": ticket.vehicle_year(latest_model_year),
            "vehicle_expiration_date": compact_date(col("vehicle_expiration_date")),
            "unregistered_vehicle": ticket.is_unregistered(),
            "violation_code": zero_to_null(col("violation_code")),
            **{name: zero_to_null(number(col(name))) for name in _TEXT_CODE_COLUMNS},
            "days_parking_in_effect": ticket.parking_days(),
            **{
                name: isolate_codegen(clock_text(col(name)))
                for name in _HOURS_IN_EFFECT_COLUMNS
            },
            "meter_number": null_if_in(col("meter_number"), _METER_PLACEHOLDERS),
            "feet_from_curb": ticket.number_or_zero("feet_from_curb"),
        }
    ).drop(*STREET_CODE_COLUMNS, *MERGED_CLOCK_COLUMNS, "violation_location")


def clean_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    typed_table: str | None = None,
    lenient: bool = False,
    latest_model_year: int = ticket.LATEST_MODEL_YEAR,
    merge_rare_makes: bool = False,
) -> DataFrame:
    """Clean the tickets and write the result.

    Reads the raw table, or the ``typed_table`` written by an ingest job. ``lenient`` keeps tickets with an
    unrecognized county, and ``merge_rare_makes`` applies the same rule as `collapse_rare_makes`.
    """
    tickets = read_uncleaned_tickets(spark, data_dir, typed_table)
    input_metrics = Observation()
    observed = tickets.observe(input_metrics, count("*").alias("rows"))
    cleaned = apply_cleaning_rules(
        observed, lenient=lenient, latest_model_year=latest_model_year
    )
    if merge_rare_makes:
        makes = tickets.select(upper("vehicle_make").alias("vehicle_make"))
        cleaned = collapse_rare(
            cleaned, level_counts(makes, ["vehicle_make"]), "vehicle_make"
        )
    result = store(cleaned, out_dir, CLEANED_TICKETS)
    log.info("Read %d tickets for cleaning", input_metrics.get["rows"])
    return result


def collapse_rare_makes(
    spark: SparkSession, data_dir: str, *, rare_below: int = RARE_BELOW
) -> DataFrame:
    """Return each ticket's uppercased make, replacing rare makes (likely typos) with ``OTHER``."""
    makes = read_tickets(spark, data_dir).select(
        "summons_number", "vehicle_make", upper("vehicle_make").alias("collapsed_make")
    )
    counts = level_counts(makes, ["collapsed_make"])
    counts, (num_makes, num_rare) = settle_measured(
        counts, "count(*)", f"count_if(row_count < {rare_below:d})"
    )
    log.info(
        "%d of %d vehicle makes are rare (%.1f%%)",
        num_rare,
        num_makes,
        100 * num_rare / max(num_makes, 1),
    )
    return collapse_rare(makes, counts, "collapsed_make", rare_below)
