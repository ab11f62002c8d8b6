"""Match park events and street permits to streets by an exact join on the standardized venue name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.calendar import format_time
from kerbline.functions.parsing import moment, parse_timestamp_date
from kerbline.functions.streets import extract_event_place, standard_name
from kerbline.functions.text import substring_before
from kerbline.operators.evaluation import with_columns_no_pushdown, repartition_to_cores
from kerbline.operators.joins import lookup_join
from kerbline.operators.ranking import rank_top_n
from kerbline.operators.sampling import SEED, sample_exact
from kerbline.plans.corrections import with_corrected_address
from kerbline.plans.dictionary import ENTRY_COLUMNS, STREET_NAME_KEY, read_entries
from kerbline.sources.folders import resolve_output_dir
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_source

LOCATED_EVENTS = "located_events"
EVENT_SAMPLE = "located_events_sample"
FIRST_EVENT_YEAR = 2014

_DATE_TIME_COLUMNS = ["event_date", "event_time"]


def located_events(
    spark: SparkSession, data_dir: str, park_fields: bool = False
) -> DataFrame:
    """Join one-day permits to the street dictionary on borough and place, returning one row per match.

    If ``park_fields`` is set, a place in ``Park: Field`` format is matched on the park name only.
    """
    place = substring_before(col("place"), ":") if park_fields else col("place")
    matched_df = _match_to_streets(
        _read_one_day_permits(spark, data_dir), place, read_entries(spark, data_dir)
    )
    return matched_df.select(
        "event_id",
        "event_name",
        "event_type",
        "police_precinct",
        *_DATE_TIME_COLUMNS,
        *ENTRY_COLUMNS,
    )


def build_permitted_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    park_fields: bool = False,
    sample_size: int = 100_000,
    seed: int = SEED,
) -> DataFrame:
    """Write the located one-day events used to enrich tickets, along with a deterministic sample."""
    out_dir = resolve_output_dir(spark, out_dir)
    events = store(
        located_events(spark, data_dir, park_fields), out_dir, LOCATED_EVENTS
    )
    store(sample_exact(events, sample_size, seed), out_dir, EVENT_SAMPLE)
    return events


def match_event_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate one-day events whose place is in ``Park: Field`` format, which the default match misses."""
    place = col("place")
    park_permits = _read_one_day_permits(spark, data_dir).filter(place.contains(":"))
    matched_df = _match_to_streets(
        park_permits, substring_before(place, ":"), read_entries(spark, data_dir)
    )
    return matched_df.select("event_id", "event_type", "event_date", *ENTRY_COLUMNS)


def earliest_events(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the earliest located events, to check when the event data begins."""
    sort_columns = [*_DATE_TIME_COLUMNS, "event_id", *ENTRY_COLUMNS]
    return rank_top_n(
        located_events(spark, data_dir).select(sort_columns), sort_columns, limit
    )


def build_park_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the date, time and venue street code to park events and write the result."""
    parsed_columns = {
        "starts": moment(col("date_and_time")),
        "borough": parse_borough_code(col("borough"), "name"),
        "venue": standard_name(col("venue")),
    }
    events = _with_date_and_time(
        with_columns_no_pushdown(
            read_source(spark, data_dir, "park_events"), parsed_columns
        )
    )
    corrected_df = with_corrected_address(
        events, read_source(spark, data_dir, "address_fixes"), "venue", "venue"
    )
    keyed_df = corrected_df.withColumn(
        "address_name", coalesce("fixed_address", "venue")
    )
    matched_df = lookup_join(keyed_df, read_entries(spark, data_dir), STREET_NAME_KEY)
    return store(
        matched_df.select(
            "event_name", "attendance", *_DATE_TIME_COLUMNS, *ENTRY_COLUMNS
        ),
        out_dir,
        "located_park_events",
    )


def _read_one_day_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_columns = {
        "starts": moment(col("start_date_time")),
        "end_date": parse_timestamp_date(col("end_date_time")),
        "borough": parse_borough_code(col("event_borough"), "name"),
        "place": extract_event_place(col("event_location")),
    }
    permits = _with_date_and_time(
        with_columns_no_pushdown(
            repartition_to_cores(read_source(spark, data_dir, "permitted_events")),
            parsed_columns,
        )
    )
    return permits.filter(
        f"event_date = end_date AND year(event_date) >= {FIRST_EVENT_YEAR}"
    )


def _match_to_streets(
    permits: DataFrame, place: Column, dictionary_df: DataFrame
) -> DataFrame:
    return lookup_join(
        with_columns_no_pushdown(permits, {"address_name": standard_name(place)}),
        dictionary_df,
        STREET_NAME_KEY,
    )


def _with_date_and_time(events: DataFrame) -> DataFrame:
    start_time = col("starts")
    return events.withColumns(
        {"event_date": start_time.cast("date"), "event_time": format_time(start_time)}
    )
