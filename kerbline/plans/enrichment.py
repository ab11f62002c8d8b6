"""Enrich tickets with event, school, attraction, business and weather data.

Each side table is computed and sized first. Small tables are broadcast, so tickets go from scan to output file
without a shuffle; larger tables share a shuffle with salting for skewed join keys.
"""

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from kerbline.operators.copies import COPIES_COLUMN, count_duplicates, deduplicate_rows
from kerbline.operators.evaluation import split_codegen_stage, repartition_to_cores
from kerbline.operators.joins import SALT_COLUMN, Lookup, Salting, lookup_join
from kerbline.operators.sampling import SEED, sample_fraction
from kerbline.plans.cleaning import CLEANED_TICKETS, apply_cleaning_rules
from kerbline.plans.sides import SIDE_TABLES, SideTable, get_side_tables
from kerbline.plans.ticket_counts import CLEANED_TICKET_KEYS
from kerbline.schemas import WEATHER_MEASURES
from kerbline.session import CODEGEN_LIMIT_SETTINGS, session_settings, run_concurrently
from kerbline.sources.folders import is_write_complete, join_path
from kerbline.sources.sinks import validate_compression, read_table, store
from kerbline.sources.tables import read_tickets

# The jobs write all columns but return only a subset that summarizes the matches.
_TICKET_COLUMNS = ["summons_number", "violation_county", "street_code", "issue_date"]
_OVERVIEW_COLUMNS = {
    "events": ["event_id", "event_type"],
    "schools": ["school_name", "total_students"],
    "attractions": ["attraction_id", "tourist_spot"],
    "businesses": ["dca_license_number", "industry"],
    "weather": ["temp_c", "prcp"],
}

# Default upper bound on a ticket's duplicate count, so only the few tickets that exceed it need a lookup.
_TYPICAL_MAX_FANOUT = 2

# Task sizes are skewed; this many tasks per core keeps the time spent waiting for stragglers low.
_SPLITS_PER_CORE = 8


def build_side_lookup(side: SideTable, side_df: DataFrame) -> Lookup:
    """Add join keys and a match flag to a side table, then compute and size it for `join_side_tables`."""
    join_keys = {f"_{key}": col(column) for key, column in side.keys.items()}
    return Lookup.of(
        side_df.withColumns({**join_keys, side.flag: lit(True)}), list(join_keys)
    )


def join_side_tables(tickets: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Left-join cleaned tickets to the side tables, producing one row per combination of matches.

    Each side table adds its columns and a ``matched_`` flag. On a name conflict, the earlier table's column is kept.
    """
    output_columns, pruned_lookups = tickets.columns, []
    for lookup in lookups:
        pruned_df = lookup.rows.drop(*output_columns)
        output_columns = output_columns + pruned_df.drop(*lookup.keys).columns
        pruned_lookups.append(replace(lookup, rows=pruned_df))

    keyed_df = tickets.withColumns(
        {f"_{key}": expr(key_expr) for key, key_expr in CLEANED_TICKET_KEYS.items()}
    )
    # Run shuffle joins first, while the row count is lowest. Tables with fewer join keys fan out most, so they go last.
    pruned_lookups.sort(key=lambda lookup: -len(lookup.keys))
    joined_df = _join_large_sides(
        keyed_df, [lookup for lookup in pruned_lookups if not lookup.is_small]
    )
    for _, lookup_group in groupby(
        (lookup for lookup in pruned_lookups if lookup.is_small),
        lambda lookup: len(lookup.keys),
    ):
        if len(lookups) > 1:
            joined_df = split_codegen_stage(joined_df)
        for lookup in lookup_group:
            joined_df = lookup.join_to(joined_df, "left")
    return joined_df.select(output_columns).fillna(
        False,
        [side.flag for side in SIDE_TABLES.values() if side.flag in output_columns],
    )


def enriched_sample(
    tickets: DataFrame, lookups: Sequence[Lookup], fraction: float, seed: int = SEED
) -> DataFrame:
    """Apply `sample_fraction` to the result of `join_side_tables`, evaluating the join only once.

    A joined row's duplicate count is the product of its input rows' counts, so duplicates are counted before the join.
    """
    counted_lookups = []
    seen_columns = set(tickets.columns)
    for index, lookup in enumerate(lookups):
        retained_columns = [
            name
            for name in lookup.rows.columns
            if name in lookup.keys or name not in seen_columns
        ]
        seen_columns.update(retained_columns)
        duplicate_count = count("*").over(Window.partitionBy(*retained_columns))
        counted_lookups.append(
            replace(
                lookup, rows=lookup.rows.withColumn(f"_copies_{index}", duplicate_count)
            )
        )

    # Distinct tickets with the same summons number and plate only loosen the upper bound.
    annotated_df = tickets.withColumn("_ticket", xxhash64("summons_number", "plate_id"))
    high_fanout_df = count_duplicates(annotated_df.select("_ticket")).filter(
        col(COPIES_COLUMN) > _TYPICAL_MAX_FANOUT
    )
    annotated_df = (
        lookup_join(annotated_df, high_fanout_df, ["_ticket"], "left")
        .drop("_ticket")
        .fillna(_TYPICAL_MAX_FANOUT, [COPIES_COLUMN])
    )

    count_columns = [
        COPIES_COLUMN,
        *(f"_copies_{index}" for index in range(len(lookups))),
    ]
    max_duplicates = expr(
        " * ".join(f"coalesce({column}, 1D)" for column in count_columns)
    )
    enriched_df = (
        join_side_tables(annotated_df, counted_lookups)
        .withColumn("_most_copies", max_duplicates)
        .drop(*count_columns)
    )
    return sample_fraction(enriched_df, fraction, seed, most_copies="_most_copies")


def enrich_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sides: Sequence[str] = tuple(SIDE_TABLES),
    compression: str = "snappy",
    stored_dir: str | None = None,
    ticket_fraction: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Join cleaned tickets to the selected side tables and write all columns to ``tickets_with_SIDES``.

    If ``stored_dir`` is set, read the cleaned tickets and side tables that earlier jobs wrote there instead of
    rebuilding them from the sources. A ``ticket_fraction`` such as 0.7 enriches a deterministic sample of the tickets.
    """
    side_tables = get_side_tables(sides)
    validate_compression(compression)
    tickets, lookups = _prepare_inputs(spark, data_dir, stored_dir, side_tables)
    if ticket_fraction < 1:
        tickets = sample_fraction(tickets, ticket_fraction, seed)
    with session_settings(spark, _small_split_settings(spark)):
        return store(
            join_side_tables(tickets, lookups),
            out_dir,
            _table_name(side_tables),
            compression,
        )


def enrich_with_businesses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to active businesses on the same street and write the result."""
    enriched_df = enrich_tickets(spark, data_dir, out_dir, sides=["businesses"])
    business_columns = [
        "dca_license_number",
        "license_type",
        "industry",
        "business_name",
        "address_name",
    ]
    return enriched_df.select(*_TICKET_COLUMNS, *business_columns, "matched_businesses")


def enrich_with_attractions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to attractions on the same street and write the result."""
    enriched_df = enrich_tickets(spark, data_dir, out_dir, sides=["attractions"])
    return enriched_df.select(
        *_TICKET_COLUMNS,
        "attraction_id",
        "tourist_spot",
        "address_name",
        "matched_attractions",
    )


def enrich_with_schools(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to schools by street and source file year (``data_year``) and write the result."""
    enriched_df = enrich_tickets(spark, data_dir, out_dir, sides=["schools"])
    return enriched_df.select(
        *_TICKET_COLUMNS,
        "data_year",
        "school_name",
        "total_students",
        "address_name",
        "matched_schools",
    )


def enrich_with_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to events by borough and issue date and write the result."""
    enriched_df = enrich_tickets(spark, data_dir, out_dir, sides=["events"])
    return enriched_df.select(
        *_TICKET_COLUMNS,
        "event_id",
        "event_type",
        "police_precinct",
        "event_time",
        "matched_events",
    )


def enrich_with_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to weather by borough and hour of issue and write the result."""
    enriched_df = enrich_tickets(spark, data_dir, out_dir, sides=["weather"])
    return enriched_df.select(*_TICKET_COLUMNS, *WEATHER_MEASURES, "matched_weather")


def enrich_all_sides(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join tickets to all five side tables and write the resulting wide table."""
    return _select_overview(enrich_tickets(spark, data_dir, out_dir))


def sample_enriched_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stored_dir: str | None = None,
    fraction: float = 0.01,
    seed: int = SEED,
) -> DataFrame:
    """Write a deterministic sample of the wide table for exploratory analysis.

    If ``stored_dir`` contains the wide table, nothing else is read. Otherwise it is computed, but not written, from the
    inputs stored there or from the sources. Sampling is based on row content, so the sample is the same either way.
    """
    table_name = _table_name(SIDE_TABLES.values())
    if stored_dir and is_write_complete(spark, join_path(stored_dir, table_name)):
        sample_fn = partial(sample_fraction, read_table(spark, stored_dir, table_name))
    else:
        sample_fn = partial(
            enriched_sample,
            *_prepare_inputs(spark, data_dir, stored_dir, SIDE_TABLES.values()),
        )
    with session_settings(spark, CODEGEN_LIMIT_SETTINGS | _small_split_settings(spark)):
        return _select_overview(
            store(sample_fn(fraction, seed), out_dir, "enriched_sample")
        )


def enrich_by_street_fallback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    side: str = "businesses",
    compression: str = "snappy",
    fallback: bool = True,
) -> DataFrame:
    """Write distinct raw tickets joined to a side table on ``street_code1``, or on ``street_code2`` if it is 0.

    Without ``fallback``, tickets whose first code is 0 are dropped. The county is not normalized and must equal the
    borough code exactly. Joining distinct rows yields distinct rows, so the two inputs are deduplicated rather than
    the much larger join output.
    """
    (side_table,) = get_side_tables([side])
    validate_compression(compression)
    side_df = side_table.load(spark, data_dir)
    if "street_code" not in side_df.columns:
        raise ValueError(f"The {side} table has no streets to match on")
    tickets = read_tickets(spark, data_dir).filter(
        "street_code1 IS NOT NULL" if fallback else "street_code1 != 0"
    )
    side_columns = [name for name in side_df.columns if name not in tickets.columns]
    join_code_expr = "if(street_code1 = 0, street_code2, street_code1) AS join_code"
    joined_df = lookup_join(
        deduplicate_rows(tickets).selectExpr(
            "*", "violation_county AS _borough", join_code_expr
        ),
        side_df.distinct().selectExpr(
            "borough AS _borough", "street_code AS join_code", *side_columns
        ),
        ["_borough", "join_code"],
        "left",
    ).select(*tickets.columns, "join_code", *side_columns)
    stored_df = store(joined_df, out_dir, f"raw_tickets_with_{side}", compression)
    return stored_df.select(
        "summons_number",
        "violation_county",
        "join_code",
        *_OVERVIEW_COLUMNS[side],
        "address_name",
    )


def _join_large_sides(tickets: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Join the side tables too large to broadcast, with one shuffle for street keys and one for date keys."""
    lookups_by_key_prefix = defaultdict(list)
    for lookup in lookups:
        lookups_by_key_prefix[tuple(lookup.keys[:2])].append(lookup)

    joined_df = tickets
    for shared_keys, lookup_group in lookups_by_key_prefix.items():
        salting = Salting.of(
            tickets, [lookup.rows for lookup in lookup_group], shared_keys
        )
        joined_df = salting.deal(joined_df, spread_by=["summons_number"])
        for lookup in lookup_group:
            joined_df = salting.join(joined_df, lookup.rows, lookup.keys, "left")
        joined_df = joined_df.drop(SALT_COLUMN)
    return joined_df


def _small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return the config for reading tickets in many small splits, keeping any split count set on the session.

    By default Spark plans one split per core, based on size on disk. Some months have far more join matches than
    others, so most cores would sit idle waiting for the skewed split.
    """
    config_key = "spark.sql.files.minPartitionNum"
    return {
        config_key: spark.conf.get(config_key, None)
        or str(_SPLITS_PER_CORE * spark.sparkContext.defaultParallelism)
    }


def _table_name(sides: Iterable[SideTable]) -> str:
    return "_".join(["tickets_with", *(side.name for side in sides)])


def _prepare_inputs(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None,
    sides: Iterable[SideTable],
) -> tuple[DataFrame, list[Lookup]]:
    """Load the cleaned tickets and build the side table lookups concurrently."""

    def load_cleaned_tickets() -> DataFrame:
        if stored_dir:
            return repartition_to_cores(read_table(spark, stored_dir, CLEANED_TICKETS))
        return apply_cleaning_rules(repartition_to_cores(read_tickets(spark, data_dir)))

    def load_lookup(side: SideTable) -> Lookup:
        return build_side_lookup(side, side.load(spark, data_dir, stored_dir))

    loaders = [load_cleaned_tickets, *(partial(load_lookup, side) for side in sides)]
    tickets, *lookups = run_concurrently(spark, operator.call, loaders)
    return tickets, lookups


def _select_overview(enriched_df: DataFrame) -> DataFrame:
    side_columns = [
        column for name in SIDE_TABLES for column in _OVERVIEW_COLUMNS[name]
    ]
    return enriched_df.select(
        *_TICKET_COLUMNS,
        "data_year",
        *side_columns,
        *(side.flag for side in SIDE_TABLES.values()),
    )
