"""Tests for the output and options of the enrichment jobs."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbline.operators import copies, sampling
from kerbline.operators.joins import BROADCAST_LIMIT_SETTING
from kerbline.plans import businesses, cleaning, enrichment, enrichment_sql, events
from kerbline.plans.sides import get_side_tables
from kerbline.session import session_settings
from kerbline.sources.sinks import write_csv
from kerbline.sources.tables import read_tickets
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    append_table_file,
    make_dictionary_line,
    make_ticket,
    write_tables,
)


@pytest.fixture
def one_of_each(data_dir):
    """Write source tables with one ticket, one business on the same street and one event on another street."""
    event_dates = {"start_date_time": "2021-03-01", "end_date_time": "2021-03-01"}
    return write_tables(
        data_dir,
        tickets=[make_ticket()],
        street_dictionary=[
            make_dictionary_line("MAIN STREET", 1, 100),
            make_dictionary_line("OAK PARK", 1, 400),
        ],
        businesses=[
            {
                "license_status": "Active",
                "address_street_name": "Main St",
                "borough_code": "1",
            }
        ],
        permitted_events=[
            {
                "event_id": 1,
                **event_dates,
                "event_borough": "Manhattan",
                "event_location": "Oak Park",
            }
        ],
    )


@pytest.mark.parametrize(
    ("sides", "name"),
    [(["events", "businesses"], "oak park"), (["businesses", "events"], "main street")],
)
def test_writes_all_columns_and_prefers_earlier_table_on_name_conflict(
    spark, one_of_each, out_dir, sides, name
):
    upstream_jobs = (
        cleaning.clean_tickets,
        events.build_permitted_events,
        businesses.build_businesses,
    )
    upstream_dfs = [job(spark, one_of_each, out_dir) for job in upstream_jobs]
    enrichment.enrich_tickets(
        spark,
        "no sources needed",
        out_dir,
        sides=sides,
        compression="zstd",
        stored_dir=out_dir,
    )

    table_dir = Path(out_dir, "tickets_with_" + "_".join(sides))
    (row,) = spark.read.parquet(str(table_dir)).collect()
    assert set(row.asDict()) == {"matched_events", "matched_businesses"}.union(
        *(df.columns for df in upstream_dfs)
    )
    assert (row.street_code, row.address_name) == (100, name)
    file_metadata = [pq.read_metadata(file) for file in table_dir.glob("*.parquet")]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}


def test_rerun_overwrites_incomplete_output(spark, one_of_each, out_dir):
    enrichment.enrich_with_businesses(spark, one_of_each, out_dir)
    Path(out_dir, "tickets_with_businesses", "_SUCCESS").unlink()
    assert enrichment.enrich_with_businesses(spark, one_of_each, out_dir).count() == 1


@pytest.mark.parametrize(
    "options", [{"sides": ["trams"]}, {"sides": []}, {"compression": "zip"}]
)
def test_invalid_options_fail_fast(spark, data_dir, options):
    with pytest.raises(ValueError, match="Unknown"):
        enrichment.enrich_tickets(spark, data_dir, **options)


def test_side_tables_over_broadcast_limit_give_same_rows(spark, awkward_dir):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        enriched_df = enrichment.enrich_all_sides(spark, awkward_dir)
    assert_same_rows(
        enriched_df, run_sql(enrichment_sql.TICKETS_WITH_ALL_SIDES, awkward_dir)
    )


def test_files_with_high_join_fanout_are_spread_across_tasks(
    spark, one_of_each, out_dir
):
    event_location = {"event_borough": "Manhattan", "event_location": "Oak Park"}
    event_dates = {"start_date_time": "2021-03-01", "end_date_time": "2021-03-01"}
    write_tables(
        one_of_each,
        permitted_events=[
            {"event_id": event_id, **event_dates, **event_location}
            for event_id in range(20)
        ],
    )
    high_fanout_batches = [
        [make_ticket(summons_number=number) for number in [*range(47), 7, None, None]]
    ] * 4
    unmatched_batches = (
        [[make_ticket(issue_date="2021-03-02")]]
        * 4
        * spark.sparkContext.defaultParallelism
    )
    Path(one_of_each, "tickets.parquet").unlink()
    for tickets in high_fanout_batches + unmatched_batches:
        append_table_file(one_of_each, "tickets", tickets)

    enriched_df = enrichment.enrich_with_events(spark, one_of_each, out_dir)
    assert_same_rows(
        enriched_df, run_sql(enrichment_sql.TICKETS_WITH_EVENTS, one_of_each)
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(out_dir).glob("*/*.parquet")
    ]
    assert (sum(rows_per_file), max(rows_per_file)) == (
        4 * 50 * 20 + len(unmatched_batches),
        50 * 20,
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_drops_ticket_with_zero_first_street_code_when_fallback_is_disabled(
    spark, one_of_each
):
    write_tables(
        one_of_each,
        tickets=[
            make_ticket(),
            make_ticket(),
            make_ticket(street_code1=0, street_code2=100),
        ],
    )
    assert (
        enrichment.enrich_by_street_fallback(spark, one_of_each, fallback=False).count()
        == 1
    )


def test_deduplicates_raw_tickets_with_bounded_task_size(
    spark, one_of_each, out_dir, monkeypatch
):
    monkeypatch.setattr(copies, "DISTINCT_ROWS_PER_TASK", 100)
    summons_numbers = [*range(2000), *range(100), *[7, None] * 200]
    write_tables(
        one_of_each,
        tickets=[make_ticket(summons_number=number) for number in summons_numbers],
    )
    enriched_df = enrichment.enrich_by_street_fallback(spark, one_of_each, out_dir)
    assert Counter(row.summons_number for row in enriched_df.collect()) == Counter(
        set(summons_numbers)
    )
    files = Path(out_dir, "raw_tickets_with_businesses").glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 150


def test_ticket_sampling_is_deterministic_with_duplicate_rows(spark, one_of_each):
    write_tables(one_of_each, tickets=[make_ticket()] * 2000)
    options = {"sides": ["events"], "ticket_fraction": 0.7}
    first_count, second_count = (
        enrichment.enrich_tickets(spark, one_of_each, **options).count()
        for _ in range(2)
    )
    assert first_count == second_count
    assert abs(first_count - 1400) < 100


def test_ticket_sample_is_identical_for_csv_parquet_and_rewritten_table(
    spark, one_of_each, out_dir
):
    def sample_summons_numbers(**options):
        sample_df = enrichment.enrich_tickets(
            spark, one_of_each, sides=["events"], ticket_fraction=0.7, **options
        )
        return {row.summons_number for row in sample_df.collect()}

    write_tables(
        one_of_each,
        tickets=[make_ticket(summons_number=number) for number in range(200)],
    )
    parquet_sample = sample_summons_numbers()
    for job in (
        cleaning.clean_tickets,
        events.build_permitted_events,
        cleaning.clean_tickets,
    ):
        job(spark, one_of_each, out_dir)
    write_csv(read_tickets(spark, one_of_each), f"{one_of_each}/tickets")
    Path(one_of_each, "tickets.parquet").unlink()
    assert (
        parquet_sample
        == sample_summons_numbers(stored_dir=out_dir)
        == sample_summons_numbers()
        and 110 < len(parquet_sample) < 170
    )


def test_enriched_sample_is_unbiased_and_deterministic(spark, awkward_dir):
    sample = enrichment.sample_enriched_tickets(spark, awkward_dir).toArrow()
    assert_same_rows(sample, enrichment.sample_enriched_tickets(spark, awkward_dir))

    population = run_sql(enrichment_sql.TICKETS_WITH_ALL_SIDES, awkward_dir)
    assert sample.column_names == population.column_names
    sample_rows, population_rows = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (sample, population)
    )
    assert not sample_rows - population_rows
    for column in ("violation_county", "data_year"):
        sample_counts = Counter(sample[column].to_pylist())
        for value, row_count in Counter(population[column].to_pylist()).items():
            assert (
                abs(sample_counts[value] - row_count / 100)
                <= 4 * math.sqrt(row_count / 100) + 1
            )


def test_counting_duplicates_before_join_matches_sampling_after_join(
    spark, one_of_each, monkeypatch
):
    licence = {
        "license_status": "Active",
        "address_street_name": "Main St",
        "borough_code": "1",
    }
    write_tables(
        one_of_each,
        tickets=[
            make_ticket(
                summons_number=number or None, street_code1=100 if number % 3 else 999
            )
            for number in range(300)
            for _ in range(1 + number % 7)
        ],
        businesses=[
            {**licence, "industry": industry}
            for industry in ["Garage"] * 9 + ["Laundry", None, None]
        ],
    )
    tickets_df = cleaning.apply_cleaning_rules(read_tickets(spark, one_of_each))
    side_tables = get_side_tables(["events", "businesses"])
    lookups = [
        enrichment.build_side_lookup(side, side.load(spark, one_of_each))
        for side in side_tables
    ]
    expected = sampling.sample_fraction(
        enrichment.join_side_tables(tickets_df, lookups), 0.01
    ).toArrow()
    assert len(expected) > 50

    monkeypatch.setattr(
        sampling,
        "lookup_join",
        lambda *_: pytest.fail("the joined rows were counted first"),
    )
    assert_same_rows(enrichment.enriched_sample(tickets_df, lookups, 0.01), expected)
