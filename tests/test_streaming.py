"""Check that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

import itertools
import json
import logging
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.plans import locations
from kerbline.schemas import MESSAGE_FIELDS
from kerbline.sources.sinks import write_csv
from kerbline.sources.tables import read_source, read_tickets
from kerbline.streaming import clusters, counts, feed, messages, producer, running_table
from kerbline.streaming.feed import Feed
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.tables import (
    append_table_file,
    make_message,
    make_segment,
    make_ticket,
    write_tables,
)
from tests.test_results_against_sql import SQL_BY_JOB

SINGLE_FILE_FEED = Feed(batch_files=1)
STREAMING_JOBS = [job for job in SQL_BY_JOB if job.__name__.startswith("stream_")]
MESSAGE_IDS = itertools.count(100)
MAIN_STREET = make_segment("100100", (988000.0, 215000.0), (988400.0, 215000.0))


def make_street_messages(street_code, *days):
    return [
        make_message(
            next(MESSAGE_IDS), day, violation_county=1, street_code=street_code
        )
        for day in days
    ]


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_by_micro_batching_and_restart(
    spark, data_dir, out_dir, job
):
    tables = awkward.generate_source_tables()
    write_tables(data_dir, street_segments=tables["street_segments"])
    for chunk_indexes in ([0, 1], [2]):
        for chunk_index in chunk_indexes:
            for name in ("tickets", "ticket_messages"):
                append_table_file(data_dir, name, tables[name][chunk_index::3])
        result = job(spark, data_dir, out_dir, feed=SINGLE_FILE_FEED)
    assert_same_rows(result, run_sql(SQL_BY_JOB[job], data_dir))


@pytest.mark.parametrize("writes_before_crash", [1, 2, 3])
def test_batch_is_counted_exactly_once_after_crash_between_writes(
    spark, data_dir, out_dir, monkeypatch, writes_before_crash
):
    append_table_file(
        data_dir,
        "ticket_messages",
        make_street_messages(1, "2020-12-31", "2021-01-30", "2021-02-01"),
    )
    counts.stream_monthly_report(spark, data_dir, out_dir)
    append_table_file(
        data_dir, "ticket_messages", make_street_messages(1, "2021-01-30", "2021-03-01")
    )

    original_write_table = running_table.write_table
    written_tables = []

    def write_and_crash(*args, **kwargs):
        written_tables.append(original_write_table(*args, **kwargs))
        if len(written_tables) == writes_before_crash:
            raise RuntimeError("crash made up for the test")
        return written_tables[-1]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(running_table, "write_table", write_and_crash)
        counts.stream_monthly_report(spark, data_dir, out_dir)

    report = counts.stream_monthly_report(spark, data_dir, out_dir)
    assert_same_rows(
        report, run_sql(SQL_BY_JOB[counts.stream_monthly_report], data_dir)
    )


def test_monthly_statistics_match_hand_computed_values(spark, data_dir, out_dir):
    street1_messages = make_street_messages(
        1, "2021-01-30", "2021-01-30", "2021-01-31", *["2021-02-03"] * 4
    )
    street2_messages = make_street_messages(2, *["2021-01-31"] * 3, "2021-02-01")
    append_table_file(data_dir, "ticket_messages", street1_messages + street2_messages)
    initial_report = counts.stream_monthly_report(spark, data_dir, out_dir)
    assert {row.month_start for row in initial_report.collect()} == {date(2021, 1, 1)}

    append_table_file(
        data_dir, "ticket_messages", make_street_messages(1, "2021-03-01")
    )
    report = counts.stream_monthly_report(spark, data_dir, out_dir).filter(
        "scope_kind != 'borough'"
    )
    stats_df = report.selectExpr(
        "month(month_start)",
        "scope_key",
        "mean_count",
        "std_count",
        "min_count",
        "max_count",
        "total",
    )
    assert sorted(stats_df.collect()) == [
        (1, "NY:1", 1.5, 0.5, 1, 2, 3),
        (1, "NY:2", 3.0, 0.0, 3, 3, 3),
        (1, "all", 3.0, 1.0, 2, 4, 6),
        (2, "NY:1", 2.0, 2.0, 0, 4, 7),
        (2, "NY:2", 0.5, 0.5, 0, 1, 4),
        (2, "all", 2.5, 1.5, 1, 4, 11),
    ]


def test_yearly_report_includes_open_year_when_requested(spark, data_dir):
    write_tables(
        data_dir,
        ticket_messages=make_street_messages(1, "2020-12-31")
        + make_street_messages(2, "2021-01-30", "2021-03-01"),
    )
    report = counts.stream_yearly_report(spark, data_dir, include_open=True).filter(
        "scope_kind = 'street'"
    )
    assert sorted(
        report.select("report_year", "scope_key", "periods", "tickets").collect()
    ) == [
        (2020, "NY:1", 1, 1),
        (2021, "NY:1", 2, 0),
        (2021, "NY:2", 2, 2),
    ]


@pytest.mark.parametrize(
    "job", [counts.stream_monthly_report, counts.stream_yearly_report]
)
def test_reports_match_sql_as_top_streets_change_across_years(
    spark, data_dir, out_dir, job
):
    rng = random.Random(5)
    for year in (2001, 2005, 2019, 2020, 2003):
        days = [
            f"{year}-{month:02d}-{day:02d}" for month in (1, 2, 5, 12) for day in (1, 9)
        ]
        batch = []
        for street_code in rng.sample(range(1, 40), 20):
            batch += make_street_messages(
                street_code, *rng.choices(rng.sample(days, 3), k=rng.randint(3, 18))
            )
        append_table_file(data_dir, "ticket_messages", batch)
        assert_same_rows(
            job(spark, data_dir, out_dir), run_sql(SQL_BY_JOB[job], data_dir)
        )


def test_new_messages_do_not_rewrite_old_report_partitions(spark, data_dir, out_dir):
    def process_and_list_2019_files(*days):
        append_table_file(data_dir, "ticket_messages", make_street_messages(1, *days))
        counts.stream_yearly_report(spark, data_dir, out_dir)
        return set(Path(out_dir, "yearly_report", "report").glob("year=2019/*.parquet"))

    files_before = process_and_list_2019_files("2019-05-01", "2020-05-01", "2021-05-01")
    assert files_before and process_and_list_2019_files("2022-05-01") == files_before


def test_micro_batch_rewrites_only_affected_year_partitions(spark, data_dir, out_dir):
    def list_partition_files(year):
        return set(
            Path(out_dir, "period_counts", "counts").glob(f"*/year={year}/*.parquet")
        )

    append_table_file(
        data_dir, "ticket_messages", make_street_messages(1, "2019-05-01", "2021-05-01")
    )
    counts.stream_period_counts(spark, data_dir, out_dir)
    files_before = list_partition_files(2019), list_partition_files(2021)
    append_table_file(
        data_dir,
        "ticket_messages",
        [{"message_id": 9, "sent_at": 9, "payload": "nothing valid"}],
    )
    append_table_file(
        data_dir, "ticket_messages", make_street_messages(1, "2021-05-01")
    )
    yearly_counts = counts.stream_period_counts(
        spark, data_dir, out_dir, feed=SINGLE_FILE_FEED
    ).filter("period_kind = 'year'")

    assert (
        list_partition_files(2019) == files_before[0]
        and list_partition_files(2021) != files_before[1]
    )
    assert {
        (row.period_start.year, row.tickets) for row in yearly_counts.collect()
    } == {(2019, 1), (2021, 2)}


def test_old_hotspots_decay_and_only_latest_points_are_retained(
    spark, data_dir, out_dir
):
    def make_cluster_messages(first_id, day, latitude):
        return [
            make_message(first_id + offset, day, latitude=latitude, longitude=-73.995)
            for offset in range(30)
        ]

    append_table_file(
        data_dir, "ticket_messages", make_cluster_messages(100, "2019-01-01", 40.705)
    )
    points = clusters.stream_assign_hotspots(spark, data_dir, out_dir, latest=31)
    assert {row.hotspot for row in points.collect()} == {"4070:-7400"}

    append_table_file(
        data_dir, "ticket_messages", make_cluster_messages(0, "2022-01-01", 40.805)
    )
    points = clusters.stream_assign_hotspots(spark, data_dir, out_dir, latest=31)
    labels = {row.message_id: row.hotspot for row in points.collect()}
    assert labels == {**dict.fromkeys(range(30), "4080:-7400"), 129: None}


def test_published_messages_include_all_fields_and_round_trip(
    spark, data_dir, out_dir, caplog
):
    street_name = 'Cañada "Rd"\\\n'
    tickets = [make_ticket(street_name=street_name)] * 3 + [
        make_ticket(summons_number=None)
    ]
    write_tables(data_dir, tickets=tickets, street_segments=[MAIN_STREET])
    (street,) = locations.build_street_locations(spark, data_dir, out_dir).collect()
    with caplog.at_level(logging.INFO, "kerbline"):
        producer.stream_publish_tickets(
            spark,
            data_dir,
            out_dir,
            locations_csv=f"{out_dir}/{locations.LOCATIONS_CSV}",
        )
    assert "Read 4 ticket rows and sent 1 (25.0%)" in caplog.text

    (message,) = spark.read.parquet(f"{out_dir}/ticket_messages.parquet").collect()
    assert (
        message.message_key
        and tuple(json.loads(message.payload)) == MESSAGE_FIELDS
        and len(MESSAGE_FIELDS) == 41
    )
    (record,) = messages.stream_decode_messages(spark, out_dir).collect()
    assert str(record.issue_date) == "2021-03-01 13:43:00"
    assert (record.street_name, record.latitude) == (street_name, street.latitude)


def test_decoding_stores_all_fields_and_quarantines_malformed_payloads(
    spark, data_dir, out_dir
):
    malformed = {"message_id": 2, "sent_at": 2, "payload": '{"summons_number": '}
    write_tables(
        data_dir,
        ticket_messages=[
            make_message(1, "2021-03-01", vehicle_expiration_date=20220131.0),
            malformed,
        ],
    )
    messages.stream_decode_messages(spark, data_dir, out_dir)

    valid, invalid = (
        spark.read.parquet(f"{out_dir}/{messages.DECODED_MESSAGES}")
        .orderBy("message_id")
        .collect()
    )
    assert set(MESSAGE_FIELDS) < set(valid.asDict())
    assert (valid.status, valid.payload, valid.vehicle_expiration_date) == (
        "ok",
        None,
        "20220131.0",
    )
    assert (invalid.status, invalid.payload) == ("bad_json", malformed["payload"])


def test_ticket_stream_reads_csv_files(spark, data_dir, tmp_path):
    tickets = read_tickets(
        spark,
        write_tables(
            tmp_path,
            tickets=[make_ticket(), make_ticket(), make_ticket(street_name='a, "b"')],
        ),
    )
    write_csv(tickets, f"{data_dir}/tickets")
    assert_same_rows(
        producer.stream_deduplicate_tickets(spark, data_dir), tickets.distinct()
    )


def test_running_producer_processes_new_files(spark, data_dir, out_dir):
    append_table_file(
        write_tables(data_dir, street_segments=[MAIN_STREET]),
        "tickets",
        [make_ticket()],
    )
    (query,) = producer.start_producer(
        spark, data_dir, out_dir, Feed(interval="1 second")
    )
    try:
        query.processAllAvailable()
        append_table_file(
            data_dir, "tickets", [make_ticket(), make_ticket(summons_number=2)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_source(spark, out_dir, "ticket_messages").count() == 2


def test_kafka_records_get_unique_ids_in_offset_order(spark):
    rows = [(0, 7, b"{}"), (1, 7, None), (0, 8, b"[]")]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary")
    messages_df = feed.from_kafka_records(records.selectExpr("*", "now() AS timestamp"))
    assert [row.payload for row in messages_df.orderBy("message_id").collect()] == [
        "{}",
        None,
        "[]",
    ]


def test_table_replace_preserves_existing_rows_until_write_succeeds(spark, out_dir):
    table = running_table.RunningTable(
        spark, f"{out_dir}/table", f"{out_dir}/staged", "id bigint"
    )
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="made up for the test"):
        table.replace(
            spark.range(5).selectExpr(
                "if(id = 4, raise_error('made up for the test'), id) AS id"
            )
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(0)).count() == table.read().count() == 0
