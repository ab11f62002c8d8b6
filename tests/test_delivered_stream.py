"""Tests for streaming ingestion of ticket CSV files and the messages produced from them."""

import json
from itertools import groupby
from pathlib import Path

from kerbline.plans.ingest_sql import rewrite_for_delivered_tickets
from kerbline.sources.tables import read_source
from kerbline.streaming import messages, producer, producer_sql
from kerbline.streaming.feed import Feed
from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.tables import append_table_file, make_segment, make_ticket, write_tables

MAIN_STREET = make_segment("100100", (988000.0, 215000.0), (988400.0, 215000.0))
HEADER = "Summons Number,Violation County,Street Code1,Issue Date,Violation Time"


def write_csv_atomically(data_dir: str, file_name: str, *lines: str) -> None:
    """Write a CSV file to a staging path, then move it atomically into the watched directory."""
    Path(data_dir, "tickets").mkdir(exist_ok=True)
    staging_path = Path(data_dir, file_name)
    staging_path.write_text("".join(f"{line}\r\n" for line in lines))
    staging_path.rename(Path(data_dir, "tickets", file_name))


def test_stream_with_varying_headers_matches_batch_ingest_across_restart(
    spark, awkward_dir, data_dir, out_dir
):
    for i, (file_name, lines) in enumerate(
        groupby(
            awkward.generate_source_tables()["ticket_lines"],
            lambda line: line["file_name"],
        )
    ):
        write_csv_atomically(
            data_dir, file_name, *(line["line_text"] for line in lines)
        )
        if i == 0:
            producer.stream_deduplicate_tickets(spark, data_dir, out_dir)
    expected = run_sql(
        rewrite_for_delivered_tickets(producer_sql.DISTINCT_TICKETS), awkward_dir
    )
    assert_same_rows(
        producer.stream_deduplicate_tickets(spark, data_dir, out_dir), expected
    )


def test_deduplicates_across_header_layouts_and_stores_rejected_lines(
    spark, data_dir, out_dir
):
    write_tables(data_dir, street_segments=[MAIN_STREET])
    write_csv_atomically(
        data_dir,
        "first [1].csv",
        HEADER,
        "14.0,NY,100,03/01/2021,0143P",
        "15.0,NY,100,03/01/2021,0143P",
    )
    assert producer.stream_delivered_files(spark, data_dir, out_dir).count() == 2

    reordered_header = "violation_time,Notes,issue_date,DataYear,street_code1,violation_county,summons_number"
    lines = [
        "0143P,again,03/01/2021,,100,NY,14",
        "",
        "0143P,,03/01/2021,,100,NY,x",
        "0143P,,03/01/2021,,100,NY,16",
    ]
    write_csv_atomically(data_dir, "second.csv", reordered_header, *lines)
    write_csv_atomically(data_dir, "empty.csv")
    published_df = producer.stream_delivered_files(spark, data_dir, out_dir)
    assert sorted(row.summons_number for row in published_df.collect()) == [14, 15, 16]

    (rejected,) = (
        spark.read.parquet(f"{out_dir}/publish_tickets_lines")
        .filter("outcome = 'rejected'")
        .collect()
    )
    assert (Path(rejected.file_name).name, rejected.line_no, rejected.reason) == (
        "second.csv",
        4,
        "summons_number is not a number",
    )


def test_running_producer_picks_up_files_in_initially_empty_directory(
    spark, data_dir, out_dir
):
    Path(write_tables(data_dir, street_segments=[MAIN_STREET]), "tickets").mkdir()
    queries = producer.start_producer(
        spark, data_dir, out_dir, Feed(interval="1 second")
    )
    try:
        write_csv_atomically(data_dir, "late.csv", HEADER, "1,NY,100,03/01/2021,0143P")
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert read_source(spark, out_dir, "ticket_messages").count() == 1


def test_message_ids_are_unique_and_increasing_across_batches_and_restarts(
    spark, data_dir, out_dir
):
    write_tables(data_dir, street_segments=[MAIN_STREET])
    for batch_numbers in ([1, 2], [3]):
        for batch_number in batch_numbers:
            append_table_file(
                data_dir,
                "tickets",
                [make_ticket(summons_number=100 * batch_number + i) for i in range(40)],
            )
        producer.stream_publish_tickets(
            spark, data_dir, out_dir, feed=Feed(batch_files=1)
        )
    message_rows = (
        read_source(spark, out_dir, "ticket_messages").orderBy("message_id").collect()
    )
    assert (
        len({row.message_id for row in message_rows}) == 120
        and message_rows[0].message_id >= 0
    )
    assert [
        json.loads(row.payload)["summons_number"] // 100 for row in message_rows
    ] == [1] * 40 + [2] * 40 + [3] * 40


def test_invalid_tickets_are_filtered_before_the_state_store(spark, data_dir, out_dir):
    invalid_tickets = [
        make_ticket(summons_number=number, violation_county="ZZ")
        for number in range(20)
    ]
    write_tables(
        data_dir,
        tickets=[make_ticket(), *invalid_tickets],
        street_segments=[MAIN_STREET],
    )
    (query,) = producer.start_producer(spark, data_dir, out_dir, Feed())
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 1
    )


def test_decoding_preserves_raw_field_values(spark):
    date_field = '"issue_date": "2021-03-01 12:00:00"'
    expected = {
        f'{{"x": {{"summons_number": 7.0}}, "summons_number": 6100107400.0, {date_field}}}': (
            "ok",
            6100107400,
            None,
        ),
        f'{{"summons_number": 6100107400.0, "x": {{"summons_number": 7.0}}, {date_field}}}': (
            "ok",
            6100107400,
            None,
        ),
        f'{{"summons_number" :\n123456789012345678.0, {date_field}}} ': (
            "ok",
            123456789012345678,
            None,
        ),
        f'{{"summons_number": 1e3, {date_field}}}': ("bad_summons", None, None),
        f'{{"summons_number": "1e3", {date_field}}}': ("bad_summons", None, None),
        f'{{"summons_number": 14.00, {date_field}}}': ("bad_summons", None, None),
        f'{{"summons_number": 014, {date_field}}}': ("bad_json", None, None),
        f'{{"summons_number": 1, {date_field}}},null]': ("bad_json", None, None),
        f'{{"summons_number": 1, {date_field}}},{{"_seal": 0}}]': (
            "bad_json",
            None,
            None,
        ),
        f'{{"summons_number": 1, {date_field}}} {{}}': ("bad_json", None, None),
        f'{{"summons_number": 1, {date_field}, "street_name": NaN}}': ("ok", 1, None),
        f'{{"summons_number": 1, {date_field}, "street_name": "\\"NaN\\""}}': (
            "ok",
            1,
            '"NaN"',
        ),
        f'{{"summons_number": 1, {date_field}, "street_name": "\\"a\\": 1.50"}}': (
            "ok",
            1,
            '"a": 1.50',
        ),
        f'{{"summons_number": 1, {date_field}, "street_name": 1.50}}': (
            "ok",
            1,
            "1.50",
        ),
    }
    decoded_df = messages.decode_messages(
        spark.createDataFrame(zip(expected), "payload string")
    )
    assert {
        row.payload: (row.status, row.summons_number, row.street_name)
        for row in decoded_df.collect()
    } == expected
