"""Tests for file ingestion, reloading year partitions, and cleaning the ingested tables."""

import logging
import re
from itertools import groupby
from pathlib import Path
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from kerbline.plans import cleaning, ingest, ingest_sql
from kerbline.schemas import SchemaError
from kerbline.session import session_settings
from kerbline.sources.deliveries import pin_file_splits, read_lines
from kerbline.sources.sinks import write_csv
from tests import awkward
from tests.comparison import assert_same_rows, get_physical_plan, run_sql
from tests.tables import make_ticket, write_tables


def collect_years_and_summons_numbers(df):
    return sorted((row.data_year or 0, row.summons_number) for row in df.collect())


def test_csv_files_read_in_many_splits_match_reference_sql(
    spark, awkward_dir, data_dir, out_dir
):
    for file_name, lines in groupby(
        awkward.generate_source_tables()["ticket_lines"], lambda line: line["file_name"]
    ):
        Path(data_dir, file_name).write_text(
            "".join(f"{line['line_text']}\r\n" for line in lines)
        )
    ingest.ingest_ticket_files(spark, data_dir, out_dir, files=["plain.csv"])
    tickets_df = ingest.ingest_ticket_files(
        spark, data_dir, out_dir, files=["*.csv"], file_mb=0.0005
    )

    expected = run_sql(ingest_sql.ACCEPTED_TICKET_LINES, awkward_dir)
    assert_same_rows(tickets_df.drop("file_name"), expected.drop_columns("file_name"))


def test_rejected_lines_are_stored_with_reason(spark, data_dir, out_dir):
    raw_lines = [
        "Summons Number,Street Name",
        "1,Main St",
        "",
        '2,"Main',
        "3",
        "Summons Number,Street Name",
    ]
    line_rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines, 1)
    ]
    accepted_df = ingest.ingest_ticket_files(
        spark, write_tables(data_dir, ticket_lines=line_rows), out_dir
    )

    assert accepted_df.select(
        "summons_number", "street_name", "law_section"
    ).collect() == [(1, "Main St", 0)]
    assert sorted(
        spark.read.parquet(f"{out_dir}/{ingest.REJECTED_LINES}").collect()
    ) == [
        ("a.csv", 4, "unclosed quote", raw_lines[3]),
        ("a.csv", 5, "field count", raw_lines[4]),
        ("a.csv", 6, "summons_number is not a number", raw_lines[5]),
    ]


def test_reloading_a_year_overwrites_only_that_partition(spark, data_dir, out_dir):
    years = (2020, 2021, None)
    write_tables(
        data_dir,
        tickets=[make_ticket(summons_number=1, data_year=year) for year in years],
    )
    ingest.ingest_tickets(spark, data_dir, out_dir)
    write_tables(
        data_dir,
        tickets=[make_ticket(summons_number=2, data_year=year) for year in years],
    )

    reloaded_df = ingest.ingest_tickets(spark, data_dir, out_dir, years=[2021])
    assert collect_years_and_summons_numbers(reloaded_df) == [
        (0, 1),
        (2020, 1),
        (2021, 2),
    ]
    assert collect_years_and_summons_numbers(
        ingest.ingest_tickets(spark, data_dir, out_dir)
    ) == [(0, 2), (2020, 2), (2021, 2)]


def test_schema_mismatch_raises_schema_error(spark, data_dir):
    spark.range(1).selectExpr("'one' AS summons_number").write.parquet(
        f"{data_dir}/tickets.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="summons_number should be bigint but is string; plate_id .* missing",
    ):
        ingest.ingest_tickets(spark, data_dir)


def test_output_files_are_snappy_compressed_and_near_target_size(
    spark, city_dir, out_dir
):
    ingest.ingest_tickets(
        spark, str(Path(city_dir).with_name("sf0.1")), out_dir, file_mb=0.5
    )
    files = list(Path(out_dir, ingest.TYPED_TICKETS).glob("data_year=2021/*.parquet"))
    assert 0.4 < max(file.stat().st_size for file in files) / 2**20 < 0.8
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "SNAPPY"


def test_output_files_are_near_target_size_when_years_are_interleaved(
    spark, city_dir, data_dir, out_dir
):
    tickets_df = spark.read.parquet(
        f"{Path(city_dir).with_name('sf0.1')}/tickets.parquet"
    )
    interleaved_df = tickets_df.withColumn(
        "data_year", expr("int(2000 + monotonically_increasing_id() % 3)")
    )
    interleaved_df.write.parquet(f"{data_dir}/tickets.parquet")
    ingest.ingest_tickets(spark, data_dir, out_dir, file_mb=0.5)
    for year in (2000, 2001, 2002):
        files = Path(out_dir, ingest.TYPED_TICKETS).glob(f"data_year={year}/*.parquet")
        assert 0.4 < median(file.stat().st_size for file in files) / 2**20 < 0.8


def test_large_year_partition_is_written_with_one_task_per_file(
    spark, data_dir, out_dir
):
    write_tables(
        data_dir,
        tickets=[
            make_ticket(summons_number=number, data_year=2021) for number in range(4000)
        ],
    )
    input_mb = Path(data_dir, "tickets.parquet").stat().st_size / 2**20
    assert (
        ingest.ingest_tickets(spark, data_dir, out_dir, file_mb=input_mb / 3.9).count()
        == 4000
    )
    files = list(Path(out_dir, ingest.TYPED_TICKETS).glob("data_year=2021/*.parquet"))
    assert len({file.name.split("-")[1] for file in files}) == len(files) == 4
    assert all(900 < pq.read_metadata(file).num_rows < 1100 for file in files)


def test_csv_ingest_writes_files_near_target_size(spark, city_dir, data_dir, out_dir):
    write_csv(
        spark.read.parquet(f"{Path(city_dir).with_name('sf0.1')}/tickets.parquet"),
        f"{data_dir}/delivery",
    )
    ingest.ingest_ticket_files(
        spark, data_dir, out_dir, files=["delivery/*.csv"], file_mb=0.5
    )
    files = Path(out_dir, ingest.DELIVERED_TICKETS).glob("outcome=accepted/*.parquet")
    assert 0.4 < median(file.stat().st_size for file in files) / 2**20 < 0.8


def test_line_numbers_are_consecutive_across_file_splits(spark, data_dir):
    for file_name in "ab":
        Path(data_dir, file_name).write_text(
            "\n".join(f"{file_name}{line_no}" for line_no in range(1, 1001))
        )
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "700"}
    ), pin_file_splits(spark):
        lines = read_lines(spark, [data_dir]).collect()
    assert len(lines) == 2000 and all(
        line.line_text == f"{line.file_name[-1]}{line.line_no}" for line in lines
    )


@pytest.mark.parametrize("files", [[], ["a.csv"]])
def test_header_detection_does_not_sort_or_shuffle_lines(
    spark, data_dir, monkeypatch, files
):
    write_tables(
        data_dir, ticket_lines=awkward.generate_source_tables()["ticket_lines"]
    )
    Path(data_dir, "a.csv").write_text("Summons Number\n1\n")
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    ingest.ticket_line_outcomes(spark, data_dir, files=files)
    assert plans and not any(
        re.search(r"\) (Sort|SortAggregate|Exchange)\nInput.*line_text", plan)
        for plan in plans
    )


def test_cleaning_typed_table_matches_cleaning_raw_table(
    spark, awkward_dir, out_dir, caplog
):
    row_count = ingest.ingest_tickets(spark, awkward_dir, out_dir).count()
    with caplog.at_level(logging.INFO, "kerbline"):
        cleaned_typed_df = cleaning.clean_tickets(
            spark, awkward_dir, typed_table=f"{out_dir}/{ingest.TYPED_TICKETS}"
        )
    assert f"Read {row_count} tickets" in caplog.text
    assert_same_rows(cleaned_typed_df, cleaning.clean_tickets(spark, awkward_dir))


def test_cleaning_delivered_tickets_excludes_rejected_lines(spark, data_dir, out_dir):
    Path(data_dir, "a.csv").write_text(
        "Summons Number,Violation County\n1,Kings\nx,Kings\n"
    )
    ingest.ingest_ticket_files(spark, data_dir, out_dir, files=["a.csv"])
    cleaned_df = cleaning.clean_tickets(
        spark, data_dir, typed_table=f"{out_dir}/{ingest.DELIVERED_TICKETS}"
    )
    assert cleaned_df.select("summons_number", "violation_county").collect() == [
        (1, "K")
    ]


def test_cleaning_can_merge_rare_makes(spark, data_dir):
    makes = ["fjorn"] * 99 + ["FJORN", "FJRON", None]
    write_tables(data_dir, tickets=[make_ticket(vehicle_make=make) for make in makes])
    cleaned_df = cleaning.clean_tickets(spark, data_dir, merge_rare_makes=True)
    assert {row.vehicle_make for row in cleaned_df.collect()} == {
        "FJORN",
        "OTHER",
        None,
    }


def test_lenient_cleaning_keeps_unknown_counties(spark, data_dir):
    write_tables(
        data_dir,
        tickets=[
            make_ticket(violation_county=county)
            for county in ("MN", "K   F", "ZZ", "ABX", None)
        ],
    )
    cleaned_df = cleaning.clean_tickets(spark, data_dir, lenient=True)
    assert sorted(row.violation_county for row in cleaned_df.collect()) == [
        "K",
        "NY",
        "ZZ",
    ]
