"""Tests for reading raw source files and for reading and writing output tables."""

import json
from datetime import date
from pathlib import Path

import pytest

from kerbline.plans import businesses, events, locations, schools, weather
from kerbline.sources.folders import resolve_output_dir, get_checkpoint_dir
from kerbline.sources.sinks import (
    read_table,
    read_or_build_table,
    write_csv,
    write_table,
)
from kerbline.sources.tables import read_source
from tests.comparison import assert_same_rows
from tests.tables import make_dictionary_line, make_segment


@pytest.fixture
def deliver_text(data_dir):
    def write_source_file(name: str, *lines: str) -> None:
        path = Path(data_dir, name)
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join(lines))

    write_source_file(
        "street_dictionary.txt",
        "TITLE",
        make_dictionary_line("CAÑADA ROAD", 1, 7)["line_text"],
    )
    return write_source_file


def test_reads_business_csv_with_display_name_headers(spark, data_dir, deliver_text):
    deliver_text(
        "businesses.csv",
        "Borough Code,DCA License Number,License Status,Business Name,Address Street Name,Phone No.",
        '1,007,Active,"ELM, ""THE""\nINC",Cañada Rd,555',
    )
    assert businesses.build_businesses(spark, data_dir).collect() == [
        ("007", None, None, 'ELM, "THE"\nINC', None, "NY", 7, "cañada road")
    ]


def test_combining_yearly_school_files_is_idempotent(
    spark, data_dir, out_dir, deliver_text
):
    address_col = "primary_address_line_1"
    deliver_text(
        "schools/directory_2016.csv",
        f"school_name,borough,{address_col}",
        "North,Manhattan,1 Cañada Road",
    )
    deliver_text(
        "schools/latest.csv",
        f"DataYear,{address_col},boro,total_students",
        "2021,1 Cañada Road,M,80.0",
    )
    schools.build_schools(spark, data_dir, out_dir)
    located_df = schools.build_schools(spark, data_dir, out_dir).select(
        "data_year", "school_name", "total_students"
    )

    assert sorted(located_df.collect()) == [(2016, "North", None), (2021, None, 80)]
    combined_df = spark.read.csv(f"{out_dir}/located_schools_csv", header=True)
    assert sorted(row.data_year for row in combined_df.collect()) == ["2016", "2021"]
    report = read_table(spark, out_dir, schools.SCHOOL_MATCHES)
    assert sorted(report.collect()) == [(2016, 1, 1, 1, 0), (2021, 1, 1, 1, 0)]


def test_weather_files_are_unioned_by_column_name(spark, data_dir, deliver_text):
    deliver_text(
        "weather_hours/staten_island.csv",
        "time,temp,prcp",
        "2021-07-01 02:00:00,20.5,NaN",
    )
    deliver_text(
        "weather_hours/bronx.csv", "prcp,snow,time", "0.4,,2021-07-01 12:00:00"
    )
    weather_df = weather.build_weather(spark, data_dir, zone="America/New_York")
    assert sorted(
        weather_df.select(
            "borough", "weather_date", "weather_hour", "temp_c", "prcp"
        ).collect()
    ) == [
        ("BX", date(2021, 7, 1), 8, None, 0.4),
        ("R", date(2021, 6, 30), 22, 20.5, None),
    ]


def test_reads_events_from_csv(spark, data_dir, deliver_text):
    deliver_text(
        "park_events.csv",
        "Date and Time,Borough,Location",
        "03/28/2021 01:30:00 PM,Manhattan,Old Pool",
    )
    deliver_text(
        "address_fixes.csv",
        "match_text,applies_to,fixed_address",
        "old pool,venue,cañada road",
    )
    deliver_text(
        "permitted_events.csv",
        "Event ID,Start Date/Time,End Date/Time,Event Borough,Event Location",
        "5,2021-03-28,2021-03-28,Manhattan,Cañada Rd: Lawn",
    )
    assert events.build_park_events(spark, data_dir).select(
        "event_time", "street_code"
    ).collect() == [("13:30:00", 7)]
    assert events.build_permitted_events(spark, data_dir).count() == 0
    assert (
        events.build_permitted_events(spark, data_dir, park_fields=True)
        .first()
        .event_id
        == 5
    )


def test_reversed_edges_in_json_segments_are_deduplicated(
    spark, data_dir, deliver_text
):
    west, east = (984246.0, 0.0), (984250.0, 0.0)
    segments = [
        make_segment("110010", west, east),
        make_segment("110010", east, west),
        make_segment("110010", east, (984254.0, 0.0)),
    ]
    deliver_text("street_segments.json", *map(json.dumps, segments))
    (street,) = locations.build_street_locations(spark, data_dir).collect()
    assert tuple(street) == pytest.approx(
        ("NY", 10010, "MAIN STREET", -74, 40 + 10 / 60), abs=1e-9
    )


def test_street_positions_csv_round_trip_is_lossless(spark, awkward_dir, out_dir):
    locations_df = locations.build_street_locations(spark, awkward_dir, out_dir)
    positions_df = locations.read_street_positions(
        spark, f"{out_dir}/{locations.LOCATIONS_CSV}"
    )
    assert_same_rows(positions_df, locations_df.select(positions_df.columns).dropna())


def test_missing_table_error_includes_table_name(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="no table schools"):
        read_source(spark, data_dir, "schools")


def test_write_csv_overwrites_unless_append_is_set(spark, out_dir):
    for append, expected_count in ((False, 3), (True, 6), (False, 3)):
        write_csv(spark.range(3), out_dir, append=append)
        assert spark.read.csv(out_dir, header=True).count() == expected_count


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_refuse_to_overwrite_external_files(spark, tmp_path, write):
    source_file = tmp_path / "schools [new]" / "2021.csv"
    source_file.parent.mkdir()
    source_file.write_text("school_name")
    for path in (source_file, source_file.parent):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert source_file.read_text() == "school_name"


def test_write_table_overwrites_partial_output_of_interrupted_write(spark, out_dir):
    for name in ("_temporary", ".spark-staging-1", "year=2021"):
        Path(out_dir, name).mkdir(parents=True)
    assert write_table(spark.range(2), out_dir).count() == 2


def test_table_is_reused_only_if_success_marker_exists(spark, out_dir):
    assert (
        read_or_build_table(spark, out_dir, "table", lambda: spark.range(1)).count()
        == 1
    )
    assert (
        read_or_build_table(spark, out_dir, "table", lambda: spark.range(2)).count()
        == 1
    )
    Path(out_dir, "table", "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        read_table(spark, out_dir, "table")
    assert (
        read_or_build_table(spark, out_dir, "table", lambda: spark.range(3)).count()
        == 3
    )


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir
    assert first_dir.startswith(get_checkpoint_dir(spark))
