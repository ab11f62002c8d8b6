"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from kerbline import codes
from kerbline.functions import (
    boroughs,
    calendar,
    csv_lines,
    geo,
    parsing,
    streets,
    text,
)
from kerbline.functions import tickets as ticket

CASES = {
    parsing.number: {
        "0014": 14,
        "14.0": 14,
        "-7": -7,
        "14.5": None,
        "+1": None,
        "1\n": None,
        "9" * 19: None,
    },
    parsing.moment: {
        "2021-03-14": datetime(2021, 3, 14),
        "2021-03-14T02:30:00.250": datetime(2021, 3, 14, 2, 30, 0, 250_000),
        "03/14/2021 12:05:09 AM": datetime(2021, 3, 14, 0, 5, 9),
        "03/14/2021 01:05:09 PM": datetime(2021, 3, 14, 13, 5, 9),
        "02/29/2021": None,
        "2021-03-14 24:00:00": None,
        "1677-09-21": None,
    },
    parsing.compact_date: {
        "20240131": date(2024, 1, 31),
        "0": None,
        "20240231": None,
        "88880808": None,
    },
    parsing.clock_text: {
        "0143P": "13:43:00",
        "143P": "13:43:00",
        "125P": "12:05:00",
        "0030A": "00:30:00",
        "1230a": "00:30:00",
        "0030P": "12:30:00",
        "1343P": None,
        "0860A": None,
        "ALL": None,
    },
    boroughs.county_borough: {
        "Kings": "K",
        "103": "R",
        "PBX": "NY",
        "NEW Y": "NY",
        "ABX": None,
        "kings": None,
    },
    boroughs.lenient_county: {
        "Kings": "K",
        "K   F": "K",
        "ABX": None,
        "kings": "kings",
    },
    streets.standard_name: {
        "W 42nd St": "west 42 street",
        "Saint Orla Pl": "st orla place",
        "Main St.": "main st",
        "5th Ave.": "5 ave.",
        "5th  Ave. W": "5 avenue west",
        "East Stanton St": "east stanton street",
        "E 3rd Rd Ter": "east 3 road terrace",
        "S Oak Blvd Pkwy Expy": "south oak boulevard parkway expressway",
        " Main St\n": " main street ",
    },
    streets.ticket_street_name: {
        "Pk Ave N": "park avenue north",
        "Old Ft Elm P Plygrn": "old fort elm place playground",
    },
    streets.school_street: {
        "12 5th Ave.": "5 avenue",
        "Main St.": "st",
        " Main Street": " main street",
        "Main": "",
    },
    text.token_count: {"9, 10,": 2, "9,10,": 1, " ": 0, None: 0},
    csv_lines.csv_fields: {
        "a,,b ": ["a", "", "b "],
        '"a,""b""",c"d,""': ['a,"b"', 'c"d', ""],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        '"open,b': None,
        '"a"b,c': ["ab", "c"],
    },
}


def evaluate(spark, expression, schema, rows):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark, function):
    cases = {None: None, **CASES[function]}
    results = evaluate(
        spark, function(col("value")), "value string", [(value,) for value in cases]
    )
    assert dict(zip(cases, results, strict=True)) == cases


def test_issue_time_preserves_time_in_dst_gap(spark):
    rows = [
        ("2024-03-10", "0230A"),
        ("2024-03-10T11:00:00", "0143P"),
        ("2024-03-10", "1343P"),
        (None, "0230A"),
    ]
    times = evaluate(
        spark, ticket.issue_time(), "issue_date string, violation_time string", rows
    )
    assert times == [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 13, 43),
        None,
        None,
    ]


def test_street_code_returns_first_non_null_non_zero_code(spark):
    rows = [(5, 7, 9), (0, 7, 9), (None, 0, 9), (0, 0, 0)]
    schema = "street_code1 long, street_code2 long, street_code3 long"
    assert evaluate(spark, ticket.street_code(), schema, rows) == [5, 7, 9, None]


def test_parking_days_are_padded_but_not_truncated(spark):
    days = evaluate(
        spark,
        ticket.parking_days(),
        "days_parking_in_effect string",
        [(None,), ("Y Y",), ("Y" * 9,)],
    )
    assert days == ["BBBBBBB", "YBYBBBB", "Y" * 9]


def test_time_of_day(spark):
    periods = evaluate(
        spark,
        calendar.time_of_day(col("hour")),
        "hour int",
        [(5,), (6,), (12,), (18,), (None,)],
    )
    assert periods == ["night", "morning", "afternoon", "evening", "night"]


def test_state_plane_projection_has_correct_origin_and_scale(spark):
    x, y = col("x"), col("y")
    position = array(geo.longitude(x, y), geo.latitude(x, y))
    origin, south, north = evaluate(
        spark,
        position,
        "x int, y int",
        [(984250, 0), (984250, 182000), (984250, 182100)],
    )
    assert origin == pytest.approx([-74, 40 + 10 / 60], abs=1e-9)
    # Along the southern standard parallel, a degree of latitude is 111,047 m.
    assert (north[1] - south[1]) * 111_047 == pytest.approx(100 * 1200 / 3937, rel=1e-5)


def test_code_lists_are_complete():
    assert len(set(codes.REGISTRATION_STATES)) == 67
    assert len(set(codes.PLATE_TYPES)) == 87
    assert len(streets.STANDARD_REWRITES) == 22
