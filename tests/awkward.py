"""Source tables randomly generated from edge-case values. All data is synthetic, and much is deliberately malformed."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from kerbline.schemas import (
    NUMERIC_TEXT_COLUMNS,
    SPARSE_WEATHER_MEASURES,
    TICKETS,
    WEATHER_MEASURES,
)
from tests.tables import make_dictionary_line, make_segment, make_ticket

DAYS = [
    "2019-12-31",
    "2020-02-29",
    "2020-03-08",
    "2021-01-30",
    "2021-01-31",
    "2021-03-14",
    "2022-06-30",
]
TIMESTAMP_STRINGS = [
    *DAYS * 3,
    *(f"{day[5:7]}/{day[8:]}/{day[:4]}" for day in DAYS),
    *[
        "2020-03-08T02:30:00",
        "2021-03-14 02:30:59.250",
        "03/14/2021 12:05:00 AM",
        "03/14/2021 12:05:00 PM",
    ],
    *[
        "1677-09-22",
        "1677-09-21",
        "2262-04-11T23:59:59",
        "2262-04-12",
        "2012-12-31",
        "2013-01-01",
        "2068-01-01",
    ],
    *[
        "2021-02-29",
        "2021-04-31",
        "2021-1-5",
        "2021-01-30T24:00:00",
        "01/30/2021 13:00:00 PM",
        "2021-01-30\n",
    ],
    *[
        "01/30/2021 00:30:00 AM",
        "2021-01-30T10:00:00.5",
        " 2021-01-30",
        "not a date at 9 AM",
        "",
        None,
    ],
]
TIME_STRINGS = ["0143P", "0230A", "1230a", "1205P"] * 4 + [
    *[
        "143P",
        "0030A",
        "0030P",
        "005a",
        "00A",
        "15P",
        "125P",
        "130A",
        "1343P",
        "0860A",
        "0830",
        "ALL",
        "AP",
        "A",
    ],
    *["0143P\n", " 143P", "", None],
]
COMPACT_DATES = ["20210130", "20220131", "20200229"] * 3 + [
    *[
        "20210229",
        "88880808",
        "88888888",
        "16770922",
        "16770921",
        "0",
        "0001-01-03T12:00:00.000",
        "2021013",
        "",
        None,
    ]
]
NUMERIC_STRINGS = ["14", "0014", "2015", "2024", "2015.0"] * 2 + [
    *[
        "2025",
        "0",
        "-0",
        "0.0",
        "-7",
        "14.5",
        "14.00",
        "+14",
        " 14",
        "1e3",
        "9" * 18,
        "9" * 19,
        "١٤",
        "",
        None,
    ]
]
STREET_NAMES = [
    *[
        "Broadway",
        "BROADWAY",
        "broadway ",
        "Main St",
        "MAIN\tSTREET",
        "W 42nd St",
        "Saint Orla Pl",
        "5th Ave.",
    ],
    *[
        "5th Ave",
        "Avenue, Park",
        "parks avenue",
        "Fredric Douglass Blvd",
        "Fredric Douglas Blvd",
        "Cañada Rd",
    ],
    *[
        "Fredric Douglasss Blvd",
        "Fredric Douglaxs Blvd",
        "Oak Pk",
        "Elm Plygn",
        '"A", b ' * 500,
        "--",
        "",
        None,
    ],
]
EVENT_LOCATIONS = [
    "MAIN ST BETWEEN A: and B",
    "Main St  between A",
    "Oak Park: Field-1",
    "Oak Park :",
]
STREET_DICTIONARY_ENTRIES = [
    *[
        ("BROADWAY", 100),
        ("MAIN STREET", 100),
        ("MAIN   STREET", 200),
        ("WEST   42 STREET", 7),
        ("5 AVENUE", 200),
    ],
    *[
        ("ST ORLA PLACE", 300),
        ("PARK AVENUE", 300),
        ("AVENUE PARK", 300),
        ("FREDRIC DOUGLASS BOULEVARD", 7),
    ],
    *[
        ("CAÑADA ROAD", 7),
        ("OAK PARK", 400),
        ("ELM PLAYGROUND", 400),
        ("AMERICAN OAK MUSEUM", 200),
        ("--", 0),
    ],
]
BOROUGH_NAMES = [
    "Manhattan",
    "Manhattan",
    "Brooklyn",
    "Brooklyn",
    "Staten Island",
    "manhattan",
    "Atlantis",
    None,
]
GENERIC_STRINGS = ["x", "X", " x", "a,b", 'say "hi"', "é😀", "￮", "", None]

TICKET_VALUES = {
    **dict.fromkeys(TICKETS.names, GENERIC_STRINGS),
    **dict.fromkeys([*NUMERIC_TEXT_COLUMNS, "violation_location"], NUMERIC_STRINGS),
    **dict.fromkeys(
        [
            "violation_time",
            "time_first_observed",
            "from_hours_in_effect",
            "to_hours_in_effect",
        ],
        TIME_STRINGS,
    ),
    **dict.fromkeys(["vehicle_expiration_date", "date_first_observed"], COMPACT_DATES),
    **dict.fromkeys(
        ["street_code1", "street_code2", "street_code3"],
        [100, 100, 200, 300, 7, 400, -5, 0, 0, None],
    ),
    "summons_number": [*range(1, 30), None],
    "violation_code": [11, 11, 23, 32, 0, None],
    "data_year": [2020, 2021, 2021, 999, None],
    "issue_date": TIMESTAMP_STRINGS,
    "violation_county": [
        "NY",
        "NY",
        "MN",
        "K",
        "K",
        "Kings",
        "103",
        "kings",
        "K   F",
        "ABX",
        "NY ",
        "",
        None,
    ],
    "street_name": STREET_NAMES,
    "intersecting_street": [
        "20ft N/of W 42nd St",
        " Canal\tSt ",
        "Canal",
        "a  b  c",
        "",
        None,
    ],
    "plate_id": [
        "abc1234",
        "ABC1234",
        "AB12",
        "ABCDEFGHI",
        "AB-1234",
        "BLANKPLATE",
        "ABC1234\n",
        None,
    ],
    "plate_type": ["PAS", "PAS", "COM", "pas", "999", " ", None],
    "registration_state": ["NY", "ny", "99", None],
    "vehicle_make": ["FJORN", "fjorn", "Škodr", "šKODR", "OTHER", "", None],
    "meter_number": ["0", "-", "00", "163-0101", None],
    "unregistered_vehicle": ["0", "1", "0.0", None],
    "days_parking_in_effect": ["YYYYYBB", "Y Y", "YYYYYYYYY", "y", "😀Y", "", None],
}

MALFORMED_PAYLOADS = [
    *[
        None,
        "",
        " ",
        "null",
        "[]",
        "{}",
        "5",
        '"text"',
        "heartbeat",
        '{"summons_number": 1, "issue_date": "2021-0',
    ],
    '[{"summons_number": 1, "issue_date": "2021-01-30 10:00:00"}]',
    '{"summons_number": 1, "issue_date": "2021-01-30 10:00:00"} and more',
    '{"summons_number": 1, "issue_date": "2021-01-30 10:00:00"}]',
    "{'summons_number': 1, 'issue_date': '2021-01-30 10:00:00'}",
]
NULL_VALUES = [None, math.nan, "NaN", "nan", "None"]
MESSAGE_VALUES = {
    "summons_number": [7, "8", 6100107400.0, "9.0"] * 10
    + ["pending", 1.5, True, *NULL_VALUES],
    "issue_date": [f"{day} 02:30:00" for day in DAYS] * 8
    + ["2021-01-30", "2021-02-29 10:00:00", "NaT", 5, *NULL_VALUES],
    "violation_county": [1, 1.0, "1.0", 3, "3", 5] * 3 + [0, 7, "NY", *NULL_VALUES],
    "street_code": [*range(1, 15), "100", 100.0, -5, 0, "x", *NULL_VALUES],
    "latitude": [40.751, "40.752", 40.765, 40.781, 40.9] * 5
    + [-0.00001, 90, 91, "north", *NULL_VALUES],
    "longitude": [-73.991, "-73.992", -73.985] * 8 + [180, -180.5, *NULL_VALUES],
    "violation_code": [11, "23", 0, "x", *NULL_VALUES],
    "plate_id": ["ABC1234", 12345, "1.5E3", "", *NULL_VALUES],
    "street_name": ["Cañada Rd", 'a "b" \\ c\n', "😀", *NULL_VALUES],
    "unknown_field": [{"summons_number": "nested"}, [1, 2]],
}


def generate_source_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all source tables. A third of the tickets are duplicates of a single ticket."""
    rng = random.Random(seed)

    def generate_rows(count: int, **column_values: list) -> list[dict]:
        rows = [
            {name: rng.choice(choices) for name, choices in column_values.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    tickets = generate_rows(900, **TICKET_VALUES) + [make_ticket()] * 500
    rng.shuffle(tickets)
    payloads = [
        json.dumps(dict(rng.sample(list(body.items()), len(body))))
        for body in generate_rows(900, **MESSAGE_VALUES)
    ]
    street_names = [name for name in STREET_NAMES if name is not None]
    permits = generate_rows(
        300,
        event_id=[1, 2, 3],
        event_name=GENERIC_STRINGS,
        start_date_time=TIMESTAMP_STRINGS,
        event_type=["Fair", "Parade", "fair", "", None],
        event_borough=BOROUGH_NAMES,
        event_location=STREET_NAMES + EVENT_LOCATIONS,
        police_precinct=["9, 10,", "9,10,", " 9 ", " ", None],
    )
    return {
        "tickets": tickets,
        "ticket_lines": _generate_ticket_lines(rng, tickets),
        "ticket_messages": [
            {"message_id": 3 * index, "sent_at": index, "payload": payload}
            for index, payload in enumerate(MALFORMED_PAYLOADS + payloads)
        ],
        "street_dictionary": _make_street_dictionary(),
        "street_segments": _make_street_segments(),
        "businesses": generate_rows(
            60,
            dca_license_number=["1-LIC", "2-LIC", None],
            license_status=["Active", "Active", "Active", "ACTIVE", "Inactive", None],
            industry=["Laundry", "Garage", "", None],
            address_street_name=STREET_NAMES,
            borough_code=["1", "1", "3", "01", "9", None],
        ),
        "attractions": _generate_attractions(rng, street_names),
        "schools": generate_rows(
            80,
            school_name=["North", "South", None],
            boro=["M", "Manhattan", "NY", "K", "Z", None],
            primary_address_line_1=[
                *(f"12 {name}" for name in street_names),
                " Main Street",
                "Broadway",
                "7 5th Ave.",
                None,
            ],
            total_students=[100, 0, None],
            data_year=[2020, 2021, None],
        ),
        "park_events": generate_rows(
            120,
            event_name=GENERIC_STRINGS,
            date_and_time=TIMESTAMP_STRINGS,
            borough=BOROUGH_NAMES,
            venue=[*STREET_NAMES, "Oak Pool", "OAK  POOL", "Old Arch"],
            attendance=[5, None],
        ),
        "permitted_events": [
            {
                **permit,
                "end_date_time": rng.choice([permit["start_date_time"]] * 4 + DAYS[:1]),
            }
            for permit in permits
        ],
        "weather_hours": _generate_weather(rng),
        "address_fixes": [
            {
                "match_text": "Old Arch",
                "applies_to": "attraction",
                "fixed_address": " 12  Oak Park",
            },
            {
                "match_text": "oak pool",
                "applies_to": "venue",
                "fixed_address": "oak park",
            },
        ],
    }


def _make_street_dictionary() -> list[dict]:
    lines = [
        make_dictionary_line(name, digit, code)
        for name, code in STREET_DICTIONARY_ENTRIES
        for digit in (1, 3)
    ]
    flagged = [make_dictionary_line("Broadway", flag=flag) for flag in "VP"]
    invalid = [
        make_dictionary_line(" \t"),
        make_dictionary_line("NOWHERE", 6),
        {"line_text": lines[0]["line_text"][:41]},
    ]
    return [
        {"line_text": "STREET NAME DICTIONARY"},
        {"line_text": ""},
        *lines,
        *lines[:3],
        *flagged,
        *invalid,
    ]


def _make_street_segments() -> list[dict]:
    corner = (988000.0, 215000.0)
    east = (988400.0, 215000.0)
    north = (988400.0, 215200.0)
    return [
        *[make_segment("100100", corner, east, north)] * 2,
        make_segment("100100", east, corner, street="BROADWAY"),
        make_segment(
            "100200",
            (990000.0, 219000.0),
            (math.nan, 1.0),
            north,
            (992000.0, 221000.0),
            street=None,
        ),
        make_segment("100300", corner, corner, street=""),
        make_segment("100007", corner, street=None),
        make_segment(
            "300100",
            (1e6, 180000.0),
            (1e6 + 100, 180100.0),
            (None, 5.0),
            (math.inf, 1.0),
            street=' a, "b"\n',
        ),
        make_segment("300007", (0.0, 0.0), (-0.0, 9.0)),
        make_segment("300007", (0.0, 9.0), (-0.0, 0.0)),
        make_segment("300200"),
        {**make_segment("300300"), "vertices": None},
        {**make_segment("300400"), "vertices": [None, {"x": 1.0, "y": 1.0}]},
        *(
            make_segment(key, corner, east)
            for key in ("600100", "10010", "100100\n", None)
        ),
    ]


def _generate_attractions(rng: random.Random, street_names: list[str]) -> list[dict]:
    streets = [
        *street_names,
        "Fifth Ave",
        "Main St.",
        "Heights Eight Rd.",
        "Oak Museum",
        "Manhattan Ave",
    ]
    suffixes = [
        " New York, NY 10001",
        " Brooklyn, NY 11238",
        ", Brooklyn 11238 near Manhattan",
        " brooklyn",
        "",
    ]
    addresses = [
        f"{rng.choice(['200 ', '', ' 7', '12345 '])}{street}{rng.choice(suffixes)}"
        for street in streets * 4
    ]
    return [
        {
            "attraction_id": index,
            "tourist_spot": rng.choice(["Tower", "Hall", "Old Arch", None]),
            "address": address,
        }
        for index, address in enumerate(addresses + [None] * 8)
    ]


def _generate_weather(rng: random.Random) -> list[dict]:
    readings = [0.0, -0.0, 0.0, 0.4, -3.5, math.nan, None]
    return [
        {
            "observed_at": datetime.fromisoformat(day) + timedelta(minutes=minutes),
            "borough": borough,
            **{
                name: rng.choice(readings)
                for name in WEATHER_MEASURES + SPARSE_WEATHER_MEASURES
            },
        }
        for day in DAYS[1:]
        for minutes in (0, 120, 780, 810)
        for borough in ("manhattan", "brooklyn", "Brooklyn")
    ]


def _generate_ticket_lines(rng: random.Random, tickets: list[dict]) -> list[dict]:
    shuffled_columns = rng.sample(TICKETS.names, 30)
    column_subset = ["plate_id", "street_name", "house_number", "data_year"]
    layouts = {
        "plain.csv": (TICKETS.names, TICKETS.names, csv.QUOTE_MINIMAL),
        "quoted.csv": (TICKETS.names, TICKETS.names, csv.QUOTE_ALL),
        "titled.csv": (
            shuffled_columns,
            [name.replace("_", " ").title() for name in shuffled_columns],
            csv.QUOTE_MINIMAL,
        ),
        "twice.csv": (
            column_subset,
            ["PlateID", "plate_id", "", "DataYear"],
            csv.QUOTE_MINIMAL,
        ),
    }
    files = {}
    for file_name, (columns, header, quoting) in layouts.items():
        buffer = io.StringIO()
        records = [
            [str(row.get(name) or "").replace("\n", "") for name in columns]
            for row in rng.sample(tickets, 40)
        ]
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(
            [header, *records, header, records[0][:-1]]
        )
        files[file_name] = buffer.getvalue().split("\n")
    files["twice.csv"] += [
        'a"b,,,1',
        '"open,,,1',
        '"a""",,"",1.0',
        "a,,,9999999999",
        "a,,,x",
        "a,,,1,more",
        " ",
        ",,,",
    ]
    files["twice.csv"] += ['"a,""b" c"d,,,2', '""x,,,"3"4']
    files["no_records.csv"] = files["plain.csv"][:1]
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=len(file_name))
    ]
