"""Check deterministic jobs against hand-computed results on a small synthetic dataset.

Expected values are independent of the library, so errors in its spelling lookups or rewrite rules cannot cancel out.
"""

from datetime import date, datetime
from math import nan

import pytest

from kerbline.jobs import JOBS_BY_STAGE
from tests.tables import (
    make_dictionary_line,
    make_message,
    make_segment,
    make_ticket,
    write_tables,
)

JOBS_BY_NAME = {job.__name__: job for stage in JOBS_BY_STAGE.values() for job in stage}
MONDAY = date(2021, 3, 1)
TUESDAY = date(2021, 3, 2)
MUSEUM = "american museum terrace"
MISSPELT = "american museum terace"


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


SAMPLE_TABLES = {
    "street_dictionary": [
        make_dictionary_line("MAIN   STREET", 1, 100),
        make_dictionary_line("MAIN STREET", 1, 100, "P"),
        make_dictionary_line("MAIN ST", 1, 100),
        make_dictionary_line("OAK PARK", 1, 400),
        make_dictionary_line("AMERICAN MUSEUM TERRACE", 1, 500),
        make_dictionary_line("MAIN STREET", 3, 100),
        make_dictionary_line("NO SUCH BOROUGH", 9, 100),
    ],
    "tickets": [
        *[
            make_ticket(
                violation_location="0014",
                violation_precinct="14",
                violation_description="No Parking",
            )
        ]
        * 2,
        make_ticket(
            summons_number=2,
            violation_county="Kings",
            issue_date="03/02/2021",
            violation_time="0905A",
            vehicle_make="Arvo",
            street_name="Broadway",
            intersecting_street="20ft N/of W 42nd St",
            violation_location="14.0",
            violation_precinct="15",
            violation_description="Hydrant",
            vehicle_expiration_date="20210302",
            days_parking_in_effect="Y Y",
            data_year=2020,
        ),
        make_ticket(
            summons_number=3,
            violation_county="MN",
            street_code1=0,
            street_code2=500,
            street_name="American Museum Terace",
            violation_time="9999X",
            vehicle_make=None,
            violation_precinct="7",
            vehicle_expiration_date="88880808",
        ),
        make_ticket(summons_number=4, violation_county="ZZ"),
    ],
    "ticket_lines": make_records(
        "file_name line_no line_text",
        ("a.csv", 1, "Summons Number,Street Name"),
        ("a.csv", 2, '14.0,"Main" St'),
        ("a.csv", 3, "15"),
        ("b.csv", 4, '"Summons Number",Street Name'),
        ("c.csv", 1, "street_name,summons_number"),
    ),
    "businesses": make_records(
        "dca_license_number license_status industry address_street_name borough_code",
        ("L1", "Active", "Laundry", "Main St", "1"),
        ("L2", "Active", "Garage", "MAIN  STREET", "1"),
        ("L3", "Inactive", "Laundry", "Main St", "1"),
        ("L4", "Active", "Laundry", "Main St", "3"),
        ("L5", "Active", "Garage", "W 2nd Ave", "1"),
    ),
    "attractions": make_records(
        "attraction_id tourist_spot address",
        (1, "Old Clock", "12 Main St, Manhattan, NY 10001"),
        (2, "Hall", "1 American Museum Terace New York"),
        (3, "Pond", "Somewhere, New York"),
        (4, "Lost", None),
        (5, "Far", "3 Main St"),
        (6, "Odd", "9 Fifth Ave Brooklyn"),
    ),
    "address_fixes": make_records(
        "match_text applies_to fixed_address",
        ("Pond", "attraction", "oak park"),
        ("old pool", "venue", "oak park"),
    ),
    "schools": make_records(
        "school_name boro primary_address_line_1 data_year total_students",
        ("North", "M", "5 Main Street", 2021, 300),
        ("South", "Manhattan", "7 Street Main", 2021, 100),
        ("East", "K", "1 Main Street", 2021, 50),
        ("West", "Z", "1 Main Street", 2020, 10),
    ),
    "permitted_events": make_records(
        "event_id start_date_time end_date_time event_borough event_location event_type police_precinct",
        (
            1,
            "2021-03-01 10:00:00",
            "2021-03-01 12:00:00",
            "Manhattan",
            "Oak Park",
            "Fair",
            "9, 10,",
        ),
        (
            2,
            "03/01/2021 08:00:00 AM",
            "2021-03-01",
            "Manhattan",
            "Main St between A and B",
            "Parade",
            "9,",
        ),
        (3, "2021-03-01", "2021-03-01", "Manhattan", "Oak Park: Lawn", "Sport", None),
        (4, "2021-03-01", "2021-03-02", "Manhattan", "Oak Park", "Fair", None),
    ),
    "park_events": make_records(
        "event_name date_and_time borough venue",
        ("Yoga", "03/01/2021 01:30:00 PM", "Manhattan", "Old Pool"),
        ("Chess", "soon", "Brooklyn", "Main St"),
        ("Darts", "2021-03-01", "Brooklyn", "Oak Park"),
    ),
    "weather_hours": make_records(
        "observed_at borough temp_c prcp snow",
        (datetime(2021, 3, 1, 13), "manhattan", 5.0, 0.5, nan),
        (datetime(2021, 3, 2, 2), "brooklyn", 1.0, nan, 2.0),
        (datetime(2021, 3, 2, 9), "Brooklyn", 9.0, 9.0, None),
    ),
    # The first segment is centred on the origin of the map projection, at 40°10′ N and 74° W.
    "street_segments": [
        make_segment("100100", (984246.0, 0.0), (984254.0, 0.0)),
        make_segment("300100"),
    ],
    "ticket_messages": [
        *(
            make_message(message_id, "2020-12-31", violation_county=1, street_code=1)
            for message_id in (1, 2)
        ),
        make_message(3, "2021-01-01", violation_county="1.0", street_code="1"),
        make_message(4, "2021-01-02", violation_county=3, street_code=0),
        *(
            make_message(100 + offset, "2021-01-02", latitude=40.705, longitude=-73.995)
            for offset in range(30)
        ),
        *(
            make_message(200 + offset, "2021-01-02", latitude=40.715, longitude=-73.995)
            for offset in range(6)
        ),
        *(
            make_message(300 + offset, "2021-01-02", latitude=40.805, longitude=-73.995)
            for offset in range(5)
        ),
    ],
}


@pytest.fixture(scope="module")
def town_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), **SAMPLE_TABLES)


def test_parses_borough_and_street_from_attraction_addresses(spark, data_dir):
    expected_by_address = {
        "350 Fifth Ave, Manhattan, NY 10118": ("NY", "5 ave,"),
        "11 W. 53rd St New York": ("NY", "west 53 street"),
        "E. 161st St.Bronx": ("BX", "east 161 street"),
        "5 Saint Marks Pl. Staten Island": ("R", "st marks pl."),
        "2 St. Marks Rd. Queens": ("Q", "street marks road"),
        "90 Queens Blvd. Brooklyn": ("K", "queens boulevard"),
        "200 Eastern Pkwy, Brooklyn, New York": ("NY", "eastern parkway, brooklyn,"),
        "1 Manhattan Ave": ("NY", ""),
        " 8 Eight Freight  Hwy": (None, "8 freight highway"),
        "12345 Main St, Queens": (None, ""),
    }
    attractions = make_records("attraction_id address", *enumerate(expected_by_address))
    parsed_df = JOBS_BY_NAME["parse_attraction_addresses"](
        spark, write_tables(data_dir, attractions=attractions, address_fixes=[])
    )
    assert parsed_df.orderBy("attraction_id").select(
        "borough", "street_text"
    ).collect() == list(expected_by_address.values())


def test_hotspot_requires_thirty_tickets_in_same_year(spark, data_dir):
    tickets = [make_ticket(data_year=2020)] * 29 + [make_ticket(data_year=2021)] * 30
    write_tables(
        data_dir,
        tickets=tickets,
        street_segments=[make_segment("100100", (984250.0, 0.0), (984350.0, 0.0))],
    )
    hotspots_df = JOBS_BY_NAME["ticket_hotspots_by_year"](spark, data_dir).select(
        "data_year", "hotspot", "cells", "tickets"
    )
    assert hotspots_df.collect() == [(2021, "4016:-7400", 1, 30)]
