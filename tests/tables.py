"""Builders for small source tables. All tickets, plates and addresses in the tests are synthetic."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.schemas import SOURCE_SCHEMAS


def make_ticket(**overrides) -> dict:
    """Build a valid Manhattan ticket with street code 100, applying any field overrides."""
    return {
        "summons_number": 1,
        "plate_id": "ABC1234",
        "plate_type": "PAS",
        "issue_date": "2021-03-01T00:00:00.000",
        "violation_time": "0143P",
        "violation_code": 11,
        "violation_county": "NY",
        "street_code1": 100,
        "street_name": "Main St",
        "vehicle_make": "FJORN",
        "vehicle_year": "2015",
        "vehicle_expiration_date": "20220131",
        "data_year": 2021,
        **overrides,
    }


def make_message(message_id: int, issue_date: str, **fields) -> dict:
    """Build a topic record with a valid payload. A date without a time defaults to noon."""
    payload = {
        "summons_number": message_id,
        "issue_date": f"{issue_date} 12:00:00"[:19],
        **fields,
    }
    return {
        "message_id": message_id,
        "sent_at": message_id,
        "payload": json.dumps(payload),
    }


def make_dictionary_line(
    street_name: str,
    borough_code: int | str = 1,
    street_code: int = 100,
    flag: str = " ",
) -> dict:
    return {
        "line_text": f"1{borough_code}{street_name:<32} {flag}{borough_code}{street_code:05d}01010"
    }


def make_segment(
    street_key: str | None, *points: tuple, street: str | None = "MAIN STREET"
) -> dict:
    return {
        "segment_id": 1,
        "street": street,
        "street_key": street_key,
        "vertices": [{"x": x, "y": y} for x, y in points],
    }


def write_tables(data_dir: str | Path, **tables: list[dict]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), Path(data_dir, f"{table_name}.parquet")
        )
    return str(data_dir)


def append_table_file(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Add a Parquet part file to a table directory, with a later modification time than the existing files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_number:04d}.parquet"
    pq.write_table(_to_arrow_table(table_name, rows), path)
    mtime = path.stat().st_mtime + part_number
    os.utime(path, (mtime, mtime))


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[table_name]))
