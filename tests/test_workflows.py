"""Test workflows end to end from CSV files, and individual stages against persisted tables."""

from pathlib import Path

import pytest

from kerbline import workflows
from kerbline.plans import enrichment, ingest
from kerbline.sources.sinks import read_table
from tests.comparison import assert_same_rows
from tests.tables import write_tables
from tests.test_worked_by_hand import SAMPLE_TABLES

UNUSED_DATA_DIR = "no sources needed"


@pytest.fixture
def delivery(data_dir):
    """Return a data directory with the sample enrichment tables, and tickets provided only as two CSV files."""
    Path(data_dir, "a.csv").write_text(
        "Summons Number,Violation County,Street Code1,Issue Date,Violation Time,Plate Type,Violation Code,"
        "Vehicle Year,Vehicle Expiration Date,DataYear\n"
        "1,NY,100,03/01/2021,0143P,PAS,11,2015,20220131,2021\n"
        "2,MN,100.0,03/01/2021,0143P,???,11,2015,20220131,2021\n"
        "cut short\n"
    )
    Path(data_dir, "b.csv").write_text(
        "IssueDate,ViolationTime,StreetCode1,ViolationCounty\n2021-03-02,0905A,100,K"
    )
    return write_tables(
        data_dir,
        **{
            name: rows
            for name, rows in SAMPLE_TABLES.items()
            if not name.startswith("ticket")
        },
    )


def test_reports_and_sample_can_be_built_from_persisted_tables_only(
    spark, delivery, out_dir
):
    reports = workflows.delivered_files_to_reports(
        spark, delivery, out_dir, files=["*.csv"]
    )
    assert sorted(
        reports.filter(
            "report IN ('total', 'industry', 'students', 'clock_hour')"
        ).collect()
    ) == [
        ("clock_hour", 1, "01P", 2, None),
        ("clock_hour", 2, "09A", 1, None),
        ("industry", 1, "Laundry", 3, None),
        ("industry", 2, "Garage", 2, None),
        ("students", 1, "NY", 4, 800),
        ("total", 1, None, 3, None),
    ]
    rejected_df = read_table(spark, out_dir, ingest.REJECTED_LINES)
    assert rejected_df.select("line_no", "reason").collect() == [(4, "field count")]
    assert read_table(spark, out_dir, "report_industry").columns == [
        "rank_no",
        "industry",
        "pairs",
    ]

    typed_table_path = f"{out_dir}/{ingest.DELIVERED_TICKETS}"
    standalone_reports = workflows.analysis_reports(
        spark, UNUSED_DATA_DIR, stored_dir=out_dir, typed_table=typed_table_path
    )
    assert_same_rows(standalone_reports, reports)
    Path(out_dir, "cleaned_tickets", "_SUCCESS").unlink()
    assert (
        enrichment.sample_enriched_tickets(
            spark, UNUSED_DATA_DIR, stored_dir=out_dir, fraction=1.0
        ).count()
        == 17
    )
