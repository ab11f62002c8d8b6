"""Tests for the command-line interface."""

import pytest

from kerbline.cli import build_parser, main
from kerbline.jobs import JOBS_BY_STAGE
from kerbline.sources.sinks import read_table
from tests.tables import append_table_file, make_message


def test_every_job_is_a_subcommand_with_a_description():
    parser = build_parser()
    for job in (job for jobs in JOBS_BY_STAGE.values() for job in jobs):
        args, _ = parser.parse_known_args(
            [job.__name__, "--data", "in", "--out", "out"]
        )
        assert args.job is job
        assert job.__doc__.splitlines()[0] in parser.format_help()


def test_job_that_writes_tables_requires_output_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["clean_tickets", "--data", "in"])


def test_options_are_passed_to_job(spark, awkward_dir, out_dir, capsys):
    main(
        f"ticket_overview_report --data {awkward_dir} --out {out_dir} --reports make total --limit 2".split()
    )
    assert "FJORN" in capsys.readouterr().out
    assert read_table(spark, out_dir, "overview_make").count() == 2
    with pytest.raises(FileNotFoundError):
        read_table(spark, out_dir, "overview_street")


def test_streaming_consumer_runs_and_saves_result(spark, data_dir, out_dir):
    append_table_file(
        data_dir,
        "ticket_messages",
        [make_message(1, "2021-01-30"), make_message(2, "2021-02-01")],
    )
    main(
        f"stream_monthly_report --data {data_dir} --out {out_dir} --batch-files 1 --save {out_dir}/result".split()
    )
    assert read_table(spark, out_dir, "result").select(
        "scope_key", "tickets"
    ).collect() == [("all", 1)]
