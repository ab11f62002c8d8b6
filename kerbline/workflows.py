"""End-to-end workflows over delivered ticket files. Each stage reads only the tables written by earlier stages.

Each stage is also a standalone job and produces the same tables when run alone on the same output directory.
"""

import operator
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number

from kerbline.learning import features
from kerbline.operators.ranking import ranking_order
from kerbline.plans import side_reports, ticket_reports
from kerbline.plans.attractions import build_attractions
from kerbline.plans.businesses import build_businesses
from kerbline.plans.cleaning import clean_tickets
from kerbline.plans.enrichment import enrich_tickets, sample_enriched_tickets
from kerbline.plans.events import build_permitted_events
from kerbline.plans.ingest import DELIVERED_TICKETS, ingest_ticket_files
from kerbline.plans.schools import build_schools
from kerbline.plans.sides import SIDE_TABLES
from kerbline.plans.weather import build_weather
from kerbline.sources.folders import resolve_output_dir, join_path
from kerbline.sources.sinks import store, write_concurrently


def delivered_files_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] = (),
) -> DataFrame:
    """Ingest, clean and enrich delivered ticket files, then write all reports and a 1% trial sample.

    Reads ``files`` if given, otherwise the ``ticket_lines`` table. Writes the tickets enriched with each side table
    separately and with all five together. Returns the result of `analysis_reports`. A rerun overwrites every table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    side_jobs = (
        build_permitted_events,
        build_schools,
        build_attractions,
        build_businesses,
        build_weather,
    )
    _write_input_tables(spark, data_dir, out_dir, files, side_jobs)

    def enrich(side_names: Sequence[str]) -> None:
        enrich_tickets(spark, data_dir, out_dir, sides=side_names, stored_dir=out_dir)

    write_concurrently(
        spark, enrich, [list(SIDE_TABLES), *([name] for name in SIDE_TABLES)]
    )
    sample_enriched_tickets(spark, data_dir, out_dir, stored_dir=out_dir)
    typed_table = join_path(out_dir, DELIVERED_TICKETS)
    return analysis_reports(
        spark, data_dir, out_dir, stored_dir=out_dir, typed_table=typed_table
    )


def delivered_files_to_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] = (),
) -> DataFrame:
    """Ingest and clean delivered ticket files, then build both training tables.

    Reads ``files`` if given, otherwise the ``ticket_lines`` table. A fully written training table is reused.
    Returns the training table for high-ticket days.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    _write_input_tables(
        spark, data_dir, out_dir, files, [build_permitted_events, build_weather]
    )
    features.violation_code_features(spark, data_dir, out_dir, stored_dir=out_dir)
    return features.high_ticket_features(spark, data_dir, out_dir, stored_dir=out_dir)


def analysis_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stored_dir: str | None = None,
    typed_table: str | None = None,
) -> DataFrame:
    """Write each report to its own small table and return their union in a common schema.

    No source data is read if ``stored_dir`` holds the cleaned tickets and side tables and ``typed_table`` points to
    the output of an ingest job. The result has the columns ``report``, ``rank_no``, ``label``, ``row_count`` and
    ``total_students``, which is populated only for the schools report.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    cleaned_inputs = {"stored_dir": stored_dir}
    raw_inputs = {"typed_table": typed_table}

    def write_report(
        name: str, job: Callable, job_kwargs: dict, label: Column, count_column: str
    ) -> DataFrame:
        df = store(job(spark, data_dir, **job_kwargs), out_dir, f"report_{name}")
        df = df.withColumns(
            {
                "report": lit(name),
                "label": label.cast("string"),
                "row_count": col(count_column),
            }
        )
        if "rank_no" in df.columns:
            return df
        # An unpartitioned window is safe here: there is one row per borough or per two-character time prefix.
        return df.withColumn(
            "rank_no",
            row_number().over(Window.orderBy(ranking_order("row_count", "label"))),
        )

    def write_overview() -> DataFrame:
        df = ticket_reports.ticket_overview_report(
            spark, data_dir, out_dir, **raw_inputs
        )
        return df.withColumnRenamed("tickets", "row_count")

    report_specs = [
        (
            "industry",
            side_reports.top_industries,
            cleaned_inputs,
            col("industry"),
            "pairs",
        ),
        (
            "event_type",
            side_reports.top_event_types,
            cleaned_inputs,
            col("event_type"),
            "pairs",
        ),
        (
            "precinct_span",
            side_reports.top_precinct_spans,
            cleaned_inputs,
            col("precinct_count"),
            "pairs",
        ),
        (
            "tourist_spot",
            side_reports.top_tourist_spots,
            cleaned_inputs,
            col("tourist_spot"),
            "pairs",
        ),
        (
            "students",
            side_reports.tickets_vs_students,
            cleaned_inputs,
            col("borough"),
            "pairs",
        ),
        (
            "cross_street",
            ticket_reports.top_cross_streets,
            raw_inputs,
            col("cross_street"),
            "tickets",
        ),
        (
            "clock_hour",
            ticket_reports.tickets_by_clock_hour,
            raw_inputs,
            concat("hour_text", "half_day"),
            "tickets",
        ),
    ]
    report_dfs = write_concurrently(
        spark,
        operator.call,
        [write_overview, *(partial(write_report, *spec) for spec in report_specs)],
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return union_df.select("report", "rank_no", "label", "row_count", "total_students")


def _write_input_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    files: Sequence[str],
    side_jobs: Sequence[Callable],
) -> None:
    ingest_ticket_files(spark, data_dir, out_dir, files=files)
    cleaning_job = partial(
        clean_tickets, typed_table=join_path(out_dir, DELIVERED_TICKETS)
    )
    write_concurrently(
        spark, lambda job: job(spark, data_dir, out_dir), [cleaning_job, *side_jobs]
    )
