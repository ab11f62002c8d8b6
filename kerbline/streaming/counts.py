"""Streaming consumers that aggregate ticket counts by calendar period and build reports from them.

Every valid message is counted by event time (its issue time), however late it arrives. Each micro-batch is merged
into a counts table, rewriting only the affected year partitions. The report is then refreshed from that table,
whose size depends on the number of streets and days rather than on message volume. A period is published once a
later one has begun, or immediately with ``include_open``, and is corrected when late messages arrive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.streaming import DataStreamWriter

from kerbline.functions.calendar import PERIOD_KINDS
from kerbline.streaming import statistics
from kerbline.streaming.feed import DEFAULT_FEED, Feed
from kerbline.streaming.job import StreamJob, cached, await_queries
from kerbline.streaming.messages import read_valid_messages
from kerbline.streaming.producer import log_share_sent, start_producer
from kerbline.streaming.running_table import RunningTable
from kerbline.streaming.statistics import (
    COUNTS_SCHEMA,
    PERIOD_COLUMNS,
    STATISTICS_SCHEMA,
    scope_key,
)

_SCOPE_SCHEMA = "scope_kind string, scope_key string"
_REPORT_SCHEMA = f"{_SCOPE_SCHEMA}, rank_no int, total bigint, {STATISTICS_SCHEMA}"

# Callback that receives the updated counts and the earliest year in the micro-batch (None for the first batch).
Publisher = Callable[[DataFrame, int | None], None]


@dataclass(frozen=True)
class _PeriodReportSpec:
    """Report definition: the period, the sub-period it summarizes, and the period column's name, type and SQL."""

    kind: str
    part: str
    column: str
    column_type: str
    expression: str

    def table(self, job: StreamJob) -> RunningTable:
        schema = f"{self.column} {self.column_type}, {_REPORT_SCHEMA}, year int"
        return job.table("report", schema, partition_by=["year"])

    def rows(self, counts_df: DataFrame, include_open: bool) -> DataFrame:
        return statistics.build_period_report(
            counts_df, self.kind, include_open
        ).selectExpr(
            f"{self.expression} AS {self.column}",
            "* EXCEPT (period_start)",
            "year(period_start) AS year",
        )


_MONTHLY = _PeriodReportSpec("month", "day", "month_start", "date", "period_start")
_YEARLY = _PeriodReportSpec("year", "month", "report_year", "int", "year(period_start)")


def stream_period_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain daily, monthly and yearly ticket counts for the city, each borough and each street."""
    job = StreamJob(spark, "period_counts", out_dir, feed)
    job.run(_build_counts_writer(job, data_dir, PERIOD_KINDS))
    counts_df = statistics.with_closed_flag(_get_counts_table(job).read())
    return counts_df.select(
        "scope_kind", scope_key(), *PERIOD_COLUMNS, "tickets", "closed"
    )


def stream_running_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain a table of current totals per scope, and return each scope's running total for days with tickets."""
    job = StreamJob(spark, "running_totals", out_dir, feed)
    totals_table = job.table("totals", f"{_SCOPE_SCHEMA}, total bigint")

    def publish(counts_df: DataFrame, _min_updated_year: int | None) -> None:
        yearly_df = counts_df.filter("period_kind = 'year'")
        totals_table.replace(
            statistics.compute_scope_totals(yearly_df).select(
                "scope_kind", scope_key(), "total"
            )
        )

    job.run(_build_counts_writer(job, data_dir, ["day", "year"], publish))
    history_df = statistics.with_running_total(
        _get_counts_table(job).read().filter("period_kind = 'day'")
    )
    return history_df.select(
        "scope_kind", scope_key(), col("period_start").alias("as_of_date"), "total"
    )


def stream_monthly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    include_open: bool = False,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Report daily count statistics per closed month for the city, the boroughs and the top ten streets."""
    job = StreamJob(spark, "monthly_report", out_dir, feed)
    job.run(_build_report_writer(job, data_dir, _MONTHLY, include_open))
    return _MONTHLY.table(job).read().drop("year")


def stream_yearly_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    include_open: bool = False,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Report monthly count statistics per closed year for the city, the boroughs and the top ten streets."""
    job = StreamJob(spark, "yearly_report", out_dir, feed)
    job.run(_build_report_writer(job, data_dir, _YEARLY, include_open))
    return _YEARLY.table(job).read().drop("year")


def stream_overall_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain all-time statistics of the daily, monthly and yearly counts for the top-ranked scopes."""
    job = StreamJob(spark, "overall_report", out_dir, feed)
    report_table = job.table(
        "report",
        f"{_SCOPE_SCHEMA}, period_kind string, total bigint, {STATISTICS_SCHEMA}",
    )

    def publish(counts_df: DataFrame, _min_updated_year: int | None) -> None:
        report_table.replace(statistics.build_overall_report(counts_df))

    job.run(_build_counts_writer(job, data_dir, PERIOD_KINDS, publish))
    return report_table.read()


def stream_top_streets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain a live ranking of the boroughs and the top ten streets by total ticket count.

    The state is bounded (one count per street), so this uses Spark's built-in streaming aggregation.
    """
    job = StreamJob(spark, "top_streets", out_dir, feed)
    ranking_table = job.table(
        "ranking", "scope_kind string, rank_no int, scope_key string, total bigint"
    )

    def publish(street_counts_df: DataFrame, _batch_id: int) -> None:
        totals_df = statistics.compute_scope_totals(
            statistics.explode_scopes(street_counts_df).filter("scope_kind != 'all'")
        )
        ranking_table.replace(
            statistics.rank_top_scopes(totals_df).select(
                "scope_kind", "rank_no", scope_key(), "total"
            )
        )

    street_counts_df = (
        _read_tickets(job, data_dir)
        .groupBy("borough", "street_code")
        .agg(count("*").alias("tickets"))
    )
    job.run(street_counts_df.writeStream.outputMode("complete").foreachBatch(publish))
    return ranking_table.read()


def stream_files_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    locations_csv: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Run the producer and consumer end to end: ticket files to JSON messages to the monthly report.

    The two share only the topic, and each resumes from its own checkpoint. ``batch_files`` applies only to ticket
    files.
    """
    job = StreamJob(spark, "monthly_report", out_dir, replace(feed, batch_files=None))
    producer_queries = start_producer(spark, data_dir, job.out_dir, feed, locations_csv)
    try:
        if not feed.interval:
            # An availableNow consumer only reads messages published before it starts, so let the producer finish.
            producer_queries[-1].awaitTermination()
        await_queries(
            *producer_queries,
            job.start(_build_report_writer(job, job.out_dir, _MONTHLY)),
            on_metrics=log_share_sent,
        )
    finally:
        for query in producer_queries:
            query.stop()
    return _MONTHLY.table(job).read().drop("year")


def _read_tickets(job: StreamJob, data_dir: str) -> DataFrame:
    messages_df = read_valid_messages(
        job.spark, data_dir, job.feed, ["violation_county", "street_code"]
    )
    return messages_df.select("issue_date", "borough", "street_code")


def _get_counts_table(job: StreamJob) -> RunningTable:
    return job.table(
        "counts", f"{COUNTS_SCHEMA}, year int", partition_by=["period_kind", "year"]
    )


def _build_counts_writer(
    job: StreamJob,
    data_dir: str,
    period_kinds: Sequence[str],
    publish: Publisher | None = None,
) -> DataStreamWriter:
    """Build a writer that merges each micro-batch into the counts for ``period_kinds``, then calls ``publish``."""
    table = _get_counts_table(job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = statistics.period_counts(batch_df, period_kinds).withColumn(
            "year", F.year("period_start")
        )
        if batch_id == 0:
            counts_df = table.replace(new_df)
            min_updated_year = None
        else:
            with cached(new_df):
                years = new_df.agg(collect_set("year")).first()[0]
                if not years:
                    return
                counts_df, min_updated_year = table.update(
                    batch_id,
                    lambda existing_df: _merge_counts(existing_df, new_df, years),
                ), min(years)
        if publish:
            publish(counts_df, min_updated_year)

    return _read_tickets(job, data_dir).writeStream.foreachBatch(process_batch)


def _merge_counts(
    existing_df: DataFrame, new_df: DataFrame, years: list[int]
) -> DataFrame:
    combined_df = existing_df.filter(col("year").isin(years)).unionByName(new_df)
    return combined_df.groupBy(*statistics.SCOPE_COLUMNS, *PERIOD_COLUMNS, "year").agg(
        F.sum("tickets").alias("tickets")
    )


def _build_report_writer(
    job: StreamJob, data_dir: str, spec: _PeriodReportSpec, include_open: bool = False
) -> DataStreamWriter:
    """Build a writer that refreshes a report, reading daily or monthly counts only for years that may have changed."""
    table = spec.table(job)

    def publish(counts_df: DataFrame, min_updated_year: int | None) -> None:
        subperiod_df, yearly_df = (
            counts_df.filter(col("period_kind") == kind) for kind in (spec.part, "year")
        )
        if min_updated_year is None:
            table.replace(spec.rows(subperiod_df, include_open))
            return
        # The batch may have closed the previous year's last period. Earlier years only need their yearly totals.
        year = col("year")
        start_year = (
            yearly_df.filter(year < min_updated_year).agg(F.max(year)).first()[0]
            or min_updated_year
        )
        input_df = yearly_df.filter(year < start_year).union(
            subperiod_df.filter(year >= start_year)
        )
        table.replace_partitions(
            spec.rows(input_df, include_open).filter(year >= start_year)
        )

    return _build_counts_writer(job, data_dir, [spec.part, "year"], publish)
