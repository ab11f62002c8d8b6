"""Streaming producer that validates, geocodes and deduplicates incoming tickets and publishes them as messages."""

import logging
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    base64,
    col,
    count,
    from_json,
    inline,
    isnull,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions import tickets as ticket
from kerbline.functions.boroughs import format_borough
from kerbline.operators.sampling import fingerprint
from kerbline.plans.locations import (
    read_street_positions,
    compute_street_centroids,
    with_position,
)
from kerbline.schemas import TICKETS
from kerbline.sources.folders import resolve_output_dir, join_path, checkpoint_rows
from kerbline.streaming.feed import (
    DEFAULT_FEED,
    Feed,
    build_message_writer,
    read_published_messages,
)
from kerbline.streaming.intake import DELIVERY_FOLDER, start_ticket_ingestion
from kerbline.streaming.job import StreamJob, await_queries
from kerbline.streaming.messages import payload

# Issue dates outside these years are data entry errors.
FIRST_YEAR, LAST_YEAR = 2013, 2024

# Use RocksDB because the deduplication state (one fingerprint per ticket ever seen) does not fit on the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PUBLISHED_TICKET_SCHEMA = """
    summons_number bigint, issue_date string, date_first_observed string, violation_county int, street_code bigint,
    latitude double, longitude double, plate_id string, violation_code bigint, street_name string
"""

log = logging.getLogger(__name__)


def deduplicate_tickets(tickets_df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` to a raw ticket stream and deduplicate on it, however far apart duplicates arrive.

    The state store holds only fingerprints. Spark does no map-side deduplication before the shuffle, so duplicates
    within each Arrow batch are dropped first; otherwise a heavily duplicated ticket would skew a single task.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(values: pa.Array) -> pa.Array:
        # Dictionary indices are assigned in order of first appearance, so a value is new where the running max rises.
        indices = values.dictionary_encode().indices.to_numpy()
        return pa.array(np.diff(np.maximum.accumulate(indices), prepend=-1) > 0)

    fingerprinted_df = tickets_df.withColumn("fingerprint", fingerprint(TICKETS.names))
    locally_deduped_df = fingerprinted_df.withColumn(
        "_first", is_first_occurrence.asNondeterministic()("fingerprint")
    ).filter("_first")
    return locally_deduped_df.drop("_first").dropDuplicates(["fingerprint"])


def with_validation_outcome(
    tickets_df: DataFrame, positions_df: DataFrame
) -> DataFrame:
    """Add each raw ticket's street, coordinates and ``outcome``: ``fit`` if valid, otherwise the rejection reason."""
    keyed_df = tickets_df.withColumns(
        {
            "borough": ticket.borough(),
            "street_code": ticket.street_code(),
            "_year": year(ticket.timed_issue_day()),
        }
    )
    outcome = (
        when(isnull("summons_number"), "no_summons")
        .when(isnull("street_code"), "no_street")
        .when(isnull("_year"), "no_time")
        .when(isnull("borough"), "no_borough")
        .when(isnull("latitude"), "not_located")
        .when(~col("_year").between(FIRST_YEAR, LAST_YEAR), "out_of_range")
        .otherwise("fit")
    )
    return (
        with_position(keyed_df, positions_df, "left")
        .withColumn("outcome", outcome)
        .drop("_year")
    )


def ticket_messages(tickets_df: DataFrame, positions_df: DataFrame) -> DataFrame:
    """Build one message per distinct valid ticket, keyed by the ticket's fingerprint.

    Invalid tickets are filtered out before deduplication, so they are neither shuffled nor kept in the state store.
    """
    valid_df = (
        with_validation_outcome(tickets_df, positions_df)
        .filter("outcome = 'fit'")
        .drop("outcome")
    )
    formatted_df = deduplicate_tickets(valid_df).withColumns(
        {
            "issue_date": ticket.issue_time().cast("string"),
            "date_first_observed": ticket.first_observed().cast("string"),
            "violation_county": format_borough(col("borough"), "digit").cast("int"),
        }
    )
    return formatted_df.select(
        base64("fingerprint").alias("message_key"), payload().alias("payload")
    )


def start_producer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    feed: Feed,
    locations_csv: str | None = None,
    folder: str | None = None,
) -> list[StreamingQuery]:
    """Start the queries that publish tickets from ``data_dir``, or from the CSV files in ``folder`` if given."""
    job = StreamJob(spark, "publish_tickets", out_dir, feed)
    positions_df = _load_street_positions(spark, data_dir, locations_csv)
    tickets_df, upstream_queries = start_ticket_ingestion(job, data_dir, folder)
    messages_df = ticket_messages(
        tickets_df.observe("read", count("*").alias("rows")), positions_df
    )
    writer = build_message_writer(
        messages_df.observe("sent", count("*").alias("rows")), out_dir, feed
    )
    return [*upstream_queries, job.start(writer, ROCKSDB_STATE_STORE_CONF)]


def log_share_sent(metrics: Mapping[str, Row]) -> None:
    """Log the rows read, rows sent and percentage sent for one producer micro-batch."""
    rows_read = metrics["read"].rows
    rows_sent = metrics["sent"].rows
    log.info(
        "Read %d ticket rows and sent %d (%.1f%%)",
        rows_read,
        rows_sent,
        100 * rows_sent / max(rows_read, 1),
    )


def stream_publish_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    locations_csv: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Read ticket files as they arrive, and publish each distinct, geocoded ticket as a JSON message.

    Coordinates come from ``locations_csv`` if given, otherwise from the street segments. The result is read back
    from the published messages.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    await_queries(
        *start_producer(spark, data_dir, out_dir, feed, locations_csv),
        on_metrics=log_share_sent,
    )
    return _read_published_tickets(spark, out_dir, feed)


def stream_delivered_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: str | None = None,
    locations_csv: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Watch a folder for ticket CSV files with any header layout, and publish them like `stream_publish_tickets`.

    ``folder`` defaults to ``tickets`` in ``data_dir``, and files must be placed there atomically. Lines are parsed as
    in `ingest_ticket_files`. Rejected lines are quarantined in the ``publish_tickets_lines`` table, in the partition
    for that outcome, with their file, line number and rejection reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    folder = folder or join_path(data_dir, DELIVERY_FOLDER)
    await_queries(
        *start_producer(spark, data_dir, out_dir, feed, locations_csv, folder),
        on_metrics=log_share_sent,
    )
    return _read_published_tickets(spark, out_dir, feed)


def stream_deduplicate_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Append incoming ticket rows to the ``distinct_tickets`` table, dropping exact duplicates."""
    job = StreamJob(spark, "distinct_tickets", out_dir, feed)
    tickets_df, upstream_queries = start_ticket_ingestion(job, data_dir)
    writer = (
        deduplicate_tickets(tickets_df)
        .drop("fingerprint")
        .writeStream.format("parquet")
        .option("path", job.folder)
    )
    await_queries(*upstream_queries, job.start(writer, ROCKSDB_STATE_STORE_CONF))
    return spark.read.schema(TICKETS).parquet(job.folder)


def stream_intake_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    locations_csv: str | None = None,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Count incoming ticket rows by validation outcome, including duplicates."""
    job = StreamJob(spark, "intake_counts", out_dir, feed)
    outcomes_table = job.table("outcomes", "outcome string, row_count bigint")
    positions_df = _load_street_positions(spark, data_dir, locations_csv)
    tickets_df, upstream_queries = start_ticket_ingestion(job, data_dir)
    counts_df = (
        with_validation_outcome(tickets_df, positions_df)
        .groupBy("outcome")
        .agg(count("*").alias("row_count"))
    )
    writer = counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: outcomes_table.replace(batch_df)
    )
    await_queries(*upstream_queries, job.start(writer))
    outcomes_df = outcomes_table.read()
    return outcomes_df.withColumn(
        "percent_of_rows",
        100 * col("row_count") / outcomes_df.agg(F.sum("row_count")).scalar(),
    )


def _read_published_tickets(spark: SparkSession, out_dir: str, feed: Feed) -> DataFrame:
    return read_published_messages(spark, out_dir, feed).select(
        inline(array(from_json("payload", _PUBLISHED_TICKET_SCHEMA)))
    )


def _load_street_positions(
    spark: SparkSession, data_dir: str, locations_csv: str | None
) -> DataFrame:
    """Load and checkpoint the street coordinates so they are not recomputed for every micro-batch."""
    return checkpoint_rows(
        read_street_positions(spark, locations_csv)
        if locations_csv
        else compute_street_centroids(spark, data_dir)
    )
