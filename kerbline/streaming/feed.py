"""Streaming source configuration, plus readers and writers for the message topic."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, isnull, localtimestamp
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from kerbline.schemas import SOURCE_SCHEMAS
from kerbline.sources.folders import glob_paths, is_folder
from kerbline.sources.tables import parquet_path, read_source

MESSAGES = "ticket_messages"

_MAX_KAFKA_PARTITIONS = 2**16
_BYTES_PER_MESSAGE = 1200

# Bit widths of a file-backed message ID: micro-batch ID, partition ID and row offset within the partition.
_BATCH_BITS = 23
_PARTITION_BITS = 15
_PLACE_BITS = 25


@dataclass(frozen=True)
class Feed:
    """Trigger, batch size and transport settings for a streaming job.

    By default the job processes all available data and stops. With an ``interval`` such as ``1 minute`` it keeps
    running. A micro-batch is limited to ``batch_files`` files if set, otherwise to roughly ``batch_bytes``.
    Messages go through the Kafka ``topic`` if ``kafka_servers`` is set, otherwise through a Parquet folder.
    """

    interval: str | None = None
    batch_files: int | None = None
    batch_bytes: int = 256 * 2**30
    kafka_servers: str | None = None
    topic: str = MESSAGES


DEFAULT_FEED = Feed()


def build_stream_reader(spark: SparkSession, feed: Feed) -> DataStreamReader:
    """Build a file stream reader with the feed's micro-batch size limit."""
    rate_limit = (
        {"maxFilesPerTrigger": feed.batch_files}
        if feed.batch_files
        else {"maxBytesPerTrigger": feed.batch_bytes}
    )
    return spark.readStream.options(**rate_limit)


def read_source_stream(
    spark: SparkSession, data_dir: str, name: str, feed: Feed
) -> DataFrame:
    """Read the source table ``NAME.parquet`` as a file stream."""
    # The streaming file source only accepts a single file if its path is a glob pattern.
    is_single_file = glob_paths(spark, parquet_path(data_dir, name)) and not is_folder(
        spark, parquet_path(data_dir, name)
    )
    path = parquet_path(data_dir, f"{{{name}}}" if is_single_file else name)
    return build_stream_reader(spark, feed).schema(SOURCE_SCHEMAS[name]).parquet(path)


def read_message_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the topic as a stream of ``message_id``, ``sent_at`` and ``payload``."""
    if not feed.kafka_servers:
        return read_source_stream(spark, data_dir, MESSAGES, feed)
    reader = spark.readStream.format("kafka").options(**_get_kafka_source_options(feed))
    return from_kafka_records(
        reader.option(
            "maxOffsetsPerTrigger", feed.batch_bytes // _BYTES_PER_MESSAGE
        ).load()
    )


def read_published_messages(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Batch-read all messages currently in the topic."""
    if not feed.kafka_servers:
        return read_source(spark, folder, MESSAGES)
    return from_kafka_records(
        spark.read.format("kafka").options(**_get_kafka_source_options(feed)).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving the ID from the offset and partition."""
    return records_df.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        col("value").cast("string").alias("payload"),
    )


def build_message_writer(
    messages_df: DataFrame, folder: str, feed: Feed
) -> DataStreamWriter:
    """Build a topic writer. The file sink is exactly-once; Kafka is at-least-once, so a crash may duplicate keys."""
    if not feed.kafka_servers:
        records_df = messages_df.select(
            _generate_message_id().alias("message_id"),
            localtimestamp().alias("sent_at"),
            "*",
        )
        return records_df.writeStream.format("parquet").option(
            "path", parquet_path(folder, MESSAGES)
        )
    writer = messages_df.selectExpr(
        "message_key AS key", "payload AS value"
    ).writeStream.format("kafka")
    return writer.option("kafka.bootstrap.servers", feed.kafka_servers).option(
        "topic", feed.topic
    )


def _generate_message_id() -> Column:
    """Generate a unique ID that increases across micro-batches. Streaming has no built-in for either property."""

    @arrow_udf("long")
    def assign_ids(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_context = TaskContext.get()
        batch_id = int(task_context.getLocalProperty("streaming.sql.batchId"))
        partition_id = task_context.partitionId()
        row_offset = 0
        base_id = (batch_id << _PARTITION_BITS | partition_id) << _PLACE_BITS
        for rows in arrow_batches:
            if (
                batch_id >> _BATCH_BITS
                or partition_id >> _PARTITION_BITS
                or (row_offset + len(rows)) >> _PLACE_BITS
            ):
                raise OverflowError(
                    "The message ids are used up; take smaller micro-batches or a new topic"
                )
            yield pa.array(base_id + row_offset + np.arange(len(rows)))
            row_offset += len(rows)

    return assign_ids.asNondeterministic()(isnull("message_key"))


def _get_kafka_source_options(feed: Feed) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": feed.kafka_servers,
        "subscribe": feed.topic,
        "startingOffsets": "earliest",
    }
