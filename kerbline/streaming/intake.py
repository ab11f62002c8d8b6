"""Streaming ingestion of raw tickets from Parquet files or incoming CSV files.

Parsing a CSV line requires its file's header, which a stream cannot look up. A landing query therefore streams only
the paths of new files, parses them with the batch ingest logic, and writes Parquet for the downstream query.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbline.plans.ingest import parse_ticket_lines, with_line_outcome
from kerbline.schemas import TICKETS
from kerbline.sources.deliveries import read_first_lines, pin_file_splits, read_lines
from kerbline.sources.folders import (
    glob_paths,
    is_folder,
    escape_glob,
    move_folder,
    join_path,
)
from kerbline.sources.sinks import write_table
from kerbline.sources.tables import parquet_path
from kerbline.streaming.feed import read_source_stream, build_stream_reader
from kerbline.streaming.job import StreamJob

DELIVERY_FOLDER = "tickets"


def start_ticket_ingestion(
    job: StreamJob, data_dir: str, csv_dir: str | None = None
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Return the raw ticket stream and the upstream queries that must keep running to feed it.

    Tickets are read from the CSV files in ``csv_dir``. If it is not given, use the Parquet ``tickets`` table in
    ``data_dir`` when it exists, otherwise the CSV files in the ``tickets`` subfolder.
    """
    if csv_dir is None and glob_paths(job.spark, parquet_path(data_dir, "tickets")):
        return read_source_stream(job.spark, data_dir, "tickets", job.feed), []

    landing_job = StreamJob(job.spark, f"{job.name}_lines", job.out_dir, job.feed)
    query = _start_landing_query(
        landing_job, csv_dir or join_path(data_dir, DELIVERY_FOLDER)
    )
    if not job.feed.interval:
        # A downstream availableNow query only reads files that landed before it starts, so let landing finish.
        query.awaitTermination()
    accepted_glob = join_path(landing_job.folder, "batch=*", "outcome=accepted")
    return build_stream_reader(job.spark, job.feed).schema(TICKETS).parquet(
        accepted_glob, recursiveFileLookup=True
    ), [query]


def _start_landing_query(job: StreamJob, csv_dir: str) -> StreamingQuery:
    """Start a query that writes parsed CSV lines to the job's table, partitioned by ``batch`` and ``outcome``.

    The rejected partitions serve as the quarantine. Each batch is committed with a single rename, so readers never
    see a partial or duplicate batch.
    """
    staging_path = join_path(job.checkpoint, "staged_lines")

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        spark = files_df.sparkSession
        target_path = join_path(job.folder, f"batch={batch_id}")
        paths = [escape_glob(file.path) for file in files_df.collect()]
        if not paths or is_folder(spark, target_path):
            return
        with pin_file_splits(spark):
            parsed_df = parse_ticket_lines(
                read_lines(spark, paths), read_first_lines(spark, paths)
            )
            write_table(
                with_line_outcome(parsed_df), staging_path, partition_by=["outcome"]
            )
        move_folder(spark, staging_path, target_path)

    reader = (
        build_stream_reader(job.spark, job.feed)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
    )
    files_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(csv_dir)
    return job.start(files_df.select("path").writeStream.foreachBatch(process_batch))
