"""Shared streaming job utilities: checkpoint and table locations, and query lifecycle management."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.session import CODEGEN_LIMIT_SETTINGS, session_settings
from kerbline.sources.folders import resolve_output_dir, join_path
from kerbline.streaming.feed import Feed
from kerbline.streaming.running_table import RunningTable

_PROGRESS_POLL_SECONDS = 5


class StreamJob:
    """A named job with its tables in ``out_dir/NAME`` and its checkpoint in ``out_dir/checkpoints/NAME``."""

    def __init__(
        self, spark: SparkSession, name: str, out_dir: str | None, feed: Feed
    ) -> None:
        self.spark = spark
        self.name = name
        self.feed = feed
        self.out_dir = resolve_output_dir(spark, out_dir)
        self.folder = join_path(self.out_dir, name)
        self.checkpoint = join_path(self.out_dir, "checkpoints", name)

    def table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> RunningTable:
        """Return a handle to an incremental table maintained by this job."""
        staging_path = join_path(self.checkpoint, f"staged_{name}")
        return RunningTable(
            self.spark, join_path(self.folder, name), staging_path, schema, partition_by
        )

    def start(
        self, writer: DataStreamWriter, default_conf: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start or resume the query from its checkpoint, using ``default_conf`` for keys not set on the session."""
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in (default_conf or {}).items()
        }
        trigger = (
            {"processingTime": self.feed.interval}
            if self.feed.interval
            else {"availableNow": True}
        )
        with session_settings(self.spark, {**CODEGEN_LIMIT_SETTINGS, **settings}):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def run(
        self, writer: DataStreamWriter, default_conf: Mapping[str, str] | None = None
    ) -> None:
        """Start the query and block until it terminates."""
        await_queries(self.start(writer, default_conf))


def await_queries(
    *queries: StreamingQuery,
    on_metrics: Callable[[Mapping[str, Row]], None] | None = None,
) -> None:
    """Block until all queries terminate, passing each micro-batch's observed metrics to ``on_metrics``.

    If any query fails or the wait is interrupted, all queries are stopped.
    """
    last_reported_batch = dict.fromkeys(queries, -1)
    try:
        while last_reported_batch:
            for query in list(last_reported_batch):
                terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
                for progress in query.recentProgress if on_metrics else ():
                    if (
                        progress.batchId > last_reported_batch[query]
                        and progress.observedMetrics
                    ):
                        last_reported_batch[query] = progress.batchId
                        on_metrics(progress.observedMetrics)
                if terminated:
                    del last_reported_batch[query]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the duration of the block, so that repeated actions don't reparse its messages."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
