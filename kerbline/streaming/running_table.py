"""A plain Parquet table with exactly-once updates per micro-batch."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from kerbline.sources.folders import is_write_complete, is_folder, join_path
from kerbline.sources.sinks import write_table


@dataclass(frozen=True)
class RunningTable:
    """A table maintained by a streaming job. All writes are idempotent, so they are safe to retry after a crash.

    Messages can arrive months late, so no watermark could safely evict their periods from a state store. A table
    retains old periods with no processing overhead, and each micro-batch rewrites only the affected partitions.
    """

    spark: SparkSession
    path: str
    staging: str
    schema: str
    partition_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the current table, or return an empty DataFrame before the first micro-batch."""
        if not is_folder(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(self.path).drop("batch")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it.

        An unpartitioned table is stored in a single ``batch=latest`` partition. Dynamic partition overwrite stages
        the new data and swaps it in on commit, so readers see the old rows while the new ones are computed.
        """
        if self.partition_by:
            return write_table(rows, self.path, partition_by=self.partition_by)
        write_metrics = Observation()
        latest_df = rows.withColumn("batch", lit("latest")).observe(
            write_metrics, count("*").alias("rows")
        )
        write_table(
            latest_df, self.path, partition_by=["batch"], keep_other_partitions=True
        )
        if not write_metrics.get["rows"]:
            write_table(
                self.spark.createDataFrame([], latest_df.schema),
                self.path,
                partition_by=["batch"],
            )
        return (
            rows.sparkSession.read.schema(latest_df.schema)
            .parquet(self.path)
            .drop("batch")
        )

    def replace_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` and return the table."""
        return write_table(
            rows, self.path, partition_by=self.partition_by, keep_other_partitions=True
        )

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its own partition, which is overwritten if the batch is retried."""
        return write_table(rows, join_path(self.path, f"batch={batch_id}"))

    def update(
        self, batch_id: int, update_fn: Callable[[DataFrame | None], DataFrame]
    ) -> DataFrame:
        """Apply an idempotent read-modify-write update and return the table.

        ``update_fn`` receives the table as it was before the batch (None for the first batch) and returns the full
        contents of the changed partitions. The result is staged alongside the checkpoint before the table is
        modified, so a batch replayed after a crash reuses the staged data instead of applying the update twice.
        """
        if batch_id == 0:
            return self.replace(update_fn(None))
        if not self._is_staged(batch_id):
            write_table(
                update_fn(self.read()).withColumn("batch", lit(batch_id)),
                self.staging,
                partition_by=["batch"],
            )
        return self.replace_partitions(
            self.spark.read.schema(self.schema).parquet(self.staging).drop("batch")
        )

    def _is_staged(self, batch_id: int) -> bool:
        batch_folder = join_path(self.staging, f"batch={batch_id}")
        return is_write_complete(self.spark, self.staging) and is_folder(
            self.spark, batch_folder
        )
