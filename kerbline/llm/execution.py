"""Helpers for running NumPy code in Spark tasks and persisting intermediate results that survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.evaluation import get_parallelism
from kerbline.session import session_settings
from kerbline.sources.folders import (
    resolve_hadoop_path,
    join_path,
    checkpoint_rows,
    settle_measured,
    get_checkpoint_dir,
)
from kerbline.sources.shipping import freeze_imports, ship_package

Batches = Iterator[pa.RecordBatch]

_LOW_FOOTPRINT_CONF = {
    # Once a result is checkpointed, its upstream shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is held in several off-heap copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# With any lower limit, Spark checks the batch size after every row, which costs more than sending a narrow row.
_NARROW_ROWS_CONF = {
    **_LOW_FOOTPRINT_CONF,
    "spark.sql.execution.arrow.maxBytesPerBatch": f"{2**31 - 1}b",
}
_SCRATCH_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
    # A row can be several megabytes, and by default the writer only checks the block size every 100 rows.
    "parquet.page.size.row.check.min": "1",
}
_MIN_ROWS_PER_TASK = 10_000


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this package, which does not need to be installed on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_apply_and_release_memory, function), schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` on groups of bounded size.

    The groups are expensive to process for their size, so an explicit repartition prevents coalescing into few tasks.
    """
    ship_package(df.sparkSession)
    partitioned_df = df.repartition(get_shuffle_partitions(df), *keys)
    return partitioned_df.groupBy(*keys).applyInArrow(
        lambda group: _apply_to_groups(function, group), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped by ``key``. Either side of a cogroup may be empty."""
    ship_package(left.sparkSession)
    left_groups, right_groups = (
        df.repartition(get_shuffle_partitions(left), key).groupBy(key)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda lhs, rhs: _apply_to_groups(function, lhs, rhs), schema
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory and clean up its shuffle files."""
    with session_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return checkpoint_rows(df.select("*"))


def checkpoint_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """`checkpoint` a DataFrame and return it with the values of SQL aggregates computed in the same pass."""
    with session_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return settle_measured(df, *aggregates)


def checkpoint_and_coalesce(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Run `checkpoint_with_metrics` and coalesce by row count, for tables that may be far smaller than the corpus."""
    df, (row_count, *metrics) = checkpoint_with_metrics(df, "count(*)", *aggregates)
    return (
        df.coalesce(max(get_parallelism(df), row_count // _MIN_ROWS_PER_TASK)),
        metrics,
    )


def collect_table(df: DataFrame, *, narrow: bool = False) -> pa.Table:
    """Collect a result of bounded size and clean up its shuffle files. See `ScratchDir.keep` for ``narrow``."""
    with session_settings(
        df.sparkSession, _NARROW_ROWS_CONF if narrow else _LOW_FOOTPRINT_CONF
    ):
        return df.select("*").toArrow()


class ScratchDir:
    """A temporary directory for large intermediate tables. As Parquet, they use a third of a checkpoint's disk space.

    The directory is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = join_path(
            get_checkpoint_dir(spark), f"kerbline-scratch-{uuid.uuid4().hex}"
        )
        self._file_system, self._path = resolve_hadoop_path(spark, self._folder)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def keep(self, df: DataFrame, *, narrow: bool = False) -> DataFrame:
        """Materialize a DataFrame in the scratch directory and clean up its shuffle files.

        Set ``narrow`` only if the plan sends nothing to Python but rows of a few numbers or groups of bounded size,
        so that Spark's limit on rows per batch is sufficient.
        """
        path = join_path(self._folder, uuid.uuid4().hex)
        with session_settings(
            self._spark, _NARROW_ROWS_CONF if narrow else _LOW_FOOTPRINT_CONF
        ):
            df.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _apply_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply ``function``, then release unused Arrow memory, as a reused worker would retain its peak allocation."""
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    freeze_imports()


def _apply_to_groups(function: Callable[..., pa.Table], *groups: pa.Table) -> pa.Table:
    freeze_imports()
    return function(*groups)
