"""Table writers. Each overwrites the previous run's output, so jobs can be safely rerun.

If a path contains anything else, such as raw source files, the write fails and the path is left untouched.
"""

import io
import logging
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbline.session import (
    CODEGEN_LIMIT_SETTINGS,
    Item,
    Result,
    session_settings,
    run_concurrently,
)
from kerbline.sources.folders import (
    contains_only_spark_output,
    is_write_complete,
    resolve_output_dir,
    join_path,
)

COMPRESSIONS = ("snappy", "gzip", "zstd", "lz4", "none")
TARGET_FILE_MB = 100

_SIZE_SAMPLE_ROWS = 50_000

# Concurrent file writers let a task write to a few partitions without sorting its rows first.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def validate_compression(compression: str) -> None:
    """Raise `ValueError` if the Parquet compression codec is not supported."""
    if compression not in COMPRESSIONS:
        raise ValueError(
            f"Unknown compression {compression!r}; choose from {', '.join(COMPRESSIONS)}"
        )


def write_table(
    rows: DataFrame,
    path: str,
    *,
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    With ``keep_other_partitions``, use dynamic partition overwrite to replace only the partitions present in ``rows``.
    """
    validate_compression(compression)
    _check_safe_to_overwrite(rows.sparkSession, path)
    overwrite_mode = "dynamic" if keep_other_partitions else "static"
    with session_settings(rows.sparkSession, CODEGEN_LIMIT_SETTINGS):
        rows.write.option("partitionOverwriteMode", overwrite_mode).parquet(
            path,
            mode="overwrite",
            partitionBy=list(partition_by),
            compression=compression,
        )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(rows.columns) if partition_by else written_df


def write_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run table writes with `run_concurrently`, applying the write settings up front so no thread changes them."""
    with session_settings(spark, CODEGEN_LIMIT_SETTINGS):
        return run_concurrently(spark, func, items)


def estimate_parquet_bytes_per_row(rows: DataFrame) -> float:
    """Estimate the row size in Snappy-compressed Parquet by writing the first rows to an in-memory buffer."""
    sample = rows.take(_SIZE_SAMPLE_ROWS)
    buffer = io.BytesIO()
    pq.write_table(
        pa.table(dict(zip(rows.columns, zip(*sample)))), buffer, compression="snappy"
    )
    return buffer.tell() / max(len(sample), 1)


def store(
    rows: DataFrame, out_dir: str | None, name: str, compression: str = "snappy"
) -> DataFrame:
    """Write a named table to the job's output directory and return a DataFrame that reads it back."""
    return write_table(
        rows,
        join_path(resolve_output_dir(rows.sparkSession, out_dir), name),
        compression=compression,
    )


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table written by an earlier job, raising `FileNotFoundError` if it is missing or incomplete."""
    path = join_path(base_dir, name)
    if not is_write_complete(spark, path):
        raise FileNotFoundError(f"{path} is missing or was not written completely")
    return spark.read.parquet(path)


def read_or_build_table(
    spark: SparkSession, out_dir: str | None, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the named table if it was fully written; otherwise build and write it."""
    path = join_path(resolve_output_dir(spark, out_dir), name)
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else write_table(build(), path)
    )


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    append: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV with a header row, escaping quotes by doubling them and preserving whitespace around values."""
    if not append:
        _check_safe_to_overwrite(rows.sparkSession, path)
    rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).csv(
        path,
        mode="append" if append else "overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def log_table(
    logger: logging.Logger, title: str, df: DataFrame, max_rows: int = 100
) -> None:
    """Log the first rows of a small materialized table if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        for row in df.orderBy(df.columns).take(max_rows):
            logger.info(
                "%s: %s",
                title,
                ", ".join(f"{name} {value}" for name, value in row.asDict().items()),
            )


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    if not contains_only_spark_output(spark, path):
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output folder"
        )
