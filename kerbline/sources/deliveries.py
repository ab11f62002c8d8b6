"""Readers for the source tables in their raw, as-published file formats."""

import posixpath
import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DataType, IntegralType, TimestampNTZType

from kerbline.codes import BOROUGHS
from kerbline.functions.csv_lines import normalize_column_name
from kerbline.functions.parsing import moment, number
from kerbline.operators.joins import lookup_join
from kerbline.schemas import SOURCE_SCHEMAS, TICKET_LINES
from kerbline.session import session_settings
from kerbline.sources.folders import checkpoint_rows

# Maps schema column names to source file headers where the two differ.
SOURCE_HEADER_NAMES = {
    "location_text": "location",
    "venue": "location",
    "observed_at": "time",
    "temp_c": "temp",
    "boro": "borough",
}

# School data has one file per year and weather data one file per borough. If a file lacks the column, the
# value is extracted from the file name using this pattern.
FILE_NAME_VALUE_PATTERNS = {
    ("schools", "data_year"): r"(?:19|20)\d\d",
    ("weather_hours", "borough"): "|".join(borough.slug for borough in BOROUGHS),
}

_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def read_csv_with_headers(
    spark: SparkSession, paths: Sequence[str], table: str
) -> DataFrame:
    """Read a few CSV files of a source table and union them by name, regardless of header order and formatting.

    Missing columns are filled with null, columns outside the schema are dropped, and values that cannot be cast
    become null. Quoted values may contain line breaks, except in ticket files, which must be splittable.
    """
    return reduce(
        DataFrame.unionByName, (_read_csv_file(spark, path, table) for path in paths)
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read any number of text files as rows of ``file_name``, 1-based ``line_no`` and ``line_text``.

    A file may be read by multiple tasks, so an initial scan counts the lines in each split. The result must be
    consumed within the same `pin_file_splits` block.
    """
    split_keys = ["file_name", "split_start"]
    lines = spark.read.text(list(paths)).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
        "value AS line_text",
    )
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - col("last_position")).alias("shift")
    )
    return lookup_join(lines, offsets, split_keys).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the first line of each file in the `read_lines` schema. Each task reads only the start of one file."""

    def take_first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch[:1] for batch in islice(batches, 1))

    with session_settings(spark, _FILE_PER_TASK_SETTINGS):
        lines = (
            spark.read.text(list(paths))
            .selectExpr("_metadata.file_path", "1L", "value")
            .toDF(*TICKET_LINES.names)
        )
        return checkpoint_rows(lines.mapInArrow(take_first_row, TICKET_LINES))


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits identical across scans, even if the executor count changes."""
    conf_key = "spark.sql.files.minPartitionNum"
    return session_settings(
        spark,
        {
            conf_key: spark.conf.get(
                conf_key, str(spark.sparkContext.defaultParallelism)
            )
        },
    )


def _read_csv_file(spark: SparkSession, path: str, table: str) -> DataFrame:
    raw_df = spark.read.csv(path, header=True, escape='"', multiLine=table != "tickets")
    headers = [normalize_column_name(header) for header in raw_df.columns]
    raw_df = raw_df.toDF(*(f"field_{position}" for position in range(len(headers))))

    def resolve_column(name: str) -> Column:
        for header in (normalize_column_name(name), SOURCE_HEADER_NAMES.get(name)):
            if header in headers:
                return raw_df[headers.index(header)]
        pattern = FILE_NAME_VALUE_PATTERNS.get((table, name))
        match = pattern and re.search(pattern, posixpath.basename(path))
        return lit(match.group() if match else None).cast("string")

    schema = SOURCE_SCHEMAS[table]
    return raw_df.select(
        *(
            _cast_text(resolve_column(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return number(text).try_cast(data_type)
    return (
        moment(text)
        if isinstance(data_type, TimestampNTZType)
        else text.try_cast(data_type)
    )
