"""Ingest tickets from delivered CSV files or the raw table into typed Parquet."""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    spark_partition_id,
    split,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from kerbline.functions.csv_lines import normalize_column_name, csv_fields, title_key
from kerbline.functions.parsing import moment, number
from kerbline.functions.tickets import number_or_zero
from kerbline.operators.joins import lookup_join
from kerbline.schemas import (
    NUMERIC_TEXT_COLUMNS,
    TICKET_LINES,
    TICKETS,
    validate_schema,
)
from kerbline.session import session_settings
from kerbline.sources.deliveries import read_first_lines, pin_file_splits, read_lines
from kerbline.sources.folders import (
    resolve_output_dir,
    join_path,
    checkpoint_rows,
    size_in_bytes,
)
from kerbline.sources.sinks import (
    TARGET_FILE_MB,
    UNSORTED_WRITE_SETTINGS,
    estimate_parquet_bytes_per_row,
    store,
    write_table,
)
from kerbline.sources.tables import parquet_path, read_source, read_tickets

TYPED_TICKETS = "typed_tickets"
DELIVERED_TICKETS = "delivered_tickets"
REJECTED_LINES = "rejected_ticket_lines"

_INTEGER_FIELDS = [
    field for field in TICKETS if isinstance(field.dataType, IntegralType)
]

log = logging.getLogger(__name__)


def cast_ticket_columns(tickets: DataFrame) -> DataFrame:
    """Cast the issue date to a timestamp and numeric strings to numbers, defaulting unknown numbers to 0."""
    numeric_columns = {name: number_or_zero(name) for name in NUMERIC_TEXT_COLUMNS}
    return tickets.withColumns(
        {**numeric_columns, "issue_date": moment(col("issue_date"))}
    )


def read_uncleaned_tickets(
    spark: SparkSession, data_dir: str, typed_table: str | None = None
) -> DataFrame:
    """Read uncleaned tickets in the raw schema from either ingest job's ``typed_table``, or from the source if unset."""
    if not typed_table:
        return read_tickets(spark, data_dir)
    stored_df = spark.read.parquet(typed_table)
    accepted_df = (
        stored_df.filter("outcome = 'accepted'")
        if "outcome" in stored_df.columns
        else stored_df
    )
    with_date_df = accepted_df.withColumn("issue_date", col("issue_date").cast("date"))
    return with_date_df.selectExpr(
        *(f"CAST({field.name} AS {field.dataType.simpleString()})" for field in TICKETS)
    )


def ingest_tickets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    years: Sequence[int] = (),
    file_mb: float = TARGET_FILE_MB,
) -> DataFrame:
    """Load raw tickets into a typed table partitioned by ``data_year``.

    Only the loaded partitions are overwritten: every year in the input, or just ``years``. New files are not
    visible until the write commits, so an interrupted load can be rerun without creating duplicates.
    Each year's rows are distributed across files of up to ``file_mb``, estimated from the average input row size,
    with one task per output file.
    """
    source_path = parquet_path(data_dir, "tickets")
    raw_df = spark.read.parquet(source_path)
    validate_schema(raw_df.schema, TICKETS)
    filtered_df = raw_df.filter(col("data_year").isin(*years)) if years else raw_df
    output_path = join_path(resolve_output_dir(spark, out_dir), TYPED_TICKETS)
    rows_per_file = file_mb * 2**20 * raw_df.count() / size_in_bytes(spark, source_path)
    typed_df = cast_ticket_columns(
        _repartition_by_output_file(filtered_df.select(TICKETS.names), rows_per_file)
    )
    with session_settings(spark, UNSORTED_WRITE_SETTINGS):
        return write_table(
            typed_df,
            output_path,
            partition_by=["data_year"],
            keep_other_partitions=True,
        )


def parse_file_headers(header_lines: DataFrame) -> DataFrame:
    """Parse each file's header into its line number (``header_no``) and column names (``titles``)."""
    column_names = coalesce(csv_fields(col("line_text")), split("line_text", ","))
    return header_lines.select(
        "file_name", col("line_no").alias("header_no"), column_names.alias("titles")
    )


def parse_ticket_lines(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Parse non-empty data lines into raw tickets, with a rejection ``reason`` for invalid lines.

    Each line is joined to its own file's column layout, so a single pass handles any number of different headers.
    """
    expected_columns = lit([normalize_column_name(name) for name in TICKETS.names])
    layouts = parse_file_headers(header_lines).withColumn(
        "keys", transform("titles", title_key)
    )
    layouts = layouts.select(
        "file_name",
        "header_no",
        size("keys").alias("width"),
        transform(
            expected_columns, lambda key: array_position("keys", key).cast("int") - 1
        ).alias("places"),
    )
    field_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(TICKETS.names)
    )
    records = (
        lookup_join(lines, layouts, ["file_name"])
        .filter("line_no != header_no AND line_text != ''")
        .withColumn("fields", csv_fields(col("line_text")))
        .selectExpr("*", *field_exprs)
    )
    integer_casts = {
        field.name: number(col(field.name)).try_cast(field.dataType)
        for field in _INTEGER_FIELDS
    }
    validated_df = records.withColumns(
        {**integer_casts, "reason": _rejection_reason(integer_casts)}
    )
    return validated_df.select(
        "file_name", *TICKETS.names, "line_no", "line_text", "reason"
    )


def with_line_outcome(parsed_df: DataFrame) -> DataFrame:
    """Add an ``outcome`` column, keeping the line number and raw text only for rejected lines."""
    is_rejected = isnotnull("reason")
    diagnostic_columns = {
        name: when(is_rejected, col(name)) for name in ("line_no", "line_text")
    }
    return parsed_df.withColumns(
        {
            **diagnostic_columns,
            "outcome": when(is_rejected, "rejected").otherwise("accepted"),
        }
    )


def ingest_ticket_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files: Sequence[str] = (),
    file_mb: float = TARGET_FILE_MB,
) -> DataFrame:
    """Load ticket CSV files with schema drift into one typed table and quarantine invalid lines.

    Reads ``files`` (paths or glob patterns relative to ``data_dir``), or the ``ticket_lines`` table if none are given.
    Accepted and rejected lines are committed in a single write, so an interrupted run leaves no partial output.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    headers = _read_header_lines(spark, data_dir, files)
    split_settings = _estimate_split_settings(
        spark, data_dir, files, headers, file_mb * 2**20
    )
    with session_settings(
        spark, split_settings | UNSORTED_WRITE_SETTINGS
    ), pin_file_splits(spark):
        validated_df = cast_ticket_columns(
            with_line_outcome(
                parse_ticket_lines(_read_ticket_lines(spark, data_dir, files), headers)
            )
        )
        stored_df = write_table(
            validated_df,
            join_path(out_dir, DELIVERED_TICKETS),
            partition_by=["outcome"],
        )

    quarantine_metrics = Observation()
    rejected_df = stored_df.filter("outcome = 'rejected'").select(
        "file_name", "line_no", "reason", "line_text"
    )
    store(
        rejected_df.observe(quarantine_metrics, count("*").alias("lines")),
        out_dir,
        REJECTED_LINES,
    )
    log.info(
        "Set %d ticket lines aside in %s",
        quarantine_metrics.get["lines"],
        join_path(out_dir, REJECTED_LINES),
    )
    return stored_df.filter("outcome = 'accepted'").select("file_name", *TICKETS.names)


def group_files_by_header(
    spark: SparkSession, data_dir: str, *, files: Sequence[str] = ()
) -> DataFrame:
    """Detect schema drift by grouping ticket files that have the same column names in the same order."""
    headers = checkpoint_rows(
        parse_file_headers(_read_header_lines(spark, data_dir, files))
    )
    header_groups = headers.groupBy("titles").agg(
        F.min("file_name").alias("group_file"), count("*").alias("group_size")
    )
    return headers.join(header_groups, "titles").select(
        "file_name",
        array_join("titles", "|").alias("header"),
        size("titles").alias("column_count"),
        "group_file",
        "group_size",
    )


def ticket_line_outcomes(
    spark: SparkSession, data_dir: str, *, files: Sequence[str] = ()
) -> DataFrame:
    """Count each file's lines by validation outcome, to catch a bad delivery before loading it."""
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    with pin_file_splits(spark):
        validated_df = parse_ticket_lines(
            _read_ticket_lines(spark, data_dir, files),
            _read_header_lines(spark, data_dir, files),
        )
        return checkpoint_rows(
            validated_df.groupBy("file_name", outcome).agg(
                count("*").alias("line_count")
            )
        )


def _repartition_by_output_file(tickets: DataFrame, rows_per_file: float) -> DataFrame:
    """Distribute each year's tickets evenly across partitions, one per output file.

    The target partition is a hash of the row's content and input split, independent of row order, so duplicates are
    spread out too and task retries are deterministic.
    """
    files_per_year = {
        year: math.ceil(row_count / rows_per_file)
        for year, row_count in tickets.groupBy("data_year").count().collect()
    }
    partition_offsets = list(accumulate(files_per_year.values(), initial=0))[:-1]
    arrays = [
        pa.array(values, pa.int32())
        for values in (
            list(files_per_year),
            list(files_per_year.values()),
            partition_offsets,
        )
    ]
    layout_df = tickets.sparkSession.createDataFrame(
        pa.table(arrays, ["_year", "_files", "_first"])
    )
    hashed_df = tickets.withColumn(
        "_deal", xxhash64(spark_partition_id(), *tickets.columns)
    )
    hashed_df = hashed_df.join(
        broadcast(layout_df), col("data_year").eqNullSafe(col("_year"))
    )
    partition_id = (col("_first") + pmod("_deal", "_files")).cast("int")
    return hashed_df.repartitionById(
        max(sum(files_per_year.values()), 1), partition_id
    ).select(tickets.columns)


def _read_ticket_lines(
    spark: SparkSession, data_dir: str, files: Sequence[str]
) -> DataFrame:
    if files:
        return read_lines(spark, [join_path(data_dir, pattern) for pattern in files])
    return read_source(spark, data_dir, "ticket_lines")


def _read_header_lines(
    spark: SparkSession, data_dir: str, files: Sequence[str]
) -> DataFrame:
    if files:
        return read_first_lines(
            spark, [join_path(data_dir, pattern) for pattern in files]
        )
    lines = read_source(spark, data_dir, "ticket_lines")
    first_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    return lookup_join(lines, first_line_numbers, ["file_name", "line_no"])


def _estimate_split_settings(
    spark: SparkSession,
    data_dir: str,
    files: Sequence[str],
    headers: DataFrame,
    target_file_bytes: float,
) -> dict[str, str]:
    """Return config that sizes each input split to fill one output file, estimated from the first lines."""
    input_paths = [join_path(data_dir, pattern) for pattern in files] or [
        parquet_path(data_dir, "ticket_lines")
    ]
    input_bytes = sum(size_in_bytes(spark, pattern) for pattern in input_paths)
    if input_bytes <= target_file_bytes:
        return {}
    if files:
        # The estimate does not need line numbers, so skip the scan that counts lines.
        lines = (
            spark.read.text(input_paths)
            .selectExpr("_metadata.file_path", "0L", "value")
            .toDF(*TICKET_LINES.names)
        )
        bytes_per_line = 1 + fmean(
            len(line.line_text.encode()) for line in lines.take(10_000)
        )
    else:
        lines = read_source(spark, data_dir, "ticket_lines")
        bytes_per_line = input_bytes / max(lines.count(), 1)
    lines_per_file = target_file_bytes / estimate_parquet_bytes_per_row(
        cast_ticket_columns(parse_ticket_lines(lines, headers)).select(TICKETS.names)
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(
            math.ceil(lines_per_file * bytes_per_line)
        ),
        "spark.sql.files.maxRecordsPerFile": str(math.ceil(lines_per_file * 1.25)),
    }


def _rejection_reason(integer_casts: dict[str, Column]) -> Column:
    reason = when(isnull("fields"), "unclosed quote").when(
        size("fields") != col("width"), "field count"
    )
    for name, cast_value in integer_casts.items():
        reason = reason.when(
            isnotnull(name) & isnull(cast_value), f"{name} is not a number"
        )
    return reason
