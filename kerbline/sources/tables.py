"""Readers for the source tables in a data directory.

A table is read from ``NAME.parquet``, which may be a file or a directory. If that is absent, the raw files are used:
``NAME.csv`` or CSV files in a directory ``NAME``; likewise ``.txt`` for the fixed-width street dictionary and
``.json`` for the street segments.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.schemas import SOURCE_SCHEMAS
from kerbline.sources.deliveries import read_csv_with_headers
from kerbline.sources.folders import glob_paths, join_path

_RAW_FILE_FORMATS = {"street_dictionary": "txt", "street_segments": "json"}


def parquet_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a source table."""
    return join_path(data_dir, f"{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, from Parquet if available and otherwise from raw files."""
    schema = SOURCE_SCHEMAS[name]
    if glob_paths(spark, parquet_path(data_dir, name)):
        return spark.read.schema(schema).parquet(parquet_path(data_dir, name))

    extension = _RAW_FILE_FORMATS.get(name, "csv")
    paths = glob_paths(
        spark, join_path(data_dir, f"{{{name}.{extension},{name}/*.{extension}}}")
    )
    if not paths:
        raise FileNotFoundError(
            f"{data_dir} holds no table {name} as .parquet or .{extension}"
        )
    if extension == "txt":
        return spark.read.text(paths).toDF(*schema.names)
    if extension == "json":
        return spark.read.schema(schema).json(paths)
    return read_csv_with_headers(spark, paths, name)


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tickets table."""
    return read_source(spark, data_dir, "tickets")
