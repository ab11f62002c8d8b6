"""Corpus loading and normalization shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)

from kerbline.llm.execution import checkpoint
from kerbline.operators.joins import lookup_join
from kerbline.sources.tables import parquet_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(parquet_path(data_dir, name))


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content_col`` value.

    The id column is checked for duplicates first, so the full rows are not shuffled if the ids are already unique.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    if (
        valid_df.groupBy(id_col)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .count()
        == 0
    ):
        return valid_df
    precedence = struct(col("row")[content_col], xxhash64(to_json("row")))
    packed_df = valid_df.select(id_col, struct("*").alias("row"))
    return (
        packed_df.groupBy(id_col)
        .agg(max_by("row", precedence).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, with one row per document."""
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``, with all their columns."""
    packed_df = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return lookup_join(
        packed_df, checkpoint(rejected.select("doc_id")), ["doc_id"], "anti"
    ).select("row.*")


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` is in the given fold. Uses CRC32 so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold
