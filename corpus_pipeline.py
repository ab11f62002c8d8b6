"""Five-stage pipeline from raw documents to packed training sequences. Part of `kerbline.llm`.

Each stage takes a session, the previous stage's output, and the data directory containing the auxiliary tables.
All stages except the last preserve the input columns, regardless of their names. Every stage follows the input
contract of `kerbline.llm`: rows with a null id are dropped, rows are deduplicated by id, null or empty text passes
every filter, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from kerbline.llm.corpus import read_table, exclude_documents
from kerbline.llm.decontamination import find_contamination
from kerbline.llm.jobs import packing_plan, toxicity_scores
from kerbline.llm.near_duplicates import find_near_duplicates
from kerbline.llm.repeated_lines import find_repeated_lines, is_blank, remove_lines
from kerbline.sources.folders import resolve_output_dir, join_path


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents predicted to be toxic by a classifier trained on the ``labels`` table."""
    scores = toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores.filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Update ``n_chars`` and drop documents that become blank."""
    removed_lines_col = f"removed_{uuid.uuid4().hex}"
    cleaned = remove_lines(docs, find_repeated_lines(docs), report_as=removed_lines_col)
    is_modified = size(removed_lines_col) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned.filter(~(is_modified & is_blank(col("text")))).drop(
        removed_lines_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the smallest id in each group."""
    return exclude_documents(docs, find_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table, writing each stage's output to a new directory named after it."""
    output_root = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join_path(output_root, name))
        docs = spark.read.parquet(join_path(output_root, name))
    return docs
