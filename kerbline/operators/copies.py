"""Count, remove and expand duplicate rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from kerbline.operators.evaluation import get_parallelism

COPIES_COLUMN = "copies"
COPIES_PER_CHUNK = 100_000
DISTINCT_ROWS_PER_TASK = 200_000

# Expected sample count of a row whose duplicates would fill a task. A row is frequent at a quarter of this count.
_SAMPLE_ROWS_PER_TASK = 100


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their counts in ``copies``. Duplicates are pre-aggregated before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(COPIES_COLUMN))


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a large, wide table that is cheap to rescan, keeping the number of rows per task bounded.

    A plain ``distinct`` holds a whole input split in a hash table for map-side aggregation. Here that happens only for
    rows that are frequent in a sample; the rest are repartitioned first. Sampling does not affect the result.
    """
    num_partitions = max(
        math.ceil(rows.count() / DISTINCT_ROWS_PER_TASK), get_parallelism(rows)
    )
    row_hash = xxhash64(*rows.columns)
    sample_df = rows.sample(
        min(_SAMPLE_ROWS_PER_TASK / DISTINCT_ROWS_PER_TASK, 1.0), seed=0
    ).select(row_hash.alias("_hash"))
    frequent_rows = (
        count_duplicates(sample_df)
        .filter(col(COPIES_COLUMN) >= _SAMPLE_ROWS_PER_TASK / 4)
        .collect()
    )
    is_frequent = row_hash.isin([row["_hash"] for row in frequent_rows])
    infrequent_df = rows.filter(~is_frequent).repartition(num_partitions, *rows.columns)
    return infrequent_df.distinct().union(rows.filter(is_frequent).distinct())


def expand_duplicates(
    counts_df: DataFrame,
    index_column: str | None = None,
    chunk_size: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Invert `count_duplicates`, optionally numbering each row's duplicates from 1 in ``index_column``.

    Rows with a count above ``chunk_size`` are split into chunks and expanded in parallel; other rows are not shuffled.
    """
    low_count_df = counts_df.filter(f"{COPIES_COLUMN} <= {chunk_size}").withColumn(
        "_first", lit(1)
    )
    chunks_df = (
        counts_df.filter(f"{COPIES_COLUMN} > {chunk_size}")
        .withColumn(
            "_first", expr(f"explode(sequence(1, {COPIES_COLUMN}, {chunk_size}))")
        )
        .repartition(get_parallelism(counts_df))
    )
    duplicate_index = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {COPIES_COLUMN})))"
    )
    rows = low_count_df.unionByName(chunks_df).withColumn(
        index_column or "_number", duplicate_index
    )
    return rows.drop(COPIES_COLUMN, "_first", "_number")
