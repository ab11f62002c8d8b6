"""Top-N ranking and consecutive row numbering that avoid sorting a whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from kerbline.operators.joins import lookup_join
from kerbline.sources.folders import checkpoint_rows, settle_measured


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank_no``. Each task emits only its local top N."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("rank_no"), "*")


def top_n_by_key(df: DataFrame, key_cols: Sequence[str], limit: int) -> DataFrame:
    """Return the rows with the largest values of a unique key, for limits too large for a per-task top N.

    A 1% sample of the keys is used to estimate a cutoff that retains about twice ``limit`` rows. If fewer than
    ``limit`` rows pass the cutoff, the full input is used instead.
    """
    sort_key = struct(*key_cols)
    sample_size = max(limit // 50, 500)
    sample = df.filter(xxhash64(*key_cols) % 100 == 0).select(
        sort_key.alias("position")
    )
    top_keys = sample.orderBy(desc("position")).limit(sample_size)
    cutoff = top_keys.agg(when(count("*") == sample_size, F.min("position"))).scalar()
    candidates, (candidate_count,) = settle_measured(
        df.filter(sort_key >= cutoff), "count(*)"
    )
    return (
        (candidates if candidate_count >= limit else df)
        .orderBy(*map(desc, key_cols))
        .limit(limit)
    )


def ranking_order(metric_col: str, key_col: str) -> list[Column]:
    """Return the sort order shared by all rankings: metric descending, then key ascending with nulls last."""
    return [desc(metric_col), asc_nulls_last(key_col)]


def value_counts(df: DataFrame, key_col: Column | str, count_col: str) -> DataFrame:
    """Count the occurrences of each value, including null, in a column named ``count_col``."""
    return df.groupBy(key_col).agg(count("*").alias(count_col))


def rank_most_frequent(
    df: DataFrame, key_col: str, count_col: str, limit: int
) -> DataFrame:
    """Rank the most frequent values of a column."""
    return rank_top_n(
        value_counts(df, key_col, count_col), ranking_order(count_col, key_col), limit
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number in ascending order, restarting for each group of ``group_cols``.

    The group columns must be non-null and of low cardinality. A window function would move each group into a single
    task, so the rows are range-partitioned instead and each partition is offset by the row count of those before it.
    """
    sorted_df = checkpoint_rows(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_cols, "_range"]
    partition_stats = sorted_df.groupBy(*partition_keys).agg(
        count("*").alias("size"), F.min("_place").alias("first_place")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    ) - col("size")
    offsets = partition_stats.select(
        *partition_keys, (preceding_count - col("first_place")).alias("_shift")
    )
    with_offsets = lookup_join(sorted_df, offsets, partition_keys)
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
