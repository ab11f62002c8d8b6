"""Helpers that control where and how often Spark evaluates expensive expressions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest

# Training makes hundreds of passes. Below this many rows, a task's scheduling overhead exceeds its run time.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 1_000_000


def get_parallelism(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def choose_task_count(row_count: int, available_cores: float) -> int:
    """Return the number of tasks to use for one pass over the training data."""
    return math.ceil(
        max(
            min(available_cores, row_count / _MIN_ROWS_PER_TASK),
            row_count / _MAX_ROWS_PER_TASK,
        )
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a freshly scanned DataFrame across all cores if the scan would leave most of them idle.

    Use this before expensive per-row work. Large inputs already have enough splits and are not shuffled.
    """
    return (
        df.repartition(get_parallelism(df))
        if 2 * df.rdd.getNumPartitions() < get_parallelism(df)
        else df
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown through their expressions.

    Use this for expensive expressions that are later filtered or joined on. The optimizer inlines an expression
    into every filter it pushes down, including a join's null checks, so a value would be parsed several times.
    It does not push these filters through a generator, even one that emits exactly one row per input row. The
    added columns come last in the result.
    """
    quoted_names = ", ".join(f"`{name}`" for name in columns)
    return df.withColumns(dict(columns)).selectExpr(
        f"* EXCEPT ({quoted_names})", f"inline(array(struct({quoted_names})))"
    )


def isolate_codegen(column: Column) -> Column:
    """Move an expression into its own generated method by repeating it, which triggers subexpression elimination.

    The value is unchanged. This keeps the main generated method for a wide row small enough for the JVM to compile.
    """
    return greatest(column, column)


def split_codegen_stage(df: DataFrame) -> DataFrame:
    """Start a new whole-stage codegen stage without changing the rows or their partitioning."""
    return df.coalesce(2**31 - 1)
