"""Column profiling metrics, each computed in a single pass over the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, explode, expr, isnull, lit


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with its non-null count as ``filled_rows``."""
    return _aggregate_per_column(df, df.columns, "count({})", "filled_rows")


def get_max_text_lengths(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``max_length`` of each string column per group."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in by
    ]
    return _aggregate_per_column(
        df, string_columns, "max(length({}))", "max_length", by
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's exact ``distinct_values`` count, counting null as a value, and a ``has_null`` flag.

    The shuffle key is (column, value), so a high-cardinality column is spread across all tasks.
    """
    strings_df = df.selectExpr(
        *(f"string(`{name}`) AS `{name}`" for name in df.columns)
    )
    values_df = strings_df.unpivot([], df.columns, "column_name", "value").distinct()
    # Add a placeholder row per column so every column appears in the result even when the table is empty.
    placeholders_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    return (
        values_df.select("column_name", isnull("value").alias("is_null"))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("is_null").alias("distinct_values"),
            (count_if("is_null") > 0).alias("has_null"),
        )
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: list[str],
    agg_template: str,
    metric_name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    wide_df = df.groupBy(*by).agg(
        *(expr(f"{agg_template.format(f'`{name}`')} AS `{name}`") for name in columns)
    )
    return wide_df.unpivot(list(by), columns, "column_name", metric_name)
