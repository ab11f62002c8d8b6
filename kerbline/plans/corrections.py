"""Manually maintained address corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbline.operators.joins import lookup_join


def with_corrected_address(
    df: DataFrame, corrections: DataFrame, applies_to: str, join_key: str
) -> DataFrame:
    """Add ``fixed_address`` by left-joining the ``applies_to`` corrections whose match text equals ``join_key``."""
    applicable = corrections.filter(col("applies_to") == applies_to)
    return lookup_join(
        df,
        applicable.select(col("match_text").alias(join_key), "fixed_address"),
        [join_key],
        "left",
    )
