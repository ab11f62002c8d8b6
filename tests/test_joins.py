"""Tests that side table joins return the same rows with any join strategy and spread skewed keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kerbline.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    lookup_join,
    salted_join,
)
from kerbline.session import session_settings
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def facts(spark):
    """Build a skewed fact table: a third of the rows are duplicates of one row, and a third have a null join key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 9000, 1, 40).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS fact"
    )


@pytest.fixture
def side(spark):
    return spark.range(400).selectExpr(
        "CASE WHEN id < 5 THEN 7 WHEN id > 5 THEN id END AS key", "string(id) AS detail"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, side, how):
    assert_same_rows(
        salted_join(facts, side, ["key"], how), facts.join(side, "key", how)
    )


def test_salted_join_spreads_hot_keys(facts, side):
    joined_df = salted_join(facts, side, ["key"], "left")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_side_table_is_broadcast_only_within_size_limit(spark, facts, side):
    size_bytes = Lookup.of(side, ["key"]).size_bytes
    for limit, is_shuffled in ((size_bytes, False), (size_bytes - 1, True)):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert (
                "SortMergeJoin" in get_physical_plan(lookup_join(facts, side, ["key"]))
            ) == is_shuffled


def test_lookup_size_uses_uncompressed_string_size(spark):
    strings_df = spark.range(10).selectExpr(
        "id", "repeat('x', 100000) AS plain", "array(repeat('x', 100000)) AS nested"
    )
    assert Lookup.of(strings_df, ["id"]).size_bytes > 2_000_000
