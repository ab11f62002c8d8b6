"""Tests for ranking and row numbering across partitions."""

import random

from kerbline.operators.ranking import rank_most_frequent, top_n_by_key, with_row_number
from kerbline.session import session_settings


def test_ties_are_broken_by_key_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(value,) for value in ("c", "c", None, "b", "a")], "value string"
    )
    assert sorted(rank_most_frequent(df, "value", "n", 3).collect()) == [
        (1, "c", 2),
        (2, "a", 1),
        (3, "b", 1),
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    rows = [
        (group, value)
        for group, size in (("a", 2000), ("b", 1), ("c", 300))
        for value in range(size)
    ]
    random.Random(0).shuffle(rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_row_number(
            spark.createDataFrame(rows, "kind string, value int"),
            ["value"],
            "no",
            ["kind"],
        )
    assert sorted(numbered_df.collect()) == sorted(
        (group, value, value) for group, value in rows
    )


def test_top_n_is_exact_when_first_sort_key_is_skewed(spark):
    df = spark.range(300_000).selectExpr("if(id % 100000 = 0, 2, 1) AS day", "id")
    top_ids = {row.id for row in top_n_by_key(df, ["day", "id"], 1000).collect()}
    assert top_ids == {0, 100_000, 200_000, *range(300_000 - 997, 300_000)}


def test_top_n_is_complete_when_every_key_is_sampled(spark):
    df = spark.range(500_000).filter("xxhash64(id) % 100 = 0")
    assert (
        sorted(top_n_by_key(df, ["id"], 3000).collect()) == sorted(df.collect())[-3000:]
    )
