"""Check that samples and splits are deterministic and unbiased, even when a third of the rows are identical."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id
from kerbline.operators.copies import count_duplicates, expand_duplicates
from kerbline.operators.sampling import (
    fingerprint,
    split_holdout,
    sample_exact,
    sample_fraction,
    deterministic_uniform,
)
from kerbline.plans import events, quality
from kerbline.sources.tables import read_tickets
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS value", "id % 3 AS kind"
    )


def test_sample_exact_includes_duplicates_proportionally(rows):
    sample = sample_exact(rows, 3000).collect()
    assert len(sample) == 3000
    assert all(
        abs(count - 1000) < 150
        for count in Counter(row.kind for row in sample).values()
    )
    assert not Counter(sample) - Counter(rows.collect())


def test_sample_exact_depends_on_seed_but_not_row_order(rows):
    sample = sample_exact(rows, 500)
    assert_same_rows(
        sample,
        sample_exact(rows.repartition(5).sortWithinPartitions(desc("value")), 500),
    )
    assert sample.exceptAll(sample_exact(rows, 500, seed=1)).count() > 200


def test_sample_exact_returns_requested_size_when_random_values_are_skewed(spark):
    skewed_df = spark.range(20_000).filter(
        deterministic_uniform(42, fingerprint(["id"])) < 0.8
    )
    assert sample_exact(skewed_df, 100).count() == 100


@pytest.mark.parametrize("fraction", [0.05, 0.7])
def test_sample_fraction_is_unbiased_by_duplicate_count_and_row_order(spark, fraction):
    duplicate_count_expr = (
        "element_at(array(1, 4, 5, 50, 10000), int(id DIV 10000) + 1)"
    )
    df = spark.range(50_000).selectExpr(
        f"id DIV {duplicate_count_expr} AS value", "id DIV 10000 AS kind"
    )
    sample = sample_fraction(df, fraction)
    assert_same_rows(sample, sample_fraction(df.repartition(3), fraction))
    sample_counts = Counter(row.kind for row in sample.collect())
    assert all(
        abs(sample_counts[kind] - 10_000 * fraction) < 4 * math.sqrt(10_000 * fraction)
        for kind in range(5)
    )


def test_split_holdout_splits_duplicates_proportionally(rows):
    split_df = expand_duplicates(split_holdout(count_duplicates(rows), 0.2))
    assert_same_rows(split_df.drop("held_out"), rows)
    holdout_counts = Counter(row.kind for row in split_df.filter("held_out").collect())
    assert all(abs(holdout_counts[kind] - 2000) < 200 for kind in range(3))


def test_expand_duplicates_spreads_hot_key_across_partitions(spark):
    counts_df = spark.createDataFrame(
        [("hot", 1005), ("edge", 10), ("cold", 1)], "value string, copies long"
    )
    rows = (
        expand_duplicates(counts_df, "no", chunk_size=10)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row.value for row in rows) == {"hot": 1005, "edge": 10, "cold": 1}
    assert sorted(row.no for row in rows if row.value == "hot") == list(range(1, 1006))
    assert len({row.task for row in rows if row.value == "hot"}) > 1


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    fingerprints = spark.createDataFrame(rows * 2, "x string, y string").select(
        fingerprint(["x", "y"])
    )
    assert fingerprints.distinct().count() == len(rows)


def test_ticket_sample_is_subset_of_source_table(spark, awkward_dir):
    tickets = read_tickets(spark, awkward_dir)
    sample = quality.sample_tickets_exact(spark, awkward_dir, size=700).collect()
    assert len(sample) == 700
    assert not Counter(sample) - Counter(tickets.collect())
    assert_same_rows(quality.sample_tickets_exact(spark, awkward_dir), tickets)


def test_build_permitted_events_writes_sample_to_output_dir(
    spark, awkward_dir, out_dir
):
    located_events = events.build_permitted_events(
        spark, awkward_dir, out_dir, sample_size=5
    ).collect()
    sample = spark.read.parquet(f"{out_dir}/{events.EVENT_SAMPLE}").collect()
    assert len(sample) == 5 < len(located_events)
    assert not Counter(sample) - Counter(located_events)
