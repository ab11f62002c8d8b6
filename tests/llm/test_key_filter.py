"""Tests for the Bloom filter, built in buckets from a column of scalar keys or key arrays."""

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import key_filter
from kerbline.llm.arrays import to_list_array, mix64
from kerbline.llm.key_filter import KeyFilter


@pytest.mark.parametrize("in_lists", [False, True])
def test_has_no_false_negatives_and_few_false_positives(spark, monkeypatch, in_lists):
    monkeypatch.setattr(key_filter, "KEYS_PER_BUCKET", 3000)
    keys = np.append(mix64(np.arange(20_000)), [-1, -(2**63), 2**63 - 1])
    absent_keys = mix64(np.arange(20_000, 40_000))
    column = (
        to_list_array(keys, np.array([0, 0, 7, 9000, len(keys)])) if in_lists else keys
    )

    bloom_filter = KeyFilter.of(
        spark.createDataFrame(pa.table({"key": column})).repartition(3), len(keys)
    )
    assert bloom_filter.passes(keys).all()
    assert bloom_filter.passes(absent_keys).mean() < 0.03


def test_empty_filter_rejects_all_keys(spark):
    assert (
        not KeyFilter.of(spark.range(0).toDF("key"), 0)
        .passes(mix64(np.arange(1000)))
        .any()
    )
