"""Tests for the operators' building blocks: salted groups, tiles and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import count, spark_partition_id

from kerbline.llm.components import connected_components
from kerbline.llm.corpus import select_texts, exclude_documents
from kerbline.llm.groups import Groups
from kerbline.llm.tiles import CHUNK_BYTES, assign_to_tiles, map_tiles, iter_tile_pairs
from kerbline.llm.words import split_lowercase_words
from kerbline.session import session_settings
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, find_connected_components


@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0aZÉ😀")))
def test_split_lowercase_words_matches_regex_reference(texts):
    words = split_lowercase_words(pa.array(["not in the slice", *texts])[1:])
    decoded_words = words.spellings.take(words.codes).cast(pa.binary()).to_pylist()
    actual = [
        decoded_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [corpora.folded_words(text) for text in texts]


def test_select_texts_normalizes_edge_case_rows(odd_docs):
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(select_texts(odd_docs)).items()
    } == EDGE_CASE_TEXTS


def test_exclude_documents_preserves_all_columns(spark, odd_docs):
    filtered_df = exclude_documents(
        odd_docs, spark.createDataFrame([(4,), (4,), (77,)], "doc_id long")
    )
    assert filtered_df.columns == odd_docs.columns
    assert collect_by_id(filtered_df).keys() == EDGE_CASE_TEXTS.keys() - {4}


def test_skewed_group_is_salted_across_partitions(spark):
    members = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    groups = Groups.of(members.groupBy("key").agg(count("*").alias("size")), "key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = (
            groups.attach(members, spread_by="id")
            .select("size", spark_partition_id())
            .collect()
        )
    assert Counter(size for size, _ in joined) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(partition_id for _, partition_id in joined).values()) < 8000


def test_tiles_yield_each_pair_with_an_active_member_exactly_once(spark):
    # The buckets cover three cases: a single chunk, multiple chunks, and only active chunks.
    loads = {0: (1, 1), 1: (3 * CHUNK_BYTES, 4 * CHUNK_BYTES), 2: (5 * CHUNK_BYTES, 0)}
    rows = [
        (member, member % 3, member % 3 == 2 or member % 4 == 0, *loads[member % 3])
        for member in range(150)
    ]
    members = spark.createDataFrame(
        rows,
        "id long, bucket long, active boolean, active_load long, passive_load long",
    )

    def generate_pairs(tiles):
        ids = tiles["id"].to_numpy()
        pairs = np.concatenate(
            [
                np.sort([ids[left], ids[right]], axis=0)
                for left, right in iter_tile_pairs(tiles)
            ],
            axis=1,
        )
        return pa.record_batch(list(pairs), ["one", "other"])

    pairs_df = map_tiles(
        assign_to_tiles(members, "id"), generate_pairs, "one long, other long"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = sorted(pairs_df.collect())
    assert actual == [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and (a[2] or b[2])
    ]


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    edges = [
        *zip(range(60), range(1, 60)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2999, leaf) for leaf in range(2000, 2999)),
        *((rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)),
        (5000, 5000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if component_id < node
    )
