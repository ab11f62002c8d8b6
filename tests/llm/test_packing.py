"""Test that packed sequences contain every token exactly once and that bin packing wastes little capacity."""

import math
import zlib
from itertools import combinations, permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from kerbline.llm.bin_packing import best_fit_decreasing, improve_by_swaps
from kerbline.llm.jobs import pack_documents, packing_plan
from kerbline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from kerbline.llm.tokenizing import default_tokenizer_file
from tests.llm.corpora import collect_by_id, make_corpus


def assert_valid_plan(plan_df, tokens_by_doc):
    """Validate every piece against its document's tokens and return the number of sequences."""
    rows = sorted(plan_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    expected = [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in (
            (doc_id, np.array([*ids, 0], "<u4"))
            for doc_id, ids in tokens_by_doc.items()
        )
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == sorted(expected)
    sequence_lengths = {}
    for row in rows:
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= 2048
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("lengths", "capacity", "fewest"),
    [([4, 4, 3, 3, 3, 3], 10, 2), ([51, 27, 26, 23, 23] * 6, 100, 9)],
)
def test_swaps_use_fewer_bins_than_best_fit(lengths, capacity, fewest):
    initial_bin_ids = best_fit_decreasing(np.array(lengths), capacity)
    assert (
        fewest
        <= len(set(improve_by_swaps(np.array(lengths), initial_bin_ids, capacity)))
        < len(set(initial_bin_ids))
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=14))
def test_swap_search_stops_at_local_optimum(lengths):
    bin_ids = improve_by_swaps(np.array(lengths), np.arange(len(lengths)), 30)
    bins = [
        [length for length, bin_id in zip(lengths, bin_ids) if bin_id == i]
        for i in range(max(bin_ids) + 1)
    ]
    assert all(0 < sum(items) <= 30 for items in bins)
    for bin_a, bin_b in permutations([items for items in bins if sum(items) < 30], 2):
        for size_out in (
            sum(subset) for count in range(3) for subset in combinations(bin_a, count)
        ):
            for loads in (
                (sum(bin_a) + size_in - size_out, sum(bin_b) - size_in + size_out)
                for size_in in bin_b
            ):
                assert (
                    max(loads) > 30
                    or loads[0] ** 2 + loads[1] ** 2
                    <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )


def test_packing_round_trips_documents_regardless_of_partitioning(spark, encode):
    texts = [" ".join(["cat"] * size + ["dog"] * (size % 3)) for size in range(60)]
    pieces_df = split_into_pieces(
        make_corpus(spark, texts),
        default_tokenizer_file(),
        end_id=7,
        sequence_length=16,
    )
    packed_df = pack_pieces(pieces_df, sequence_length=16, pieces_per_group=40)
    repacked_df = pack_pieces(
        pieces_df.coalesce(1), sequence_length=16, pieces_per_group=40
    )
    assert sorted(packed_df.collect()) == sorted(repacked_df.collect())

    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    restored = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        sequence = sequences[row.sequence_id]
        assert (row.doc_id, row.offset) in zip(
            sequence["doc_ids"], sequence["offsets"]
        ) and sequence["length"] <= 16
        restored[row.doc_id] += np.frombuffer(sequence["ids"], "<u4")[row.offset :][
            : row.length
        ].tolist()
    assert restored == [[*encode(text), 7] for text in texts]

    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(pieces_df, sequence_length=15)


def test_groups_do_not_leave_partially_filled_sequences(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "1L AS length"
    )
    packed_df = pack_pieces(pieces_df, sequence_length=40, pieces_per_group=150)
    assert (
        packed_df.groupBy("sequence_id")
        .agg(count_distinct("offset"))
        .drop("sequence_id")
        .collect()
        == [(40,)] * 50
    )


def test_sample_documents_pack_within_one_sequence_of_lower_bound(
    spark, sample_dir, encode
):
    documents = collect_by_id(pq.read_table(f"{sample_dir}/documents.parquet"))
    tokens_by_doc = {doc_id: encode(row["text"]) for doc_id, row in documents.items()}
    lower_bound = math.ceil(sum(len(ids) + 1 for ids in tokens_by_doc.values()) / 2048)
    assert (
        assert_valid_plan(pack_documents(spark, sample_dir), tokens_by_doc)
        <= lower_bound + 1
    )


def test_edge_case_rows(odd_docs, odd_tokens):
    assert_valid_plan(packing_plan(odd_docs), odd_tokens)


def test_empty_input(no_docs):
    assert packing_plan(no_docs).isEmpty()
