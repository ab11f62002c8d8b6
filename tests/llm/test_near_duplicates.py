"""Test SetSketch, and check near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import jobs, jobs_sql, near_duplicates
from kerbline.llm.arrays import lengths_to_offsets, mix64
from kerbline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from kerbline.llm.set_sketch import JointLikelihood, merge_sketches, build_sketches
from kerbline.llm.tiles import MEMBERS_PER_CHUNK
from tests.comparison import run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    folded_words,
    generate_text,
    find_connected_components,
    words,
)


def compute_sketches(*sets, registers=200):
    return build_sketches(
        mix64(np.concatenate(sets)),
        lengths_to_offsets([len(elements) for elements in sets]),
        registers,
    )


def brute_force_near_duplicates(texts):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = folded_words(text)
        shingles[doc_id] = {
            hash(tuple(tokens[i : i + 5]))
            for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return {
        doc_id: {
            "n_shingles": len(shingles[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(tokens)), num_edits):
        edited[i] = generate_text(rng, 1)
    return edited


def test_merged_sketches_equal_sketch_of_union():
    left, right, union, empty = compute_sketches(
        np.arange(600), np.arange(400, 90_000), np.arange(90_000), np.arange(0)
    )
    assert np.array_equal(merge_sketches(left, right), union)
    assert np.array_equal(merge_sketches(left, empty), left)


@pytest.mark.parametrize(
    ("one_size", "other_size", "shared"),
    [(700, 700, 600), (300, 900, 200), (500, 500, 0)],
)
def test_joint_likelihood_estimates_jaccard_similarity(one_size, other_size, shared):
    starts = range(0, 500_000, 5000)
    left = compute_sketches(*(start + np.arange(one_size) for start in starts))
    right = compute_sketches(
        *(start + one_size - shared + np.arange(other_size) for start in starts)
    )
    likelihood = JointLikelihood(
        left, right, np.full(100, one_size), np.full(100, other_size)
    )
    similarity = shared / (one_size + other_size - shared)
    assert likelihood.estimate().mean() == pytest.approx(similarity, abs=0.01)
    assert set(likelihood.may_reach(0.75, 4.5)) == {similarity >= 0.75}


def test_matches_brute_force_on_clusters_chains_and_shared_passages(spark):
    rng = random.Random(11)
    original = words(rng, 80)
    passage = words(rng, 70)
    chain = [words(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    borderline = words(rng, 45)
    documents = [
        *(
            apply_random_edits(rng, original, rng.choice([0, 1, 1, 1, 2, 3, 4]))
            for _ in range(1200)
        ),
        *(passage + words(rng, rng.randint(8, 30)) for _ in range(300)),
        *chain,
        *(borderline[:34], borderline[:44], borderline[11:]),
        *(["Two", "words"], ["two\n", "WORDS"], ["words", "two"], ["É"], ["é"]),
        *(words(rng, rng.randrange(60)) for _ in range(50)),
    ]
    texts = dict(
        zip(rng.sample(range(10**6), len(documents)), map(" ".join, documents))
    )
    assert collect_by_id(
        find_near_duplicates(make_corpus(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(12)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 40)}" for _ in range(4000)]
    tile_row_counts = []
    original_map_tiles = near_duplicates.map_tiles

    def spy_map_tiles(df, *args):
        tile_row_counts.append(df.count())
        return original_map_tiles(df, *args)

    monkeypatch.setattr(near_duplicates, "map_tiles", spy_map_tiles)
    result_df = find_near_duplicates(
        make_corpus(spark, [*texts, f"{texts[7]} and more"])
    )
    assert result_df.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (4000, 7)
    ]
    # Each document is compared with its hub. Beyond that, the shared passage's bucket in each LSH band
    # is searched only if it is not oversized.
    assert (
        sum(tile_row_counts) < len(texts) + SimilarityConfig().bands * MEMBERS_PER_CHUNK
    )


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = collect_by_id(run_sql(jobs_sql.NEAR_DUPLICATE_DOCUMENTS, sample_dir))
    assert not all(row["kept"] for row in expected.values())
    assert collect_by_id(jobs.near_duplicate_documents(spark, sample_dir)) == expected


def test_edge_case_rows(odd_docs):
    assert collect_by_id(find_near_duplicates(odd_docs)) == brute_force_near_duplicates(
        EDGE_CASE_TEXTS
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
