"""Test embedding similarity search against brute-force cosine similarity over all pairs."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kerbline.llm import jobs, jobs_sql
from kerbline.llm.similar_vectors import find_similar_vectors, compute_required_passes
from tests.comparison import run_sql
from tests.llm.corpora import collect_by_id, with_conflicting_columns


def make_embedding_table(vectors):
    return pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": list(vectors.astype(np.float32)),
        }
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_randomly(rng, vectors, cosine):
    """Return unit vectors rotated in random directions, each with the given cosine similarity to its original."""
    vectors, noise = normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(0)
    originals = rng.standard_normal((3000, 64))
    vectors = np.vstack(
        [
            originals,
            rotate_randomly(rng, originals[:2000], 0.9001),
            rotate_randomly(rng, originals[2000:], 0.8999),
        ]
    )
    actual = collect_by_id(
        find_similar_vectors(
            spark.createDataFrame(make_embedding_table(vectors)), window=32
        ),
        "vec_id",
    )
    is_linked = [
        actual[3000 + vec_id]["component_id"] == vec_id for vec_id in range(3000)
    ]
    assert np.mean(is_linked[:2000]) > 0.99 and not any(is_linked[2000:])
    assert sum(row["n_links"] for row in actual.values()) == 2 * sum(is_linked)


def test_duplicates_clusters_and_chains_match_reference_sql(spark, data_dir):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((3, 1, 32))
    chain = [rng.standard_normal((1, 32))]
    for _ in range(10):
        chain.append(rotate_randomly(rng, chain[-1], 0.93))
    groups = [
        np.repeat(centres[0], 150, axis=0),
        rotate_randomly(rng, np.repeat(centres[0], 20, axis=0), 0.92),
        rotate_randomly(rng, np.repeat(centres[1], 100, axis=0), 0.95),
        centres[2] * [[1], [2], [1e-20], [1e20], [-1]],
        *chain,
        rng.standard_normal((300, 32)),
    ]
    pq.write_table(
        make_embedding_table(rng.permutation(np.vstack(groups))),
        f"{data_dir}/embeddings.parquet",
    )
    expected = collect_by_id(
        run_sql(jobs_sql.NEAR_DUPLICATE_EMBEDDINGS, data_dir), "vec_id"
    )
    assert (
        collect_by_id(jobs.near_duplicate_embeddings(spark, data_dir), "vec_id")
        == expected
    )


def test_finds_all_links_in_tight_cluster_much_larger_than_window(spark):
    rng = np.random.default_rng(2)
    cluster = rotate_randomly(
        rng, np.repeat(rng.standard_normal((1, 32)), 1500, axis=0), 0.99
    )
    result_df = find_similar_vectors(
        spark.createDataFrame(make_embedding_table(cluster)), window=8
    )
    assert result_df.select("n_links", "component_id").distinct().collect() == [
        (1499, 0)
    ]


def brute_force_link_counts(vectors):
    unit_vectors = normalize(vectors.astype(np.float32).astype(np.float64))
    return ((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1).tolist()


def collect_link_counts(spark, vectors, **options):
    rows_by_id = collect_by_id(
        find_similar_vectors(
            spark.createDataFrame(make_embedding_table(vectors)), **options
        ),
        "vec_id",
    )
    return [rows_by_id[vec_id]["n_links"] for vec_id in range(len(vectors))]


def test_finds_all_links_in_loose_and_bridged_clusters_larger_than_window(spark):
    rng = np.random.default_rng(3)
    loose_centre, partly_linked_centre, centre_a = normalize(
        rng.standard_normal((3, 1, 64))
    )
    centre_b = rotate_randomly(rng, centre_a, 0.85)
    cluster_specs = [
        (loose_centre, 5000, 0.97),
        (partly_linked_centre, 500, 0.95),
        (centre_a, 1000, 0.9999),
        (centre_b, 1000, 0.9999),
    ]
    clusters = [
        rotate_randomly(rng, np.repeat(centre, size, axis=0), cosine)
        for centre, size, cosine in cluster_specs
    ]
    vectors = np.vstack(
        [*clusters, centre_a + centre_b, clusters[0][:10], loose_centre]
    )
    actual = collect_link_counts(spark, vectors)
    expected = brute_force_link_counts(vectors)
    assert sum(actual) == sum(expected)
    assert actual == expected


def test_finds_similar_pairs_in_dense_region_of_unlinked_vectors(spark):
    rng = np.random.default_rng(4)
    cluster = rotate_randomly(
        rng, np.repeat(rng.standard_normal((1, 256)), 4000, axis=0), 0.92
    )
    centre = normalize(cluster.mean(axis=0))
    projections = (cluster[:1000] @ centre)[:, None] * centre
    residuals = cluster[:1000] - projections
    neighbours = projections + rotate_randomly(rng, residuals, 0.42) * np.linalg.norm(
        residuals, axis=1, keepdims=True
    )
    vectors = np.vstack([cluster, neighbours, rng.standard_normal((3000, 256))])
    actual = collect_link_counts(spark, vectors, window=16)
    expected = brute_force_link_counts(vectors)
    assert sum(expected) > 1500 and np.less_equal(actual, expected).all()
    assert sum(actual) >= 0.995 * sum(expected)


def test_required_passes_increase_with_vector_count():
    empty_passes, small_passes, large_passes = (
        compute_required_passes(count, 0.9, 128, 0.999) for count in (0, 10**5, 10**8)
    )
    assert empty_passes < small_passes < large_passes


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_embeddings * 2, 100),
        *[
            (1, [1e200, 0.0]),
            (2, [1e-200, -0.0]),
            (2, [1e-200, -0.0]),
            (None, [1.0, 0.0]),
        ],
        *[
            (3, [1.0, 0.1]),
            (3, [-1.0, 0.1]),
            (3, None),
            (4, [1.0, 0.0, 0.0]),
            (5, [2.0]),
        ],
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(100, 112))]
    linked = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert sorted(find_similar_vectors(vectors_df).collect()) == linked + singletons


def test_empty_input(spark):
    assert find_similar_vectors(
        spark.createDataFrame([], "vec_id long, embedding array<float>")
    ).isEmpty()
