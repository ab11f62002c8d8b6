"""Near-duplicate detection for embeddings, using multi-pass sorted-neighborhood search over random projections.

In each pass a vector's key is the concatenation of the signs of 62 random projections. Similar vectors tend to share
a long key prefix, and so to be close in sorted order (Charikar, 2002). Each vector is compared with a bounded window
of its predecessors. When more vectors share a prefix than fit in a window, they are also compared in tiles of bounded
size, so recall does not depend on prefix skew. The verified pairs from all passes are merged into connected
components, whose links are then counted exactly, in tiles that return only counts.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    first,
    forall,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kerbline.llm.arrays import find_run_offsets
from kerbline.llm.components import connected_components
from kerbline.llm.corpus import deduplicate_by_id
from kerbline.llm.execution import Batches, checkpoint, map_batches, map_groups
from kerbline.llm.groups import Groups
from kerbline.llm.tiles import CHUNK_BYTES, assign_to_tiles, map_tiles, iter_tile_strips
from kerbline.operators.sampling import fingerprint

MIN_PASSES = 8

_KEY_BITS = 62
_WINDOWS_PER_BLOCK = 16
_VECTORS_PER_CHUNK = 4096
_COSINES_PER_BATCH = 250_000


def find_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    window: int = 128,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag per ``vec_id``.

    Two ``embedding`` values are linked if the search finds their cosine similarity, in double precision, to be at
    least ``threshold``. The number of passes is chosen to find a pair at the threshold with probability ``recall``.
    Identical vectors are deduplicated before the search. Link counts within a component are exact, regardless of its
    size and shape.

    A vector that is null, empty or zero, or has a null or non-finite element, has no links. Vectors of different
    lengths are never linked. Rows with a null id are dropped, and for duplicate ids the greatest vector is used.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "The threshold and the recall must lie between 0 and 1, and the window must not be empty"
        )
    rows = deduplicate_by_id(vectors, "vec_id", "embedding").select(
        col("vec_id").cast("long"), "embedding"
    )
    # Include the id in an invalid vector's fingerprint so that it never matches another vector.
    is_valid = _is_valid_vector(col("embedding"))
    rows = rows.withColumn("apart", when(~is_valid, col("vec_id")))
    rows = rows.withColumn("fingerprint", fingerprint(["embedding", "apart"]))
    by_fingerprint = rows.filter("apart IS NULL").groupBy("fingerprint")
    aggregates = (
        F.count("*").alias("size"),
        F.min("vec_id").alias("node"),
        first("embedding").alias("embedding"),
    )
    duplicate_groups = Groups.of(by_fingerprint.agg(*aggregates), "fingerprint")
    nodes = duplicate_groups.totals

    num_nodes = nodes.count()
    passes = compute_required_passes(num_nodes, threshold, window, recall)
    keys = map_batches(
        nodes,
        partial(_compute_sort_keys, passes, seed),
        "node long, pass int, dimensions int, key long",
    )
    keys = checkpoint(keys)
    window_edges = map_groups(
        _build_overlapping_blocks(
            nodes.select("node", "embedding"), _rank_nodes(keys), window
        ),
        ["block"],
        partial(_compare_windows, threshold, window),
        "node long, root long",
    )
    components = connected_components(window_edges)
    missed_edges = _find_skewed_prefix_links(
        _with_component_ids(nodes, components),
        keys,
        _prefix_bits(num_nodes, window),
        threshold,
        window,
    )
    if not missed_edges.isEmpty():
        components = connected_components(components.union(missed_edges))
    nodes = _with_core_flag(
        checkpoint(_with_component_ids(nodes, components)), threshold
    )
    groups_with_counts = replace(
        duplicate_groups, totals=checkpoint(_with_link_counts(nodes, threshold))
    )
    component_id = coalesce("component_id", "vec_id")
    return groups_with_counts.attach(rows, spread_by="vec_id", how="left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def compute_required_passes(
    count: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of passes needed for a pair at the threshold to share a prefix with probability ``recall``."""
    collision_probability = min(
        (1 - math.acos(threshold) / math.pi) ** _prefix_bits(count, window), 0.99
    )
    return max(
        MIN_PASSES, math.ceil(math.log(1 - recall) / math.log1p(-collision_probability))
    )


def _prefix_bits(count: int, window: int) -> int:
    """Return the prefix length at which at most ``window`` vectors share a prefix, assuming uniform keys."""
    return math.ceil(math.log2(max(count / window, 2)))


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, each scaled exactly by a power of two so products cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_sort_keys(passes: int, seed: int, batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimensions in np.unique(lengths):
            group = batch.filter(lengths == dimensions)
            matrix = _to_scaled_matrix(group["embedding"])
            for pass_index in range(passes):
                hyperplanes = np.random.default_rng([seed, pass_index]).standard_normal(
                    (dimensions, _KEY_BITS)
                )
                yield pa.record_batch(
                    {
                        "node": group["node"],
                        "pass": np.full(len(group), pass_index, np.int32),
                        "dimensions": np.full(len(group), dimensions, np.int32),
                        "key": (matrix @ hyperplanes > 0) @ (1 << np.arange(_KEY_BITS)),
                    }
                )


def _rank_nodes(keys: DataFrame) -> DataFrame:
    """Return each node's ``ranks`` in the global sort order of all passes. Only partition sizes are collected."""
    sorted_nodes = checkpoint(
        keys.orderBy("pass", "dimensions", "key", "node").select("node")
    )
    sizes = dict(sorted_nodes.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    first_rank = from_json(lit(str(list(offsets))), "array<long>")[spark_partition_id()]
    # The low 33 bits of this id are a row's position in its partition.
    rank = first_rank + monotonically_increasing_id() % 2**33
    return (
        sorted_nodes.select("node", rank.alias("rank"))
        .groupBy("node")
        .agg(collect_list("rank").alias("ranks"))
    )


def _build_overlapping_blocks(
    nodes: DataFrame, node_ranks: DataFrame, window: int
) -> DataFrame:
    """Assign vectors to blocks of consecutive ranks, each also including the last window of the previous block."""
    ranked_nodes = (
        nodes.join(node_ranks.hint("merge"), "node")
        .withColumn("rank", explode("ranks"))
        .drop("ranks")
    )
    block_size = window * _WINDOWS_PER_BLOCK
    return ranked_nodes.withColumn(
        "block",
        expr(
            f"explode(sequence(rank DIV {block_size}, (rank + {window}) DIV {block_size}))"
        ),
    )


def _compare_windows(threshold: float, window: int, block: pa.Table) -> pa.Table:
    """Map each non-root node to its ``root``, the smallest node connected to it within the block."""
    block = block.sort_by("rank").combine_chunks().to_batches()[0]
    pairs = [np.empty((2, 0), np.int64)]
    for run_start, run_end in pairwise(
        find_run_offsets(pc.list_value_length(block["embedding"]).to_numpy())
    ):
        matrix = _to_scaled_matrix(block["embedding"][run_start:run_end])
        norms = np.linalg.norm(matrix, axis=1)
        for start in range(0, len(matrix), window):
            left = slice(start, start + window)
            right = slice(max(start - window, 0), start + window)
            rows, columns = np.nonzero(
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                >= threshold
            )
            later = run_start + left.start + rows
            earlier = run_start + right.start + columns
            pairs.append(
                np.stack([later, earlier])[
                    :, (earlier < later) & (later - earlier <= window)
                ]
            )

    # A block that spans a pass boundary can contain the same node twice.
    nodes, node_indices = np.unique(block["node"].to_numpy(), return_inverse=True)
    roots = _union_sets(
        np.arange(len(nodes)), *node_indices[np.concatenate(pairs, axis=1)]
    )
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the given pairs and return the smallest member of each element's set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _vector_load() -> Column:
    """Return the bytes that a vector counts toward the size limit of a tile chunk."""
    return greatest(
        8 * size("embedding").cast("long"), lit(CHUNK_BYTES // _VECTORS_PER_CHUNK)
    ).alias("load")


def _iter_tile_links(
    threshold: float, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left and right row indices with a boolean matrix of linked pairs. Each pair is marked at most once."""
    sides = tiles["side"].to_numpy()
    for start, end in pairwise(find_run_offsets(tiles["tile"].to_numpy())):
        rows = np.arange(start, end)
        matrix = _to_scaled_matrix(tiles["embedding"][start:end])
        norms = np.linalg.norm(matrix, axis=1)
        for left, right in iter_tile_strips(sides[start:end], _COSINES_PER_BATCH):
            is_similar = (
                matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
                >= threshold
            )
            yield rows[left], rows[right], np.triu(
                is_similar, left.start - right.start + 1
            )


def _with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components.hint("merge"), "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))


def _find_skewed_prefix_links(
    nodes: DataFrame, keys: DataFrame, prefix_bits: int, threshold: float, window: int
) -> DataFrame:
    """Find links between components in prefix buckets that are too large for one window.

    Members of a bucket's largest component need not be compared with each other, so a tight cluster is cheap here.
    """
    bucket = xxhash64(
        "pass", "dimensions", shiftright("key", _KEY_BITS - prefix_bits)
    ).alias("bucket")
    labels = nodes.select("node", "component_id", _vector_load())
    bucketed = checkpoint(
        keys.select("node", bucket).join(labels.hint("merge"), "node")
    )
    component_stats = bucketed.groupBy("bucket", "component_id").agg(
        F.count("*").alias("size"), F.sum("load").alias("load")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(struct("load", "component_id"))["component_id"].alias("largest"),
        (F.sum("load") - F.max("load")).alias("active_load"),
        F.max("load").alias("passive_load"),
    )
    skewed_buckets = Groups.of(
        bucket_stats.filter(f"size > {window + 1} AND active_load > 0"), "bucket"
    )
    members = skewed_buckets.attach(bucketed, "node").withColumn(
        "active", expr("component_id != largest")
    )
    tiles = assign_to_tiles(members, "node", "component_id").join(
        nodes.select("node", "embedding").hint("merge"), "node"
    )
    return checkpoint(
        map_tiles(tiles, partial(_link_components, threshold), "node long, root long")
    )


def _link_components(threshold: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    components, component_indices = np.unique(
        tiles["component_id"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(components))
    for left, right, links in _iter_tile_links(threshold, tiles):
        rows, columns = np.unravel_index(np.flatnonzero(links), links.shape)
        roots = _union_sets(
            roots, component_indices[left[rows]], component_indices[right[columns]]
        )
    return pa.record_batch({"node": components, "root": components[roots]}).filter(
        components != components[roots]
    )


def _with_core_flag(nodes: DataFrame, threshold: float) -> DataFrame:
    """Flag vectors as ``in_core`` if they are so close to their component's centroid that any two are similar."""
    max_abs = array_max(
        transform("embedding", lambda value: F.abs(value.cast("double")))
    )
    scaled = (
        nodes.withColumn("scale", explode(array(max_abs)))
        .withColumn(
            "direction", transform("embedding", lambda value: value / col("scale"))
        )
        .drop("scale")
    )
    exploded = scaled.select(
        "component_id", posexplode("direction").alias("axis", "value")
    )
    axis_sums = exploded.groupBy("component_id", "axis").agg(
        F.sum("value").alias("value"), F.count("*").alias("size")
    )
    centroids = (
        axis_sums.filter("size > 1")
        .groupBy("component_id", "size")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )
    members = Groups.of(centroids, "component_id").attach(
        scaled.withColumnRenamed("size", "copies"), "node", "left"
    )

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    cosine = try_divide(
        dot("direction", "centre"),
        sqrt(dot("direction", "direction") * dot("centre", "centre")),
    )
    in_core = coalesce(cosine >= math.cos(math.acos(threshold) / 2) + 1e-9, lit(False))
    flagged = members.select(
        "node",
        "fingerprint",
        "copies",
        "component_id",
        "embedding",
        in_core.alias("in_core"),
    )
    return checkpoint(flagged)


def _with_link_counts(nodes: DataFrame, threshold: float) -> DataFrame:
    """Count each vector's links: its duplicates, the rest of its core, and all copies of its other neighbors.

    Two core vectors need no comparison. Every other pair in a component is compared in exactly one tile.
    """
    component_stats = (
        nodes.select("*", _vector_load())
        .groupBy("component_id")
        .agg(
            F.count("*").alias("size"),
            expr("sum(if(in_core, copies, 0)) AS core"),
            expr("sum(if(in_core, 0, load)) AS active_load"),
            expr("sum(if(in_core, load, 0)) AS passive_load"),
        )
    )
    members = Groups.of(component_stats, "component_id").attach(nodes, "node")
    candidates = members.filter("size > 1 AND active_load > 0")
    candidates = candidates.selectExpr(
        "*", "component_id AS bucket", "NOT in_core AS active"
    )
    tiles = assign_to_tiles(candidates, "node", "copies", "embedding")
    partial_counts = map_tiles(
        tiles, partial(_count_links, threshold), "node long, linked long"
    )
    link_counts = partial_counts.groupBy("node").agg(F.sum("linked").alias("linked"))

    n_links = "if(in_core, core, copies) - 1 + zeroifnull(linked) AS n_links"
    joined = members.join(link_counts.hint("merge"), "node", "left")
    return joined.selectExpr("fingerprint", "copies AS size", "component_id", n_links)


def _count_links(threshold: float, tiles: pa.RecordBatch) -> pa.RecordBatch:
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    for left, right, links in _iter_tile_links(threshold, tiles):
        link_counts[left] += np.einsum("ij,j->i", links, copies[right])
        link_counts[right] += np.einsum("ij,i->j", links, copies[left])
    return pa.record_batch({"node": tiles["node"], "linked": link_counts}).filter(
        link_counts > 0
    )
