"""Near-duplicate detection using LSH over SetSketch registers, a likelihood filter and exact verification.

1. Documents with identical shingle sets are deduplicated first, so exact duplicates add no cost to later stages.
2. Sketches are split into LSH bands; two documents that match in a band share a bucket and form a candidate pair.
3. Each candidate is compared with its hub, the most central document in its buckets. This links most of a large
   near-duplicate cluster with one comparison per document.
4. Buckets that still contain documents from different hubs are searched exhaustively, tile by tile, so no link is
   missed. Oversized buckets, such as those caused by a shared passage, are first pruned of documents with too many
   unique shingles to match any other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    take_ragged,
)
from kerbline.llm.components import connected_components
from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import (
    Batches,
    checkpoint,
    checkpoint_and_coalesce,
    map_batches,
)
from kerbline.llm.groups import Groups
from kerbline.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, build_sketches
from kerbline.llm.tiles import (
    MEMBERS_PER_CHUNK,
    assign_to_tiles,
    load,
    map_tiles,
    iter_tile_pairs,
)
from kerbline.llm.words import split_lowercase_words, hash_strings, chunk_text_batches
from kerbline.operators.joins import lookup_join

_SKETCH_SCHEMA = "doc_id long, n_shingles long, text_bytes long, fingerprint binary, registers binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. LSH misses a pair at the threshold with probability
    ``(1 - threshold ** band_registers) ** bands`` (2 in 100,000 by default), and more similar pairs far less often.
    A candidate pair is verified unless its estimated similarity is ``deviations`` standard deviations below the
    threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 5
    deviations: float = 4.5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes at least 1"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    def reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether ``intersection_size / union_size`` meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Text is split into words on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text
    shorter than one shingle counts as a single shingle; a text with no words has no shingles, matches nothing and is
    kept. Every link is verified on the full shingle sets. Input documents follow the conventions in `kerbline.llm`.
    """
    texts = select_texts(docs)
    sketches = checkpoint(
        map_batches(texts, partial(_sketch_texts, similarity), _SKETCH_SCHEMA)
    )
    duplicate_groups = _group_exact_duplicates(sketches)
    representatives = duplicate_groups.totals.select(
        col("original").alias("doc_id"), "n_shingles", "load", "registers"
    )

    candidates = _find_bucket_members(representatives, similarity)
    candidate_texts = _checkpoint_candidates(
        lookup_join(texts, candidates.select("doc_id").distinct(), ["doc_id"], "semi")
    )

    def find_verified_links(tiles: DataFrame) -> DataFrame:
        with_texts = tiles.join(candidate_texts.hint("merge"), "doc_id")
        return map_tiles(
            with_texts, partial(_verify_tiles, similarity), "label long, linked long"
        )

    hub_links = _checkpoint_candidates(
        find_verified_links(_build_hub_tiles(candidates))
    )
    unresolved_tiles = _build_unresolved_tiles(
        candidates, hub_links, candidate_texts, similarity
    )
    filtered_tiles = map_tiles(
        unresolved_tiles.join(representatives.drop("load").hint("merge"), "doc_id"),
        partial(_prefilter_tiles, similarity),
        "tile long, side int, doc_id long, label long, band int",
    )
    components = connected_components(
        hub_links.union(find_verified_links(filtered_tiles))
    ).withColumnRenamed("node", "original")

    group_components = duplicate_groups.totals.select(
        "fingerprint", "size", "original"
    ).join(components.hint("merge"), "original", "left")
    members = replace(
        duplicate_groups, totals=_checkpoint_candidates(group_components)
    ).attach(sketches, spread_by="doc_id", how="left")
    component_id = coalesce("component_id", "original", "doc_id")
    return members.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array and its offsets."""
    words = split_lowercase_words(texts)
    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.int64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        words.spellings
    )[words.codes]
    shingles = np.zeros(padded_offsets[-1], np.int64)
    for shift in range(shingle_words):
        shingles = mix64(shingles + padded_hashes[shift : shift + len(shingles)])

    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingles = shingles[concat_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[find_run_offsets(shingles)] = is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _checkpoint_candidates(rows: DataFrame) -> DataFrame:
    """Checkpoint and coalesce an intermediate candidate set, which is often small."""
    return checkpoint_and_coalesce(rows)[0]


def _sketch_texts(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        shingles, offsets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        registers = build_sketches(shingles, offsets, similarity.registers)
        # Empty shingle sets must not match each other, so fingerprint them by document id.
        fingerprints = [
            xxh3_128_digest(shingles[start:stop].tobytes() or f"empty {doc_id}")
            for doc_id, (start, stop) in zip(
                chunk["doc_id"].to_pylist(), pairwise(offsets)
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "text_bytes": np.diff(get_bytes_and_offsets(chunk["text"])[1]),
                "fingerprint": fingerprints,
                "registers": to_binary_array(
                    registers, np.arange(len(chunk) + 1) * similarity.registers
                ),
            }
        )


def _group_exact_duplicates(sketches: DataFrame) -> Groups:
    by_fingerprint = sketches.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "registers"
    )
    totals = by_fingerprint.agg(
        count("*").alias("size"),
        F.min("doc_id").alias("original"),
        load(F.max("text_bytes")).alias("load"),
    )
    return Groups.of(totals, "fingerprint")


def _find_bucket_members(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of non-singleton LSH buckets with their ``centrality`` (collision count over all bands)."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    band_starts = range(1, similarity.bands * band_bytes + 1, band_bytes)
    bucket_keys = [
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in band_starts
    ]
    banded = representatives.select(
        "doc_id", "load", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = Groups.of(
        banded.groupBy("bucket").agg(count("*").alias("size")).where("size > 1"),
        "bucket",
    )
    centrality = F.sum(col("size") - 1).over(Window.partitionBy("doc_id"))
    return _checkpoint_candidates(
        buckets.attach(banded, spread_by="doc_id")
        .withColumn("centrality", centrality)
        .drop("size")
    )


def _build_hub_tiles(candidates: DataFrame) -> DataFrame:
    """Build tiles that pair each document only with its hub, the most central document across its buckets."""
    hub_priority = struct(
        "centrality", bitwise_not("doc_id").alias("seniority"), "doc_id"
    )
    bucket_leaders = candidates.groupBy("bucket").agg(
        count("*").alias("size"), F.max(hub_priority).alias("leader")
    )
    with_leaders = Groups.of(bucket_leaders, "bucket").attach(
        candidates, spread_by="doc_id"
    )
    spokes = (
        with_leaders.groupBy("doc_id", "load")
        .agg(F.max("leader")["doc_id"].alias("bucket"))
        .where("bucket != doc_id")
    )
    spokes = _checkpoint_candidates(spokes)

    # Only the hub is replicated across its tiles, so tiles can be kept small to reduce task skew.
    aggregations = (
        count("*").alias("size"),
        lit(1).alias("active_load"),
        (8 * F.sum("load")).alias("passive_load"),
    )
    hubs = Groups.of(spokes.groupBy("bucket").agg(*aggregations), "bucket")
    members = hubs.attach(spokes.drop("load"), spread_by="doc_id")
    members = members.unionByName(hubs.totals.withColumn("doc_id", col("bucket")))
    tile_columns = {
        "active": col("doc_id") == col("bucket"),
        "label": col("doc_id"),
        "band": lit(0),
    }
    return assign_to_tiles(members.withColumns(tile_columns), "doc_id", "label", "band")


def _build_unresolved_tiles(
    candidates: DataFrame,
    hub_links: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles for the pairs in each bucket not linked through a hub. Documents sharing a ``label`` are connected."""
    labelled = candidates.join(
        hub_links.withColumnRenamed("linked", "doc_id").hint("merge"), "doc_id", "left"
    )
    labelled = _checkpoint_candidates(
        labelled.withColumn("label", coalesce("label", "doc_id"))
    )
    buckets = _find_unresolved_buckets(labelled)

    if buckets.largest > MEMBERS_PER_CHUNK:
        is_oversized = (col("size") > MEMBERS_PER_CHUNK).alias("crowded")
        members = _checkpoint_candidates(
            buckets.attach(labelled, spread_by="doc_id").select(
                *labelled.columns, is_oversized
            )
        )
        oversized_bucket_texts = texts.join(
            members.where("crowded").select("doc_id").distinct().hint("merge"), "doc_id"
        )
        isolated_docs = _find_isolated_documents(
            oversized_bucket_texts, similarity
        ).withColumn("crowded", lit(True))
        labelled = _checkpoint_candidates(
            members.join(isolated_docs.hint("merge"), ["doc_id", "crowded"], "anti")
        )
        buckets = _find_unresolved_buckets(labelled)

    members = buckets.attach(labelled, spread_by="doc_id")
    return assign_to_tiles(
        members.withColumn("active", expr("label != largest_party")),
        "doc_id",
        "label",
        "band",
    )


def _find_unresolved_buckets(labelled: DataFrame) -> Groups:
    """Return the buckets that contain more than one label.

    ``largest_party`` is the label with the highest load; its documents need not be compared with each other.
    """
    label_totals = labelled.groupBy("bucket", "label").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    totals = label_totals.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        F.max(struct("load", "label"))["label"].alias("largest_party"),
        (F.sum("load") - F.max("load")).alias("active_load"),
        F.max("load").alias("passive_load"),
    )
    return Groups.of(totals.where("active_load > 0"), "bucket")


def _find_isolated_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the documents with too many unique shingles to reach the threshold with any other input document."""
    shingles = map_batches(
        texts,
        partial(_emit_shingles, similarity),
        "doc_id long, size long, shingle long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.where("holders = 1").groupBy("doc_id", "size").count()
    )
    return unique_counts.where(
        expr("(size - count) / size") < similarity.threshold
    ).select("doc_id")


def _emit_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        shingles, offsets = build_shingle_sets(chunk["text"], similarity.shingle_words)
        doc_indices = offsets_to_parent_indices(offsets)
        sizes = np.diff(offsets)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "size": sizes[doc_indices],
                "shingle": shingles,
            }
        )


def _iter_candidate_pairs(
    similarity: SimilarityConfig,
    tiles: pa.RecordBatch,
    registers: np.ndarray,
    sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the unconnected pairs that pass the sketch filters, each only in its first matching band."""
    labels = tiles["label"].to_numpy()
    bands = tiles["band"].to_numpy()
    stddev = math.sqrt(
        similarity.registers * similarity.threshold * (1 - similarity.threshold)
    )
    min_equal_registers = similarity.registers * similarity.threshold - (
        similarity.deviations + 1
    ) * (stddev + 1)
    for left, right in iter_tile_pairs(tiles):
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_eligible = (labels[left] != labels[right]) & similarity.reached(
            min_sizes, max_sizes
        )
        left = left[is_eligible]
        right = right[is_eligible]

        register_matches = registers[left] == registers[right]
        has_enough_matches = (
            np.bitwise_count(np.packbits(register_matches, axis=1)).sum(axis=1)
            >= min_equal_registers
        )
        left = left[has_enough_matches]
        right = right[has_enough_matches]
        band_matches = (
            register_matches[has_enough_matches]
            .reshape(len(left), similarity.bands, similarity.band_registers)
            .all(axis=2)
        )
        is_first_band = band_matches.argmax(axis=1) >= bands[left]
        left = left[is_first_band]
        right = right[is_first_band]

        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_plausible = likelihood.may_reach(similarity.threshold, similarity.deviations)
        yield left[is_plausible], right[is_plausible]


def _prefilter_tiles(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep the rows that have a candidate match in their tile, so that only their texts need to be shuffled."""
    registers = (
        get_bytes_and_offsets(tiles["registers"])[0]
        .view(REGISTER_DTYPE)
        .reshape(len(tiles), -1)
    )
    has_candidate = np.zeros(len(tiles), bool)
    for left, right in _iter_candidate_pairs(
        similarity, tiles, registers, tiles["n_shingles"].to_numpy()
    ):
        has_candidate[left] = has_candidate[right] = True
    return tiles.select(["tile", "side", "doc_id", "label", "band"]).filter(
        has_candidate
    )


def _verify_tiles(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return links between labels, verified on the full shingle sets. Pairs that are already connected are skipped."""
    shingles, offsets = build_shingle_sets(tiles["text"], similarity.shingle_words)
    sizes = np.diff(offsets)
    labels = tiles["label"].to_numpy()
    codes, vocabulary = pd.factorize(shingles)
    last_row_by_code = np.full(len(vocabulary), -1, np.int32)
    components, links = labels.copy(), []

    for left, right in _iter_candidate_pairs(
        similarity,
        tiles,
        build_sketches(shingles, offsets, similarity.registers),
        sizes,
    ):
        for start, stop in pairwise(find_run_offsets(left)):
            row, candidates = left[start], right[start:stop]
            candidates = candidates[components[candidates] != components[row]]
            if not len(candidates):
                continue
            last_row_by_code[codes[offsets[row] : offsets[row + 1]]] = row
            candidate_codes, candidate_offsets = take_ragged(codes, offsets, candidates)
            intersection_sizes = np.add.reduceat(
                last_row_by_code[candidate_codes] == row,
                candidate_offsets[:-1],
                dtype=np.int64,
            )
            matches = candidates[
                similarity.reached(
                    intersection_sizes,
                    sizes[row] + sizes[candidates] - intersection_sizes,
                )
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            links += [(labels[row], label) for label in labels[matches[first_indices]]]
            components[np.isin(components, matched_components)] = components[row]
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 2).T), ["label", "linked"]
    )
