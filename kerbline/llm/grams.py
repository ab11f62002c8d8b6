"""Exact n-gram counts for a corpus, computed in passes so that only a bounded fraction is on disk at a time.

Texts are split on ASCII whitespace with A-Z lowercased, and each text gets one end token, which also precedes its
first word. An n-gram is identified by a 64-bit hash, its ``key``. Its ``context`` is the n-gram without its last
token, and its ``suffix`` is the n-gram without its first token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, coalesce, col

from kerbline.llm.arrays import to_list_array, mix64, find_run_offsets, slice_by_weight
from kerbline.llm.buckets import hash_to_range
from kerbline.llm.execution import Batches, ScratchDir, map_batches, map_groups
from kerbline.llm.key_filter import KeyFilter
from kerbline.llm.words import hash_lowercase_words, chunk_text_batches

GRAMS_PER_BUCKET = 200_000
LEAST_GRAMS_PER_PASS = 5_000_000

_END_MARKER = -1
# A shuffled n-gram uses about five times the disk space of a token in compressed text.
_TOKENS_PER_SHUFFLED_NGRAM = 3
# The other bits of a key determine its position in a KeyFilter, so they must not also select its pass.
_PASS_MASK = 0x3FFF << 32
# Small enough that the arrays derived from this many tokens fit in a core's CPU cache.
_CACHED_TOKENS = 2**15
_CHUNKS_PER_AGGREGATION = 8
_PARTIAL_COUNTS_SCHEMA = (
    "bucket long, context array<long>, suffix array<long>, seen array<int>"
)
_TOTAL_COUNTS_SCHEMA = "context long, suffix long, key long, seen long, occurrences long, followers long, is_split boolean"


@dataclass(frozen=True)
class Tokens:
    """Token hashes for a batch of texts, where text ``i`` is ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        keys, offsets = hash_lowercase_words(texts)
        return cls(
            np.insert(keys, offsets[1:], _END_MARKER), offsets + np.arange(len(offsets))
        )

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the tokens at which an n-gram of this length can end without crossing a text boundary."""
        in_bounds = np.ones(len(self.keys), bool)
        for position in range(length - 2):
            in_bounds[np.minimum(self.bounds[:-1] + position, self.bounds[1:] - 1)] = (
                False
            )
        return in_bounds


def extend_ngram_keys(keys: np.ndarray) -> np.ndarray:
    """Given the key of the n-gram ending at each token, return the key of the (n+1)-gram ending there."""
    return _hash_ngrams(np.roll(keys, 1), keys)


def compute_num_passes(num_ngrams: int, ngrams_per_pass: float) -> int:
    """Return the number of passes in which to shuffle ``num_ngrams`` n-grams. A small corpus is not worth splitting."""
    return max(math.ceil(num_ngrams / max(ngrams_per_pass, LEAST_GRAMS_PER_PASS)), 1)


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Tokenize and dictionary-encode texts, returning one row per chunk.

    Each row has the distinct token keys as ``words``, the encoded tokens as ``codes`` and the text offsets as
    ``bounds``. The result is worth persisting, because counting reads it several times.
    """
    return map_batches(
        texts.select("text"),
        _tokenize_batches,
        "words binary, codes binary, bounds binary",
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and count (``seen``) of each distinct token in the output of `tokenize_texts`."""
    # Each task already pre-aggregates its counts, so a partial aggregation before the shuffle would save nothing.
    counts = map_batches(
        texts, _count_words_in_batches, "key long, seen long"
    ).repartition("key")
    return counts.groupBy("key").agg(F.sum("seen").alias("seen"))


def count_repeated_ngrams(
    texts: DataFrame,
    contexts: DataFrame,
    scratch: ScratchDir,
    *,
    depth: int,
    tokens: int,
    min_repeats: int,
) -> DataFrame:
    """Return the n-grams that occur more than once after contexts of length ``depth``, with per-context totals.

    ``texts`` is the output of `tokenize_texts` and ``tokens`` is its token count. ``contexts`` has the ``key`` and
    count (``seen``) of each context. The result covers every context that is followed by the same word at least
    ``min_repeats`` times, and possibly a few others. The totals are the context's ``occurrences`` and its number of
    distinct ``followers``.
    """
    sc = texts.sparkSession.sparkContext
    num_contexts, occurrences = contexts.selectExpr(
        "count(*)", "zeroifnull(sum(seen))"
    ).first()
    num_passes = compute_num_passes(occurrences, tokens / _TOKENS_PER_SHUFFLED_NGRAM)
    hot_contexts = contexts.where(col("seen") > GRAMS_PER_BUCKET).select(
        "key", ceil(col("seen") / GRAMS_PER_BUCKET)
    )
    partitioner = _NgramPartitioner(
        max(occurrences // (num_passes * GRAMS_PER_BUCKET), 16 * sc.defaultParallelism),
        *(column.to_numpy() for column in hot_contexts.toArrow().columns),
    )

    def run_pass(pass_index: int) -> DataFrame:
        key_range = range(
            *(
                (_PASS_MASK + 1) * boundary // num_passes
                for boundary in (pass_index, pass_index + 1)
            )
        )
        pass_contexts = contexts.where(
            col("key")
            .bitwiseAND(_PASS_MASK)
            .between(key_range.start, key_range.stop - 1)
        )
        context_filter = sc.broadcast(
            KeyFilter.of(pass_contexts, num_contexts // num_passes)
        )
        partial_counts = map_batches(
            texts,
            partial(
                _count_partial_ngrams, depth, key_range, context_filter, partitioner
            ),
            _PARTIAL_COUNTS_SCHEMA,
        )
        counts = scratch.keep(
            map_groups(
                partial_counts,
                ["bucket"],
                partial(_merge_ngram_counts, partitioner, min_repeats),
                _TOTAL_COUNTS_SCHEMA,
            )
        )
        context_filter.destroy()
        return counts

    return _merge_split_context_totals(
        reduce(DataFrame.union, map(run_pass, range(num_passes)))
    ).where("seen > 1")


@dataclass(frozen=True)
class _NgramPartitioner:
    """Partitions n-grams by context into buckets of bounded size.

    Hot contexts, listed in ``crowded``, are salted. ``parts`` holds the number of salts for each of them.
    """

    count: int
    crowded: np.ndarray
    parts: np.ndarray

    def part_hashes(self, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return a 31-bit hash of each n-gram's context, salted by the suffix for hot contexts."""
        if len(self.crowded):
            num_salts = np.append(self.parts, 1).take(
                pd.Index(self.crowded).get_indexer(contexts)
            )
            contexts = contexts + hash_to_range(suffixes, num_salts)
        return mix64(contexts) & 0x7FFFFFFF

    def of(self, partition_hashes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each hash. The mapping preserves hash order."""
        return (partition_hashes * self.count) >> 31


def _hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return mix64(3 * contexts + suffixes)


def _tokenize_batches(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches):
        tokens = Tokens.of(chunk["text"])
        codes, words = pd.factorize(tokens.keys)
        arrays = {
            "words": words,
            "codes": codes.astype(np.int32),
            "bounds": tokens.bounds,
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )


def _iter_token_chunks(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ``words``, ``codes`` and ``bounds`` arrays of each row produced by `tokenize_texts`."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(
                map(
                    np.frombuffer,
                    (cell.as_buffer() for cell in row),
                    (np.int64, np.int32, np.int64),
                )
            )


def _count_words_in_batches(batches: Batches) -> Batches:
    chunk_counts = (
        (words, np.bincount(codes)) for words, codes, _ in _iter_token_chunks(batches)
    )
    for chunks in batched(chunk_counts, _CHUNKS_PER_AGGREGATION):
        words, counts = map(np.concatenate, zip(*chunks))
        word_ids, unique_words = pd.factorize(words)
        yield pa.record_batch(
            {
                "key": unique_words,
                "seen": np.bincount(word_ids, counts).astype(np.int64),
            }
        )


def _iter_pass_ngrams(
    depth: int,
    share: range,
    wanted: KeyFilter,
    words: np.ndarray,
    codes: np.ndarray,
    text_offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the contexts and suffixes of a chunk's n-grams that belong to one pass, a few texts at a time."""
    for text_slice in slice_by_weight(np.diff(text_offsets), _CACHED_TOKENS):
        offsets = text_offsets[text_slice.start : text_slice.stop + 1]
        tokens = Tokens(
            words.take(codes[offsets[0] : offsets[-1]]), offsets - offsets[0]
        )
        suffixes = tokens.keys
        for _ in range(1, depth):
            suffixes = extend_ngram_keys(suffixes)
        contexts = np.roll(suffixes, 1)
        pass_bits = contexts & _PASS_MASK
        indices = np.flatnonzero(
            tokens.fits(depth + 1)
            & (pass_bits >= share.start)
            & (pass_bits < share.stop)
        )
        indices = indices.compress(wanted.passes(contexts.take(indices)))
        yield contexts.take(indices), suffixes.take(indices)


def _count_partial_ngrams(
    depth: int,
    share: range,
    wanted: Broadcast,
    buckets: _NgramPartitioner,
    batches: Batches,
) -> Batches:
    """Yield partial counts of the n-grams that belong to one pass, with one row per chunk and bucket."""
    for chunk in _iter_token_chunks(batches):
        contexts, suffixes = map(
            np.concatenate, zip(*_iter_pass_ngrams(depth, share, wanted.value, *chunk))
        )
        keys = _hash_ngrams(contexts, suffixes)
        partition_hashes = buckets.part_hashes(contexts, suffixes)
        # Keeping the n-grams of a context adjacent also improves shuffle compression.
        order = np.argsort((partition_hashes << 32) | (keys & 0xFFFFFFFF))
        run_offsets = find_run_offsets(keys[order])
        first_indices = order[run_offsets[:-1]]
        bucket_ids = buckets.of(partition_hashes[first_indices])
        bucket_offsets = find_run_offsets(bucket_ids)
        counts = {
            "context": contexts[first_indices],
            "suffix": suffixes[first_indices],
            "seen": np.diff(run_offsets).astype(np.int32),
        }
        list_columns = {
            name: to_list_array(values, bucket_offsets)
            for name, values in counts.items()
        }
        yield pa.record_batch(
            {"bucket": bucket_ids[bucket_offsets[:-1]], **list_columns}
        )


def _merge_ngram_counts(
    buckets: _NgramPartitioner, min_repeats: int, parts: pa.Table
) -> pa.Table:
    """Merge a bucket's partial counts and return its repeated n-grams.

    For a salted context, the bucket's subtotals are stored on one representative n-gram, kept even if not repeated.
    """
    contexts, suffixes, counts = (
        pc.list_flatten(parts[name]).to_numpy()
        for name in ("context", "suffix", "seen")
    )
    keys = _hash_ngrams(contexts, suffixes)
    order = np.argsort(keys)
    starts = find_run_offsets(keys[order])[:-1]
    first_indices = order[starts]
    ngram_counts = np.add.reduceat(counts[order], starts, dtype=np.int64)

    context_ids, unique_contexts = pd.factorize(contexts[first_indices])
    is_split = np.isin(unique_contexts, buckets.crowded)
    context_mask = is_split.copy()
    context_mask[context_ids[ngram_counts >= min_repeats]] = True
    representatives = np.empty(len(unique_contexts), np.int64)
    representatives[context_ids] = np.arange(len(context_ids))
    ngram_mask = (ngram_counts > 1) & context_mask[context_ids]
    ngram_mask[representatives[is_split]] = True

    selected = np.flatnonzero(ngram_mask)
    totals = {
        "occurrences": np.bincount(context_ids, ngram_counts).astype(np.int64),
        "followers": np.bincount(context_ids),
    }
    first_indices, context_ids = first_indices[selected], context_ids[selected]
    has_totals = ~is_split[context_ids] | (representatives[context_ids] == selected)
    ngrams = {
        "context": contexts[first_indices],
        "suffix": suffixes[first_indices],
        "key": keys[first_indices],
        "seen": ngram_counts[selected],
    }
    totals = {name: values[context_ids] * has_totals for name, values in totals.items()}
    return pa.table({**ngrams, **totals, "is_split": is_split[context_ids]})


def _merge_split_context_totals(ngrams: DataFrame) -> DataFrame:
    """Sum the subtotals of each salted context and join the result back to its n-grams."""
    total_cols = ("occurrences", "followers")
    sums = (
        ngrams.where("is_split")
        .groupBy("context")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in total_cols))
    )
    totals = (coalesce(f"all_{name}", name).alias(name) for name in total_cols)
    return ngrams.join(broadcast(sums), "context", "left").select(
        "context", "suffix", "key", "seen", *totals
    )
