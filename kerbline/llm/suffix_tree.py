"""Probabilistic suffix tree: a variable-order language model that keeps only the contexts the corpus supports.

Tokens and n-grams are defined in `kerbline.llm.grams`. A context's parent in the tree is its suffix.

The tree grows with the corpus, so it stays on the executors. Only the most frequent n-grams are broadcast for scoring;
the rest are shuffled into buckets by key and joined with the documents' lookup requests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log10, pmod, xxhash64

from kerbline.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    mix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from kerbline.llm.buckets import (
    KEYS_PER_BUCKET,
    assign_buckets,
    deal,
    group_by_bucket,
    coalesce_batches,
)
from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import (
    Batches,
    ScratchDir,
    checkpoint,
    map_batches,
    map_cogroups,
)
from kerbline.llm.grams import (
    Tokens,
    count_words,
    extend_ngram_keys,
    compute_num_passes,
    count_repeated_ngrams,
    tokenize_texts,
)
from kerbline.llm.key_filter import KeyFilter
from kerbline.llm.words import chunk_text_batches
from kerbline.operators.evaluation import get_parallelism

PSEUDO_COUNT = 0.1

_CHUNK_BYTES = 2**20
# A shuffled request uses a few times as much disk space as a token of compressed text.
_TOKENS_PER_REQUEST = 1.25
_WEIGHT_COLUMNS = ("known", "base", "gain")
_SUM_COLUMNS = ("n_tokens", *_WEIGHT_COLUMNS)
_SUMS_SCHEMA = "doc_id long, n_tokens long, known long, base double, gain double"
_REQUESTS_SCHEMA = f"bucket long, doc_id array<long>, asks array<int>, key array<long>, sums array<struct<{_SUMS_SCHEMA}>>"
_BANDS_SCHEMA = "band long, key array<long>, seen array<long>, weight array<double>, size long, all_seen long"
_BUCKETED_WEIGHTS_SCHEMA = (
    "bucket long, key array<long>, weight array<double>, is_word boolean"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree, with its retained ``contexts`` (excluding the root) and n-gram ``weights``.

    A text's log10 probability is a sum over its n-grams. Each token is first scored as an unknown word. A known word
    adds its ``base``, and each retained context, and each word it predicts, adds a ``gain`` over the context's parent.

    Weights are stored in ``bands``, arrays grouped by similar frequency, which are much cheaper to read than rows.
    An n-gram that is also a context appears twice, both times in the same band.
    """

    contexts: DataFrame
    bands: DataFrame
    train_tokens: int
    vocabulary: int

    @property
    def weights(self) -> DataFrame:
        """One row per n-gram: ``key``, ``seen`` (its count), ``known`` (1 for a known word), ``base`` and ``gain``."""
        terms = self.bands.selectExpr(
            "is_word", "inline(arrays_zip(key, seen, weight))"
        ).selectExpr(
            "key",
            "seen",
            "int(is_word) AS known",
            "if(is_word, weight, 0) AS base",
            "if(is_word, 0, weight) AS gain",
        )
        return terms.groupBy("key").agg(
            F.max("seen").alias("seen"),
            *(F.sum(name).alias(name) for name in _WEIGHT_COLUMNS),
        )

    def score(self, docs: DataFrame, *, broadcast_grams: int = 500_000) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per document.

        ``score`` predicts each token from its longest retained context, and ``base_score`` from the empty context. An
        empty text consists of just the end token. A model fitted on no documents scores every text as 0. At most
        ``broadcast_grams`` weights are broadcast, which keeps hot keys out of the join without affecting results.
        """
        frequent, rare, num_rare, rare_occurrences = _split_by_frequency(
            self.bands, broadcast_grams
        )
        broadcast = docs.sparkSession.sparkContext.broadcast
        frequent_lookup = broadcast(_aggregate_weights_by_key(frequent.toArrow()))
        texts = select_texts(docs)
        passes = compute_num_passes(
            rare_occurrences, self.train_tokens / _TOKENS_PER_REQUEST
        )
        buckets = max(
            12 * get_parallelism(docs),
            (num_rare + rare_occurrences // passes) // KEYS_PER_BUCKET,
        )
        score_frequent = partial(
            _score_frequent_ngrams,
            frequent_lookup,
            broadcast(KeyFilter.of(rare, num_rare)),
            self._longest_gram(),
            buckets,
        )
        bucketed_weights = map_batches(
            rare, partial(_partition_weights, buckets), _BUCKETED_WEIGHTS_SCHEMA
        )

        def run_pass(pass_index: int) -> DataFrame:
            pass_texts = texts.where(
                pmod(xxhash64("doc_id"), lit(passes)) == pass_index
            )
            requests = map_batches(pass_texts, score_frequent, _REQUESTS_SCHEMA)
            partial_sums = map_cogroups(
                requests, bucketed_weights, "bucket", _score_rare_ngrams, _SUMS_SCHEMA
            )
            return checkpoint(
                partial_sums.groupBy("doc_id").agg(
                    *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
                )
            )

        totals = reduce(DataFrame.union, map(run_pass, range(passes)))
        unknown_log_prob = math.log10(
            PSEUDO_COUNT / _root_mass(self.train_tokens, self.vocabulary)
        )
        base = col("n_tokens") * unknown_log_prob + col("base")
        scores = base.alias("base_score"), (base + col("gain")).alias("score")
        return totals.select(
            "doc_id", "n_tokens", col("known").alias("n_known"), *scores
        )

    def _longest_gram(self) -> int:
        return 1 + (self.contexts.agg(F.max("depth")).first()[0] or 0)


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 3,
    min_count: int = 2,
    min_divergence: float = 3.0,
) -> SuffixTreeModel:
    """Fit a model on all tokens of the documents, which are read using the input conventions of `kerbline.llm`.

    A context of up to ``max_depth`` words is retained, with its suffixes, if it occurs at least ``min_count`` times
    and passes the divergence test: its count times the Kullback-Leibler divergence of its next-word distribution
    from its parent's must be at least ``min_divergence`` nats. The test uses leave-one-out estimates, since with a
    large vocabulary every context would otherwise appear to diverge.

    Smoothing uses absolute discounting: a context subtracts one from each next-word count and redistributes that mass
    according to its parent. A context with no repeated next word therefore equals its parent and is not stored, so the
    default ``min_count`` is lossless. The root adds `PSEUDO_COUNT` to every known word and to one unknown word.
    """
    if max_depth < 1 or min_count < 1:
        raise ValueError("max_depth and min_count must be at least 1")
    model_dir = ScratchDir(docs.sparkSession)
    # Under leave-one-out, a word seen twice is treated as unseen, so a positive divergence needs three occurrences.
    min_repeats = 3 if min_divergence > 0 else 2
    with ScratchDir(docs.sparkSession) as scratch:
        with ScratchDir(docs.sparkSession) as tokens_dir:
            texts = tokens_dir.keep(tokenize_texts(select_texts(docs)))
            words = scratch.keep(count_words(texts))
            num_tokens, vocab_size = words.selectExpr(
                "zeroifnull(sum(seen))", "count(*)"
            ).first()
            ngrams, levels = (
                _build_root_ngrams(words, _root_mass(num_tokens, vocab_size)),
                [],
            )
            for depth in range(1, max_depth + 1):
                candidates = ngrams.where(col("seen") >= max(min_count, min_repeats))
                with ScratchDir(docs.sparkSession) as counts_dir:
                    extended = count_repeated_ngrams(
                        texts,
                        candidates,
                        counts_dir,
                        depth=depth,
                        tokens=num_tokens,
                        min_repeats=min_repeats,
                    )
                    extended = _with_parents(
                        extended.where(col("occurrences") >= min_count), ngrams
                    )
                    ngrams = _with_probabilities(scratch.keep(extended))
                levels.append(ngrams)

        contexts = _prune_contexts(levels, min_divergence, model_dir)
        bands = [
            model_dir.keep(part, narrow=True)
            for part in _build_weight_bands(words, levels, contexts)
        ]
        return SuffixTreeModel(
            contexts, reduce(DataFrame.union, bands), num_tokens, vocab_size
        )


def _root_mass(num_tokens: int, vocab_size: int) -> float:
    return num_tokens + PSEUDO_COUNT * (vocab_size + 1)


def _build_root_ngrams(words: DataFrame, mass: float) -> DataFrame:
    """Convert word counts to unigrams with an empty context, adding the same columns as `_with_probabilities`."""
    smoothed = col("seen") + PSEUDO_COUNT
    return words.withColumns(
        {
            "context": lit(0).cast("long"),
            "probability": smoothed / mass,
            "left_out": (smoothed - 1) / (mass - 1),
        }
    )


def _with_parents(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Add the ``parent`` of each n-gram's context, and the probabilities it assigns to the n-gram's last word."""
    # The suffix of a repeated n-gram is also repeated.
    parents = lower_order.where("seen > 1").selectExpr(
        "key AS suffix",
        "context AS parent",
        "probability AS inherited",
        "left_out AS inherited_left_out",
    )
    return ngrams.join(parents.hint("merge"), "suffix").drop("suffix")


def _with_probabilities(ngrams: DataFrame) -> DataFrame:
    """Add the ``probability`` of each n-gram's last word and its leave-one-out estimate, ``left_out``."""
    return ngrams.selectExpr(
        "*",
        "(seen - 1 + followers * inherited) / occurrences AS probability",
        "(seen - 2 + followers * inherited_left_out) / (occurrences - 1) AS left_out",
    )


def _prune_contexts(
    levels: list[DataFrame], min_divergence: float, scratch: ScratchDir
) -> DataFrame:
    """Return the contexts that pass the divergence test, along with their suffixes."""
    # Under leave-one-out, a word seen once gets only its share of the backoff mass.
    singleton_nats = expr(
        "(occurrences - repeats) * ln(greatest(followers - 1, 1) / (occurrences - 1))"
    )
    retained = []
    for depth, ngrams in reversed(list(enumerate(levels, 1))):
        contexts = ngrams.groupBy("context", "parent", "occurrences", "followers").agg(
            F.sum("seen").alias("repeats"),
            expr("sum(seen * ln(left_out / inherited_left_out)) AS nats"),
        )
        should_retain = col("nats") + singleton_nats >= min_divergence
        if retained:
            parents = (
                retained[-1]
                .selectExpr("parent AS context", "true AS has_child")
                .distinct()
            )
            contexts = contexts.join(parents.hint("merge"), "context", "left")
            should_retain = should_retain | col("has_child")
        filtered = contexts.where(should_retain).select(
            "context", "parent", "occurrences", "followers"
        )
        retained.append(scratch.keep(filtered).withColumn("depth", lit(depth)))
    return reduce(DataFrame.union, retained)


def _compute_ngram_gains(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return the n-grams of the given contexts, each with its log10 ``gain`` over the backoff probability."""
    gain = "log10(probability * occurrences / (followers * inherited)) AS gain"
    gains = ngrams.selectExpr("context", "key", "seen", gain)
    return gains.join(contexts.select("context").hint("shuffle_hash"), "context").drop(
        "context"
    )


def _build_weight_bands(
    words: DataFrame, levels: list[DataFrame], contexts: DataFrame
) -> Iterator[DataFrame]:
    """Yield the score weights of words, contexts and context-word n-grams, grouped into frequency bands."""

    def to_bands(weights: DataFrame, is_word: bool = False) -> DataFrame:
        bands = map_batches(
            weights.toDF("key", "seen", "weight"),
            _partition_by_frequency_band,
            _BANDS_SCHEMA,
        )
        return bands.withColumn("is_word", lit(is_word))

    yield to_bands(
        words.select("key", "seen", log10(col("seen") / PSEUDO_COUNT + 1)), is_word=True
    )
    yield to_bands(
        contexts.selectExpr("context", "occurrences", "log10(followers / occurrences)")
    )
    for depth, ngrams in enumerate(levels, 1):
        yield to_bands(
            _compute_ngram_gains(ngrams, contexts.where(col("depth") == depth))
        )


def _partition_by_frequency_band(batches: Batches) -> Batches:
    """Group weights by frequency ``band`` (four per doubling), with each group's ``size`` and sum of ``seen``."""
    for weights in coalesce_batches(batches):
        counts = weights["seen"].to_numpy()
        band = (4 * np.log2(counts)).astype(np.uint8)
        grouped = deal(band, dict(zip(weights.column_names, weights.columns)))
        totals = (
            np.bincount(band, values).astype(np.int64)[grouped["bucket"].to_numpy()]
            for values in (None, counts)
        )
        yield pa.record_batch(
            [*grouped.columns, *totals],
            ["band", *weights.column_names, "size", "all_seen"],
        )


def _split_by_frequency(
    bands: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame, int, int]:
    """Return up to ``max_frequent`` frequent weights, the rare weights, and the latter's count and occurrences."""
    band_stats = sorted(bands.groupBy("band").sum("size", "all_seen").collect())
    offsets = lengths_to_offsets([size for _, size, _ in band_stats])
    num_rare_bands = np.searchsorted(offsets, offsets[-1] - max_frequent)
    is_rare = col("band") <= (
        band_stats[num_rare_bands - 1][0] if num_rare_bands else -1
    )
    frequent, rare = (
        bands.where(condition).select("key", "weight", "is_word")
        for condition in (~is_rare, is_rare)
    )
    return (
        frequent,
        rare,
        int(offsets[num_rare_bands]),
        sum(count for _, _, count in band_stats[:num_rare_bands]),
    )


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _aggregate_weights_by_key(
    table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys and their base and gain arrays. Both arrays end with a 0 sentinel for missing keys."""
    key_indices, keys = pd.factorize(_flatten_column(table, "key"))
    is_word = np.repeat(
        table["is_word"].to_numpy(), pc.list_value_length(table["key"]).to_numpy()
    )
    weights = _flatten_column(table, "weight")
    return keys, *(
        np.append(np.bincount(key_indices, weights * mask), 0.0)
        for mask in (is_word, ~is_word)
    )


def _score_frequent_ngrams(
    frequent: Broadcast, rare: Broadcast, longest: int, buckets: int, batches: Batches
) -> Batches:
    """Yield, by bucket, per-document ``sums`` over frequent n-grams and lookup requests for possible rare ones."""
    frequent_keys, base, gain = frequent.value
    index = pd.Index(frequent_keys)
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        ngrams = tokens.keys
        starts = tokens.bounds[:-1]
        positions = np.arange(len(tokens.keys))
        sums = {"doc_id": doc_ids, "n_tokens": np.diff(tokens.bounds)}
        gains = np.zeros(len(ngrams))
        requests = []
        for length in range(1, longest + 1):
            if length > 1:
                ngrams = extend_ngram_keys(ngrams)
                positions = positions.compress(tokens.fits(length).take(positions))
            keys = ngrams.take(positions)
            rows = index.get_indexer(keys)
            has_weight = rows >= 0
            if length == 1:
                bases = base.take(rows)
                sums |= {
                    "known": np.add.reduceat(bases > 0, starts),
                    "base": np.add.reduceat(bases, starts),
                }
            gains[positions] += gain.take(rows)
            misses = np.flatnonzero(~has_weight)
            misses = misses.compress(rare.value.passes(keys.take(misses)))
            requests.append((positions.take(misses), keys.take(misses)))
            has_weight[misses] = True
            # An n-gram has a weight only if its suffix has one.
            positions = positions.compress(has_weight)
        positions, requested_keys = map(np.concatenate, zip(*requests))
        sums = pa.record_batch({**sums, "gain": np.add.reduceat(gains, starts)})
        yield _partition_requests(
            buckets,
            sums,
            offsets_to_parent_indices(tokens.bounds).take(positions),
            requested_keys,
        )


def _partition_requests(
    buckets: int, sums: pa.RecordBatch, doc_indices: np.ndarray, keys: np.ndarray
) -> pa.RecordBatch:
    """Group ``sums`` and requested keys by bucket. ``asks`` holds the number of consecutive keys per ``doc_id``."""
    doc_ids = sums["doc_id"].to_numpy()
    key_buckets = assign_buckets(keys, buckets)
    sort_keys = (key_buckets * np.int64(len(doc_ids)) + doc_indices).astype(
        np.min_scalar_type(buckets * len(doc_ids))
    )
    order = np.argsort(sort_keys, kind="stable")
    run_offsets = find_run_offsets(sort_keys.take(order))
    first_indices = order.take(run_offsets[:-1])
    run_buckets = key_buckets.take(first_indices)
    doc_buckets = assign_buckets(mix64(doc_ids), buckets)
    used_buckets = np.flatnonzero(np.bincount(np.append(run_buckets, doc_buckets)))
    request_counts = {
        "doc_id": doc_ids.take(doc_indices.take(first_indices)),
        "asks": np.diff(run_offsets).astype(np.int32),
    }
    bucketed_keys = to_list_array(
        keys.take(order),
        np.append(run_offsets[np.searchsorted(run_buckets, used_buckets)], len(keys)),
    )
    bucketed_sums = group_by_bucket(
        used_buckets, doc_buckets, {"sums": sums.to_struct_array()}
    )
    return pa.record_batch(
        {
            **group_by_bucket(used_buckets, run_buckets, request_counts),
            "key": bucketed_keys,
            **bucketed_sums,
        }
    )


def _partition_weights(buckets: int, batches: Batches) -> Batches:
    """Regroup weight arrays by the hash bucket of their keys."""
    for batch in batches:
        for is_word in pc.unique(batch["is_word"]):
            group = batch.filter(pc.equal(batch["is_word"], is_word))
            keys = _flatten_column(group, "key")
            bucketed = deal(
                assign_buckets(keys, buckets),
                {"key": keys, "weight": _flatten_column(group, "weight")},
            )
            yield bucketed.append_column("is_word", pa.repeat(is_word, len(bucketed)))


def _score_rare_ngrams(requests: pa.Table, weights: pa.Table) -> pa.Table:
    """Return one bucket's partial document sums: its frequent n-gram sums and the requested rare n-gram weights."""
    keys, base, gain = _aggregate_weights_by_key(weights)
    rows = pd.Index(keys).get_indexer(_flatten_column(requests, "key"))
    starts = lengths_to_offsets(_flatten_column(requests, "asks"))[:-1]
    base = base.take(rows)
    terms = {"known": base > 0, "base": base, "gain": gain.take(rows)}
    sums = {name: np.add.reduceat(values, starts) for name, values in terms.items()}
    rare = pa.table(
        {
            "doc_id": _flatten_column(requests, "doc_id"),
            "n_tokens": np.zeros_like(starts),
            **sums,
        }
    )
    rare = rare.filter(np.logical_or.reduceat(rows >= 0, starts))
    frequent = pa.table(pc.list_flatten(requests["sums"]).flatten(), rare.column_names)
    return pa.concat_tables([frequent, rare.cast(frequent.schema)]).combine_chunks()
