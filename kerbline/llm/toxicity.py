"""A toxicity classifier that trains on document-level labels and scores individual sentences.

This is multiple-instance learning. Each sentence is scored by a logistic model over its words, their stems and their
character 4-grams. A document is toxic if any sentence is, so its score is the noisy-or ``1 - prod(1 - p)``. Weights
are non-negative, so adding benign words never masks toxic content.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    log,
    octet_length,
    xxhash64,
    zeroifnull,
)

from kerbline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    take_ragged,
)
from kerbline.llm.corpus import select_texts
from kerbline.llm.execution import (
    Batches,
    checkpoint,
    checkpoint_with_metrics,
    map_batches,
)
from kerbline.llm.words import hash_strings, is_space, split_words, chunk_text_batches

_NGRAM_BYTES = 4
# Word prefixes act as stems, grouping inflected forms that are too rare to learn individually.
_STEM_BYTES = range(5, 9)
# Minimum G-test statistic for the association between a feature and the label (p = 0.001).
_MIN_EVIDENCE = 10.83
_STEPS, _STEP_SIZE = 400, 0.1
_SENTENCE_SCHEMA = "struct<start: long, stop: long, score: double, text: string>"

# Byte lookup table that maps non-alphanumeric ASCII to a space and leaves all other bytes unchanged.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hashes of features that indicate toxicity, their weights, and the bias in log odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return each document's ``score``, ``predicted`` (1 at or above the threshold) and ``offending`` sentences.

        A sentence ends at a line feed, or at whitespace after ``.``, ``!`` or ``?``. It is flagged if it reaches the
        threshold on its own or is the top-scoring sentence of a document that does, and is listed with its character
        offsets, score and text. A text with no words scores 0. Documents are read according to the input rules in
        `kerbline.llm`, without a shuffle.
        """
        score_fn = partial(
            _score_texts, docs_df.sparkSession.sparkContext.broadcast(self), threshold
        )
        schema = f"doc_id long, score double, predicted int, offending array<{_SENTENCE_SCHEMA}>"
        return map_batches(select_texts(docs_df), score_fn, schema)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_documents: int = 20_000,
    max_bytes: int = 48 * 2**20,
    max_features: int = 20_000,
    penalty: float = 0.001,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label in ``labels_df`` is 0 or 1. Conflicting labels resolve to 1.

    Training uses a stratified sample of at most ``max_documents`` documents and ``max_bytes`` of text, with half of
    each budget per class, reweighted to the true class proportions. Executors select the ``max_features`` features
    most associated with toxic documents; the weights are then fitted on the driver with an L2 ``penalty``. If no
    feature separates the classes, for example when one class is missing, the model predicts nothing as toxic.
    """
    valid_labels_df = (
        labels_df.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample_df, (n_toxic, n_clean) = checkpoint_with_metrics(
        _sample_training_documents(
            select_texts(docs_df), valid_labels_df, max_documents // 2, max_bytes // 2
        ),
        "count_if(toxic = 1)",
        "count_if(toxic = 0)",
    )
    features = (
        _select_features(sample_df, n_toxic / (n_toxic + n_clean), max_features)
        if n_toxic and n_clean
        else []
    )
    if not len(features):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)

    schema = "doc_id long, toxic int, weight double, n_sentences long, sentences array<int>, features array<int>"
    bags = (
        map_batches(sample_df, partial(_build_feature_bags, features), schema)
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    weights, bias = _fit_noisy_or(bags.to_batches()[0], len(features), penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class _SentenceBatch:
    """A batch of texts split into sentences and words, with the features of each distinct word."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = get_bytes_and_offsets(texts)
        follows_terminator = np.append(
            False, np.isin(self.data, list(b".!?"), kind="table")
        )[:-1]
        is_start = np.append(
            True, (self.data == ord("\n")) | (is_space(self.data) & follows_terminator)
        )
        is_start[self.text_bounds] = True
        self.bounds = np.flatnonzero(is_start)
        self.texts = offsets_to_parent_indices(
            np.searchsorted(self.bounds, self.text_bounds)
        )
        self.words = split_words(_PUNCTUATION_TO_SPACE[self.data], self.bounds)
        self.have_words = np.diff(self.words.bounds) > 0
        self.word_features, self.word_feature_bounds = _extract_features(
            self.words.spellings
        )

    def holding(
        self, features: np.ndarray, group_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) matches, keyed by group instead if ``group_ids`` is given."""
        feature_ids = pd.Index(features).get_indexer(self.word_features)
        is_known = feature_ids >= 0
        matched_ids, offsets = take_ragged(
            feature_ids[is_known],
            lengths_to_offsets(is_known)[self.word_feature_bounds],
            self.words.codes,
        )
        sentence_ids = offsets_to_parent_indices(offsets[self.words.bounds])
        pairs = np.sort(
            (sentence_ids if group_ids is None else group_ids[sentence_ids]) << 32
            | matched_ids
        )
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def quoted(self, sentence_ids: np.ndarray, scores: np.ndarray) -> pa.ListArray:
        """Return the selected sentences of each text, with their character offsets and scores."""
        continuation_positions = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, stop = (
            byte_offsets - np.searchsorted(continuation_positions, byte_offsets)
            for byte_offsets in (
                self.text_bounds[self.texts[sentence_ids]],
                self.bounds[sentence_ids],
                self.bounds[sentence_ids + 1],
            )
        )
        excerpts = (
            to_binary_array(self.data, self.bounds).take(sentence_ids).view(pa.string())
        )
        fields = pa.record_batch(
            {
                "start": start - text_start,
                "stop": stop - text_start,
                "score": scores,
                "text": excerpts,
            }
        )
        offsets = np.searchsorted(
            self.texts[sentence_ids], np.arange(len(self.text_bounds))
        )
        return to_list_array(fields.to_struct_array(), offsets)


def _extract_features(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, n-grams and stems as integers, along with the per-word offsets.

    Words are first lowercased and wrapped in boundary markers.
    """
    marked_words = pc.binary_join_element_wise("<", pc.utf8_lower(words), ">", "")
    data, offsets = get_bytes_and_offsets(marked_words)
    word_starts = offsets[:-1]
    lengths = np.diff(offsets)
    # Sliding-window view: the eight bytes starting at each position, read as one integer.
    windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    ngram_counts = np.maximum(lengths - _NGRAM_BYTES + 1, 0)
    feature_offsets = lengths_to_offsets(
        1 + ngram_counts + np.searchsorted(_STEM_BYTES, lengths, "right")
    )
    features = np.empty(feature_offsets[-1], np.uint64)
    feature_starts = feature_offsets[:-1]
    features[feature_starts] = hash_strings(marked_words).view(np.uint64)
    features[concat_ranges(feature_starts + 1, ngram_counts)] = (
        windows[concat_ranges(word_starts, ngram_counts)] & 256**_NGRAM_BYTES - 1
    )
    for position, width in enumerate(_STEM_BYTES, 1):
        has_stem = lengths >= width
        features[(feature_starts + ngram_counts + position)[has_stem]] = (
            windows[word_starts[has_stem]] & 256**width - 1
        )
    return features.view(np.int64), feature_offsets


def _sample_training_documents(
    texts_df: DataFrame,
    labels_df: DataFrame,
    documents_per_class: int,
    bytes_per_class: int,
) -> DataFrame:
    """Sample whole labeled documents per class in id-hash order, adding the inverse sampling rate as ``weight``."""
    sizes_df = texts_df.select("doc_id", octet_length("text").alias("bytes")).where(
        col("bytes") <= bytes_per_class
    )
    labeled_df, class_sizes = checkpoint_with_metrics(
        sizes_df.join(labels_df.hint("merge"), "doc_id"),
        "count_if(toxic = 0)",
        "count_if(toxic = 1)",
    )
    class_samples = []
    for label, class_size in enumerate(class_sizes):
        candidates_df = (
            labeled_df.where(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(documents_per_class)
        )
        cumulative_bytes = expr(
            "sum(bytes) OVER (PARTITION BY toxic ORDER BY xxhash64(doc_id))"
        )
        within_budget_df = candidates_df.withColumn(
            "fits", cumulative_bytes <= bytes_per_class
        ).where("fits")
        weight = class_size / expr("count(*) OVER (PARTITION BY toxic)")
        class_samples.append(
            within_budget_df.select("doc_id", "toxic", weight.alias("weight"))
        )
    return texts_df.join(
        broadcast(checkpoint(class_samples[0].union(class_samples[1]))), "doc_id"
    )


def _select_features(
    sample_df: DataFrame, toxic_fraction: float, max_features: int
) -> np.ndarray:
    """Select significant features that at least triple the odds of a toxic label, by descending G statistic."""
    counts_df = map_batches(
        sample_df, _count_document_frequencies, "feature long, toxic long, clean long"
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * sum(
        zeroifnull(count * log(count / (toxic + clean) / fraction))
        for count, fraction in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    significant_df = totals_df.where(
        (toxic / toxic_fraction >= 3 * clean / (1 - toxic_fraction))
        & (g_statistic >= _MIN_EVIDENCE)
    )
    return (
        significant_df.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, 2**20):
        sentences = _SentenceBatch(chunk["text"])
        features = pd.unique(sentences.word_features)
        doc_indices, feature_ids = sentences.holding(features, sentences.texts)
        is_toxic = chunk["toxic"].to_numpy()[doc_indices] == 1
        toxic_counts, clean_counts = (
            np.bincount(feature_ids[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _build_feature_bags(features: np.ndarray, batches: Batches) -> Batches:
    """Represent each document as its sentence count and its sparse (sentence, feature) pairs."""
    for chunk in chunk_text_batches(batches):
        sentences = _SentenceBatch(chunk["text"])
        sentence_ids, feature_ids = sentences.holding(features)
        offsets = np.searchsorted(
            sentences.texts[sentence_ids], np.arange(len(chunk) + 1)
        )
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in ("doc_id", "toxic", "weight")},
                "n_sentences": np.bincount(
                    sentences.texts[sentences.have_words], minlength=len(chunk)
                ),
                "sentences": to_list_array(sentence_ids.astype(np.int32), offsets),
                "features": to_list_array(feature_ids.astype(np.int32), offsets),
            }
        )


def _fit_noisy_or(
    bags: pa.RecordBatch, feature_count: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by penalized maximum likelihood, using Adam and clipping the weights at 0.

    A document's *hazard* is ``-log(1 - score)``, the sum of the softplus of its sentences' log odds.
    """
    labels = bags["toxic"].to_numpy()
    features = bags["features"].flatten().to_numpy()
    sample_weights = bags["weight"].to_numpy() / pc.mean(bags["weight"]).as_py()
    entry_docs = offsets_to_parent_indices(bags["features"].offsets.to_numpy())
    sentence_offsets = find_run_offsets(
        entry_docs << 32 | bags["sentences"].flatten().to_numpy()
    )
    entry_sentences = offsets_to_parent_indices(sentence_offsets)
    sentence_docs = entry_docs[sentence_offsets[:-1]]
    featureless_counts = bags["n_sentences"].to_numpy() - np.bincount(
        sentence_docs, minlength=len(bags)
    )

    def compute_gradient(weights: np.ndarray, bias: float) -> np.ndarray:
        hazards = np.logaddexp(
            0, bias + np.bincount(entry_sentences, weights[features])
        )
        baseline_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(sentence_docs, hazards, len(bags))
            + featureless_counts * baseline_hazard
        )
        doc_grad = sample_weights * (
            1 - labels - labels / np.expm1(np.clip(doc_hazards, 1e-12, 50))
        )
        sentence_grad = doc_grad[sentence_docs] * -np.expm1(-hazards)
        bias_grad = sentence_grad.sum() - doc_grad @ featureless_counts * np.expm1(
            -baseline_hazard
        )
        weight_grad = np.bincount(
            features, sentence_grad[entry_sentences], feature_count
        )
        return np.append(weight_grad + penalty * weights, bias_grad)

    parameters = np.append(np.zeros(feature_count), -7.0)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(parameters[:-1], parameters[-1])
        first_moment += (grad - first_moment) * 0.1
        second_moment += (grad**2 - second_moment) * 0.01
        parameters -= (
            _STEP_SIZE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _score_texts(model: Broadcast, threshold: float, batches: Batches) -> Batches:
    model = model.value
    for chunk in chunk_text_batches(batches):
        sentences = _SentenceBatch(chunk["text"])
        sentence_ids, feature_ids = sentences.holding(model.features)
        log_odds = model.bias + np.bincount(
            sentence_ids, model.weights[feature_ids], len(sentences.texts)
        )
        hazards = np.logaddexp(0, log_odds) * sentences.have_words
        doc_scores = 0.0 - np.expm1(-np.bincount(sentences.texts, hazards, len(chunk)))
        predicted = doc_scores >= threshold

        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, sentences.texts, sentence_scores)
        cutoffs = np.where(predicted, np.minimum(max_scores, threshold), np.inf)
        flagged_ids = np.flatnonzero(sentence_scores >= cutoffs[sentences.texts])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "score": doc_scores,
                "predicted": predicted.astype(np.int32),
                "offending": sentences.quoted(
                    flagged_ids, sentence_scores[flagged_ids]
                ),
            }
        )
