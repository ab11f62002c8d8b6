"""Test the suffix tree against a dictionary-based reference implementation and on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from kerbline.llm import grams
from kerbline.llm.jobs import score_documents
from kerbline.llm.suffix_tree import fit_suffix_tree
from kerbline.sources.folders import (
    glob_paths,
    join_path,
    get_checkpoint_dir,
    size_in_bytes,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    folded_words,
    words,
)

END_TOKEN = b""


def tokenize(text):
    return [*folded_words(text), END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, max_depth, min_count=2, min_divergence=3.0):
        self.max_depth = max_depth
        self.following = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.following[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        frequent = [
            context for context, total in self.totals.items() if total >= min_count
        ]
        informative = [
            context
            for context in frequent
            if context and self.divergence(context) >= min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in informative
                for start in range(len(context))
            ),
        }

    def events(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[i - depth : i])
                for depth in range(min(i, self.max_depth) + 1)
            ], tokens[i]

    def probability(self, context, token, leave_out=0):
        counts = self.following[context]
        total = self.totals[context] - leave_out
        count = counts[token] - leave_out
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(counts) + 1))
        parent_prob = self.probability(context[1:], token, leave_out)
        num_successors = len(counts) - (leave_out and not count)
        return (
            (max(count - 1, 0) + num_successors * parent_prob) / total
            if total
            else parent_prob
        )

    def divergence(self, context):
        return sum(
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.following[context].items()
        )

    def scores(self, text):
        states = [
            (max(self.retained & set(contexts), key=len), token)
            for contexts, token in self.events(text)
        ]
        return {
            "n_tokens": len(states),
            "n_known": sum(token in self.following[()] for _, token in states),
            "base_score": sum(
                math.log10(self.probability((), token)) for _, token in states
            ),
            "score": sum(
                math.log10(self.probability(state, token)) for state, token in states
            ),
        }


def generate_patterned_text(rng, vocabulary):
    """Generate random words mixed with phrases whose last word depends on the previous one, two or three words."""
    phrases = [
        "New York",
        "red hot chili",
        "white hot metal",
        "a b c one",
        "x b c two",
        "the the the",
    ]
    return " ".join(
        rng.choice(phrases if rng.random() < 0.4 else vocabulary)
        for _ in range(rng.randrange(40))
    )


@pytest.mark.parametrize("min_count", [1, 100])
def test_matches_reference_tree(spark, min_count):
    rng = random.Random(7)
    vocabulary = words(rng, 300)
    train_texts = [generate_patterned_text(rng, vocabulary) for _ in range(300)]
    eval_texts = [
        *train_texts[:20],
        *(generate_patterned_text(rng, [*vocabulary[:9], "unseen"]) for _ in range(40)),
    ]

    model = fit_suffix_tree(make_corpus(spark, train_texts), min_count=min_count)
    reference = ReferenceSuffixTree(train_texts, 3, min_count)
    assert (b"a", b"b", b"c") in reference.retained and len(reference.retained) < len(
        reference.following
    ) / 20
    assert 1 + model.contexts.count() == len(reference.retained)
    expected = {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in enumerate(eval_texts)
    }
    assert collect_by_id(model.score(make_corpus(spark, eval_texts))) == expected
    for broadcast_grams in (0, 50):
        assert (
            collect_by_id(
                model.score(
                    make_corpus(spark, eval_texts), broadcast_grams=broadcast_grams
                )
            )
            == expected
        )
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.following[()], b"?"]
        ) == pytest.approx(1)


def test_multiple_passes_and_split_contexts_do_not_change_scores(spark, monkeypatch):
    monkeypatch.setattr(grams, "LEAST_GRAMS_PER_PASS", 7000)
    monkeypatch.setattr(grams, "GRAMS_PER_BUCKET", 100)
    rng = random.Random(8)
    vocabulary = words(rng, 300)
    texts = [generate_patterned_text(rng, vocabulary) for _ in range(300)]

    model = fit_suffix_tree(make_corpus(spark, texts))
    reference = ReferenceSuffixTree(texts, 3)
    assert model.train_tokens > 7000 and 1 + model.contexts.count() == len(
        reference.retained
    )
    expected = {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(model.score(make_corpus(spark, texts), broadcast_grams=50))
        == expected
    )


def test_fit_and_score_each_scan_input_once(spark, monkeypatch):
    monkeypatch.setattr(grams, "LEAST_GRAMS_PER_PASS", 1000)
    rng = random.Random(9)
    vocabulary = words(rng, 300)
    texts = [generate_patterned_text(rng, vocabulary) for _ in range(100)]
    read_count = spark.sparkContext.accumulator(0)
    docs_df = make_corpus(spark, texts).withColumn(
        "text", udf(lambda text: read_count.add(1) or text)("text")
    )

    model = fit_suffix_tree(docs_df, max_depth=1)
    assert read_count.value == len(texts)
    reference = ReferenceSuffixTree(texts, 1)
    expected = {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(model.score(docs_df, broadcast_grams=0)) == expected
    assert read_count.value == 2 * len(texts)


def test_weights_are_stored_in_far_fewer_rows_than_ngrams(spark):
    rng = random.Random(10)
    vocabulary = words(rng, 20_000)
    texts = [" ".join(rng.choices(vocabulary, k=2000)) for _ in range(10)] * 4
    model = fit_suffix_tree(make_corpus(spark, texts), max_depth=2)

    weights = model.weights.toPandas()
    assert model.bands.count() < len(weights) / 100
    assert (
        list(weights) == ["key", "seen", "known", "base", "gain"]
        and weights["key"].is_unique
    )
    assert weights["known"].sum() == model.vocabulary
    scores = model.score(make_corpus(spark, texts), broadcast_grams=1000).toPandas()
    assert (
        weights["seen"] @ weights["known"]
        == scores["n_known"].sum()
        == model.train_tokens
    )
    assert weights["seen"] @ weights["gain"] == pytest.approx(
        (scores["score"] - scores["base_score"]).sum()
    )


def test_word_counts_are_pre_aggregated_across_chunks_within_a_task():
    chunks = grams._tokenize_batches(
        pa.record_batch({"text": [text]}) for text in ("a b a", "b a", "c")
    )
    counts = pa.concat_batches(grams._count_words_in_batches(chunks))
    assert sorted(counts["seen"].to_pylist()) == [1, 2, 3, 3]


def test_fit_leaves_only_the_model_on_disk(spark, sample_dir):
    def list_checkpoints():
        return set(glob_paths(spark, join_path(get_checkpoint_dir(spark), "*", "*")))

    checkpoints_before = list_checkpoints()
    model = fit_suffix_tree(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert (
        0
        < sum(
            size_in_bytes(spark, path)
            for path in list_checkpoints() - checkpoints_before
        )
        < 30 * model.weights.count()
    )


def test_token_keys_are_equal_iff_words_are_equal():
    spellings = [
        char * size + suffix
        for char in "a\0é"
        for size in range(45)
        for suffix in ("", "b", "B", "\0")
    ]
    texts = ["", " ".join(spellings), " ", *spellings]
    expected = [token for text in texts for token in tokenize(text)]
    keys = grams.Tokens.of(pa.array(texts)).keys.tolist()
    assert (
        len(set(zip(keys, expected, strict=True)))
        == len(set(keys))
        == len(set(expected))
    )


def test_rare_informative_context_is_retained(spark):
    train_texts = ["one two three four " * 500] * 300 + ["seldom seen phrase"] * 4
    actual = collect_by_id(
        fit_suffix_tree(make_corpus(spark, train_texts)).score(
            make_corpus(spark, train_texts[-1:])
        )
    )
    assert actual[0]["score"] == pytest.approx(
        ReferenceSuffixTree(train_texts, 3, min_count=1).scores(train_texts[-1])[
            "score"
        ]
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            pq.read_table(f"{sample_dir}/documents.parquet")
        ).items()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    baseline = ReferenceSuffixTree(
        (text for doc_id, text in texts.items() if doc_id not in held_out_ids), 0
    )

    actual = collect_by_id(score_documents(spark, sample_dir))
    assert (
        sum(
            actual[doc_id]["score"] - actual[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )
    for doc_id, text in texts.items():
        overrides = {
            "held_out": doc_id in held_out_ids,
            "train_tokens": baseline.totals[()],
            "score": actual[doc_id]["score"],
        }
        assert actual[doc_id] == pytest.approx(
            baseline.scores(text) | overrides, rel=1e-11
        )


def test_edge_case_rows(odd_docs):
    scores = collect_by_id(fit_suffix_tree(odd_docs).score(odd_docs))
    assert {doc_id: row["n_tokens"] for doc_id, row in scores.items()} == {
        doc_id: len(tokenize(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert all(
        row["n_known"] == row["n_tokens"] and -math.inf < row["score"] < 0
        for row in scores.values()
    )


def test_empty_input(spark, no_docs):
    model = fit_suffix_tree(no_docs)
    assert model.score(no_docs).isEmpty()
    assert model.score(make_corpus(spark, ["two words"])).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
