"""Tests that the toxicity classifier detects injected, made-up insults using only document-level labels."""

import math
import os
import random
import string
from pathlib import Path

import pytest

from kerbline.llm.jobs import toxic_documents
from kerbline.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    with_conflicting_columns,
    words,
)

INSULTS = ["wixquoth", "jhyrx", "chyxwich"]
VOCABULARY = words(random.Random(0), 400)


def generate_sentence(rng, insult=None):
    tokens = rng.choices(VOCABULARY, k=rng.randint(3, 10))
    if insult:
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens).capitalize() + rng.choice(".!?")


def generate_document(rng, is_toxic):
    """Return a random document and a list of its toxic sentences (one if toxic, otherwise none)."""
    toxic_sentences = [generate_sentence(rng, rng.choice(INSULTS))] * is_toxic
    sentences = [
        *(generate_sentence(rng) for _ in range(rng.randint(1, 25))),
        *toxic_sentences,
    ]
    rng.shuffle(sentences)
    return (
        "".join(sentence + rng.choice(" \n") for sentence in sentences),
        toxic_sentences,
    )


def make_labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, flag int")
    ).selectExpr("* EXCEPT (toxic)", "flag AS toxic")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a sample of half the labelled documents, with some duplicate, null and invalid labels."""
    rng = random.Random(1)
    texts = [generate_document(rng, doc_id % 5 == 0)[0] for doc_id in range(800)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(800)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (800, 1), (900, 1)]
    return fit_toxicity(
        make_corpus(spark, [*texts, "", None]),
        make_labels(spark, labels),
        max_documents=400,
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    rng = random.Random(2)
    texts, expected_sentences = zip(
        *(generate_document(rng, doc_id % 2) for doc_id in range(200))
    )
    for doc_id, row in collect_by_id(model.score(make_corpus(spark, texts))).items():
        assert row["predicted"] == doc_id % 2 == (row["score"] >= 0.3)
        assert [
            span["text"].strip() for span in row["offending"]
        ] == expected_sentences[doc_id]
        assert all(
            texts[doc_id][span["start"] : span["stop"]] == span["text"]
            for span in row["offending"]
        )


def test_detects_unseen_insult_variant_by_stem(spark):
    rng = random.Random(3)
    # Every document contains each 4-gram of the stem, and each variant of the insult occurs only once.
    variants = {
        doc_id: "quorwi" + "".join(rng.choices(string.ascii_lowercase, k=5))
        for doc_id in range(0, 400, 5)
    }
    texts = [
        f"Quorx xuorw xorwi. {generate_sentence(rng, variants.get(doc_id))}"
        for doc_id in range(400)
    ]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    )
    results = collect_by_id(
        fit_toxicity(make_corpus(spark, texts), labels_df).score(
            make_corpus(spark, ["Quorx xuorw xorwi.", "Quorwish!"])
        )
    )
    assert [results[doc_id]["predicted"] for doc_id in (0, 1)] == [0, 1]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["Jhyr bado.", "Dafu gilé!", "Kamo wixq?"]
    scores = dict(
        model.score(make_corpus(spark, [*sentences, " ".join(sentences)]))
        .select("doc_id", "score")
        .collect()
    )
    assert scores.pop(3) == pytest.approx(
        1 - math.prod(1 - score for score in scores.values())
    )


def test_f1_score_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    held_out_df = toxic_documents(spark, data_dir).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    (f1,) = labelled_df.selectExpr(
        "2 * sum(predicted * toxic) / sum(predicted + toxic)"
    ).first()
    assert f1 > 0.9


def test_scores_edge_case_documents(model, odd_docs):
    with_insult_df = odd_docs.selectExpr(
        "* EXCEPT (text)", "if(doc_id = 4, text || '. You,JHYRX', text) AS text"
    )
    results = collect_by_id(model.score(with_insult_df))
    assert {
        doc_id: row["predicted"] for doc_id, row in results.items()
    } == dict.fromkeys(EDGE_CASE_TEXTS, 0) | {4: 1}
    assert results[4]["offending"][-1]["text"] == "You,JHYRX"
    assert (
        results[1]
        == results[2]
        == results[3]
        == {"score": 0, "predicted": 0, "offending": []}
    )


@pytest.mark.parametrize("labels", [[], [(5, 1)], [(1, 1), (2, 0), (4, 0), (5, 1)]])
def test_model_with_too_few_labels_predicts_non_toxic(spark, odd_docs, no_docs, labels):
    untrained_model = fit_toxicity(odd_docs, make_labels(spark, labels))
    assert untrained_model.score(odd_docs).filter(
        "predicted = 0 AND score = 0"
    ).count() == len(EDGE_CASE_TEXTS)
    assert untrained_model.score(no_docs).isEmpty()
