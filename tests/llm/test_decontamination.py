"""Tests for benchmark contamination detection, checked against brute-force containment of all document-item pairs."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from kerbline.llm import jobs, jobs_sql
from kerbline.llm.decontamination import find_contamination
from tests.comparison import run_sql
from tests.llm.corpora import (
    LONG_TEXT,
    PLAIN_TEXT,
    collect_by_id,
    make_corpus,
    make_corpus_from_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingles(text, length):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return {
        tuple(tokens[start : start + length])
        for start in range(len(tokens) - length + 1)
    }


def to_benchmark_items(docs):
    return docs.withColumnRenamed("doc_id", "item_id")


def test_matches_brute_force_for_all_item_sizes(spark):
    rng = random.Random(5)
    items = [words(rng, size) for size in (3, 5, 6, 8, 12, 19, 20, 36, 70, 300)]
    texts = []
    for item in items:
        midpoint = len(item) // 2
        variants = [
            item,
            [f"{word.upper()},\n" for word in item],
            *(item[: round(len(item) * fraction)] for fraction in (0.5, 0.7, 0.8, 0.9)),
            [*item[: midpoint + 2], *words(rng, 500), *item[max(midpoint - 2, 0) :]],
        ]
        texts += [
            f"{generate_text(rng, rng.randrange(2000))} {' '.join(variant)} {generate_text(rng, 9)}"
            for variant in variants
        ]
    items = [" ".join(item) for item in items]
    texts += items

    shingle_lengths = [min(len(item.split()), 5) for item in items]
    overlaps = (
        (
            doc_id,
            item_id,
            len(doc_shingles & item_shingles),
            len(doc_shingles & item_shingles) / len(item_shingles),
        )
        for doc_id, text in enumerate(texts)
        for item_id, item_shingles in enumerate(map(shingles, items, shingle_lengths))
        for doc_shingles in [shingles(text, shingle_lengths[item_id])]
    )
    expected = [overlap for overlap in overlaps if overlap[3] >= 0.75]
    assert any(containment == 0.75 for *_, containment in expected)
    assert (
        sorted(
            find_contamination(
                make_corpus(spark, texts), to_benchmark_items(make_corpus(spark, items))
            ).collect()
        )
        == expected
    )


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(
    spark, data_dir
):
    # The items and texts are synthetic.
    items = ["zuba", "kelo mira", "tavo niku sepa dori"]
    texts = [
        "fa fa fa KELO, mira fa zuba zuba",
        "fa tavo niku sepa dori",
        "zubat mira kelo tavo niku sepa",
        "zuba",
    ]
    pq.write_table(
        pa.table({"item_id": range(3), "text": items}), f"{data_dir}/benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": range(4), "text": texts}), f"{data_dir}/documents.parquet"
    )
    actual = collect_by_id(jobs.contaminated_documents(spark, data_dir))
    assert [actual[doc_id]["item_ids"] for doc_id in range(4)] == [[0, 1], [2], [], [0]]
    assert actual == collect_by_id(run_sql(jobs_sql.CONTAMINATED_DOCUMENTS, data_dir))


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = collect_by_id(run_sql(jobs_sql.CONTAMINATED_DOCUMENTS, sample_dir))
    assert any(row["contaminated"] for row in expected.values())
    assert collect_by_id(jobs.contaminated_documents(spark, sample_dir)) == expected


def test_handles_edge_case_rows(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    rows = [
        (1, suffix),
        (2, PLAIN_TEXT),
        (2, PLAIN_TEXT),
        (2, "other words"),
        (3, None),
        (4, "?"),
        (None, PLAIN_TEXT),
    ]
    matches_df = find_contamination(
        odd_docs,
        with_conflicting_columns(
            to_benchmark_items(make_corpus_from_rows(spark, rows))
        ),
    )
    assert sorted(matches_df.collect()) == [
        (-(2**63), 2, 36, 1.0),
        (4, 1, 8, 1.0),
        (5, 2, 36, 1.0),
    ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark, no_docs):
    docs = make_corpus(spark, [PLAIN_TEXT])
    assert find_contamination(no_docs, to_benchmark_items(docs)).isEmpty()
    assert find_contamination(docs, to_benchmark_items(no_docs)).isEmpty()
