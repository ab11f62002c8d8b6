"""Tests that each pipeline stage removes only the expected content. The documents and the toxic term are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, PLAIN_TEXT, collect_by_id, generate_text

FOOTER = "Subscribe to our newsletter for more"


def write_auxiliary_tables(data_dir, labels, items):
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": list(labels.values())}),
        f"{data_dir}/labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        f"{data_dir}/benchmark.parquet",
    )


def test_each_stage_filters_output_of_previous_stage(spark, data_dir, out_dir):
    rng = random.Random(6)
    benchmark_item = generate_text(rng, 20)
    article = generate_text(rng, 200)
    clean_texts = {doc_id: generate_text(rng, 30) for doc_id in range(100, 200)}
    toxic_texts = {
        doc_id: f"{generate_text(rng, 20)}. You wixquoth!\n{FOOTER}"
        for doc_id in range(30)
    }
    injected_texts = {
        40: f"{generate_text(rng, 30)}\n{FOOTER}",
        41: f"Only this stays\n{FOOTER}!",
        42: article,
        43: article,
        44: f"{article} and a few words more",
        45: f"{generate_text(rng, 500)} {benchmark_item} {generate_text(rng, 500)}",
    }
    texts = clean_texts | toxic_texts | injected_texts
    documents = pa.table(
        {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "n_chars": map(len, texts.values()),
        }
    )
    pq.write_table(documents, f"{data_dir}/documents.parquet")
    write_auxiliary_tables(
        data_dir,
        dict.fromkeys(clean_texts, 0) | dict.fromkeys(range(25), 1) | {40: 0, 41: 0},
        [benchmark_item],
    )

    packed_df = corpus_pipeline.run(spark, data_dir, out_dir)
    remaining_ids = set(texts)
    for name, dropped in {
        "toxicity": toxic_texts,
        "line_dedup": [43],
        "near_dedup": [44],
        "decontamination": [45],
    }.items():
        stage_output = pq.read_table(f"{out_dir}/{name}")
        remaining_ids -= set(dropped)
        assert (
            stage_output.column_names == documents.column_names
            and collect_by_id(stage_output).keys() == remaining_ids
        )
    expected = texts | {41: "Only this stays"}
    assert collect_by_id(stage_output) == {
        doc_id: {"text": expected[doc_id], "n_chars": len(expected[doc_id])}
        for doc_id in remaining_ids
    }
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", []),
        ("line_dedup", [5]),
        ("near_dedup", [5]),
        ("decontamination", [-(2**63), 5]),
        ("packing", []),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, data_dir, name, dropped
):
    write_auxiliary_tables(data_dir, {1: 0, 5: None}, [PLAIN_TEXT, None])
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_docs, data_dir)
    assert {
        row.doc_id for row in result.select("doc_id").collect()
    } == EDGE_CASE_TEXTS.keys() - dropped
    assert name == "packing" or result.columns == odd_docs.columns
    assert stage(spark, no_docs, data_dir).isEmpty()
