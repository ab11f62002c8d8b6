"""Test the edit-distance join against brute-force Levenshtein distance over all pairs of lines."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import repeated_lines
from kerbline.llm.edit_distance import bounded_edit_distance, probes
from kerbline.llm.execution import map_batches
from kerbline.llm.repeated_lines import find_repeated_lines, remove_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=1000, deadline=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 4))
def test_bounded_edit_distance_matches_reference(left, right, max_edits):
    distance = edit_distance(left, right)
    assert bounded_edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


@pytest.mark.parametrize("max_edits", range(5))
def test_probes_match_a_segment_of_every_string_within_max_edits(max_edits):
    rng = random.Random(max_edits)
    for _ in range(2000):
        line = generate_text(rng, rng.randint(4, 8))
        shorter, longer = sorted([line, add_typos(rng, line, max_edits)], key=len)
        segments = {
            (index, shorter[start:stop])
            for start, stop, index, is_segment in probes(len(shorter), max_edits)
            if is_segment
        }
        assert len(segments) == max_edits + 1
        assert segments & {
            (index, longer[start:stop])
            for start, stop, index, _ in probes(len(longer), max_edits)
        }


@pytest.mark.parametrize("max_edits", [2, 3])
def test_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "",
        " \r",
        "Yes.",
        "a" * 21,
        *(generate_text(rng, rng.randint(3, 9)) for _ in range(25)),
    ]
    documents = [
        [add_typos(rng, rng.choice(base_lines), rng.randrange(4)) for _ in range(6)]
        for _ in range(40)
    ]
    lines = [
        ((doc_id, line_no), line)
        for doc_id, doc in enumerate(documents)
        for line_no, line in enumerate(doc)
        if line.strip()
    ]

    def is_repeat(line, earlier):
        comparable = (
            min(len(line), len(earlier)) >= 20
            and abs(len(line) - len(earlier)) <= max_edits
        )
        return (
            line == earlier or comparable and edit_distance(line, earlier) <= max_edits
        )

    sources = [
        (
            pos,
            next(
                earlier_pos
                for earlier_pos, earlier in lines
                if is_repeat(line, earlier)
            ),
        )
        for pos, line in lines
    ]
    result_df = find_repeated_lines(
        make_corpus(spark, ["\n".join(doc) for doc in documents]), max_edits=max_edits
    )
    assert sorted(result_df.collect()) == [
        (*pos, source) for pos, source in sources if source != pos
    ]


def test_finds_all_repeats_when_bucket_exceeds_tile_size(spark):
    numbers = [
        f"{number:07d}" for number in random.Random(2).sample(range(10**7), 1500)
    ]
    texts = [
        f"Everything on this page was posted by visitor {number}" for number in numbers
    ]
    sources = (
        next(
            i
            for i, candidate in enumerate(numbers)
            if bounded_edit_distance(number, candidate, 2) is not None
        )
        for number in numbers
    )
    expected = [
        (doc_id, 0, (source, 0))
        for doc_id, source in enumerate(sources)
        if source != doc_id
    ]
    assert 100 < len(expected) < 1400
    assert sorted(find_repeated_lines(make_corpus(spark, texts)).collect()) == expected


def test_index_entry_schemas_have_no_binary_columns(spark, monkeypatch):
    schemas = []

    def spy_map_batches(rows, function, schema):
        schemas.append(schema)
        return map_batches(rows, function, schema)

    monkeypatch.setattr(repeated_lines, "map_batches", spy_map_batches)
    line = generate_text(random.Random(4), 12)
    assert find_repeated_lines(make_corpus(spark, [line, f"{line}!"])).collect() == [
        (1, 0, (0, 0))
    ]
    assert schemas and not any("binary" in schema for schema in schemas)


def test_remove_lines_preserves_other_lines(spark):
    footer = "Subscribe to our made-up newsletter"
    docs_df = make_corpus(
        spark, [f"First\n{footer}\n", f"{footer}!\n\nSecond \r\n\nFirst", footer, None]
    )
    cleaned = collect_by_id(
        remove_lines(docs_df, find_repeated_lines(docs_df), report_as="gone")
    )
    assert [cleaned[doc_id]["text"] for doc_id in range(4)] == [
        f"First\n{footer}\n",
        "\nSecond \r\n",
        "",
        None,
    ]
    assert [
        [line["line_no"] for line in cleaned[doc_id]["gone"]] for doc_id in range(4)
    ] == [[], [0, 4], [0], []]


def test_edge_case_rows(odd_docs):
    cleaned_df = remove_lines(odd_docs, find_repeated_lines(odd_docs))
    assert cleaned_df.columns == odd_docs.columns
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(cleaned_df).items()
    } == EDGE_CASE_TEXTS | {1: None, 5: ""}


def test_empty_input(no_docs):
    assert remove_lines(no_docs, find_repeated_lines(no_docs)).isEmpty()
