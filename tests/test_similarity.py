"""Check that the similarity join returns the same pairs as a brute-force comparison."""

import math
import random
import re
from fractions import Fraction
from functools import cache

import pytest

from kerbline.operators.similarity import similarity_join
from kerbline.plans.ticket_streets import fuzzy_match_ticket_streets
from tests.tables import make_dictionary_line, make_ticket, write_tables


@cache
def score(left: str, right: str) -> int:
    a, b = (
        " ".join(sorted(re.findall("[a-z0-9]+", name.lower())))
        for name in (left, right)
    )
    if not a or not b:
        return 0
    lcs_row = [0] * (len(b) + 1)
    for char_a in a:
        prev_row = lcs_row[:]
        for index, char_b in enumerate(b, start=1):
            lcs_row[index] = max(
                prev_row[index],
                lcs_row[index - 1],
                prev_row[index - 1] + (char_a == char_b),
            )
    return math.floor(Fraction(200 * lcs_row[-1], len(a) + len(b)) + Fraction(1, 2))


def add_typos(rng: random.Random, name: str) -> str:
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        index = rng.randrange(len(name))
        name = (
            name[:index]
            + rng.choice(["", "a", name[index] * 2, " "])
            + name[index + 1 :]
        )
    return name


def collect_similar_pairs(spark, probes, entries, **options):
    left = spark.createDataFrame(probes, "area int, probe string")
    right = spark.createDataFrame(entries, "area int, entry string")
    pairs = similarity_join(left, right, "probe", "entry", ["area"], **options)
    return sorted(map(tuple, pairs.select("area", "probe", "entry", "score").collect()))


@pytest.mark.parametrize("threshold", [97, 90, 70])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    words = ["park", "avenue", "aaaa", "boulevard", "42", "mississippi"]
    names = [" ".join(rng.choices(words, k=rng.randint(2, 9))) for _ in range(20)]
    entries = sorted(
        {(rng.randrange(2), add_typos(rng, name)) for name in names * 2} | {(0, "--")}
    )
    probes = sorted(
        {(rng.randrange(2), add_typos(rng, name)) for name in names * 3}
        | {(0, "?"), (0, "a " * 300)}
    )
    expected = [
        (area, probe, entry, score(probe, entry))
        for area, probe in probes
        for entry_area, entry in entries
        if area == entry_area and score(probe, entry) > threshold
    ]
    assert any(pair[3] < 100 for pair in expected)
    assert (
        collect_similar_pairs(
            spark, [*probes, (0, None), (None, names[0])], entries, threshold=threshold
        )
        == expected
    )


def test_single_edit_match_requires_combined_length_of_forty(spark):
    entries = [(1, "a" * 19), (2, "a" * 20), (3, "park avenue")]
    probes = [(1, "a" * 20), (2, "a" * 21), (3, "Avenue, Park"), (3, "parks avenue")]
    assert collect_similar_pairs(spark, probes, entries) == [
        (2, "a" * 21, "a" * 20, 98),
        (3, "Avenue, Park", "park avenue", 100),
    ]


def test_matches_max_length_name_that_expands_when_lowercased(spark, data_dir):
    name = "İZMİR AND İSTANBUL MEMORIAL WALK"
    assert len(name) == 32
    write_tables(
        data_dir,
        street_dictionary=[make_dictionary_line(name)],
        tickets=[make_ticket(street_name=name[:-1])],
    )
    assert [
        row.score for row in fuzzy_match_ticket_streets(spark, data_dir).collect()
    ] == [99]
