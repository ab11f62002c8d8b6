"""Test licence matching against a reference TF-IDF, and licence inheritance. All projects and files are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from kerbline.llm.licence_templates import TEMPLATES
from kerbline.llm.licences import scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus, generate_text


def wrap_with_prefix(text, prefix=""):
    return textwrap.indent(textwrap.fill(text, 60), prefix)


def test_similarities_match_reference_tf_idf(spark):
    rng = random.Random(9)
    templates = {
        name: TEMPLATES[name]
        for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "MIT", "MPL-2.0")
    }
    variants = [(name, text) for name, texts in templates.items() for text in texts]
    lines = [
        " ".join(
            word if rng.random() < keep_prob else generate_text(rng, rng.randrange(2))
            for word in text.split()
        )
        for _, text in variants
        for keep_prob in (1, 0.95, 0.85, 0.7, 0.5)
    ]

    def extract_terms(text):
        return re.findall(r"\d+(?:\.\d+)+|[^\W_]+", text.lower())

    doc_frequencies = Counter(
        term for line in lines for term in set(extract_terms(line))
    )

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((len(lines) + 1) / (doc_frequencies[term] + 1)))
            for term, count in Counter(extract_terms(text)).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(line):
        query = vectorize(line)
        cosines = (
            (sum(query.get(term, 0) * x for term, x in vectorize(text).items()), name)
            for name, text in variants
        )
        neg_cosine, name = min((-round(cosine, 9), name) for cosine, name in cosines)
        return (
            (name, pytest.approx(-neg_cosine)) if -neg_cosine >= 0.75 else (None, None)
        )

    actual = collect_by_id(
        scan_licences(
            make_corpus(spark, lines).withColumn("path", lit("project/file")), templates
        )
    )
    assert {
        doc_id: (row["licence"], row["similarity"]) for doc_id, row in actual.items()
    } == dict(enumerate(map(find_best_match, lines)))
    assert 20 < sum(row["licence"] is None for row in actual.values()) < 60


def test_files_use_own_licence_or_inherit_from_nearest_directory(spark):
    code = "\n".join(generate_text(random.Random(seed), 8) for seed in range(40))
    files = [
        (
            "tool/LICENSE",
            "Copyright A. Nobody. All rights reserved.\n\n"
            + wrap_with_prefix(TEMPLATES["MIT"][2]),
        ),
        ("tool/main.py", code),
        ("/tool//a/b/c/deep.py", None),
        (
            "tool/header.py",
            wrap_with_prefix(TEMPLATES["Apache-2.0"][1], "# ") + "\n" + code,
        ),
        (
            "tool/footer.md",
            f"{code}\nAll rights reserved.\nLicensed under CC BY-SA 4.0",
        ),
        (
            "tool/vendor/COPYING",
            wrap_with_prefix(TEMPLATES["BSD-3-Clause"][1]).replace(". ", ".\n\n"),
        ),
        ("tool/vendor/lib/part.c", code),
        ("tool/vendored/part.c", code),
        ("tool/private/licence.txt", "Ask the owner before you do anything with this."),
        ("tool/private/license.py", code),
        ("other/main.py", code),
        ("dual/LICENSE-MIT", "Released under the MIT License."),
        ("dual/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0."),
        ("dual/lib.rs", code),
        (None, "// SPDX-License-Identifier: GPL-2.0"),
    ]
    files_df = spark.createDataFrame(
        [(i, *file) for i, file in enumerate(files)], ["doc_id", "path", "text"]
    )
    actual = (
        scan_licences(files_df)
        .orderBy("doc_id")
        .select("licence", "basis", "granted_by")
        .collect()
    )
    assert actual == [
        ("MIT", "licence file", 0),
        ("MIT", "inherited", 0),
        ("MIT", "inherited", 0),
        ("Apache-2.0", "notice", 3),
        ("CC-BY-SA-4.0", "notice", 4),
        ("BSD-3-Clause", "licence file", 5),
        ("BSD-3-Clause", "inherited", 5),
        ("MIT", "inherited", 0),
        ("NOASSERTION", "licence file", 8),
        ("NOASSERTION", "inherited", 8),
        (None, None, None),
        ("MIT", "licence file", 11),
        ("Apache-2.0", "licence file", 12),
        ("Apache-2.0", "inherited", 12),
        ("GPL-2.0", "notice", 14),
    ]


def test_edge_case_rows(odd_docs):
    files_df = odd_docs.withColumns(
        {
            "path": expr(
                "CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN '' WHEN 4 THEN 'LICENSE' ELSE 'a/b' END"
            ),
            "text": expr(
                r"if(doc_id = 4, text || '\nReleased under the MIT License.', text)"
            ),
        }
    )
    actual = {
        doc_id: row["licence"]
        for doc_id, row in collect_by_id(scan_licences(files_df)).items()
    }
    assert actual == dict.fromkeys(EDGE_CASE_TEXTS, "MIT") | {1: None}


def test_empty_input(no_docs):
    assert scan_licences(no_docs.withColumn("path", lit("a/b"))).isEmpty()
