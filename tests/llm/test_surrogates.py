"""Test PII detection and one-to-one pseudonymization. All names, addresses, numbers and keys are synthetic."""

import re

import pytest

from kerbline.llm import names
from kerbline.llm.jobs import pseudonymize_documents
from kerbline.llm.personal_data import (
    find_mentions,
    generate_surrogate,
    format_surrogate,
)
from kerbline.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_corpus

KEY = b"made-up key"


def shape(text):
    return re.sub(
        "[a-z]",
        "a",
        re.sub("[A-Z]", "A", re.sub(r"\d", "9", re.sub("[а-я]", "я", text))),
    )


def collect_replaced_texts(spark, texts, key=KEY):
    rows_by_id = collect_by_id(replace_personal_data(make_corpus(spark, texts), key))
    return [rows_by_id[doc_id]["text"] for doc_id in range(len(texts))]


@pytest.mark.parametrize(
    ("before", "value", "after", "kind"),
    [
        ("Write to ", "Jo.Doe+7@mail3.example.org", ".", "email"),
        ("(", "иван@example.org", ")", "email"),
        ("+1 ", "(017) 555-0142", "%%%", "phone"),
        ("call ", "202.555.0142", ".", "phone"),
        ("+44 ", "20 7946 0958", " today", "phone"),
        ("card ", "4111 1111 1111 1111", "", "card"),
        ("", "4111111111111111", "###", "card"),
        ("IBAN ", "GB82 WEST 1234 5698 7654 32", " please", "iban"),
        ("SSN ", "900-12-3456", "", "ssn"),
        ("from ", "203.0.113.77", ".", "ip address"),
        ('api_key = "', "Zx9-made-up-Q7", '"', "secret"),
        ("AKIA", "MADEUPMADEUP0000", "", "secret"),
    ],
)
def test_surrogate_preserves_kind_and_format(before, value, after, kind):
    (mention,) = find_mentions(before + value + after)
    assert mention[:3] == (len(before), len(before + value), kind)
    surrogate = format_surrogate(
        value, kind, generate_surrogate(KEY, kind, mention.identity, 0)
    )
    assert surrogate != value and shape(surrogate) == shape(value)
    assert [detected[:3] for detected in find_mentions(before + surrogate + after)] == [
        mention[:3]
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Order 4111111111111112 has a wrong check digit.",
        "Version 1.2.3.4.5, address 300.1.1.1, on 2021-03-28 at 3.4111111111111111 per cent",
        "The password: something else. Meet @home.",
        "Mary had a little lamb. New York is large.",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    english, second_english, russian = collect_replaced_texts(
        spark,
        [
            "Mary Plumtree met Mr. John Q. Plumtree. Then Mary thanked PLUMTREE's friend.",
            "Dr. Plumtree and Mrs. Zorina Fallow",
            "Анна Морозова и Иван Морозов",
        ],
    )
    pattern = r"(\w+) (\w+) met Mr\. (\w+) Q\. \2\. Then \1 thanked (\w+)'s friend\."
    female_name, surname, male_name, uppercase_surname = re.fullmatch(
        pattern, english
    ).groups()
    assert (
        not {female_name, surname, male_name} & {"Mary", "Plumtree", "John"}
        and uppercase_surname == surname.upper()
    )
    assert [
        names.GIVEN_NAME_KINDS[name.lower()] for name in (female_name, male_name)
    ] == [names.FEMALE_NAME, names.MALE_NAME]

    unlisted_name_surrogate, other_surname = re.fullmatch(
        rf"Dr\. {surname} and Mrs\. (\w+) (\w+)", second_english
    ).groups()
    assert names.GIVEN_NAME_KINDS[
        unlisted_name_surrogate.lower()
    ] == names.FEMALE_NAME and other_surname not in (surname, "Fallow")
    assert (
        re.fullmatch(r"[А-Я][а-я]+[ая] ([А-Я][а-я]+)а и [А-Я][а-я]+[^ая] \1", russian)
        and "Морозов" not in russian
    )


def test_surrogate_is_consistent_across_formats_and_depends_on_key(spark):
    texts = ["+1 (202) 555-0142, JO@EXAMPLE.ORG", "202-555-0142, jo@example.org"]
    first, second = collect_replaced_texts(spark, texts)
    assert (
        re.sub(r"\W", "", first.lower()) == "1" + re.sub(r"\W", "", second)
        and second != texts[1]
    )
    assert collect_replaced_texts(spark, texts[1:] * 300) == [second] * 300
    assert collect_replaced_texts(spark, texts, b"another made-up key")[1] != second


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    ip_addresses = [("ip address", f"1.1.{i // 10}.{i % 10}") for i in range(100)]
    emails = [("email", f"{digit}@a.b") for digit in range(10)]
    phone_numbers = [("phone", f"{i:02d}") for i in range(100)]
    female_names = [(names.FEMALE_NAME, f"name{i}") for i in range(500)]
    entities = ip_addresses + emails + phone_numbers + female_names
    assigned = assign_surrogates(
        spark.createDataFrame(entities, "kind string, identity string"), KEY
    ).collect()
    surrogates = {(row.kind, row.surrogate) for row in assigned}
    assert len(assigned) == len(surrogates) == len(entities) and not surrogates & set(
        entities
    )


def test_sample_documents_change_only_in_the_reported_spans(spark, sample_dir):
    originals = collect_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    actual = collect_by_id(pseudonymize_documents(spark, sample_dir))
    assert actual.keys() == originals.keys()
    output_text = "\n".join(row["text"] for row in actual.values())
    pii_pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}|[0-9a-f]{40}"
    pii_values = {
        value
        for row in originals.values()
        for value in re.findall(pii_pattern, row["text"])
    }
    assert len(pii_values) > 20 and not any(
        value in output_text for value in pii_values
    )
    for doc_id, row in actual.items():
        replaced_positions = {
            pos
            for span in row["replaced"]
            for pos in range(span["start"], span["stop"])
        }
        char_pairs = zip(row["text"], originals[doc_id]["text"], strict=True)
        assert {
            pos for pos, (new, old) in enumerate(char_pairs) if new != old
        } <= replaced_positions


def test_edge_case_rows(odd_docs):
    with_email_df = odd_docs.selectExpr(
        "* EXCEPT (text)", "if(doc_id = 4, text || ' jo@example.org', text) AS text"
    )
    actual = {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            replace_personal_data(with_email_df, KEY)
        ).items()
    }
    actual[4], _, email = actual[4].rpartition(" ")
    assert (
        actual == EDGE_CASE_TEXTS
        and shape(email) == "aa@aaaaaaa.aaa"
        and email != "jo@example.org"
    )


def test_empty_input(no_docs):
    assert replace_personal_data(no_docs, KEY).isEmpty()
