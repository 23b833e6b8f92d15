"""Tests that PII detection matches reference regexes and that terms are redacted only if they disclose an entity.

All names, addresses and numbers in this module are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from feedwright.llm.personal_data import PiiSanitiser
from feedwright.llm.queries import personal_data_spans, read_table
from tests.llm.samples import EDGE_CASE_ROWS, documents


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def sanitise_texts(spark, texts, **options):
    return sorted(
        PiiSanitiser(documents(spark, list(enumerate(texts))), **options)
        .documents()
        .collect()
    )


def test_detected_spans_match_reference_regexes(spark):
    fragments = [
        *"@..-- +(a_é\U0001f600",
        "1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 555 010",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    actual = [
        [span[:3] for span in row.spans]
        for row in sanitise_texts(spark, texts, max_disclosure=2)
    ]
    assert actual == list(map(plain_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(
        REFERENCE_PII_RULES
    )


def test_long_character_runs_cause_no_stack_overflow_or_missed_matches(spark):
    texts = [
        "1" * 300_000 + " x a@b.co",
        "a" * 300_000 + " @ 10.0.0.1",
        "a@" + "b." * 100_000 + "c",
    ]
    kinds = [[span.kind for span in row.spans] for row in sanitise_texts(spark, texts)]
    assert kinds == [["term", "term", "email"], ["term", "ip"], ["email"]]


def test_overlapping_spans_are_replaced_once(spark):
    (row,) = sanitise_texts(spark, ["é 10.0.0.1@host.example, +1 555 010 9999!"])
    assert row.text == "é <email>, <phone>!"
    assert [span.kind for span in row.spans] == ["email", "ip", "phone"]


@pytest.mark.usefixtures("as_if_large")
def test_identifying_terms_are_generalised_or_removed(spark):
    filler = " and the" * 20
    pii_texts = [
        f"the Marwick and the Zyll jo@host.example note{i}{filler} Marwick lonely"
        for i in range(3)
    ]
    clean_texts = [f"the mill and the note{i}" for i in range(96)] + ["Marwick"]
    sanitiser = PiiSanitiser(documents(spark, list(enumerate(pii_texts + clean_texts))))
    rows = sorted(sanitiser.documents().collect())

    # Many words start with "m", so that initial is safe to keep. "z" and "l" each identify a single word.
    assert rows[0].text == f"the m. and the  <email> n.{filler} m. "
    assert [span.kind for span in rows[0].spans] == [
        "term",
        "term",
        "email",
        "term",
        "term",
        "term",
    ]
    assert [(row.text, row.spans) for row in rows[3:]] == [
        (text, []) for text in clean_texts
    ]
    disclosures = {row.form: row.disclosure for row in sanitiser.disclosures.collect()}
    expected = {"marwick": math.log(100 / 4) / math.log(100 / 3), "zyll": 1, "z.": 1}
    expected |= {f"note{i}": math.log(100 / 6) / math.log(100 / 3) for i in range(3)}
    expected |= dict.fromkeys(
        ["lonely", "l.", "jo", "j.", "host", "h.", "example", "e."], 1
    )
    assert disclosures == pytest.approx(expected)


def test_name_is_generalised_regardless_of_distance_from_email(spark):
    body = " at the zoo" * 50
    rows = sanitise_texts(
        spark,
        [*["Zyll jo@host.example"] * 9, f"Zyll{body} jo@host.example", *[body] * 90],
    )
    assert [row.text for row in rows] == [
        *["z. <email>"] * 9,
        f"z.{body} <email>",
        *[body] * 90,
    ]


def test_every_name_in_a_long_address_list_is_generalised(spark):
    address_list = "\n".join(f"Name{i} box{i}@host.example" for i in range(3000))
    rows = sanitise_texts(spark, [address_list, "nothing"])
    assert [row.text for row in rows] == ["\n".join(["n. <email>"] * 3000), "nothing"]


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_pairwise_scoring(spark):
    rng = random.Random(1)
    words = [
        f"{letter}{letter}{vowel}"
        for letter in "bcdfghjklmnpqrstvwxz"
        for vowel in "aeiou"
    ]
    emails = [f"{word}@host.example" for word in words[::9]] + [
        "al@home.example al@work.example"
    ]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    samples = [
        rng.choices(words, weights, k=30) + rng.sample(emails, rng.randrange(3))
        for _ in range(40)
    ]
    texts = [
        " ".join([*tokens, "all@host.example"]) for tokens in samples + samples[:8]
    ]

    terms = [set(re.findall(r"\w+", text)) for text in texts]
    forms = [doc_terms | {f"{term[0]}." for term in doc_terms} for doc_terms in terms]
    entities = [
        {f"email:{token}" for token in text.split() if "@" in token} for text in texts
    ]
    expected_disclosures = {}
    for entity, form in {
        (entity, form)
        for doc_entities, doc_forms in zip(entities, forms)
        for entity in doc_entities
        for form in doc_forms
    }:
        p_entity = sum(entity in doc_entities for doc_entities in entities) / len(texts)
        p_form = sum(form in doc_forms for doc_forms in forms) / len(texts)
        p_joint = sum(
            entity in doc_entities and form in doc_forms
            for doc_entities, doc_forms in zip(entities, forms)
        ) / len(texts)
        if (
            p_entity < 1
            and (
                disclosure := math.log(p_joint / p_entity / p_form)
                / -math.log(p_entity)
            )
            > 0.55
        ):
            expected_disclosures[entity, form] = disclosure

    def redact_token(token, doc_entities):
        if "@" in token:
            return "<email>"
        return next(
            form
            for form in (token, f"{token[0]}.", "")
            if all(
                (doc_entity, form) not in expected_disclosures
                for doc_entity in doc_entities
            )
        )

    sanitiser = PiiSanitiser(
        documents(spark, list(enumerate(texts))), max_disclosure=0.55
    )
    assert len(expected_disclosures) > 50
    assert {
        row[:2]: row.disclosure for row in sanitiser.disclosures.collect()
    } == pytest.approx(expected_disclosures)
    expected_texts = [
        " ".join(redact_token(token, doc_entities) for token in text.split())
        for text, doc_entities in zip(texts, entities)
    ]
    assert [
        row.text for row in sorted(sanitiser.documents().collect())
    ] == expected_texts


def test_unique_name_with_single_occurrence_email_is_generalised(spark):
    clean_texts = [f"ask the zoo about note{i}" for i in range(20)]
    rows = sanitise_texts(spark, ["ask Zyll jo@host.example", *clean_texts])
    assert rows[0].text == "ask z. <email>"
    assert [(row.text, row.spans) for row in rows[1:]] == [
        (text, []) for text in clean_texts
    ]


def test_entity_found_only_in_duplicate_documents_is_redacted(spark):
    rows = sanitise_texts(spark, ["Zyll jo@host.example"] * 5 + ["other"] * 20)
    assert [row.text for row in rows] == [" <email>"] * 5 + ["other"] * 20


def test_edge_case_rows(spark, odd_documents, no_documents):
    expected = [
        (doc_id, text or "", [])
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id is not None
    ]
    assert sorted(PiiSanitiser(odd_documents).documents().collect()) == expected
    assert PiiSanitiser(no_documents).documents().isEmpty()
    sanitised_duplicates_df = PiiSanitiser(
        documents(spark, [(1, "to a@b.co")] * 2)
    ).documents()
    assert (
        sanitised_duplicates_df.select("doc_id", "text").collect()
        == [(1, "to <email>")] * 2
    )


def test_sample_table(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        spans, row = plain_spans(text), rows_by_id.pop(doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert bool(row.spans) == bool(spans)
    assert not rows_by_id
