"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm.personal_data import find_entities, sanitise
from tests.llm.corpora import (
    collect_multiset,
    make_document_rows,
    make_edge_case_rows,
    table,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted_digits = [
        d * (1 + position % 2)
        for position, d in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(weighted_digits) <= 19
        and sum(d - 9 * (d > 9) for d in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.-+ ()7é٣", "b.c", "x@y.z", "1.2", "0255.", "256", "+1 (555", "4111"]
FRAGMENTS += ["4111111111111111"]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_entities_match_reference_patterns(text):
    assert list(find_entities(text)) == [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_entities("a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 +1" + " " * 10**6)
        == {}
    )


def test_identifying_terms_are_generalised_or_removed_and_common_terms_are_preserved(
    spark,
):
    clean_texts = [
        f"Please write to the berry farm in town, number {n}." for n in range(60)
    ]
    pii_text = f"Žofie: please write to Bergqvist in town, zb@farm.example. {'the ' * 10}BERGQVIST"
    rows = (
        sanitise(table(spark, make_document_rows([pii_text, *clean_texts])))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        rows[0].text
        == f"[REMOVED]: please write to Ber* in town, [EMAIL]. {'the ' * 10}BER*"
    )
    assert list(map(tuple, rows[0].spans)) == [
        ("removed", 0, 5),
        ("generalised", 23, 32),
        ("email", 42, 57),
        ("generalised", 99, 108),
    ]
    assert [(row.text, row.spans) for row in rows[1:]] == [
        (text, []) for text in clean_texts
    ]


def test_disclosure_depends_on_document_frequency(spark):
    texts = [
        "alpha beta 10.0.0.1",
        "Alpha beta 10.0.0.001",
        *["beta"] * 6,
        *["other"] * 24,
    ]
    # The entity carries 4 bits of information. "alpha" discloses all 4, "beta" log2(32 / 8) = 2.
    docs_df = table(spark, make_document_rows(texts))
    for limit, expected in [
        (0.51, "[REMOVED] beta [IP]"),
        (0.49, "[REMOVED] [REMOVED] [IP]"),
    ]:
        assert (
            sanitise(docs_df, max_disclosure=limit).filter("doc_id = 0").first().text
            == expected
        )


def test_overlapping_entities_keep_their_spans_and_are_fully_redacted(spark):
    (row,) = sanitise(
        table(spark, make_document_rows(["🙂 1.2.3.4@a.bc +1 22.33.44.55 66"]))
    ).collect()
    assert list(map(tuple, row.spans)) == [
        ("email", 2, 14),
        ("ip", 2, 9),
        ("phone", 15, 32),
        ("ip", 18, 29),
    ]
    assert row.text == "🙂 [EMAIL] [PHONE]"


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), *[(None, "4111 1111 1111 1111", None)] * 2]
    expected = [(doc_id, text or "") for doc_id, text, _ in make_edge_case_rows()] + [
        (None, "[CARD]")
    ] * 2
    assert collect_multiset(sanitise(table(spark, rows)), "doc_id", "text") == Counter(
        expected
    )
    assert sanitise(table(spark, [])).collect() == []


def test_identifying_terms_are_redacted_regardless_of_distance_from_entity(spark):
    filler = "the " * 300
    texts = [
        f"Dear Bergqvist, {filler}zb@farm.example {filler}Žofie",
        *["Dear the berry"] * 60,
    ]
    actual = (
        sanitise(table(spark, make_document_rows(texts)))
        .filter("doc_id = 0")
        .first()
        .text
    )
    assert actual == f"Dear Ber*, {filler}[EMAIL] {filler}[REMOVED]"


def test_term_entity_cooccurrence_is_counted_across_whole_document(spark):
    filler = "the " * 20
    email_with_term = "quist@farm.example"
    texts = [
        "alpha 10.0.0.1",
        *[f"alpha {filler}10.0.0.1"] * 5,
        f"Quist {email_with_term}",
        *[email_with_term] * 5,
    ]
    expected = ["[REMOVED] [IP]", *[f"[REMOVED] {filler}[IP]"] * 5, "[REMOVED] [EMAIL]"]
    expected += ["[EMAIL]"] * 5 + ["the"] * 60
    rows = (
        sanitise(table(spark, make_document_rows(texts + ["the"] * 60)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == expected


@pytest.mark.parametrize("limit", [0.45, 0.8, 1.0])
def test_redactions_match_brute_force_term_entity_scoring(spark, limit):
    rng = random.Random(0)
    addresses = [f"p{n}@farm.example" for n in range(40)]
    words = [f"{n % 150:03}w{n}" for n in range(600)]
    texts = [
        rng.choices(words, [1 / (n + 1) for n in range(600)], k=40)
        + rng.choices(
            addresses, [1 / (n + 1) for n in range(40)], k=rng.choice([0, 0, 1, 4])
        )
        for _ in range(80)
    ]
    rows = make_document_rows(list(map(" ".join, texts)))
    rows += rows[:10]
    inverted_index = defaultdict(set)
    for row_index, (_, text, _) in enumerate(rows):
        for word in text.split():
            inverted_index[word].add(row_index)
            inverted_index[word[:3]].add(row_index)

    def discloses_entity(term, entity):
        conditional_prob = len(inverted_index[term] & inverted_index[entity]) / len(
            inverted_index[term]
        )
        return (
            1
            + math.log(conditional_prob)
            / math.log(len(rows) / len(inverted_index[entity]))
            >= limit
        )

    def redact_word(word, text):
        if "@" in word:
            return "[EMAIL]"
        disclosed_entities = [
            token
            for token in text.split()
            if "@" in token and discloses_entity(word, token)
        ]
        if any(discloses_entity(word[:3], entity) for entity in disclosed_entities):
            return "[REMOVED]"
        return f"{word[:3]}*" if disclosed_entities else word

    expected = [
        (n, " ".join(redact_word(word, text) for word in text.split()))
        for n, text, _ in rows
    ]
    assert collect_multiset(
        sanitise(table(spark, rows), limit), "doc_id", "text"
    ) == Counter(expected)
