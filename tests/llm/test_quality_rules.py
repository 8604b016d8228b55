"""Tests for the document quality rules. The low-quality sample texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfline.llm import quality_rules as rules
from tests.llm.corpora import (
    collect_multiset,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

TEXTS = {
    generate_prose(0): [],
    generate_prose(1, 50): [],
    generate_prose(2, 49): ["too_short"],
    " ".join(split_words(generate_prose(3, 40)) * 2): ["repeated_phrases"],
    generate_prose(4).replace(" ", "## "): ["many_symbols"],
    generate_prose(5).upper(): ["shouting"],
    generate_prose(6).replace(" ", " | "): ["many_symbols", "few_lettered_words"],
    " ".join(word * 4 for word in split_words(generate_prose(7))): ["odd_word_length"],
    generate_prose(8, 200) + "\nHome" * 30: ["many_repeated_lines"],
    generate_prose(9) + " You Idiot!": ["insults"],
}


@pytest.fixture(scope="module")
def ledger(spark):
    return rules.write_quality_metrics(table(spark, make_document_rows(list(TEXTS))))


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    texts = [
        *TEXTS,
        "a b",
        "c a b",
        "c",
        "a a a a",
        "x\nx \nx\n\n\n \n \nx\r\n<é>\n<é>",
    ]
    rows = [*make_document_rows(texts), *make_edge_case_rows()]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    expected = Counter((doc_id, *measured(text)) for doc_id, text, _ in rows)
    assert (
        collect_multiset(rules.write_quality_metrics(table(spark, rows)), *columns)
        == expected
    )


def test_each_text_fails_expected_rules(ledger):
    failures = ledger.orderBy("doc_id").select(rules.failed_rules()).collect()
    assert [row[0] for row in failures] == list(TEXTS.values())


def test_policies_filter_documents_using_stored_metrics(spark, ledger):
    docs_df = table(spark, make_document_rows(list(TEXTS)))
    extra_ids_by_policy = {
        rules.BASIC_POLICY: [4, 5, 6, 7, 8, 9],
        rules.STANDARD_POLICY: [8, 9],
        rules.STRICT_POLICY: [],
    }
    for policy, extra_ids in extra_ids_by_policy.items():
        filtered_df = rules.apply_policy(docs_df, ledger, policy)
        assert filtered_df.columns == docs_df.columns
        assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1, *extra_ids]


def test_ablation_reports_marginal_effect_of_each_rule(ledger):
    stats_by_rule = {
        row.rule: tuple(row)[2:]
        for row in rules.compute_rule_ablation(ledger).collect()
    }
    assert stats_by_rule["too_short"] == (True, 1, 1, 49)
    assert stats_by_rule["many_symbols"] == (True, 2, 1, 120)
    assert stats_by_rule["few_lettered_words"] == (True, 1, 0, 0)
    assert stats_by_rule["insults"] == (False, 1, 1, 122)


@pytest.mark.parametrize("texts", [[], [None, "", "\n"]])
def test_empty_texts_fail_only_too_short_rule(spark, texts):
    docs_df = table(spark, make_document_rows(texts))
    metrics_df = rules.write_quality_metrics(docs_df)
    assert [row.failures for row in metrics_df.collect()] == [1] * len(texts)
    assert rules.apply_policy(docs_df, metrics_df).count() == 0
    assert sum(
        row.failing for row in rules.compute_rule_ablation(metrics_df).collect()
    ) == len(texts)
