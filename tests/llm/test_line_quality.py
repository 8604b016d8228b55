"""Tests for line-level quality scoring. All low-quality texts are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from shelfline.llm import crf
from shelfline.llm.line_quality import score_quality, train_line_model
from shelfline.session import create_local_dataframe
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed):
    text = generate_prose(seed)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "buy " * 80][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            f"{generate_prose(n, 9)}\n{generate_low_quality_text(n)}"
            if n % 4 == 0
            else generate_prose(n)
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9001, 0),
    ]
    docs = table(spark, [*make_document_rows(texts), *make_edge_case_rows()])
    labels_df = create_local_dataframe(spark, [*labels, (9008, 1)], LABEL_SCHEMA)
    return train_line_model(docs, labels_df, sample_size=150)


def test_crf_marginals_match_brute_force():
    unary_scores = np.random.default_rng(0).normal(0, 2, 10)
    coupling = 1.3
    expected = []
    for chain in np.split(unary_scores, [1, 7]):
        label_sequences = np.array(list(product([0, 1], repeat=len(chain))))
        weights = np.exp(
            label_sequences @ chain
            + coupling * (np.diff(label_sequences) == 0).sum(axis=1)
        )
        expected += list(weights @ label_sequences / weights.sum())
    assert crf.compute_marginals(
        unary_scores, coupling, np.array([1, 0, 6, 3])
    ) == pytest.approx(expected)


def test_crf_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.0, -2.0])
    coupling = 1.5
    features = rng.normal(size=(4000, 4, 2))
    label_sequences = np.array(list(product([0, 1], repeat=4)))
    scores = features @ weights @ label_sequences.T + coupling * (
        np.diff(label_sequences) == 0
    ).sum(axis=1)
    labels = label_sequences[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    fitted_params = crf.fit(features.reshape(-1, 2), labels.ravel(), np.full(4000, 4))
    assert [*fitted_params[0], fitted_params[1]] == pytest.approx(
        [*weights, coupling], abs=0.1
    )


def test_classifies_unseen_documents_correctly(spark, model):
    texts = [
        generate_low_quality_text(n) if n % 2 else generate_prose(n)
        for n in range(1000, 1100)
    ]
    scores = score_quality(table(spark, make_document_rows(texts)), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scores)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    good_lines = generate_prose(2000, 60).split("\n")
    bad_lines = generate_low_quality_text(2001).split("\n")
    (row,) = score_quality(
        table(spark, make_document_rows(["\n\n".join(good_lines + bad_lines)])), model
    ).collect()
    assert [score >= 0.5 for score in row.line_scores] == [True] * len(good_lines) + [
        False
    ] * len(bad_lines)
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[*map(len, good_lines + bad_lines)])
    )


def test_score_quality_handles_edge_cases(spark, model):
    scores = score_quality(table(spark, make_edge_case_rows()), model).collect()
    for row, (doc_id, text, _) in zip(scores, make_edge_case_rows(), strict=True):
        assert row.doc_id == doc_id
        assert 0 <= row.score <= bool(split_words(text))


def test_training_and_scoring_handle_empty_input(spark):
    model = train_line_model(
        table(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_quality(table(spark, make_document_rows([generate_prose(0)])), model)
        .first()
        .score
        == 0.5
    )
    assert score_quality(table(spark, []), model).collect() == []
