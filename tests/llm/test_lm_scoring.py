from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from shelfline.llm.lm_scoring import UnigramModel, score_documents
from shelfline.llm.ppm import PpmModel
from shelfline.session import create_local_dataframe
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
)


def count_ngrams(text, order):
    padded_bytes = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(
        (padded_bytes[i - order : i], padded_bytes[i])
        for i in range(order, len(padded_bytes))
    )


def build_reference_ppm(train_texts, order):
    trie = defaultdict(Counter)
    for text in train_texts:
        for (context, symbol), count in count_ngrams(text, order).items():
            for suffix_start in range(order + 1):
                trie[context[suffix_start:]][symbol] += count

    @cache
    def compute_probability(context, symbol):
        excluded, escape_prob = set(), 1.0
        for suffix_start in range(order + 1):
            counts = {
                s: n
                for s, n in trie[context[suffix_start:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(compute_probability(*ngram))
        for ngram, n in count_ngrams(text, order).items()
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("order", [1, 4])
def test_scores_match_brute_force(spark, order):
    train_texts = [
        *(generate_prose(seed) for seed in range(40)),
        generate_prose(0),
        None,
        "É é KA ka",
    ]
    rows = [
        *make_document_rows(
            [*train_texts[-5:], generate_prose(100), generate_prose(101).upper()]
        ),
        *make_edge_case_rows(),
    ]
    train_docs = table(spark, make_document_rows(train_texts))
    models = PpmModel.train(train_docs, order), UnigramModel.train(train_docs)
    scores = score_documents(table(spark, rows), *models)

    reference_scorer = build_reference_ppm(train_texts, order)
    token_counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = token_counts.total() + 0.5 * (len(token_counts) + 1)
    expected = []
    for doc_id, text, _ in rows:
        train_counts = [token_counts[token] for token in tokens(text)]
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in train_counts
        )
        expected.append(
            (
                doc_id or 0,
                len(train_counts),
                sum(map(bool, train_counts)),
                unigram_score,
                reference_scorer(text),
            )
        )
    actual = sorted((row.doc_id or 0, *row[1:5]) for row in scores.collect())
    assert actual == [pytest.approx(row, rel=1e-9) for row in sorted(expected)]


def test_ppm_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel.train(
        table(spark, make_document_rows([generate_prose(0, 500)])), order=3
    )
    for context in (b"the", b"?he", b"???"):
        ngram_keys = [
            (int.from_bytes(context + bytes([byte]), "little"),) for byte in range(256)
        ]
        code_lengths = model.code_lengths(
            create_local_dataframe(spark, ngram_keys, "key long")
        ).collect()
        assert sum(2**-row.value for row in code_lengths) == pytest.approx(1)


def test_training_and_scoring_handle_empty_input(spark):
    empty_docs = table(spark, [])
    models = PpmModel.train(empty_docs), UnigramModel.train(empty_docs)
    (row,) = score_documents(
        table(spark, make_document_rows(["two words"])), *models
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.bits_per_byte) == (
        3,
        0,
        0,
        8,
    )
    assert score_documents(empty_docs, *models).collect() == []
