from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfline.llm import wand
from shelfline.llm.decontamination import decontaminate, find_benchmark_overlaps
from shelfline.session import create_local_dataframe
from tests.llm.corpora import (
    collect_multiset,
    replace_words,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)


@pytest.mark.parametrize("seed", range(12))
def test_wand_retrieval_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    num_units, num_terms = rng.integers(1, 400), 60
    has_term = (
        rng.random((num_terms, num_units)) < 1 / np.arange(1, num_terms + 1)[:, None]
    )
    has_term[:, -1] = True
    boosts = rng.choice([1, 4], has_term.shape, p=[0.95, 0.05])
    impacts = has_term * rng.integers(1, 9, has_term.shape) * boosts
    index = wand.build_index(*np.nonzero(has_term), impacts[has_term])
    queries = rng.integers(-1, num_terms, (200, 25))
    threshold = 8.5 + 4 * seed

    scores = np.array(
        [impacts[np.unique(query[query >= 0])].sum(axis=0) for query in queries]
    )
    expected = [
        (*position, scores[position])
        for position in zip(*np.nonzero(scores >= threshold))
    ]
    assert sorted(zip(*wand.retrieve(index, queries, threshold))) == expected


@pytest.mark.parametrize("shard_words", [10**6, 400])
def test_detects_leaks_at_any_offset_without_false_positives(spark, shard_words):
    items = [generate_prose(1000 + item_id, 15 + 6 * item_id) for item_id in range(20)]
    benchmark_rows = [*enumerate(items), (0, items[0]), (30, None), (31, "the of")]
    benchmark_rows += [(None, generate_prose(2000, 30))]
    texts = [
        f"{generate_prose(doc_id, 1 + 7 * doc_id)} {items[doc_id % 20]} {generate_prose(500 + doc_id, 90)}"
        for doc_id in range(40)
    ]
    expected = {(doc_id, doc_id % 20) for doc_id in range(40)}
    expected |= {(40, 3), (41, 5), (42, None), (43, 1), (43, 2)}
    texts += [
        " *** ".join(split_words(items[3].replace("k", "K").replace("é", "É"))),
        replace_words(items[5], 2, 0),
        generate_prose(2000, 30),
        f"{generate_prose(7, 30_000)} {items[1]}\n{items[2]}",
        " ".join(sorted(split_words(items[4]))),
        *(generate_prose(seed, 600) for seed in range(100, 130)),
    ]
    overlaps = find_benchmark_overlaps(
        table(spark, [*make_document_rows(texts), *make_edge_case_rows()]),
        create_local_dataframe(spark, benchmark_rows, "item_id long, text string"),
        shard_words=shard_words,
    ).collect()
    assert Counter(
        (row.doc_id, row.item_id) for row in overlaps if row.leaked
    ) == Counter(expected)
    assert all(
        row.score == pytest.approx(1, abs=1e-5) for row in overlaps if row.doc_id < 40
    )
    assert [row.leaked for row in overlaps if row.doc_id == 44] == [False]


def test_question_and_answer_overlaps_are_computed_separately(spark):
    question = generate_prose(1, 30)
    answer = "forty two"
    items = [("q1", question, answer)]
    benchmark = create_local_dataframe(
        spark, items, "item_id string, q string, a string"
    )
    texts = [f"{question} Answer: Forty-two!", f"{question} Who knows?", answer]
    docs = table(spark, make_document_rows(texts))
    overlaps = find_benchmark_overlaps(docs, benchmark, question="q", answer="a")
    assert collect_multiset(
        overlaps, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == Counter([(0, "q1", 1.0, 1.0), (1, "q1", 1.0, 0.0)])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = generate_prose(1, 30)
    benchmark = create_local_dataframe(spark, [(1, item)], "item_id long, text string")
    rows = [
        (1, item, "a"),
        (1, generate_prose(2), "a"),
        (None, item, None),
        (None, None, None),
    ]
    docs = table(spark, rows)
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_multiset(clean_docs, "doc_id", "text", "source") == Counter(
        [rows[1], rows[3]]
    )
    assert decontaminate(docs, benchmark.limit(0)).count() == 4
    assert decontaminate(table(spark, []), benchmark).count() == 0


def test_decontaminate_avoids_shuffle_with_few_leaks(spark):
    benchmark = create_local_dataframe(
        spark, [(1, generate_prose(1, 30))], "item_id long, text string"
    )
    clean_docs = decontaminate(
        table(spark, make_document_rows([generate_prose(1, 30), generate_prose(2)])),
        benchmark,
    )
    assert (
        "hashpartitioning"
        not in clean_docs._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("min_words", [8, 2])
def test_flags_partial_and_fragmented_overlaps_that_meet_thresholds(spark, min_words):
    rng = np.random.default_rng(0)
    item_sizes = [(30, 10), (150, 9), (6, 2), (40, 1), (3, 20), (12, 0), (3, 3)]
    items = [
        [[f"w{n}" for n in rng.integers(0, 400, size)] for size in section_sizes]
        for section_sizes in item_sizes
    ]
    texts = [" ".join(section) for item in items for section in item]
    for i in range(140):
        fragments = [
            section[start : start + 5] + ["filler"] * rng.choice([0, 0, 3, 400])
            for section in items[i % len(items)]
            for start in range(0, len(section), 5)
            if rng.random() < 0.6
        ]
        texts.append(" ".join(word for fragment in fragments for word in fragment))

    def count_matched_words(words, text):
        ngram_size = min(4, len(words))
        matched_positions = set()
        for start in range(len(words) - ngram_size + 1):
            if f" {' '.join(words[start : start + ngram_size])} " in f" {text} ":
                matched_positions.update(range(start, start + ngram_size))
        return len(matched_positions)

    expected = Counter()
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            overlap_ratios = [
                count_matched_words(words, text) / len(words) if words else None
                for words in item
            ]
            meets_min_words = (
                sum(count_matched_words(words, text) for words in item) >= min_words
            )
            if meets_min_words and max(ratio or 0 for ratio in overlap_ratios) >= 0.6:
                expected[doc_id, item_id, *overlap_ratios] += 1

    benchmark_rows = [
        (item_id, *map(" ".join, item)) for item_id, item in enumerate(items)
    ]
    benchmark = create_local_dataframe(
        spark, benchmark_rows, "item_id long, q string, a string"
    )
    docs = table(spark, make_document_rows(texts))
    leaks = find_benchmark_overlaps(
        docs, benchmark, "q", "a", min_words=min_words
    ).filter("leaked")
    assert (
        collect_multiset(
            leaks, "doc_id", "item_id", "question_overlap", "answer_overlap"
        )
        == expected
    )


def test_wand_score_ignores_duplicate_query_terms():
    index = wand.build_index(
        np.array([0, 1, 1, 2]), np.array([0, 0, 1, 1]), np.array([1, 2, 4, 8])
    )
    queries = np.array([[0, 1, 1], [2, -1, 0], [-1, -1, -1]])
    assert [wand.score(index, queries, unit).tolist() for unit in (0, 1)] == [
        [3, 1, 0],
        [4, 8, 0],
    ]
