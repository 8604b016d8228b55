from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from shelfline.llm import near_duplicates, weighted_minhash
from shelfline.llm.components import find_connected_components
from shelfline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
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


def shingles(text):
    words = split_words(text.lower())
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_near_duplicates(rows):
    docs = {(doc_id, text or "") for doc_id, text, _ in rows}
    shingle_counts = {text: shingles(text) for _, text in docs}
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    idf = {
        s: 1 + math.log1p(math.log(len(shingle_counts) / n))
        for s, n in doc_freq.items()
    }
    total_weights = {
        text: sum(n * idf[s] for s, n in counts.items())
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for (text_a, a), (text_b, b) in combinations(shingle_counts.items(), 2):
        overlap = sum(min(a[s], b[s]) * idf[s] for s in a.keys() & b.keys())
        if overlap >= 0.8 * (total_weights[text_a] + total_weights[text_b] - overlap):
            merged = clusters[text_a] | clusters[text_b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = Counter()
    for doc_id, text in docs:
        ids = [
            other_id for other_id, other_text in docs if other_text in clusters[text]
        ]
        expected[
            doc_id, min((i for i in ids if i is not None), default=None), len(ids)
        ] += 1
    return expected


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 700, np.uint64)
    multipliers = weighted_minhash.generate_multipliers(6000)
    weights = rng.uniform(0.1, 9, 700)
    for other_weights in (
        weights,
        weights * 2,
        weights * rng.uniform(0.7, 1.3, 700),
        rng.uniform(0.1, 9, 700),
    ):
        samples = [weighted_minhash.sample(keys, weights, multipliers)]
        samples.append(
            weighted_minhash.sample(keys[::-1], other_weights[::-1], multipliers)
        )
        similarity = (
            np.minimum(weights, other_weights).sum()
            / np.maximum(weights, other_weights).sum()
        )
        assert np.mean(samples[0] == samples[1]) == pytest.approx(similarity, abs=0.02)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (700, 700)]
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert collect_multiset(
        find_connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        )
    ) == Counter(expected)


@pytest.mark.parametrize("chunk_texts", [1000, 8])
def test_clusters_match_brute_force(spark, chunk_texts):
    texts = [generate_prose(seed) for seed in range(20)] + [
        generate_prose(0),
        generate_prose(1).title().replace("Ss", "ß"),
    ]
    texts += [
        replace_words(generate_prose(50, 150), 1 + seed % 4, seed, variety=1)
        for seed in range(90)
    ]
    texts += [
        f"{generate_prose(60, 100)} {generate_prose(seed, 5 + seed % 30)}"
        for seed in range(100, 130)
    ]
    edited_text = generate_prose(70, 200)
    for step in range(12):
        texts.append(edited_text := replace_words(edited_text, 3, step))
    rows = [*make_document_rows(texts), *make_edge_case_rows()]
    clusters_df = find_near_duplicate_clusters(
        table(spark, rows), chunk_texts=chunk_texts
    )
    assert collect_multiset(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == brute_force_near_duplicates(rows)


def test_finds_edges_that_bypass_large_bucket_representative(spark):
    base = generate_prose(80, 200)
    texts = [base, *(replace_words(base, 1 + seed % 2, seed) for seed in range(40))]
    # Add texts that share an edit with one cluster member, then progressively truncated copies.
    texts += [
        replace_words(text, 1 + seed % 2, 100 + seed) for seed, text in enumerate(texts)
    ]
    texts += [
        " ".join(base.split(" ")[:-num_dropped]) for num_dropped in range(15, 120, 15)
    ]
    rows = make_document_rows(texts)
    clusters_df = find_near_duplicate_clusters(table(spark, rows), chunk_texts=8)
    assert collect_multiset(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == brute_force_near_duplicates(rows)


def test_clusters_and_outliers_sharing_buckets_are_not_compared_pairwise(
    spark, monkeypatch
):
    bases = [
        f"{generate_prose(90, 170)} {generate_prose(seed, 30)}" for seed in (91, 92)
    ]
    texts = [*bases, " ".join(bases[0].split(" ")[:-28])]
    for index, base in enumerate(bases):
        seeds = range(1000 * index, 1000 * index + 200)
        texts += [
            replace_words(base, 3 if seed % 4 == 0 else 1, seed) for seed in seeds
        ]
    tile_row_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.distinct().count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    clusters_df = find_near_duplicate_clusters(
        table(spark, make_document_rows(texts)), chunk_texts=10
    )
    assert collect_multiset(
        clusters_df, "doc_id", "class_id", "class_size"
    ) == brute_force_near_duplicates(make_document_rows(texts))
    assert tile_row_counts[-1] < 2 * len(texts)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_prose(0, 300)
    rows = [
        (3, text, "a"),
        (1, replace_words(text, 1, 0), None),
        (1, replace_words(text, 1, 0), None),
    ]
    rows += [(None, text, "b"), (None, generate_prose(1), "c")]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text", "source") == Counter(
        [rows[1], rows[4]]
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(table(spark, [])).collect() == []
