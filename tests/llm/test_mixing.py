from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfline.llm.mixing import CYCLING_WEIGHTS, golden_stride, plan_mix, with_targets
from shelfline.session import create_local_dataframe
from tests.llm.corpora import (
    collect_multiset,
    make_edge_case_rows,
    generate_prose,
    table,
    split_words,
)

ROWS = [
    (n, generate_prose(n, 20 + n % 90), ["a", "b", "b", "b", "c", None][n % 6])
    for n in range(300)
]
ROWS += [(300, generate_prose(300, 10), "tiny")]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(table(spark, ROWS), CYCLING_WEIGHTS, block_words=16)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = [(10, 1), (100, 1), (885, 2), (0, 1), (5, 0)]
    targets_df = with_targets(
        create_local_dataframe(spark, sources, "source_size long, weight double"), 1, 3
    )
    assert [row.target for row in targets_df.collect()] == [30, 300, 670, 0, 0]


@pytest.mark.parametrize("count", [1, 2, 6, 210, 1024, 30030])
def test_golden_stride_visits_every_index_once(count):
    assert len(set(np.arange(count) * golden_stride(count) % count)) == count


def test_sources_meet_targets_and_documents_are_sampled_evenly(mix):
    usage = mix.usage().toPandas().fillna({"source": "none"})
    assert dict(zip(usage.doc_id, usage["size"])) == {
        n: len(split_words(text)) for n, text, _ in ROWS
    }
    words_per_weight = (usage["size"].sum() - 30) / 8
    expected = {
        "a": words_per_weight,
        "b": 2 * words_per_weight,
        "c": 3 * words_per_weight,
        "tiny": 30,
        "none": 2 * words_per_weight,
    }
    for source, group in usage.groupby("source"):
        assert group.target.tolist() == pytest.approx([expected[source]] * len(group))
        assert set(group.source_size) == {group["size"].sum()}
        assert abs(group.taken.sum() - expected[source]) <= 0.5
        assert np.ptp(group.taken / group["size"]) <= 1
        assert (group.taken <= 3 * group["size"]).all()


def test_slots_are_full_and_every_prefix_approximates_source_weights(mix):
    pieces = mix.pieces().toPandas().sort_values(["slot", "offset"])
    slots = pieces.groupby("slot")
    quotas = dict(mix.sources.select("number", "blocks").collect())
    assert (slots.n_words.cumsum() - pieces.n_words == pieces.offset).all()
    assert list(slots.groups) == list(range(sum(quotas.values())))
    assert (slots.number.nunique() == 1).all()
    assert (slots.n_words.sum() != 16).sum() <= len(quotas)
    slot_sources = slots.number.first().to_numpy()
    for source_id, quota in quotas.items():
        assert (
            np.abs(
                np.cumsum((slot_sources == source_id) - quota / len(slot_sources))
            ).max()
            < 4
        )


def test_mix_depends_on_seed_but_not_row_order(spark, mix):
    docs_df = table(spark, ROWS[::-1]).repartition(3)
    pieces = collect_multiset(mix.pieces())
    assert (
        collect_multiset(plan_mix(docs_df, CYCLING_WEIGHTS, block_words=16).pieces())
        == pieces
    )
    assert (
        collect_multiset(
            plan_mix(docs_df, CYCLING_WEIGHTS, block_words=16, seed=1).pieces()
        )
        != pieces
    )


def test_supports_one_source_per_document(spark):
    docs_df = spark.range(120_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "id + 1e6 AS source"
    )
    usage_df = plan_mix(docs_df, CYCLING_WEIGHTS).usage()
    assert usage_df.where("taken = doc_id % 3 + 1").count() == 120_000


def test_whole_documents_are_repeated_by_sample_count(spark):
    rows = [(n, "two words", "a") for n in range(12)] + [(None, "same row", None)] * 2
    docs_df = table(spark, [*rows, (20, None, None)])
    mixed_df = plan_mix(docs_df, {"a": 9, None: 5}).whole_documents(docs_df)
    assert mixed_df.columns == docs_df.columns
    doc_counts = collect_multiset(mixed_df, "doc_id")
    assert doc_counts.pop((None,)) == 5
    assert list(doc_counts.values()) == [1] * 9 and (20,) not in doc_counts


@pytest.mark.parametrize("rows", [make_edge_case_rows(), [(1, None, None)], []])
def test_usage_includes_every_input_row(spark, rows):
    usage = plan_mix(table(spark, rows), CYCLING_WEIGHTS).usage().collect()
    sizes = [(doc_id, source, len(split_words(text))) for doc_id, text, source in rows]
    assert Counter((row.doc_id, row.source, row.size) for row in usage) == Counter(
        sizes
    )
    assert abs(sum(row.taken - row.size for row in usage)) <= 4
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
