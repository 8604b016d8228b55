from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark import cloudpickle

from shelfline.llm import blocks
from tests.llm.corpora import collect_multiset, make_document_rows, table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each word is an integer key. One hot key appears in every text and is the only key in some.
KEYS = [
    [-7, *(n * step % 101 for step in range(n % 9)), *[n] * (n % 3)] for n in range(200)
]
TEXTS = [" ".join(map(str, keys)) for keys in KEYS]
DISTINCT_KEY_LISTS = [list(map(int, text.split())) for text in set(TEXTS)]


def numbers_in(texts):
    words = pc.split_pattern(texts, " ")
    return (
        pc.list_parent_indices(words).to_numpy(),
        words.flatten().cast("int64").to_numpy(),
    )


@pytest.fixture(params=[1001, 3], ids=["one hop", "three hops"])
def corpus(request, spark, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", request.param)
    return blocks.BlockedCorpus.of(
        table(spark, make_document_rows(TEXTS * 2)), block_bytes=1000
    )


def test_map_with_frequencies_attaches_key_counts_to_each_occurrence(corpus):
    def build_output(block):
        return {
            "key": block.found[1],
            **{name: block.answers[name] for name in ("texts", "occurrences")},
        }

    result_df = corpus.map_with_frequencies(
        numbers_in, build_output, "key long, texts int, occurrences int"
    )
    doc_frequencies = Counter(key for keys in DISTINCT_KEY_LISTS for key in set(keys))
    occurrence_counts = Counter(key for keys in DISTINCT_KEY_LISTS for key in keys)
    assert collect_multiset(result_df) == {
        (key, doc_frequencies[key], count): count
        for key, count in occurrence_counts.items()
    }


def test_map_with_values_attaches_key_value_to_each_occurrence(corpus):
    result_df = corpus.map_with_values(
        numbers_in,
        lambda keys: keys.filter("key <> 5").selectExpr("key", "key / 2 AS value"),
        lambda block: {"total": np.bincount(block.found[0], block.answers)},
        "total double",
    )
    assert collect_multiset(result_df) == Counter(
        (sum(key / 2 for key in keys if key != 5),) for keys in DISTINCT_KEY_LISTS
    )
