from __future__ import annotations

import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import bwt
from shelfline.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    replace_words,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
)


def brute_force_repeated_passages(rows, length):
    docs = {(doc_id, (text or "").encode()) for doc_id, text, _ in rows}
    first_doc_by_window, results = {}, set()
    for doc_id, data in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + length], doc_id)
                != doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.add(
            (
                doc_id,
                len(data),
                spans,
                bytes(b for b, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def found(spark, rows, **options):
    result = remove_repeated_passages(table(spark, rows), **options).collect()
    distinct = {
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    }
    assert len(distinct) == len(result)
    return distinct


@settings(deadline=None, database=None)
@given(
    strings=st.sets(st.text("ab", max_size=14), min_size=1, max_size=12),
    shards=st.integers(1, 4),
    depth=st.integers(1, 20),
)
def test_bwt_merge_sorts_rotations_and_computes_lcp_array(strings, shards, depth):
    transforms, rotations = [], []
    for shard in filter(
        None, (sorted(strings)[index::shards] for index in range(shards))
    ):
        terminated = [f"{string}z".encode() for string in shard]
        shard_rotations = [
            ((s[offset:] + s[:offset]) * depth)
            for s in terminated
            for offset in range(len(s))
        ]
        symbols = np.frombuffer(b"".join(terminated), np.uint8)
        sizes = np.array([*map(len, terminated)])
        transform, suffixes = bwt.compute_shard_bwt(symbols, sizes)
        assert transform.tolist() == [
            shard_rotations[suffix][-1] for suffix in suffixes
        ]
        transforms.append(transform)
        rotations += [shard_rotations[suffix][:depth] for suffix in suffixes]

    interleave, lcp = bwt.merge(transforms, depth)
    merged = [rotations[row] for row in interleave]
    assert sorted(interleave) == list(range(len(rotations)))
    assert merged == sorted(rotations)
    adjacent_pairs = zip([b"", *merged], merged)
    assert lcp.tolist() == [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    passage = "".join(chr(ord("A") + offset) for offset in range(50))
    rows = make_document_rows(
        [
            f"{passage}-{passage}",
            f"12{passage}3",
            f"4{passage[:49]}5",
            passage[:25],
            passage[25:],
        ]
    )
    assert found(spark, rows) == {
        (0, 101, (), f"{passage}-{passage}".encode()),
        (1, 53, ((2, 52),), b"123"),
        (2, 51, (), f"4{passage[:49]}5".encode()),
        (3, 25, (), passage[:25].encode()),
        (4, 25, (), passage[25:].encode()),
    }


@pytest.mark.parametrize("options", [{}, {"hot_anchor": 3}, {"min_bytes": 17}])
def test_removal_matches_brute_force(spark, options):
    passage = generate_prose(1, 60)
    long_text = generate_prose(2, 20_000)
    texts = [
        f"{generate_prose(seed, 40)} {passage} {generate_prose(-seed, seed)}"
        for seed in range(10, 50)
    ]
    texts += [
        replace_words(generate_prose(3, 300), edits, edits) for edits in range(12)
    ]
    texts += [
        long_text,
        replace_words(long_text, 900, 0),
        passage,
        passage,
        "short",
        "short",
        "ab " * 40,
    ]
    rows = [*make_document_rows(texts)[::-1], *make_edge_case_rows()]
    assert found(spark, rows, **options) == brute_force_repeated_passages(
        rows, options.get("min_bytes", 50)
    )


def test_handles_groups_spanning_multiple_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rows = make_document_rows(
        [replace_words(generate_prose(3, 200), 4, seed) for seed in range(30)]
    )
    assert found(session, rows) == brute_force_repeated_passages(rows, 50)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert found(spark, make_document_rows(texts)) == brute_force_repeated_passages(
        make_document_rows(texts), 50
    )
