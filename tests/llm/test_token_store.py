from __future__ import annotations

import hashlib
import os
import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from shelfline.llm import token_store
from shelfline.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
    table,
)


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_stored_order(row):
    return row[0] is None, row[0], hashlib.sha256((row[1] or "").encode()).digest()


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("word_bpe_49k.json", {"by_word": True}),
        ("byte_bpe_50k.json", {"encoding": "delta"}),
    ],
)
def test_round_trip_matches_whole_text_tokenization(spark, tmp_path, name, options):
    rows = [
        *make_document_rows([generate_prose(n) for n in range(90)])[::-1],
        *make_edge_case_rows(),
    ]
    path = str(tmp_path / "store")
    write_token_store(
        table(spark, rows), path, tokenizer_file(name), end_id=2, **options
    )
    stored_rows = read_token_store(spark, path).orderBy("start").collect()

    tokenizer, rows = Tokenizer.from_file(tokenizer_file(name)), sorted(
        rows, key=in_stored_order
    )
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text, _ in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    assert list(map(tuple, stored_rows)) == [
        (r[0], start, len(i), i) for r, start, i in zip(rows, offsets, ids)
    ]
    files = sorted(tmp_path.glob("store/documents/*.parquet"))
    assert [
        token_ids
        for file in files
        for token_ids in pq.read_table(file)["ids"].to_pylist()
    ] == ids


def test_small_word_cache_matches_tokenizer_output(monkeypatch):
    monkeypatch.setattr(token_store, "CACHE_SLOTS", 256)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(0)
    fragments = [
        *"asE.,'!^7 \n\t\x1f\x85éΣİ\u0301\u00a0\ufb2a漢",
        " the ",
        "'ll",
        "<|endoftext|>",
    ]
    cache = token_store.WordCache(tokenizer)
    for _ in range(1000):
        texts = [
            "".join(rng.choices(fragments, k=rng.choice([0, 9, 99, 999])))
            for _ in range(2)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = cache.encode(pa.array(texts))
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_support_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, stored_as
):
    docs_df = table(
        spark, make_document_rows([generate_prose(n, 300) for n in range(1200)])
    )
    path = tmp_path / "store"
    options = {"encoding": encoding, "row_group_bytes": 2**15, "page_bytes": 2**12}
    write_token_store(docs_df, str(path), tokenizer_file(), 2, by_word=True, **options)
    metadata = pq.read_metadata(min(path.glob("documents/*.parquet")))
    doc_id_column, *_, ids_column = map(
        metadata.row_group(0).column, range(metadata.num_columns)
    )
    assert metadata.num_row_groups > 1
    assert (
        stored_as in ids_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    filtered_df = read_token_store(spark, str(path)).filter("doc_id = 700").drop("ids")
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,700)" in plan and "ids:array" not in plan
    assert filtered_df.count() == 1


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(table(spark, []), str(tmp_path / "store"), tokenizer_file(), 2)
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []
