"""Parquet storage for tokenized documents, optimized for selective reads.

Files and rows in a store's ``documents`` directory are sorted by ``doc_id``. Token ids are stored
in a list column with dictionary or delta encoding. Row groups and pages are small and have a page
index, so a lookup by id decodes only a few pages, and length queries read no tokens. The ``shards``
table holds each file's global token offset. It is written last, so it is also a completion marker.
"""

from __future__ import annotations

import os
import string
from array import array
from itertools import batched, chain
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from shelfline.llm import words as w
from shelfline.llm.batches import (
    arrow_schema,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    expand_ranges,
    slice_batches,
)
from shelfline.llm.corpus import (
    documents,
    compute_num_partitions,
    estimate_corpus_bytes,
)
from shelfline.operators.relational import look_up
from shelfline.session import default_settings

TOKEN_STORE_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
)
SHARDS_SCHEMA = "shard int, before long"

# Spark's default batch sizes assume small rows. These use far less memory for text or token rows.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1024,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}
STRINGS_PER_CALL = 64
CACHE_SLOTS = 2**21
WORDS_PER_STRING = 128


def _encode(tokenizer: Tokenizer, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each string."""
    ids, sizes = array("i"), array("q")
    for start in range(0, len(strings), STRINGS_PER_CALL):
        batch = strings[start : start + STRINGS_PER_CALL]
        encoded = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.extend(chain.from_iterable(encoded))
        sizes.extend(map(len, encoded))
    return np.array(ids, np.int32), np.array(sizes, np.int64)


def _find_word_spans(
    data: np.ndarray, punctuation: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans, splitting on whitespace and where punctuation follows a letter."""
    non_space = w.is_non_whitespace(data)
    is_letter = w.between(data | 0x20, "a", "z")
    same_word = non_space[:-1] & non_space[1:]
    transitions = np.flatnonzero(same_word & is_letter[:-1] & ~is_letter[1:])
    same_word[transitions[w.is_any_of(data[transitions + 1], punctuation)]] = False
    is_start = non_space & ~np.append(False, same_word)
    is_end = non_space & ~np.append(same_word, False)
    return np.flatnonzero(is_start), np.flatnonzero(is_end) + 1


class WordCache:
    """Encodes texts word by word, calling the tokenizer only on cache misses.

    Words are keyed by their 64-bit hash, and all words in a slice probe the hash table at once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Special tokens must not be split.
        special = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = "".join(
            char for char in string.punctuation if char not in special
        )
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocab = tokenizer.get_vocab().items() if suffix else ()
        self._closing_ids = np.array(
            [token_id for token, token_id in vocab if token.endswith(suffix)]
        )
        self._start_anew(0)

    def _start_anew(self, capacity: int) -> None:
        self._hashes, self._ids, self._room = (
            np.zeros(capacity, np.uint64),
            array("i"),
            capacity * 3 // 4,
        )
        self._starts, self._sizes = np.zeros(capacity, np.int32), np.full(
            capacity, -1, np.int32
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot of each hash, inserting new hashes with linear probing."""
        if len(hashes) >= self._room:
            self._start_anew(max(CACHE_SLOTS, 2 * len(hashes)))
        slots = ((hashes >> 32) * len(self._hashes) >> 32).view(np.int64)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending):
            to_insert = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[to_insert]] = hashes[to_insert]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) % len(self._hashes)
        return slots

    def _encode_lettered(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as joined strings, which halves the cost if the tokenizer marks word ends."""
        ids, _ = _encode(
            self._tokenizer, list(map(" ".join, batched(words, WORDS_PER_STRING)))
        )
        ends = np.flatnonzero(np.isin(ids, self._closing_ids))
        if len(ends) != len(words):
            return _encode(self._tokenizer, words)
        return ids, np.diff(ends, prepend=-1)

    def _store(self, slots: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self._starts[slots], self._sizes[slots] = (
            len(self._ids) + sizes_to_offsets(sizes)[:-1],
            sizes,
        )
        self._ids.frombytes(ids.tobytes())
        # Long words consume extra capacity, which also bounds the number of cached token ids.
        self._room -= max(len(slots), len(ids) // 8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffer = w.concat_texts(texts)
        starts, ends = _find_word_spans(buffer.data, self._punctuation)
        slots = self._slots(w.hash_spans(buffer.data, starts, ends))

        misses = np.flatnonzero(self._sizes[slots] < 0)
        new_idx = misses[np.unique(slots[misses], return_index=True)[1]]
        lengths = ends[new_idx] - starts[new_idx]
        words = pack_binary(
            buffer.data[expand_ranges(starts[new_idx], lengths)], lengths
        ).view(pa.string())
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        words = words.to_numpy(zero_copy_only=False)
        self._store(
            slots[new_idx[is_alpha]], *self._encode_lettered(words[is_alpha].tolist())
        )
        self._store(
            slots[new_idx[~is_alpha]],
            *_encode(self._tokenizer, words[~is_alpha].tolist()),
        )

        sizes = self._sizes[slots]
        ids = np.frombuffer(self._ids, np.int32)[
            expand_ranges(self._starts[slots], sizes)
        ]
        return ids, np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(starts, buffer.bounds)]
        )


def _parquet_options(
    encoding: str, row_group_bytes: int, page_bytes: int
) -> dict[str, object]:
    """Return writer options. Parquet v2 delta-encodes integer columns that have no dictionary."""
    if encoding not in ("dictionary", "delta"):
        raise ValueError("encoding must be 'dictionary' or 'delta'.")
    return {
        "compression": "zstd",
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": False,
        "parquet.enable.dictionary#ids.list.element": encoding == "dictionary",
        "parquet.dictionary.page.size": 4 * 2**20,
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.page.row.count.limit": 256,
        "parquet.page.size.row.check.min": 8,
    }


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    encoding: Literal["dictionary", "delta"] = "dictionary",
    shard_bytes: int = 128 * 2**20,
    row_group_bytes: int = 32 * 2**20,
    page_bytes: int = 2**18,
) -> None:
    """Tokenize every row, append ``end_id``, and write one file per ``shard_bytes`` of text.

    ``path`` must not exist. An empty text yields only ``end_id``. Rows with the same id are ordered
    by digest, and duplicate rows are preserved. ``by_word`` is several times faster and produces
    the same ids if the tokenizer drops whitespace and splits letters from punctuation.
    """
    options = _parquet_options(encoding, row_group_bytes, page_bytes)
    schema = arrow_schema(TOKEN_STORE_SCHEMA)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def encode_shard(batches):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        offset = 0
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = WordCache(tokenizer)
        for batch in slice_batches(batches):
            texts = batch["text"]
            ids, sizes = (
                cache.encode(texts)
                if by_word
                else _encode(tokenizer, texts.to_pylist())
            )
            ids = np.insert(ids, sizes_to_offsets(sizes)[1:], end_id)
            sizes = sizes + 1
            columns = [
                offset + sizes_to_offsets(sizes)[:-1],
                sizes,
                to_list_array(ids, sizes),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["shard"], *columns], schema=schema
            )
            offset += len(ids)

    sort_keys = col("doc_id").asc_nulls_last(), "digest"
    encoded = (
        documents(docs)
        .repartitionByRange(
            compute_num_partitions(docs, estimate_corpus_bytes(docs), shard_bytes),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text", spark_partition_id().alias("shard"))
        .mapInArrow(encode_shard, TOKEN_STORE_SCHEMA)
    )
    with default_settings(docs.sparkSession, SMALL_BATCH_CONF):
        encoded.write.options(**options).parquet(f"{path}/documents")
    totals = (
        _stored(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
    )
    # An unpartitioned window is safe here because there is only one row per file.
    shard_offset = F.sum("total").over(Window.orderBy("shard")) - col("total")
    totals.select("shard", shard_offset.alias("before")).write.parquet(f"{path}/shards")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_STORE_SCHEMA).parquet(f"{path}/documents")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the page index, and ``ids`` is read only if selected.
    """
    shards = spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards")
    docs = look_up(_stored(spark, path), shards, "shard")
    start = col("before") + col("offset")
    return docs.select("doc_id", start.alias("start"), "n_tokens", "ids")
