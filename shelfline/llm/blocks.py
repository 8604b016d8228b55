"""Look up corpus-wide statistics for each text's shingles, n-grams or words.

A join with one Spark row per occurrence would shuffle about twenty times the corpus size. Instead,
distinct texts are hash-partitioned into blocks of a few megabytes, and keys into as many buckets.
Each block sends its distinct keys, packed into one request row per receiver, and receives a packed
response row in the same order. Nothing is broadcast.

Fan-out is capped at a few thousand receivers per sender. With more buckets than that, keys are
routed over multiple hops and deduplicated at each one. At any corpus size, rows therefore stay
densely packed, and even a hot key reaches its bucket only a few thousand times.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, pmod, xxhash64

from shelfline.llm.batches import (
    Columns,
    arrow_schema,
    pack_binary,
    slice_batches,
    unpack_binary,
)
from shelfline.llm.corpus import (
    documents,
    compute_num_partitions,
    estimate_corpus_bytes,
)

BLOCK_BYTES = 4 * 2**20
# Number of text digests each task caches to avoid shuffling duplicates.
MAX_DEDUP_CACHE_SIZE = 200_000
MAX_FAN_OUT = 5001
MAX_DOC_ID = np.iinfo(np.int64).max

# A key's document frequency and total occurrence count, both over distinct texts.
FREQUENCY_DTYPE = np.dtype([("texts", np.float32), ("occurrences", np.float32)])
REQUEST_SCHEMA = "sender int, receiver int, keys binary, frequencies binary"
RESPONSE_SCHEMA = "sender int, receiver int, answers binary"

# Maps texts to arrays with one entry per key occurrence: row index, key and any extra fields.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, ...]]


class Block(NamedTuple):
    """A block's texts and lookup results; ``answers`` has one entry per occurrence in ``found``."""

    number: int
    texts: pa.RecordBatch
    found: tuple[np.ndarray, ...]
    answers: np.ndarray


def _deduplicate_and_compress(batches):
    """Compress a task's texts, skipping duplicates already emitted with an equal or lower id."""
    compressor = zstandard.ZstdCompressor(level=1)
    min_id_by_digest = {}
    for batch in slice_batches(batches):
        if len(min_id_by_digest) > MAX_DEDUP_CACHE_SIZE:
            min_id_by_digest.clear()
        ids = batch["doc_id"].fill_null(MAX_DOC_ID).to_pylist()
        keep_indices = []
        for row, (digest, doc_id) in enumerate(
            zip(batch["digest"].to_pylist(), ids, strict=True)
        ):
            if digest not in min_id_by_digest or doc_id < min_id_by_digest[digest]:
                min_id_by_digest[digest] = doc_id
                keep_indices.append(row)
        deduped = batch.take(pa.array(keep_indices, pa.int64()))
        compressed = map(
            compressor.compress, deduped["text"].cast(pa.binary()).to_pylist()
        )
        yield deduped.drop_columns("text").append_column(
            "packed", pa.array(compressed, pa.binary())
        )


def read_block_texts(block: pa.Table) -> pa.RecordBatch:
    """Return a block's ``doc_id``, ``digest`` and decompressed ``text`` in deterministic order."""
    (batch,) = block.sort_by("digest").combine_chunks().to_batches()
    texts = map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist())
    return batch.select(["doc_id", "digest"]).append_column(
        "text", pa.array(texts, pa.binary()).view(pa.string())
    )


def _extract_keys(
    texts: pa.RecordBatch, key_fn: KeyExtractor
) -> tuple[np.ndarray, ...]:
    chunks, row_offset = [], 0
    for batch in slice_batches([texts]):
        row_indices, *rest = key_fn(batch["text"])
        chunks.append(((row_indices + row_offset).astype(np.int32), *rest))
        row_offset += len(batch)
    return tuple(map(np.concatenate, zip(*chunks, strict=True)))


def _pack_frequencies(texts: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([texts, occurrences])
        .astype(np.float32)
        .view(FREQUENCY_DTYPE)
        .ravel()
    )


def _count_frequencies(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count frequencies from each occurrence's key index (``places``) and text index (``rows``)."""
    pairs = np.sort(places.astype(np.int64) << 32 | rows)
    unique_pair_keys = pairs[np.diff(pairs, prepend=-1) != 0] >> 32
    return _pack_frequencies(np.bincount(unique_pair_keys), np.bincount(places))


def _sum_frequencies(places: np.ndarray, requests: pa.Table) -> np.ndarray:
    """Sum the partial frequencies in ``requests`` by key index (``places``)."""
    partials, _ = unpack_binary(requests["frequencies"], FREQUENCY_DTYPE)
    return _pack_frequencies(
        *(np.bincount(places, partials[name]) for name in FREQUENCY_DTYPE.names)
    )


class _RoutingStage(NamedTuple):
    """A hop that replaces one digit of the sender id with that digit of each key's bucket id."""

    digit_value: int
    fan_out: int
    key_type: type

    def _deal(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unique keys sorted by routing digit, their digits and the inverse indices."""
        codes, unique_keys = pd.factorize(keys.view(np.int64))
        digits = (unique_keys // self.digit_value % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        return unique_keys[order], digits[order], inverse_order[codes]

    def send(
        self, sender: int, keys: np.ndarray, frequency_fn: Callable | None
    ) -> pa.Table:
        unique_keys, digits, key_indices = self._deal(keys)
        digits, sizes = np.unique(digits.astype(np.int32), return_counts=True)
        sender_digit = sender // self.digit_value % self.fan_out
        nulls = pa.nulls(len(sizes), pa.binary())
        return pa.table(
            {
                "sender": np.full(len(sizes), sender, np.int32),
                "receiver": sender + (digits - sender_digit) * self.digit_value,
                "keys": pack_binary(unique_keys.astype(self.key_type), sizes),
                "frequencies": (
                    pack_binary(frequency_fn(key_indices), sizes)
                    if frequency_fn
                    else nulls
                ),
            }
        )

    def answers(self, keys: np.ndarray, responses: pa.Table, dtype: type) -> np.ndarray:
        """Unpack the response values and align them with the requested ``keys``."""
        values, _ = unpack_binary(responses.sort_by("receiver")["answers"], dtype)
        return values[self._deal(keys)[2]]


def _build_responses(
    requests: pa.Table, values: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return requests.select(["sender", "receiver"]).append_column(
        "answers", pack_binary(values, sizes)
    )


def _cogroup_with_derived(
    rows: DataFrame, key: str, derived: DataFrame, derived_key: str
):
    """Cogroup ``rows`` with a derived DataFrame; fresh column ids avoid self-join ambiguity."""
    return rows.toDF(*rows.columns).groupBy(key).cogroup(derived.groupBy(derived_key))


def _route_requests(
    requests: DataFrame,
    hops: list[_RoutingStage],
    answer: Callable[[DataFrame], DataFrame],
    kind: type,
) -> DataFrame:
    """Route requests through ``hops``, resolve them with ``answer`` and return the responses."""
    requests = requests.repartition("receiver")
    if not hops:
        return answer(requests)
    hop, *remaining_hops = hops

    def forward_requests(incoming):
        incoming = incoming.sort_by("sender")
        keys, _ = unpack_binary(incoming["keys"], np.int64)
        frequency_fn = (
            partial(_sum_frequencies, requests=incoming)
            if kind == FREQUENCY_DTYPE
            else None
        )
        return hop.send(incoming["receiver"][0].as_py(), keys, frequency_fn)

    def relay_responses(incoming, responses):
        incoming = incoming.sort_by("sender")
        keys, sizes = unpack_binary(incoming["keys"], np.int64)
        return _build_responses(incoming, hop.answers(keys, responses, kind), sizes)

    forwarded = requests.groupBy("receiver").applyInArrow(
        forward_requests, REQUEST_SCHEMA
    )
    responses = _route_requests(forwarded, remaining_hops, answer, kind)
    return _cogroup_with_derived(
        requests, "receiver", responses, "sender"
    ).applyInArrow(relay_responses, RESPONSE_SCHEMA)


def _aggregate_frequency_requests(requests: pa.Table) -> pa.Table:
    keys, sizes = unpack_binary(requests["keys"], np.uint32)
    codes, _ = pd.factorize(keys)
    return _build_responses(requests, _sum_frequencies(codes, requests)[codes], sizes)


def _get_distinct_keys(requests: pa.Table) -> pa.Table:
    return pa.table({"key": pd.unique(unpack_binary(requests["keys"], np.int64)[0])})


def _lookup_values(requests: pa.Table, table: pa.Table) -> pa.Table:
    keys, sizes = unpack_binary(requests["keys"], np.int64)
    key_indices = pd.Index(table["key"].to_numpy()).get_indexer(keys)
    return _build_responses(
        requests, np.append(table["value"].to_numpy(), 0.0)[key_indices], sizes
    )


@dataclass(frozen=True)
class BlockedCorpus:
    """The distinct texts of a corpus, each with its ``block``, ``digest`` and lowest ``doc_id``.

    Texts are shuffled once, and every step of a query reuses that shuffle output.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        num_blocks = compute_num_partitions(
            docs, estimate_corpus_bytes(docs), block_bytes
        )
        rows = (
            documents(docs)
            .mapInArrow(
                _deduplicate_and_compress, "doc_id long, digest binary, packed binary"
            )
            .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)).cast("int"))
            .repartition("block")
            .groupBy("block", "digest")
            .agg(F.min("doc_id").alias("doc_id"), first("packed").alias("packed"))
        )
        return cls(rows, num_blocks)

    def map_with(
        self,
        other: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``other`` on ``block`` and apply ``block_fn`` to each group."""
        output_schema = arrow_schema(schema)
        return _cogroup_with_derived(self.rows, "block", other, "block").applyInArrow(
            lambda block, rows: pa.table(block_fn(block, rows), schema=output_schema),
            schema,
        )

    def map_with_frequencies(
        self, key_fn: KeyExtractor, block_fn: Callable[[Block], Columns], schema: str
    ) -> DataFrame:
        """Apply ``block_fn`` to each block with its keys' frequencies across all distinct texts.

        Keys must be hashes, and frequencies are ``FREQUENCY_DTYPE`` records. Keys are truncated to
        32 bits on the final hop, so at any corpus size about one in ten thousand collides with
        another and shares its counts. Counts are never underestimated.
        """

        def resolve_requests(requests: DataFrame) -> DataFrame:
            return requests.groupBy("receiver").applyInArrow(
                _aggregate_frequency_requests, RESPONSE_SCHEMA
            )

        *hops, last_hop = self._hops()
        hops.append(last_hop._replace(key_type=np.uint32))
        return self._answered(
            key_fn, hops, resolve_requests, FREQUENCY_DTYPE, block_fn, schema
        )

    def map_with_values(
        self,
        key_fn: KeyExtractor,
        build_lookup: Callable[[DataFrame], DataFrame],
        block_fn: Callable[[Block], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block with each key's lookup ``value``, or 0 if missing.

        ``build_lookup`` takes a DataFrame of every distinct ``key`` in the corpus and returns the
        lookup table, which can be any size.
        """
        hops = self._hops()
        bucket = pmod("key", lit(math.prod(hop.fan_out for hop in hops))).cast("int")

        def resolve_requests(requests: DataFrame) -> DataFrame:
            lookup = build_lookup(
                requests.groupBy("receiver").applyInArrow(
                    _get_distinct_keys, "key long"
                )
            )
            lookup = lookup.select(
                bucket.alias("bucket"), "key", col("value").cast("double")
            )
            cogrouped = _cogroup_with_derived(requests, "receiver", lookup, "bucket")
            return cogrouped.applyInArrow(_lookup_values, RESPONSE_SCHEMA)

        return self._answered(
            key_fn, hops, resolve_requests, np.float64, block_fn, schema
        )

    def _hops(self) -> list[_RoutingStage]:
        """Plan hops for about one bucket per block. An odd fan-out routes on all bits of a key."""
        num_hops = max(math.ceil(math.log(self.count, MAX_FAN_OUT)), 1)
        fan_out = math.ceil(self.count ** (1 / num_hops)) | 1
        return [_RoutingStage(fan_out**i, fan_out, np.int64) for i in range(num_hops)]

    def _answered(self, key_fn, hops, answer, kind, block_fn, schema) -> DataFrame:
        hop, *remaining_hops = hops

        def build_requests(block):
            row_indices, keys, *_ = _extract_keys(read_block_texts(block), key_fn)
            frequency_fn = (
                partial(_count_frequencies, rows=row_indices)
                if kind == FREQUENCY_DTYPE
                else None
            )
            return hop.send(block["block"][0].as_py(), keys, frequency_fn)

        def process_block(block, responses):
            texts = read_block_texts(block)
            occurrences = _extract_keys(texts, key_fn)
            values = hop.answers(occurrences[1], responses, kind)
            return block_fn(
                Block(block["block"][0].as_py(), texts, occurrences, values)
            )

        requests = self.rows.groupBy("block").applyInArrow(
            build_requests, REQUEST_SCHEMA
        )
        responses = _route_requests(
            requests, remaining_hops, answer, kind
        ).withColumnRenamed("sender", "block")
        return self.map_with(responses, process_block, schema)
