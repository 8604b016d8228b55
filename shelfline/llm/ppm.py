"""Byte-level language model using prediction by partial matching (Cleary and Witten, 1984).

The model is a trie of byte contexts, stored as a table with one row per node, so it grows with the
corpus and is never broadcast. Each byte is predicted from the longest context. If the byte is
unseen in that context, the model applies an escape probability (method D) and backs off to the next
shorter one, excluding the bytes that longer contexts would have predicted. After escaping from the
empty context, all remaining bytes are equally likely.

N-grams are packed as little-endian integers: the oldest byte lowest, the predicted byte highest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    posexplode,
    shiftright,
    struct,
)

from shelfline.llm.batches import Columns, count_keys, expand_ranges
from shelfline.llm.blocks import Block, BlockedCorpus
from shelfline.llm.corpus import documents
from shelfline.llm.words import LOW_BYTE_MASKS, concat_texts, get_uint64_windows
from shelfline.operators.relational import look_up
from shelfline.session import materialize

# Sentinel byte that never occurs in UTF-8. Pads the initial context and is the end-of-text symbol.
BOUNDARY = b"\xff"
# Number of contexts expanded to dense 256-entry count vectors at a time.
STEP = 1024


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and n-gram of every byte and end-of-text symbol, lowercasing A-Z."""
    text = concat_texts(pc.ascii_lower(texts), BOUNDARY)
    sizes = np.diff(text.bounds)
    padded = np.concatenate([np.zeros(order, np.uint8), text.data])
    ngram_keys = (
        get_uint64_windows(padded)[: len(text.data)] & LOW_BYTE_MASKS[order + 1]
    )
    prefix_sizes = np.minimum(sizes, order)
    ngram_keys[expand_ranges(text.bounds[:-1], prefix_sizes)] |= LOW_BYTE_MASKS[
        order - expand_ranges(0, prefix_sizes)
    ]
    return np.repeat(np.arange(len(texts), dtype=np.int32), sizes), ngram_keys


def _get_context_suffix(context: Column, order: int, depth: int) -> Column:
    """Return the last ``depth`` bytes of an ``order``-byte context."""
    return shiftright(context, 8 * (order - depth))


def _split_ngrams(ngrams_df: DataFrame, order: int) -> DataFrame:
    key = col("key")
    symbol = shiftright(key, 8 * order).cast("short")
    return ngrams_df.withColumns(
        {"context": key.bitwiseAND(256**order - 1), "symbol": symbol}
    )


def _to_dense_counts(nodes: pa.Array) -> np.ndarray:
    """Return the 256 next-byte counts for each node, or zeros if the node is not in the trie."""
    sizes = pc.list_value_length(nodes).fill_null(0).to_numpy()
    entries = nodes.flatten()
    counts = np.zeros((len(nodes), 256))
    rows = np.repeat(np.arange(len(nodes)), sizes)
    counts[rows, entries.field("symbol").to_numpy()] = entries.field("count").to_numpy()
    return counts


def _compute_code_lengths(contexts: pa.RecordBatch, order: int) -> pa.RecordBatch:
    """Compute each requested byte's code length in bits from its context's suffix nodes."""
    rows = np.repeat(
        np.arange(len(contexts)), pc.list_value_length(contexts["symbols"]).to_numpy()
    )
    symbols = contexts["symbols"].flatten().to_numpy().astype(np.int64)
    probs = np.zeros(len(rows))
    escape_probs = np.ones(len(contexts))
    is_allowed = np.ones((len(contexts), 256), bool)
    for depth in range(order, -1, -1):
        counts = _to_dense_counts(contexts[f"after_{depth}"]) * is_allowed
        is_seen = counts > 0
        symbol_counts = counts[rows, symbols]
        num_distinct = np.count_nonzero(is_seen, axis=1)
        total = np.maximum(counts.sum(axis=1), 1)
        probs += np.maximum(symbol_counts - 0.5, 0) * (escape_probs / total)[rows]
        escape_probs *= np.where(num_distinct, 0.5 * num_distinct / total, 1)
        is_allowed &= ~is_seen
    is_novel = is_allowed[rows, symbols]
    probs[is_novel] = (
        escape_probs[rows[is_novel]]
        / np.count_nonzero(is_allowed, axis=1)[rows[is_novel]]
    )
    keys = contexts["context"].to_numpy()[rows] | symbols << 8 * order
    return pa.record_batch({"key": keys, "value": -np.log2(probs)})


def _sum_bits(block: Block) -> Columns:
    return {
        "digest": block.texts["digest"],
        "bits": np.bincount(block.found[0], block.answers),
    }


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model.

    ``trie`` stores the next-byte counts (``after``) for each ``depth``-byte context (``node``).
    """

    trie: DataFrame
    order: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> PpmModel:
        """Train on all rows by counting the bytes following each context of up to ``order`` bytes."""
        if not 0 <= order <= 6:
            raise ValueError("order must lie between 0 and 6.")
        ngram_counts = _split_ngrams(
            count_keys(documents(docs), lambda texts: ngrams(texts, order)[1]), order
        )
        suffixes = array(
            *(
                _get_context_suffix(col("context"), order, depth)
                for depth in range(order + 1)
            )
        )
        edges = (
            ngram_counts.select(
                posexplode(suffixes).alias("depth", "node"), "symbol", "count"
            )
            .groupBy("depth", "node", "symbol")
            .agg(F.sum("count").alias("count"))
        )
        next_byte_counts = collect_list(struct("symbol", "count")).alias("after")
        return cls(
            materialize(edges.groupBy("depth", "node").agg(next_byte_counts)), order
        )

    def code_lengths(self, ngrams_df: DataFrame) -> DataFrame:
        """Return the code length in bits (``value``) of the last byte of each n-gram (``key``)."""
        order = self.order
        symbols = collect_list("symbol").alias("symbols")
        contexts = _split_ngrams(ngrams_df, order).groupBy("context").agg(symbols)
        for depth in range(order, -1, -1):
            nodes = self.trie.filter(col("depth") == depth)
            nodes = nodes.select("node", col("after").alias(f"after_{depth}"))
            contexts = contexts.withColumn(
                "node", _get_context_suffix(col("context"), order, depth)
            )
            # Broadcast the top two trie levels, which have at most 256 nodes each.
            contexts = look_up(
                contexts, broadcast(nodes) if depth <= 1 else nodes, "node"
            )

        def score_batches(batches):
            for batch in batches:
                for offset in range(0, len(batch), STEP):
                    yield _compute_code_lengths(batch.slice(offset, STEP), order)

        return contexts.mapInArrow(score_batches, "key long, value double")

    def score(self, blocks: BlockedCorpus) -> DataFrame:
        """Return the ``bits`` needed to encode each text (``digest``), including its end symbol."""
        return blocks.map_with_values(
            partial(ngrams, order=self.order),
            self.code_lengths,
            _sum_bits,
            "digest binary, bits double",
        )
