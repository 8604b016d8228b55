"""Suffix-array deduplication: remove passages that already occur in an earlier document.

A corpus-wide suffix array is too large for one task, so the suffixes are partitioned. Each text
window has an anchor (a minimizer): the minimum hash of its half-length substrings. Identical
windows share an anchor, so a window whose anchor occurs in no other text cannot be a duplicate, and
grouping the rest by anchor co-locates all duplicates. Within each group, the text segments are
split into shards, and the shards' Burrows-Wheeler transforms are computed and merged. Duplicates
are the intervals of the merged suffix order whose longest common prefix (LCP) is long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, struct, when

from shelfline.llm import bwt
from shelfline.llm.batches import (
    Columns,
    arrow_schema,
    iter_chunk_bounds,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    expand_ranges,
)
from shelfline.llm.blocks import MAX_DOC_ID, Block, BlockedCorpus, read_block_texts
from shelfline.llm.corpus import documents
from shelfline.llm.words import (
    GOLDEN_GAMMA,
    TextBuffer,
    concat_texts,
    spans_to_mask,
    get_uint64_windows,
    hash_spans,
    mix,
    find_true_runs,
)
from shelfline.operators.relational import look_up

# This byte never occurs in valid UTF-8.
TERMINATOR = b"\xff"
# Keep groups and shards small enough for their arrays to fit in the CPU cache.
GROUPS_PER_BLOCK = 16
SHARD_SYMBOLS = 2**15

SEGMENTS_SCHEMA = "group int, block int, start int, size int, doc_id long, piece binary"
SPANS_SCHEMA = "block int, start int, size int"
RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Return the row, anchor, start offset and window count of each run sharing an anchor."""
    buffer = concat_texts(texts, TERMINATOR)
    num_chunks = length // 16
    sizes = np.diff(buffer.bounds) - 1
    uint64_windows = get_uint64_windows(
        np.append(buffer.data, np.zeros(length, np.uint8))
    )
    hashes = np.zeros(len(uint64_windows) - 8 * num_chunks, np.uint64)
    for chunk in range(num_chunks):
        hashes += uint64_windows[8 * chunk :][: len(hashes)]
        hashes *= GOLDEN_GAMMA
    anchors = _sliding_minimum(hashes, length - 8 * num_chunks + 1)

    # Also end a run when its anchor leaves the window, to keep runs short in periodic text.
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    is_run_start[buffer.bounds[:-1]] = True
    is_run_start[buffer.bounds[:-1] + np.maximum(sizes - length + 1, 0)] = True
    starts = np.flatnonzero(is_run_start)
    counts = np.diff(starts, append=len(anchors))
    rows = buffer.rows_at(starts)
    offsets = starts - buffer.bounds[rows]
    in_bounds = offsets + length <= sizes[rows]
    return (
        rows[in_bounds],
        mix(anchors[starts[in_bounds]]),
        offsets[in_bounds],
        counts[in_bounds],
    )


def _get_min_ids(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(codes.max(initial=-1) + 1, MAX_DOC_ID)
    np.minimum.at(min_ids, codes, doc_ids)
    return min_ids


def _is_duplicate_segment(segments: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of segments that have an exact duplicate with a lower document id."""
    codes = segments.dictionary_encode().indices.to_numpy()
    return doc_ids > _get_min_ids(codes, doc_ids)[codes]


def _extract_candidate_segments(
    block: Block, length: int, groups: int, hot_anchor: int
) -> Columns:
    """Extract the text of each run with a shared anchor and assign it to a group.

    To avoid skew, windows with a hot anchor are routed individually by their own hash. Segments
    that the block already emits under a lower id are known duplicates and pass through as spans
    without text.
    """
    buffer = concat_texts(block.texts["text"], TERMINATOR)
    rows, anchors, offsets, counts = block.found
    is_shared = block.answers["texts"] > 1
    is_hot = is_shared & (block.answers["occurrences"] > hot_anchor)
    segments_per_run = np.where(is_hot, counts, is_shared)
    run_idx = np.repeat(np.arange(len(rows)), segments_per_run)
    starts = expand_ranges(buffer.bounds[rows] + offsets, segments_per_run)
    sizes = np.where(is_hot, 1, counts)[run_idx] + length - 1
    keys = anchors[run_idx]
    is_hot_window = is_hot[run_idx]
    keys[is_hot_window] = hash_spans(
        buffer.data, starts[is_hot_window], starts[is_hot_window] + length
    )

    doc_ids = block.texts["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[rows[run_idx]]
    segments = pack_binary(buffer.data[expand_ranges(starts, sizes)], sizes)
    is_dup = _is_duplicate_segment(segments, doc_ids)
    candidates = np.flatnonzero(~is_dup)
    dup_starts, dup_ends = find_true_runs(
        spans_to_mask(starts[is_dup], (starts + sizes)[is_dup], len(buffer.data))
    )
    dup_groups = block.number * GROUPS_PER_BLOCK + dup_starts % GROUPS_PER_BLOCK
    return {
        "group": np.append((keys[candidates] % groups).astype(np.int64), dup_groups),
        "block": np.full(len(candidates) + len(dup_starts), block.number),
        "start": np.append(starts[candidates], dup_starts),
        "size": np.append(sizes[candidates], dup_ends - dup_starts),
        "doc_id": np.append(doc_ids[candidates], np.full(len(dup_starts), MAX_DOC_ID)),
        "piece": pa.concat_arrays(
            [segments.take(candidates), pa.nulls(len(dup_starts), pa.binary())]
        ),
    }


def _get_min_id_per_window(
    buffer: TextBuffer, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, per position, the lowest id of any string containing its ``length``-byte window."""
    sizes = np.diff(buffer.bounds)
    transforms = []
    suffix_arrays = []
    for first, end in iter_chunk_bounds(sizes, SHARD_SYMBOLS):
        start, stop = buffer.bounds[[first, end]]
        transform, suffix_array = bwt.compute_shard_bwt(
            buffer.data[start:stop], sizes[first:end]
        )
        transforms.append(transform)
        suffix_arrays.append(suffix_array + start)
    interleave, lcp = bwt.merge(transforms, length)

    merged = np.concatenate(suffix_arrays)[interleave]
    interval_starts = np.flatnonzero(lcp < length)
    interval_min_ids = np.minimum.reduceat(
        np.repeat(doc_ids, sizes)[merged], interval_starts
    )
    min_ids = np.empty(len(merged), np.int64)
    min_ids[merged] = np.repeat(
        interval_min_ids, np.diff(interval_starts, append=len(merged))
    )
    return min_ids


def _find_group_repeats(segments: pa.RecordBatch, length: int) -> Columns:
    """Return the spans of a group's segments covered by windows found in an earlier document."""
    encoded = segments["piece"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    buffer = concat_texts(encoded.dictionary, TERMINATOR)
    doc_ids = segments["doc_id"].to_numpy()
    num_windows = segments["size"].to_numpy() - length + 1
    min_ids = _get_min_id_per_window(buffer, _get_min_ids(codes, doc_ids), length)

    # Add a sentinel position after each segment so that runs cannot cross segment boundaries.
    bounds = sizes_to_offsets(num_windows + 1)
    segment_idx = np.repeat(np.arange(len(doc_ids)), num_windows + 1)
    is_dup = (
        min_ids[expand_ranges(buffer.bounds[codes], num_windows + 1)]
        < doc_ids[segment_idx]
    )
    is_dup[bounds[1:] - 1] = False
    starts, ends = find_true_runs(is_dup)
    return {
        "block": segments["block"].take(segment_idx[starts]),
        "start": starts
        + (segments["start"].to_numpy() - bounds[:-1])[segment_idx[starts]],
        "size": ends - starts + length - 1,
    }


def _find_repeated_spans(segments: DataFrame, length: int) -> DataFrame:
    schema = arrow_schema(SPANS_SCHEMA)

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a group's duplicate spans, deduplicating buffered segments between batches."""
        pending = []
        for batch in batches:
            yield batch.filter(batch["piece"].is_null()).select(schema.names)
            if pending:
                is_dup = _is_duplicate_segment(
                    pending[0]["piece"], pending[0]["doc_id"].to_numpy()
                )
                yield pending[0].filter(is_dup).select(schema.names)
                pending = [pending[0].filter(~is_dup)]
            pending = [
                pa.concat_batches([*pending, batch.filter(batch["piece"].is_valid())])
            ]
        if len(pending[0]):
            yield pa.record_batch(
                _find_group_repeats(pending[0], length), schema=schema
            )

    return segments.groupBy("group").applyInArrow(search_group, SPANS_SCHEMA)


def _remove_spans(block: pa.Table, spans: pa.Table) -> Columns:
    texts = read_block_texts(block)
    buffer = concat_texts(texts["text"], TERMINATOR)
    starts = spans["start"].to_numpy()
    remove_mask = spans_to_mask(
        starts, starts + spans["size"].to_numpy(), len(buffer.data)
    )
    starts, ends = find_true_runs(remove_mask)
    rows = buffer.rows_at(starts)
    removed = [starts - buffer.bounds[rows], ends - buffer.bounds[rows]]
    keep_mask = ~remove_mask & (buffer.data != TERMINATOR[0])
    return {
        "doc_id": texts["doc_id"],
        "n_bytes": np.diff(buffer.bounds) - 1,
        "removed": to_list_array(
            pa.StructArray.from_arrays(removed, ["start", "end"]),
            np.bincount(rows, minlength=len(texts)),
        ),
        "kept": pack_binary(buffer.data[keep_mask], buffer.count(keep_mask)),
    }


def _build_exact_duplicate_results(docs: DataFrame, length: int) -> DataFrame:
    """Build result rows for exact duplicates, fully removing those of at least ``length`` bytes."""
    size = octet_length("text").cast("long")
    retained = when(size < length, col("text")).otherwise("").cast("binary")
    rows = documents(docs).select(
        "doc_id", "digest", size.alias("n_bytes"), retained.alias("kept")
    )
    first_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    duplicates = (
        look_up(rows, first_ids, "digest").filter("NOT doc_id <=> first_id").distinct()
    )
    full_span = struct(lit(0).cast("long").alias("start"), col("n_bytes").alias("end"))
    removed = when(col("n_bytes") >= length, array(full_span)).otherwise(array())
    return duplicates.select("doc_id", "n_bytes", removed.alias("removed"), "kept")


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, hot_anchor: int = 50_000
) -> DataFrame:
    """Remove passages of at least ``min_bytes`` that also occur in a document with a lower id.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as byte
    offsets, and the ``kept`` bytes, which may be cut mid-character. Passages are matched against
    the original input and never cross document boundaries. Repeats within a text or between texts
    with the same id are kept, as are texts shorter than ``min_bytes``. Rows with the same id and
    text count as one document.

    Anchors with more than ``hot_anchor`` occurrences are spread across all groups to avoid skew.
    This does not affect the result.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("min_bytes must lie between 16 and 4096.")
    blocks = BlockedCorpus.of(docs)
    groups = blocks.count * GROUPS_PER_BLOCK
    segments = blocks.map_with_frequencies(
        partial(_find_anchor_runs, length=min_bytes),
        partial(
            _extract_candidate_segments,
            length=min_bytes,
            groups=groups,
            hot_anchor=hot_anchor,
        ),
        SEGMENTS_SCHEMA,
    )
    results = blocks.map_with(
        _find_repeated_spans(segments, min_bytes), _remove_spans, RESULT_SCHEMA
    )
    return results.unionByName(_build_exact_duplicate_results(docs, min_bytes))
