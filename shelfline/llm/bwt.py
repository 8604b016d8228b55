"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

Strings are treated as cyclic and end in a terminator. BWTs are merged by iteratively refining an
interleave (Holt and McMillan, 2014). The iteration in which two adjacent rows separate gives their
longest common prefix (LCP), and rows in singleton intervals are skipped in later iterations (Egidi
and Manzini, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfline.llm.batches import sizes_to_offsets

# Three ranks and a position are packed into one 64-bit sort key.
MAX_SHARD_SYMBOLS = 2**16


def compute_shard_bwt(
    symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and suffix array of a concatenation of distinct, terminated strings.

    Each pass sorts by the ranks of three adjacent substrings, tripling the sorted prefix length.
    """
    if len(symbols) > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols.")
    offsets = sizes_to_offsets(sizes)
    next_pos = np.arange(1, len(symbols) + 1)
    next_pos[offsets[1:] - 1] = offsets[:-1]
    prev_symbols = np.empty_like(symbols)
    prev_symbols[next_pos] = symbols

    positions = np.arange(len(symbols), dtype=np.uint64)
    ranks = symbols.astype(np.uint64)
    depth = 1
    while True:
        next_next_pos = next_pos.take(next_pos)
        packed_ranks = (
            ranks << 48 | ranks.take(next_pos) << 32 | ranks.take(next_next_pos) << 16
        )
        keys = np.sort(packed_ranks | positions)
        suffix_array = (keys & 0xFFFF).astype(np.intp)
        is_new_rank = (keys[1:] ^ keys[:-1]) > 0xFFFF
        depth *= 3
        if is_new_rank.all() or depth >= 2 * sizes.max():
            return prev_symbols[suffix_array], suffix_array
        ranks[suffix_array] = sizes_to_offsets(is_new_rank)
        next_pos = next_pos.take(next_next_pos)


def _compute_lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that is one symbol longer (last-to-first mapping)."""
    lf_mapping = np.empty(len(bwt), np.intp)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def merge(bwts: Sequence[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs in ascending order of their first ``depth`` symbols.

    Rows are numbered consecutively across all BWTs. Returns the row indices in merged order and
    the LCP array, capped at ``depth``. Only the BWTs are read: each pass buckets rows by symbol
    without comparing suffixes directly.
    """
    offsets = sizes_to_offsets([len(bwt) for bwt in bwts])
    symbols = np.concatenate(bwts)
    lf_mapping = np.concatenate(
        [_compute_lf_mapping(b) + start for b, start in zip(bwts, offsets)]
    )
    interleave = np.arange(len(symbols))
    lcp = np.full(len(symbols), depth, np.int16)
    maps_to_unresolved = np.ones(len(symbols), bool)

    # ``unresolved`` positions still share an interval; ``rows`` and their ``intervals`` break ties.
    unresolved = interleave.copy()
    rows = interleave.copy()
    intervals = np.zeros(len(symbols), np.int32)
    was_boundary = np.zeros(len(symbols), bool)
    for prefix_len in range(depth):
        if not len(unresolved):
            break
        active = np.flatnonzero(maps_to_unresolved.take(rows))
        symbol = symbols.take(rows).take(active)
        order = np.argsort(symbol, kind="stable")
        symbol = symbol.take(order)
        sorted_active = active.take(order)
        source_rows = rows.take(sorted_active)
        interval = intervals.take(sorted_active)
        interleave[unresolved] = rows = lf_mapping.take(source_rows)

        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (symbol[1:] != symbol[:-1]) | (
            interval[1:] != interval[:-1]
        )
        lcp[unresolved.compress(is_boundary[:-1] & ~was_boundary)] = prefix_len
        intervals = np.cumsum(is_boundary[:-1].astype(np.int32), dtype=np.int32)
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        maps_to_unresolved[source_rows.compress(is_singleton)] = False
        tied = np.flatnonzero(~is_singleton)
        unresolved = unresolved.take(tied)
        was_boundary = is_boundary.take(tied)
    return interleave, lcp
