"""Block-max WAND retrieval (Ding and Suel, 2011) with a fixed score threshold.

Thousands of queries traverse the index in lockstep, so each step is a few vectorized operations.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd

from shelfline.llm.batches import sizes_to_offsets, expand_ranges

BLOCK_POSTINGS = 8

Index = Mapping[str, np.ndarray]


def build_index(terms: np.ndarray, units: np.ndarray, impacts: np.ndarray) -> Index:
    """Build an inverted index from postings of term, text unit id and score contribution.

    A cursor is the index of a posting. Postings are ordered by unit, so sorting cursors also sorts
    them by the unit they point to. Each posting list ends with a sentinel past the last unit, and
    the highest cursor is also used for out-of-vocabulary terms.
    """
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    sentinel_unit = int(units.max()) + 1
    term_ids = np.append(term_ids, np.arange(len(vocabulary)))
    units = np.append(units, np.full(len(vocabulary), sentinel_unit))
    impacts = np.append(impacts, np.zeros(len(vocabulary))).astype(np.float32)
    by_term = np.lexsort((units, term_ids))
    term_ids = term_ids[by_term]
    units = units[by_term]
    impacts = impacts[by_term]

    lengths = np.bincount(term_ids)
    is_block_start = (expand_ranges(0, lengths) % BLOCK_POSTINGS == 0) | (
        units == sentinel_unit
    )
    block_starts = np.flatnonzero(is_block_start)
    block_ids = np.cumsum(is_block_start) - 1
    suffix_max = (
        pd.Series(impacts[::-1]).groupby(term_ids[::-1]).cummax().to_numpy()[::-1]
    )
    by_unit = np.argsort(units, kind="stable")
    cursors = np.argsort(by_unit).astype(np.int32)
    return {
        "terms": vocabulary,
        "first_cursor": np.append(cursors[sizes_to_offsets(lengths)[:-1]], cursors[-1]),
        "keys": term_ids * (sentinel_unit + 1) + units,
        "cursor_of_key": cursors,
        "list_key": (term_ids * (sentinel_unit + 1))[by_unit],
        "unit": units[by_unit].astype(np.int32),
        "impact": impacts[by_unit],
        "rest_max": suffix_max[by_unit],
        "block_max": np.maximum.reduceat(impacts, block_starts)[block_ids][by_unit],
        "block_end": np.maximum.reduceat(units, block_starts)[block_ids][
            by_unit
        ].astype(np.int32),
    }


def retrieve(
    index: Index, queries: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query, unit and score of every match scoring at least ``threshold``.

    ``threshold`` must be positive. Each row of ``queries`` holds indices into ``index["terms"]``,
    or -1. Duplicate terms count once.
    """
    sentinel_cursor = index["first_cursor"][-1]
    sentinel_unit = index["unit"][-1]
    cursors = np.sort(index["first_cursor"][queries], axis=1)
    cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = sentinel_cursor
    cursors = np.column_stack([cursors, np.full(len(cursors), sentinel_cursor)])
    active = np.arange(len(cursors))
    min_unit = np.zeros(len(cursors), np.int32)
    # Upper bounds and scores are summed in different orders, so allow for rounding error.
    cutoff = threshold * (1 - 1e-5)

    hits = [(active[:0], min_unit[:0], np.zeros(0, np.float32))]
    while len(active):
        # The pivot is the first unit where the cumulative upper bound reaches the threshold.
        cursors.sort(axis=1)
        width = np.searchsorted(index["unit"][cursors.min(axis=0)], sentinel_unit) + 1
        meets_cutoff = (
            np.cumsum(index["rest_max"].take(cursors[:, :width]), axis=1) >= cutoff
        )
        has_pivot = meets_cutoff[:, -1] & (min_unit < sentinel_unit)
        active = active[has_pivot]
        cursors = cursors[has_pivot, :width]
        rows = np.arange(len(active))
        units = index["unit"].take(cursors)
        pivot = np.maximum(
            units[rows, meets_cutoff[has_pivot].argmax(axis=1)], min_unit[has_pivot]
        )

        to_advance = units <= pivot[:, None]
        counts = to_advance.argmin(axis=1)
        offsets = sizes_to_offsets(counts)[:-1]
        targets = np.repeat(pivot, counts)
        keys = index["list_key"].take(cursors[to_advance]) + targets
        cursors[to_advance] = advanced = index["cursor_of_key"][
            np.searchsorted(index["keys"], keys)
        ]

        # If the block-max bound at the pivot is too low, skip to the next block boundary or cursor.
        is_candidate = (
            np.add.reduceat(index["block_max"].take(advanced), offsets) >= cutoff
        )
        block_end = np.minimum.reduceat(index["block_end"].take(advanced), offsets)
        min_unit = np.where(
            is_candidate, pivot + 1, np.minimum(block_end + 1, units[rows, counts])
        )

        to_score = expand_ranges(offsets[is_candidate], counts[is_candidate])
        impacts = index["impact"][advanced[to_score]] * (
            index["unit"][advanced[to_score]] == targets[to_score]
        )
        scores = np.add.reduceat(impacts, sizes_to_offsets(counts[is_candidate])[:-1])
        is_hit = scores >= threshold
        hits.append(
            (active[is_candidate][is_hit], pivot[is_candidate][is_hit], scores[is_hit])
        )
    return tuple(map(np.concatenate, zip(*hits, strict=True)))


def score(index: Index, queries: np.ndarray, unit: int) -> np.ndarray:
    """Score one unit for each query, with no threshold. ``queries`` is as in :func:`retrieve`."""
    terms = np.sort(queries, axis=1)
    keys = terms * (int(index["unit"][-1]) + 1) + unit
    positions = np.searchsorted(index["keys"], keys)
    is_match = (index["keys"][positions] == keys) & (
        np.diff(terms, axis=1, prepend=-1) != 0
    )
    return (index["impact"][index["cursor_of_key"][positions]] * is_match).sum(axis=1)
