"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfline.llm.batches import sizes_to_offsets, expand_ranges, unpack_binary

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Terminated texts concatenated in ``data``; text ``i`` starts at offset ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask.view(np.uint8), self.bounds[:-1], dtype=np.int32)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be ascending."""
        counts = np.diff(np.searchsorted(positions, self.bounds))
        return np.repeat(np.arange(len(counts)), counts)


class WordSpans(NamedTuple):
    """The row index, byte span in ``TextBuffer.data`` and hash of each word, in text order."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def concat_texts(texts: pa.Array, terminator: bytes = b"\n") -> TextBuffer:
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), terminator, b"")
    data, sizes = unpack_binary(terminated, np.uint8)
    return TextBuffer(data, sizes_to_offsets(sizes))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with an integer salt into a new hash that identifies the pair."""
    return mix(hashes + salts.astype(np.uint64) * GOLDEN_GAMMA)


def get_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all bytes in each span."""
    chunks = get_uint64_windows(data)
    sizes = ends - starts
    hashes = salt_hashes(chunks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)], -sizes)
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) >> 3
    chunk_idx = expand_ranges(1, tail_counts)
    offsets = np.repeat(starts[long_idx], tail_counts) + 8 * chunk_idx
    tail = (
        chunks[offsets]
        & LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_idx], tail_counts) - offsets, 8)
        ]
    )
    hashes[long_idx] += np.add.reduceat(
        salt_hashes(tail, chunk_idx), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == code for code in characters.encode()])


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Flag bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def is_letter(data: np.ndarray) -> np.ndarray:
    """Flag ASCII letters and all non-ASCII bytes except Latin-1, general and CJK punctuation."""
    mask = between(data | 0x20, "a", "z") | (data >= 0x80)
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero((data[:-1] & 0xFE == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return mask


def _extract_words(buffer: TextBuffer, word_mask: np.ndarray) -> WordSpans:
    starts, ends = find_true_runs(word_mask)
    return WordSpans(
        buffer.rows_at(starts), starts, ends, hash_spans(buffer.data, starts, ends)
    )


def split_on_whitespace(buffer: TextBuffer) -> WordSpans:
    """Return whitespace-delimited words, including their punctuation."""
    return _extract_words(buffer, is_non_whitespace(buffer.data))


def extract_alphanumeric_words(buffer: TextBuffer) -> WordSpans:
    """Return runs of letters and digits as words."""
    return _extract_words(
        buffer, is_letter(buffer.data) | between(buffer.data, "0", "9")
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash for each n-gram of ``length`` words."""
    count = max(len(hashes) - length + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(length):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + count]
    return mix(combined)


def phrases(words: WordSpans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and hash of each ``length``-word n-gram within a single text."""
    hashes = hash_ngrams(words.hashes, length)
    starts = np.flatnonzero(words.rows[: len(hashes)] == words.rows[length - 1 :])
    return starts, hashes[starts]


def get_non_blank_lines(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the source row index and content of each non-blank line."""
    split = pc.split_pattern(texts, "\n")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    lines = split.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    return rows[is_non_blank], lines.filter(is_non_blank)
