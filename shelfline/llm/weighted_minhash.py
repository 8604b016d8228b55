"""Weighted MinHash via improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

from __future__ import annotations

import numpy as np

from shelfline.llm.words import salt_hashes

# Shingles per batch, chosen so that their random draws fit in the CPU cache.
STEP = 256
# Scales odd 32-bit integers into the open interval (0, 1), even after rounding to float32.
UNIT_INTERVAL_SCALE = np.float32((1 - 2**-23) / 2**32)


def generate_multipliers(num_samples: int) -> np.ndarray:
    """Return fixed odd multipliers that map a shingle's five seeds to uniform draws per sample."""
    salts = np.arange(1, 5 * num_samples + 1)
    return (salt_hashes(np.uint64(0), salts).astype(np.uint32) | 1).reshape(
        5, num_samples, 1
    )


def sample(
    shingles: np.ndarray, weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return a signature of one (shingle, level) hash per column of :func:`generate_multipliers`.

    The probability that two texts match on a sample equals their weighted Jaccard similarity.
    """
    seeds = salt_hashes(shingles, np.arange(5).reshape(5, 1, 1)).astype(np.uint32) | 1
    log_weights = np.log(weights, dtype=np.float32)
    rows = np.arange(multipliers.shape[1])
    min_log_rank = np.full(len(rows), np.inf, np.float32)
    signature = np.zeros(len(rows), np.uint64)
    for start in range(0, len(shingles), STEP):
        batch = slice(start, start + STEP)
        uniform = (seeds[..., batch] * multipliers).astype(np.float32)
        uniform *= UNIT_INTERVAL_SCALE
        # Two Gamma(2, 1) draws, and one uniform draw that shifts the quantization grid.
        width = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        level = np.floor(log_weights[batch] / width + shift)
        log_rank = np.log(scale) - width * (level - shift + 1)

        min_idx = log_rank.argmin(axis=1)
        is_new_min = log_rank[rows, min_idx] < min_log_rank
        min_log_rank[is_new_min] = log_rank[rows, min_idx][is_new_min]
        signature[is_new_min] = salt_hashes(
            shingles[batch][min_idx], level[rows, min_idx].astype(np.int64)
        )[is_new_min]
    return signature


def hash_bands(signature: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH bucket id for each band of consecutive samples."""
    return (
        salt_hashes(signature, np.arange(len(signature)))
        .reshape(bands, -1)
        .sum(axis=1)
        .view(np.int64)
    )
