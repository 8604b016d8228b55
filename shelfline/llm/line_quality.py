"""A quality classifier that labels each line good or bad with a conditional random field.

Low-quality lines tend to occur in runs, and a short line carries little signal on its own, so each
line is classified together with its neighbours. A document's score is the expected fraction of its
characters that are in good lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from shelfline.llm import crf
from shelfline.llm import words as w
from shelfline.llm.batches import (
    Columns,
    to_list_array,
    map_slices,
    sizes_to_offsets,
    pack_binary,
    expand_ranges,
    unpack_binary,
)
from shelfline.llm.corpus import documents

# Maximum lines per training chain; longer documents are split.
CHAIN_LINES = 64
# Base features per line. The full feature vector appends those of the previous and next lines.
NUM_BASE_FEATURES = 13

CHAINS_SCHEMA = "digest binary, line int, good boolean, features binary"
SCORES_SCHEMA = "doc_id long, score double, line_scores array<double>"


@dataclass(frozen=True)
class LineModel:
    weights: tuple[float, ...]
    coupling: float


def _extract_base_features(rows: np.ndarray, lines: pa.Array) -> np.ndarray:
    if not len(lines):
        return np.zeros((0, NUM_BASE_FEATURES))
    text = w.concat_texts(lines)
    data = text.data
    words = w.split_on_whitespace(text)
    word_counts = np.bincount(words.rows)
    word_lengths = words.ends - words.starts
    n_non_space = text.count(w.is_non_whitespace(data))
    n_digits = text.count(w.between(data, "0", "9"))
    n_non_symbol = text.count(w.is_letter(data) | w.is_any_of(data, ".,'-")) + n_digits
    salted_hashes = w.salt_hashes(words.hashes, words.rows)

    def compute_word_fraction(mask):
        return np.bincount(words.rows[mask], minlength=len(lines)) / word_counts

    return np.column_stack(
        [
            np.ones(len(lines)),
            np.log(word_counts) / 4,
            np.log(n_non_space / word_counts) / 2,
            text.count(w.between(data, "A", "Z")) / n_non_space,
            n_digits / n_non_space,
            1 - n_non_symbol / n_non_space,
            compute_word_fraction(word_lengths == 1),
            compute_word_fraction((word_lengths > 1) & (word_lengths <= 4)),
            compute_word_fraction(~w.is_letter(data)[words.starts]),
            compute_word_fraction(
                np.append(False, salted_hashes[1:] == salted_hashes[:-1])
            ),
            compute_word_fraction(pd.Index(salted_hashes).duplicated()),
            w.is_any_of(
                data[words.ends[sizes_to_offsets(word_counts)[1:] - 1] - 1], ".?\"'"
            ),
            pd.Index(
                rows << 32 | lines.dictionary_encode().indices.to_numpy()
            ).duplicated(),
        ]
    )


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's text index, length and features, including its neighbours'."""
    rows, lines = w.get_non_blank_lines(texts)
    base = _extract_base_features(rows, lines)
    prev_features = np.roll(base, 1, axis=0) * (np.diff(rows, prepend=-1) == 0)[:, None]
    next_features = np.roll(base, -1, axis=0) * (np.diff(rows, append=-1) == 0)[:, None]
    return (
        rows,
        pc.utf8_length(lines).to_numpy(),
        np.hstack([base, prev_features, next_features]),
    )


def _build_chains(batch: pa.RecordBatch) -> Columns:
    rows, _, features = extract_line_features(batch["text"])
    line_numbers = expand_ranges(0, np.bincount(rows))
    chain_starts = np.flatnonzero(line_numbers % CHAIN_LINES == 0)
    sizes = np.diff(chain_starts, append=len(rows)) * features.shape[1]
    return {
        "digest": batch["digest"].take(rows[chain_starts]),
        "line": line_numbers[chain_starts],
        "good": batch["good"].take(rows[chain_starts]),
        "features": pack_binary(features.astype(np.float32).ravel(), sizes),
    }


def _infer_line_labels(
    features: np.ndarray, doc_labels: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Infer line-level labels from document-level labels.

    Lines inherit their document's label. However, a bad document may contain good lines: if a
    per-line classifier finds bad lines in a chain, the remaining lines are relabelled good.
    """
    weak_labels = np.repeat(doc_labels, lengths)
    base_features = features[:, :NUM_BASE_FEATURES]
    weights, _ = crf.fit(
        base_features, weak_labels, np.ones(len(weak_labels), np.int64)
    )
    predicted_good = base_features @ weights > 0
    has_bad_line = ~np.logical_and.reduceat(
        predicted_good, sizes_to_offsets(lengths)[:-1]
    )
    return weak_labels | predicted_good & np.repeat(has_bad_line, lengths)


def train_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 3000
) -> LineModel:
    """Fit the model to ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    Training uses up to ``sample_size`` labelled ids and at most as many chains of their lines,
    both sampled by hash. Null labels are ignored. Multiple labels for one id are resolved by
    majority vote, with ties counted as good. With no labels, every line gets probability 0.5.
    """
    votes = labels.dropna(subset="quality").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    votes = votes.groupBy("doc_id").agg((avg("quality") >= 0.5).alias("good"))
    sample_df = votes.orderBy(xxhash64("doc_id")).limit(sample_size)
    chains = map_slices(
        documents(docs).join(broadcast(sample_df), "doc_id"),
        _build_chains,
        CHAINS_SCHEMA,
    )
    chains = (
        chains.orderBy(xxhash64("digest", "line"), "good").limit(sample_size).toArrow()
    )

    features, sizes = unpack_binary(chains["features"], np.float32)
    features = features.reshape(-1, 3 * NUM_BASE_FEATURES).astype(np.float64)
    lengths = sizes // features.shape[1]
    doc_labels = chains["good"].to_numpy().astype(bool)
    weights, coupling = crf.fit(
        features, _infer_line_labels(features, doc_labels, lengths), lengths
    )
    return LineModel(tuple(weights.tolist()), coupling)


def _score_batch(batch: pa.RecordBatch, model: LineModel) -> Columns:
    rows, line_chars, features = extract_line_features(batch["text"])
    lengths = np.bincount(rows, minlength=len(batch))
    line_probs = crf.compute_marginals(
        (features * model.weights).sum(axis=1), model.coupling, lengths
    )
    total_chars = np.maximum(np.bincount(rows, line_chars, len(batch)), 1)
    return {
        "doc_id": batch["doc_id"],
        "score": np.bincount(rows, line_probs * line_chars, len(batch)) / total_chars,
        "line_scores": to_list_array(line_probs, lengths),
    }


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and the ``line_scores`` of its non-blank lines.

    The score depends only on the text. A text with no words scores 0.
    """
    return map_slices(
        documents(docs).drop("digest"),
        partial(_score_batch, model=model),
        SCORES_SCHEMA,
    )
