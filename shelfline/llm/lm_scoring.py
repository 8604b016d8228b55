"""Score documents with a language model and a unigram baseline for comparison."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from shelfline.llm.batches import Columns, count_keys
from shelfline.llm.blocks import Block, BlockedCorpus
from shelfline.llm.corpus import documents
from shelfline.llm.ppm import PpmModel
from shelfline.llm.words import concat_texts, split_on_whitespace
from shelfline.operators.relational import look_up
from shelfline.session import materialize

SMOOTHING = 0.5


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes of ASCII-lowercased words and end-of-text tokens (hash 0)."""
    words = split_on_whitespace(concat_texts(pc.ascii_lower(texts)))
    eos_hashes = np.zeros(len(texts), np.uint64)
    return np.append(words.rows, np.arange(len(texts))), np.append(
        words.hashes, eos_hashes
    )


def _compute_unigram_scores(block: Block, mass: float) -> Columns:
    rows, counts = block.found[0], block.answers
    return {
        "digest": block.texts["digest"],
        "n_tokens": np.bincount(rows),
        "n_known": np.bincount(rows[counts > 0], minlength=len(block.texts)),
        "base_score": np.bincount(rows, np.log10((counts + SMOOTHING) / mass)),
    }


@dataclass(frozen=True)
class UnigramModel:
    """Unigram model with a ``count`` per token (``key``), total token count and vocabulary size."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        counts = materialize(
            count_keys(documents(docs), lambda texts: _hash_tokens(texts)[1])
        )
        n_tokens, vocab_size = counts.agg(F.sum("count"), count("*")).first()
        return cls(counts, n_tokens or 0, vocab_size)

    def score(self, blocks: BlockedCorpus) -> DataFrame:
        """Compute the log10 probability of each text with additive smoothing of 0.5."""
        return blocks.map_with_values(
            _hash_tokens,
            lambda _: self.counts.withColumnRenamed("count", "value"),
            partial(
                _compute_unigram_scores,
                mass=self.tokens + SMOOTHING * (self.distinct + 1),
            ),
            "digest binary, n_tokens long, n_known long, base_score double",
        )


def score_documents(
    docs: DataFrame, model: PpmModel, baseline: UnigramModel
) -> DataFrame:
    """Return each row's log10 probability under the model (``score``) and baseline (``base_score``).

    ``bits_per_byte`` is normalised for text length. ``n_tokens`` and ``n_known`` are the
    baseline's total and in-vocabulary token counts for the text. The end-of-text marker counts as
    one byte and one token, so an empty text gets the probability of that marker alone. A model
    trained on no documents yields 8 bits per byte.
    """
    blocks = BlockedCorpus.of(docs)
    scores = model.score(blocks).join(baseline.score(blocks), "digest")
    df = documents(docs).select(
        "doc_id", "digest", octet_length("text").alias("n_bytes")
    )
    return look_up(df, scores, "digest").select(
        *("doc_id", "n_tokens", "n_known", "base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
        (col("bits") / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )
