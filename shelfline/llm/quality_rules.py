"""Heuristic document quality rules backed by a persisted metrics table.

The texts are scanned once. The metrics table stores each document's metrics and a bitmask of the
rules it fails. Policies are masks over those bits, so switching policies or measuring a rule's
impact never rescans the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    getbit,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from shelfline.llm import words as w
from shelfline.llm.batches import Columns, map_slices
from shelfline.llm.corpus import documents, exclude_documents
from shelfline.session import make_scratch_path

SYMBOLS = "#*$%&|<>"
# Common English insults.
INSULTS = "dumb|garbage|idiot|idiots|imbecile|loser|moron|pathetic|scum|stupid|trash|worthless"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_repeat_words",
    "n_lettered_words",
    "n_upper",
    "n_lower",
    "n_insults",
    "n_lines",
    "n_dup_lines",
    "line_chars",
    "dup_line_chars",
)

# Failure condition for each rule. A rule's position is its bit index, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "n_upper > n_lower",
    "few_lettered_words": "100 * n_lettered_words < 70 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_repeated_lines": "100 * dup_line_chars > 50 * line_chars",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
    "insults": "n_insults > 0",
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject documents. Released versions must not be changed."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def rejects(self) -> Column:
        """Return whether a metrics row fails any rule in this policy."""
        return col("failures").bitwiseAND(self.mask) != 0

    def deciding_rule(self) -> Column:
        """Return the rule name if a metrics row fails exactly one policy rule, otherwise null."""
        failed = col("failures").bitwiseAND(self.mask)
        return coalesce(
            *(when(failed == 1 << bit, rule) for bit, rule in enumerate(RULES))
        )

    def extended(self, version: str, *rules: str) -> Policy:
        return Policy(version, (*self.rules, *rules))


BASIC_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = BASIC_POLICY.extended(
    "v2",
    "many_symbols",
    "shouting",
    "few_lettered_words",
    "odd_word_length",
    "mostly_repeated_lines",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "v3", "many_repeated_lines", "too_long", "insults"
)


def _compute_word_metrics(texts: pa.Array) -> Columns:
    buffer = w.concat_texts(texts)
    data = buffer.data
    words = w.split_on_whitespace(buffer)
    starts, hashes = w.phrases(words, 3)
    dup_starts = starts[
        pd.Index(w.salt_hashes(hashes, words.rows[starts])).duplicated(keep=False)
    ]
    is_repeated = w.spans_to_mask(dup_starts, dup_starts + 3, len(words.rows))
    has_letter = np.logical_or.reduceat(w.is_letter(data), words.starts)
    return {
        "n_words": np.bincount(words.rows, minlength=len(texts)),
        "word_chars": buffer.count(
            w.is_non_whitespace(data) & w.is_utf8_char_start(data)
        ),
        "n_symbols": buffer.count(w.is_any_of(data, SYMBOLS)),
        "n_repeat_words": np.bincount(words.rows[is_repeated], minlength=len(texts)),
        "n_lettered_words": np.bincount(words.rows[has_letter], minlength=len(texts)),
        "n_upper": buffer.count(w.between(data, "A", "Z")),
        "n_lower": buffer.count(w.between(data, "a", "z") | (data >= 0xC3)),
        "n_insults": pc.count_substring_regex(texts, rf"(?i)\b(?:{INSULTS})\b"),
    }


def _compute_line_metrics(texts: pa.Array) -> Columns:
    rows, lines = w.get_non_blank_lines(texts)
    is_dup = pd.Index(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    lengths = pc.utf8_length(lines).to_numpy()
    return {
        "n_lines": np.bincount(rows, minlength=len(texts)),
        "n_dup_lines": np.bincount(rows[is_dup], minlength=len(texts)),
        "line_chars": np.bincount(rows, lengths, len(texts)).astype(np.int64),
        "dup_line_chars": np.bincount(rows, lengths * is_dup, len(texts)).astype(
            np.int64
        ),
    }


def _compute_metrics(batch: pa.RecordBatch) -> Columns:
    key_columns = {name: batch[name] for name in ("doc_id", "digest")}
    return (
        key_columns
        | _compute_word_metrics(batch["text"])
        | _compute_line_metrics(batch["text"])
    )


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write and return ``doc_id``, ``digest``, the metrics and ``failures`` for every row.

    ``path`` must not exist and defaults to a path in the shared scratch directory. Words are split
    on whitespace, lengths are in code points, and blank lines are ignored. A word is repeated if it
    is part of a trigram that occurs more than once in the text. Only A-Z count as uppercase; all
    non-ASCII letters count as lowercase. An empty text has all-zero metrics and fails only
    ``too_short``.
    """
    schema = "doc_id long, digest binary, " + ", ".join(
        f"{name} long" for name in METRIC_COLUMNS
    )
    bits = (
        shiftleft(F.expr(expr).cast("long"), bit)
        for bit, expr in enumerate(RULES.values())
    )
    metrics = map_slices(documents(docs), _compute_metrics, schema).withColumn(
        "failures", sum(bits)
    )
    path = path or make_scratch_path(docs.sparkSession, "ledger")
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def failed_rules() -> Column:
    """Return the names of the rules that a metrics row fails, as an array column."""
    failed = (
        when(getbit("failures", lit(bit)) == 1, lit(rule))
        for bit, rule in enumerate(RULES)
    )
    return array_compact(array(*failed))


def apply_policy(
    docs: DataFrame, metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Filter out documents that ``policy`` rejects based on ``metrics``, preserving all columns."""
    return exclude_documents(docs, metrics.where(policy.rejects()))


def compute_rule_ablation(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Count each rule's ``failing`` documents and its marginal impact in documents and words.

    Marginal impact is what would be recovered by dropping an ``enforced`` rule, or rejected by
    adding an unenforced one.
    """
    counts_by_mask = metrics.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_if(column: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(column))), lit(0))

    def build_rule_stats(bit: int, rule: str) -> Column:
        fails_rule = col("failures").bitwiseAND(1 << bit) != 0
        is_sole_failure = col("failures").bitwiseAND(policy.mask | 1 << bit) == 1 << bit
        return struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("enforced"),
            sum_if("documents", fails_rule).alias("failing"),
            sum_if("documents", is_sole_failure).alias("decided_documents"),
            sum_if("words", is_sole_failure).alias("decided_words"),
        )

    rule_stats = array(*(build_rule_stats(bit, rule) for bit, rule in enumerate(RULES)))
    return counts_by_mask.agg(rule_stats.alias("rules")).select(inline("rules"))
