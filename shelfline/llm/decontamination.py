"""Detect benchmark contamination in training documents.

Benchmark items are split into chunks ("units") and indexed with BM25. Each document passage is used
as a query, and block-max WAND retrieves all units above a score threshold. Retrieval ignores word
order, so each match is then verified by its n-gram overlap with the item's question and answer.

A partial match can score arbitrarily low because it may omit rare words or span several passages.
Items that share enough n-grams with a document are therefore verified regardless of score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count,
    floor,
    greatest,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    try_divide,
    xxhash64,
)

from shelfline.llm import wand
from shelfline.llm.batches import (
    Columns,
    arrow_schema,
    to_list_array,
    sizes_to_offsets,
    expand_ranges,
    slice_batches,
)
from shelfline.llm.corpus import documents, to_valid_utf8, exclude_documents
from shelfline.llm.words import (
    extract_alphanumeric_words,
    concat_texts,
    spans_to_mask,
    hash_ngrams,
)
from shelfline.operators.relational import look_up
from shelfline.session import create_local_dataframe, materialize

# BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
# Maximum words per unit. Passages are twice as long and overlap by half, so every quoted unit fits
# entirely within one passage.
UNIT_WORDS = 64
# An item's word counts as overlapping if it is in an n-gram of this size shared with the document.
NGRAM_WORDS = 4
# Trailing fraction of an item that is treated as its answer when there is no answer column.
ANSWER_SHARE = 0.25

MATCHES_SCHEMA = """doc_id long, digest binary, item long, score double, question_quoted int,
    answer_quoted int"""


class _Thresholds(NamedTuple):
    min_score: float
    min_overlap: float
    min_words: int


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and the word count of each text."""
    words = extract_alphanumeric_words(concat_texts(pc.utf8_lower(texts)))
    return words.hashes.view(np.int64), np.bincount(words.rows, minlength=len(texts))


def _prepare_benchmark_items(
    benchmark: DataFrame, question: str, answer: str | None, min_words: int
) -> DataFrame:
    """Tokenize, deduplicate and assign ids to items, dropping those shorter than ``min_words``."""
    hash_terms_udf = arrow_udf(
        lambda texts: to_list_array(*_hash_terms(texts)), "array<long>"
    )
    question_terms = hash_terms_udf(to_valid_utf8(question))
    if answer:
        words = concat(question_terms, hash_terms_udf(to_valid_utf8(answer)))
        question_len = size(question_terms)
    else:
        words = question_terms
        question_len = ceil(size(question_terms) * (1 - ANSWER_SHARE))
    items = benchmark.select(
        "item_id", words.alias("words"), question_len.alias("question_words")
    )
    items = items.distinct().withColumn("item", monotonically_increasing_id())
    return materialize(
        items.withColumn("size", size("words")).where(col("size") >= min_words)
    )


def _build_postings(items: DataFrame, n_units: int, n_words: int) -> DataFrame:
    """Compute each ``term``'s BM25 impact as a fraction of its unit's total score."""
    unit_idx = floor(col("place") * ceil(col("size") / UNIT_WORDS) / col("size"))
    occurrences = items.select(
        "item", "size", posexplode("words").alias("place", "term")
    )
    term_counts = occurrences.groupBy("item", unit_idx.alias("part"), "term").count()
    doc_freqs = term_counts.groupBy("term").agg(count("*").alias("holders"))

    unit_window = Window.partitionBy("item", "part")
    term_freq = col("count")
    idf = log1p((n_units - col("holders") + 0.5) / (col("holders") + 0.5))
    length_norm = K1 * (1 - B + B * col("length") * n_units / n_words)
    weighted_df = (
        look_up(term_counts, doc_freqs, "term")
        .withColumn("length", F.sum("count").over(unit_window))
        .withColumn("weight", idf * term_freq * (K1 + 1) / (term_freq + length_norm))
    )
    impact = col("weight") / F.sum("weight").over(unit_window)
    return weighted_df.select("item", "part", "length", "term", impact.alias("impact"))


def _build_ngram_index(
    words: np.ndarray, sizes: np.ndarray, min_words: int
) -> dict[str, np.ndarray]:
    """Build an inverted index from n-grams to the item sections that contain them.

    Item ``i`` has question section ``2 * i`` and answer section ``2 * i + 1``. A section shorter
    than an n-gram, such as "yes", would match almost everywhere. It is assumed to match until
    verification, unless such sections alone could mark their item as leaked.
    """
    short_sizes = np.where(sizes < NGRAM_WORDS, sizes, 0)
    assumed_words = short_sizes * (short_sizes.sum(axis=1, keepdims=True) < min_words)
    indexed_sizes = (sizes - assumed_words).ravel()
    offsets = sizes_to_offsets(sizes.ravel())
    lengths = np.minimum(indexed_sizes, NGRAM_WORDS)
    unique_lengths = np.unique(lengths[lengths > 0])
    keys = []
    sections = []
    for length in unique_lengths.tolist():
        section_ids = np.flatnonzero(lengths == length)
        counts = indexed_sizes[section_ids] - length + 1
        keys.append(
            hash_ngrams(words.view(np.uint64), length)[
                expand_ranges(offsets[section_ids], counts)
            ]
        )
        sections.append(np.repeat(section_ids.astype(np.int32), counts))
    keys = np.concatenate(keys)
    ngrams, posting_counts = np.unique(keys, return_counts=True)
    return {
        "phrases": ngrams,
        "phrase_lengths": unique_lengths,
        "phrase_bounds": sizes_to_offsets(posting_counts),
        "phrase_sections": np.concatenate(sections)[np.argsort(keys)],
        "section_words": sizes,
        "assumed_words": assumed_words,
    }


def _build_index_shard(
    items: pa.Table, postings: pd.DataFrame, min_words: int
) -> dict[str, np.ndarray]:
    """Build an index shard, including the items' words. Short, high-impact units come first."""
    items = items.sort_by("item")
    units = postings.groupby(["length", "item", "part"])
    unit_ids = units.ngroup().to_numpy()
    words = pc.list_flatten(items["words"]).to_numpy()
    sizes = items["size"].to_numpy()
    question_sizes = items["question_words"].to_numpy()
    return {
        **wand.build_index(
            postings["term"].to_numpy(), unit_ids, postings["impact"].to_numpy()
        ),
        **_build_ngram_index(
            words, np.column_stack([question_sizes, sizes - question_sizes]), min_words
        ),
        "items": items["item"].to_numpy(),
        "item_of_unit": np.searchsorted(
            items["item"].to_numpy(), units["item"].first()
        ),
        "words": words,
        "word_bounds": sizes_to_offsets(sizes),
        "question_words": question_sizes,
    }


def _split_passages(
    terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of terms per passage, padded with -1, and each passage's text index."""
    n_chunks = np.maximum(-(-counts // UNIT_WORDS), 2)
    chunk_offsets = sizes_to_offsets(n_chunks)[:-1]
    padded = np.full(n_chunks.sum() * UNIT_WORDS, -1)
    padded[expand_ranges(chunk_offsets * UNIT_WORDS, counts)] = terms
    padded = padded.reshape(-1, UNIT_WORDS)
    starts = expand_ranges(chunk_offsets, n_chunks - 1)
    rows = np.repeat(np.arange(len(counts)), n_chunks - 1)
    return np.hstack([padded[starts], padded[starts + 1]]), rows


def _count_overlapping_words(
    words: np.ndarray, get_ngrams: Callable[[int], pd.Index]
) -> int:
    """Count the words covered by a document's n-grams, as returned by ``get_ngrams(length)``."""
    length = max(min(NGRAM_WORDS, len(words)), 1)
    item_ngrams = hash_ngrams(words.view(np.uint64), length)
    starts = np.flatnonzero(get_ngrams(length).get_indexer(item_ngrams) >= 0)
    return int(spans_to_mask(starts, starts + length, len(words)).sum())


def _find_leak_candidates(
    hashes: np.ndarray,
    counts: np.ndarray,
    shard: dict,
    ngrams: pd.Index,
    thresholds: _Thresholds,
) -> Iterator[tuple[int, int]]:
    """Yield (row, item) pairs that would count as leaks if their shared n-grams were disjoint."""
    rows = np.repeat(np.arange(len(counts)), counts)
    match_keys = []
    for length in shard["phrase_lengths"].tolist():
        ngram_ids = ngrams.get_indexer(hash_ngrams(hashes.view(np.uint64), length))
        starts = np.flatnonzero(
            (ngram_ids >= 0) & (rows[: len(ngram_ids)] == rows[length - 1 :])
        )
        match_keys.append(rows[starts] * len(ngrams) + ngram_ids[starts])
    rows, ngram_ids = np.divmod(np.unique(np.concatenate(match_keys)), len(ngrams))
    rows, starts = np.unique(rows, return_index=True)
    offsets = shard["phrase_bounds"]
    for row, ids in zip(rows, np.split(ngram_ids, starts)[1:], strict=True):
        sections = shard["phrase_sections"][
            expand_ranges(offsets[ids], offsets[ids + 1] - offsets[ids])
        ]
        items, inverse = np.unique(sections // 2, return_inverse=True)
        matches = np.bincount(
            2 * inverse + sections % 2, minlength=2 * len(items)
        ).reshape(-1, 2)
        sizes = shard["section_words"][items]
        upper_bound = np.minimum(
            NGRAM_WORDS * matches + shard["assumed_words"][items], sizes
        )
        meets_overlap = (upper_bound / np.maximum(sizes, 1)).max(
            axis=1
        ) >= thresholds.min_overlap
        for item in items[
            meets_overlap & (upper_bound.sum(axis=1) >= thresholds.min_words)
        ]:
            yield row, item


def _match_batch(
    batch: pa.RecordBatch,
    shard: dict,
    vocabulary: pd.Index,
    ngrams: pd.Index,
    thresholds: _Thresholds,
) -> Columns:
    hashes, counts = _hash_terms(batch["text"])
    queries, rows = _split_passages(vocabulary.get_indexer(hashes), counts)
    query_ids, units, scores = wand.retrieve(shard, queries, thresholds.min_score)
    hits = {}
    for row, item, score in zip(
        rows[query_ids], shard["item_of_unit"][units], scores, strict=True
    ):
        hits[row, item] = max(hits.get((row, item), 0.0), float(score))
    for row, item in _find_leak_candidates(hashes, counts, shard, ngrams, thresholds):
        if (row, item) not in hits:
            passages = queries[slice(*np.searchsorted(rows, [row, row + 1]))]
            units = np.flatnonzero(shard["item_of_unit"] == item)
            hits[row, item] = max(
                float(wand.score(shard, passages, unit).max()) for unit in units
            )

    offsets = sizes_to_offsets(counts)

    @cache
    def get_ngrams(row: int, length: int) -> pd.Index:
        doc_hashes = hashes[offsets[row] : offsets[row + 1]]
        return pd.Index(pd.unique(hash_ngrams(doc_hashes.view(np.uint64), length)))

    matches = {"score": list(hits.values()), "question_quoted": [], "answer_quoted": []}
    for row, item in hits:
        words = shard["words"][
            shard["word_bounds"][item] : shard["word_bounds"][item + 1]
        ]
        question, answer = np.split(words, [shard["question_words"][item]])
        matches["question_quoted"].append(
            _count_overlapping_words(question, partial(get_ngrams, row))
        )
        matches["answer_quoted"].append(
            _count_overlapping_words(answer, partial(get_ngrams, row))
        )
    rows, items = np.array(list(hits), np.int64).reshape(-1, 2).T
    doc_keys = {name: batch[name].take(rows) for name in ("doc_id", "digest")}
    return {**doc_keys, "item": shard["items"][items], **matches}


def _search_shard(
    docs: DataFrame, shard: dict[str, np.ndarray], thresholds: _Thresholds
) -> DataFrame:
    """Materialize one shard's matches so executors can free its broadcast before the next one."""
    shard_bc = docs.sparkSession.sparkContext.broadcast(shard)
    schema = arrow_schema(MATCHES_SCHEMA)

    def search_partition(batches):
        vocabulary = pd.Index(shard_bc.value["terms"])
        ngrams = pd.Index(shard_bc.value["phrases"])
        for batch in slice_batches(batches):
            matches = _match_batch(
                batch, shard_bc.value, vocabulary, ngrams, thresholds
            )
            yield pa.record_batch(matches, schema=schema)

    try:
        return materialize(documents(docs).mapInArrow(search_partition, MATCHES_SCHEMA))
    finally:
        shard_bc.destroy()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    question: str = "text",
    answer: str | None = None,
    min_score: float = 0.5,
    min_overlap: float = 0.6,
    min_words: int = 8,
    shard_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and retrieved benchmark item, with a ``leaked`` flag.

    ``score`` is the best passage's BM25 score, normalised by the score of a full unit match.
    ``question_overlap`` and ``answer_overlap`` are the fractions of matched words, or null for an
    empty section. An item is flagged as leaked if either reaches ``min_overlap`` and at least
    ``min_words`` words match in total. Shorter or null items are indistinguishable from chance
    matches and are never flagged. Without an ``answer`` column, an item is treated as a completion
    task whose last quarter is the answer. Case and punctuation are ignored, and duplicate rows in
    either input count once.

    Matches count anywhere in the document, and every leak is returned. ``min_score`` only controls
    which other similar items are also included.

    The corpus is never shuffled. The index is broadcast one shard at a time, with about
    ``shard_words`` words per shard at roughly 70 bytes per word, and the corpus is scanned once
    per shard. Sharding does not affect the result.
    """
    thresholds = _Thresholds(min_score, min_overlap, max(min_words, 1))
    items = _prepare_benchmark_items(benchmark, question, answer, thresholds.min_words)
    n_units, n_words = items.agg(
        F.sum(ceil(col("size") / UNIT_WORDS)), F.sum("size")
    ).first()
    matches = [create_local_dataframe(docs.sparkSession, [], MATCHES_SCHEMA)]
    if n_words:
        postings = materialize(_build_postings(items, n_units, n_words))
        n_shards = -(-n_words // shard_words)
        for shard_id in range(n_shards):
            in_shard = pmod(xxhash64("item"), lit(n_shards)) == shard_id
            if len(shard_items := items.where(in_shard).drop("item_id").toArrow()):
                shard = _build_index_shard(
                    shard_items,
                    postings.where(in_shard).toArrow().to_pandas(),
                    thresholds.min_words,
                )
                matches.append(_search_shard(docs, shard, thresholds))

    question_overlap = try_divide("question_quoted", "question_words")
    answer_overlap = try_divide("answer_quoted", col("size") - col("question_words"))
    n_matched = col("question_quoted") + col("answer_quoted")
    matches = look_up(
        reduce(DataFrame.union, matches).distinct(), items.drop("words"), "item"
    )
    return matches.select(
        "doc_id",
        "digest",
        "item_id",
        "score",
        question_overlap.alias("question_overlap"),
        answer_overlap.alias("answer_overlap"),
        (
            (greatest(question_overlap, answer_overlap) >= min_overlap)
            & (n_matched >= min_words)
        ).alias("leaked"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that contain a leaked benchmark item, preserving all columns."""
    return exclude_documents(
        docs, find_benchmark_overlaps(docs, benchmark, **options).where("leaked")
    )
