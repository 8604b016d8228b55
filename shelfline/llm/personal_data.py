"""Redact personal data (PII) and any other terms in a document that could disclose it.

Protected entities are detected with regular expressions. Masking an entity is not enough if another
term in the document, such as a rare surname, almost always co-occurs with it. Following
Sánchez and Batet (2016), a term's disclosure score is its pointwise mutual information with the
entity, divided by the entity's information content. Both are estimated from document frequencies
across the whole corpus.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    bit_xor,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    first,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfline.llm.batches import Columns, count_keys, to_list_array, map_slices
from shelfline.llm.corpus import documents, identity
from shelfline.llm.words import (
    TextBuffer,
    WordSpans,
    extract_alphanumeric_words,
    concat_texts,
    spans_to_mask,
    hash_spans,
    mix,
    salt_hashes,
    is_utf8_char_start,
)
from shelfline.operators.relational import look_up
from shelfline.session import materialize

# (*SKIP) resumes after a run that failed to match, which keeps the search linear on long runs.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Every entity contains one of these characters, so texts without them skip detection and redaction.
ENTITY_PREFILTER_PATTERN = "[@0-9]"
# A term is generalised to a prefix of this many bytes, rounded up to a character boundary.
STEM_BYTES = 3

DOC_FEATURES_SCHEMA = "document long, copies long, entities array<long>, terms array<long>, stems array<long>"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
RESULT_SCHEMA = f"doc_id long, text string, spans {SPANS_TYPE}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _normalize_entity(kind: str, raw_value: str) -> str | None:
    """Return the canonical form of a match, or None if it fails validation for its kind."""
    if kind == "email":
        return raw_value.lower()
    if kind == "ip":
        octets = [part.lstrip("0").zfill(3) for part in raw_value.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) == 3 and octet <= "255" for octet in octets)
            else None
        )
    digits = "".join(filter(str.isdigit, raw_value))
    if kind == "card":
        return digits if 14 <= len(digits) <= 19 and _passes_luhn(digits) else None
    return f"+{digits}" if 10 <= len(digits) <= 15 else None


def find_entities(text: str) -> dict[Span, str]:
    """Map each entity span to its normalized value. Only spans of different kinds can overlap."""
    return {
        Span(kind, *match.span()): value
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if (value := _normalize_entity(kind, match[0]))
    }


def _tokenize_and_stem(
    texts: pa.Array,
) -> tuple[TextBuffer, WordSpans, np.ndarray, np.ndarray]:
    """Return the text buffer, its word spans, and the end offset and hash of each word's stem."""
    text = concat_texts(pc.ascii_lower(texts))
    words = extract_alphanumeric_words(text)
    stem_ends = np.minimum(words.starts + STEM_BYTES, words.ends)
    while (is_continuation := ~is_utf8_char_start(text.data[stem_ends])).any():
        stem_ends += is_continuation
    return text, words, stem_ends, mix(hash_spans(text.data, words.starts, stem_ends))


def _get_distinct_doc_terms(texts: pa.Array) -> np.ndarray:
    """Return all term and stem hashes, deduplicated within each text."""
    _, words, _, stems = _tokenize_and_stem(texts)
    keys = np.append(words.hashes, stems)
    rows = np.tile(words.rows, 2)
    return keys[~pd.Index(salt_hashes(keys, rows)).duplicated()]


class _ParsedTexts:
    """The entities in a batch of texts and the words outside them. Offsets are in code points."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.to_pylist()
        self.entities = [find_entities(text) for text in self.texts]
        text, words, stem_ends, stems = _tokenize_and_stem(texts)
        continuation_offsets = np.flatnonzero(~is_utf8_char_start(text.data))
        self.bounds, starts, ends, stem_ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (text.bounds, words.starts, words.ends, stem_ends)
        )
        mentions = [
            (row, *span[1:])
            for row, doc_entities in enumerate(self.entities)
            for span in doc_entities
        ]
        rows, *spans = np.array(mentions, np.int64).reshape(-1, 3).T

        masked_offsets = np.flatnonzero(
            spans_to_mask(*(spans + self.bounds[rows]), self.bounds[-1])
        )
        is_unmasked = np.searchsorted(masked_offsets, starts) == np.searchsorted(
            masked_offsets, ends
        )
        self.starts = starts[is_unmasked]
        self.ends = ends[is_unmasked]
        self.stem_ends = stem_ends[is_unmasked]
        self.terms = words.hashes[is_unmasked].view(np.int64)
        self.stems = stems[is_unmasked].view(np.int64)
        self.first_words = np.searchsorted(self.starts, self.bounds)


def _extract_doc_features(batch: pa.RecordBatch) -> Columns:
    """Extract the distinct entities and terms of each document that contains an entity.

    Words inside an entity also count as terms, consistent with the corpus-wide counts.
    """
    entities = [set(find_entities(text).values()) for text in batch["text"].to_pylist()]
    values = np.array(
        [value for doc_entities in entities for value in doc_entities], object
    )
    entity_counts = np.array(list(map(len, entities)))
    batch = batch.filter(entity_counts > 0)
    _, words, _, stems = _tokenize_and_stem(batch["text"])
    is_first = ~pd.Index(salt_hashes(words.hashes, words.rows)).duplicated()
    term_counts = np.bincount(words.rows[is_first], minlength=len(batch))
    return {
        "document": batch["document"],
        "copies": batch["copies"],
        "entities": to_list_array(
            pd.util.hash_array(values).view(np.int64), entity_counts[entity_counts > 0]
        ),
        "terms": to_list_array(words.hashes[is_first].view(np.int64), term_counts),
        "stems": to_list_array(stems[is_first].view(np.int64), term_counts),
    }


def _count_entity_mentions(doc_features: DataFrame) -> DataFrame:
    """Return each ``entity`` per document, with the number of rows containing it (``mentions``).

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are
    merged. This avoids a cross product of addresses and names in documents such as address lists.
    """
    doc_entities = doc_features.select(
        "document", "copies", explode("entities").alias("value")
    )
    entities = doc_entities.groupBy("value").agg(
        bit_xor(xxhash64("document")).alias("entity"), F.sum("copies").alias("mentions")
    )
    return look_up(doc_entities, entities, "value").drop("value").distinct()


def _compute_disclosure_score(cooccurrence_col: str, total_rows: int) -> Column:
    """Compute the disclosure score of a key that occurs in ``count`` of ``total_rows`` rows.

    ``cooccurrence_col`` holds the number of rows that contain both the key and the entity.
    """
    information = log(total_rows / col("mentions"))
    return try_divide(
        information + log(col(cooccurrence_col) / col("count")), information
    )


def _build_entity_term_pairs(
    doc_features: DataFrame, doc_freqs: DataFrame, total_rows: int, threshold: float
) -> DataFrame:
    """Pair each document's entities with its terms whose score could reach ``threshold``.

    A term is pruned if it would score too low even when present in every document with the entity.
    Its stem is at least as frequent and cannot qualify either, so relevant stems lose no occurrences.
    """
    terms = inline(arrays_zip("terms", "stems")).alias("term", "stem")
    terms = doc_features.select("document", terms)
    terms = look_up(terms, doc_freqs.withColumnRenamed("key", "term"), "term", "inner")
    pairs = terms.join(materialize(_count_entity_mentions(doc_features)), "document")
    return pairs.where(
        _compute_disclosure_score("mentions", total_rows) >= threshold
    ).drop("count")


def _score_entity_term_pairs(
    pairs: DataFrame, doc_freqs: DataFrame, total_rows: int
) -> DataFrame:
    """Compute ``disclosure`` for each ``entity`` and co-occurring term or stem (``key``)."""
    keys = explode(array("term", "stem")).alias("key")
    cooccurrences = pairs.select(
        "document", "copies", "entity", "mentions", keys
    ).distinct()
    pair_counts = cooccurrences.groupBy("entity", "mentions", "key").agg(
        F.sum("copies").alias("together")
    )
    disclosure = _compute_disclosure_score("together", total_rows).alias("disclosure")
    return look_up(pair_counts, doc_freqs, "key", "inner").select(
        "entity", "key", disclosure
    )


def _find_revealing_terms(pairs: DataFrame, risky_pairs: DataFrame) -> DataFrame:
    """Collect each document's ``revealing`` terms, and those with a risky stem (``to_remove``)."""
    terms = risky_pairs.select("entity", col("key").alias("term"))
    stems = risky_pairs.select(
        "entity", col("key").alias("stem"), lit(True).alias("risky_stem")
    )
    matches = look_up(pairs, terms, ["entity", "term"], "inner")
    matches = look_up(matches, stems, ["entity", "stem"])
    return matches.groupBy("document").agg(
        collect_set("term").alias("revealing"),
        collect_set(when(col("risky_stem"), col("term"))).alias("to_remove"),
    )


def _replace_spans(text: str, replacements: dict[Span, str]) -> str:
    parts, cursor = [], 0
    for span, replacement in replacements.items():
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _sanitise_batch(batch: pa.RecordBatch) -> Columns:
    parsed = _ParsedTexts(batch["text"])
    texts = []
    spans = []
    flagged_terms = zip(
        batch["revealing"].to_pylist(), batch["to_remove"].to_pylist(), strict=True
    )
    for row, (revealing, to_remove) in enumerate(flagged_terms):
        text = parsed.texts[row]
        text_offset = parsed.bounds[row]
        first_word = parsed.first_words[row]
        replacements = {span: f"[{span.kind.upper()}]" for span in parsed.entities[row]}
        if revealing:
            terms = parsed.terms[first_word : parsed.first_words[row + 1]]
            to_remove = set(to_remove)
            for word_index in first_word + np.flatnonzero(np.isin(terms, revealing)):
                start = int(parsed.starts[word_index] - text_offset)
                end = int(parsed.ends[word_index] - text_offset)
                stem = text[start : parsed.stem_ends[word_index] - text_offset]
                if parsed.terms[word_index] in to_remove:
                    replacements[Span("removed", start, end)] = "[REMOVED]"
                else:
                    replacements[Span("generalised", start, end)] = f"{stem}*"
        replacements = dict(
            sorted(replacements.items(), key=lambda item: item[0].start)
        )
        texts.append(_replace_spans(text, replacements))
        spans.append([tuple(span) for span in replacements])
    return {"doc_id": batch["doc_id"], "text": texts, "spans": spans}


def sanitise(docs: DataFrame, max_disclosure: float = 0.8) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the replaced ``spans`` for every row.

    Email addresses, IP addresses, card numbers and phone numbers are replaced with tags such as
    ``[EMAIL]``. In a document that contains an entity, any term with a disclosure score of at least
    ``max_disclosure`` is replaced throughout: ``generalised`` to its stem (``Ber*``) if the stem
    scores below the threshold, and ``removed`` otherwise. Documents without entities are unchanged.
    An entity that occurs in every document has no information content to disclose.

    Spans are end-exclusive code point offsets into the input, ordered by start and then by
    ``PATTERNS`` order. Duplicate rows are all counted and all returned.
    """
    rows = documents(docs)
    is_candidate = col("text").rlike(ENTITY_PREFILTER_PATTERN)
    dedup_aggs = first("text").alias("text"), count("*").alias("copies")
    candidates = rows.where(is_candidate).groupBy(identity()).agg(*dedup_aggs)
    candidates = materialize(
        candidates.withColumn("document", monotonically_increasing_id())
    )
    doc_features = materialize(
        map_slices(
            candidates.drop("identity"), _extract_doc_features, DOC_FEATURES_SCHEMA
        )
    )
    doc_freqs = materialize(count_keys(rows, _get_distinct_doc_terms))
    total_rows = rows.count()
    pairs = materialize(
        _build_entity_term_pairs(doc_features, doc_freqs, total_rows, max_disclosure)
    )
    scored_pairs = _score_entity_term_pairs(pairs, doc_freqs, total_rows)
    risky_pairs = materialize(scored_pairs.where(col("disclosure") >= max_disclosure))

    annotated = candidates.join(
        _find_revealing_terms(pairs, risky_pairs), "document", "left"
    )
    annotated = annotated.withColumn("copy", explode(sequence(lit(1), "copies")))
    annotated = annotated.select("identity.doc_id", "text", "revealing", "to_remove")
    passthrough = rows.where(~is_candidate).select(
        "doc_id", "text", array().cast(SPANS_TYPE).alias("spans")
    )
    return map_slices(annotated, _sanitise_batch, RESULT_SCHEMA).unionByName(
        passthrough
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
