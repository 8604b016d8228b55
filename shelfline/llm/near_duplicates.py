"""Cluster near-duplicate documents using weighted MinHash over TF-IDF word shingles.

Texts that share an LSH band are candidates, and candidates are linked if their weighted Jaccard
similarity reaches the threshold. Candidate pairs are never materialized as rows. They are compared
within tiles (pairs of size-bounded chunks of texts), which emit only the edges that merge two
clusters. Members of a hot bucket are first compared with its representative text, so a very large
group of copies is clustered in linear time without pairwise comparisons. If a hot bucket still
contains multiple clusters, its texts are compared only if they share one of their rarest shingles.
This prefix and positional filtering (Xiao et al., 2008) introduces no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfline.llm import weighted_minhash
from shelfline.llm.batches import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    pack_binary,
    expand_ranges,
    unpack_binary,
)
from shelfline.llm.blocks import Block, BlockedCorpus
from shelfline.llm.components import find_connected_components
from shelfline.llm.corpus import documents, with_document_key, identity
from shelfline.llm.words import concat_texts, phrases, salt_hashes, split_on_whitespace
from shelfline.operators.relational import look_up, union_all
from shelfline.session import materialize

CHUNK_BYTES = 8 * 2**20
# A bucket is hot if its member count exceeds this fraction of chunk_texts.
HOT_BUCKET_THRESHOLD = 0.1
# Sentinel chunk ID for representative texts, which are replicated to their hot buckets' chunks.
VISITORS = -1
# Weights are single precision, and a similarity exactly at the threshold must still match.
FLOAT_TOLERANCE = 1e-6

VECTORS_SCHEMA = """node long, digest binary, total double, shared double, rarity double, size int,
    shingles binary, weights binary, bands array<long>"""
PREFIXES_SCHEMA = (
    "bucket long, node long, chunk long, label long, total double, reach double"
)


def shingles_of(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and hash. A text under ``length`` words is one shingle."""
    words = split_on_whitespace(concat_texts(pc.utf8_lower(texts)))
    starts, hashes = phrases(words, length)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    short_rows = np.flatnonzero(word_counts < length)
    short_row_words = np.flatnonzero(word_counts[words.rows] < length)
    text_hashes = np.zeros(len(texts), np.uint64)
    np.add.at(
        text_hashes,
        words.rows[short_row_words],
        salt_hashes(
            words.hashes[short_row_words], expand_ranges(0, word_counts[short_rows])
        ),
    )
    return np.append(words.rows[starts], short_rows), np.append(
        hashes, text_hashes[short_rows]
    )


def compute_idf(doc_freqs: np.ndarray, texts: int) -> np.ndarray:
    """Compute the dampened inverse document frequency, ``1 + ln(1 + ln(texts / doc_freqs))``.

    A large group of copies makes its own shingles frequent. Without the outer logarithm, each
    copy's few edits would outweigh them, and the most heavily duplicated texts would be missed.
    """
    return 1 + np.log1p(np.log(np.maximum(texts / doc_freqs, 1)))


def _build_vectors(
    block: Block, texts: int, threshold: float, bands: int, band_size: int
) -> Columns:
    """Compute TF-IDF weights and LSH bands for the texts that could have a near duplicate.

    A shingle unique to one text contributes to no intersection, so only shared shingles are stored,
    rarest first. A text whose shared weight fraction is below the threshold cannot match any other.
    """
    rows, keys = block.found
    codes, _ = pd.factorize(salt_hashes(keys, rows))
    first_indices = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    first_indices = first_indices[np.argsort(rows[first_indices], kind="stable")]
    rows = rows[first_indices]
    keys = keys[first_indices]
    doc_freqs = block.answers["texts"][first_indices]
    idf = compute_idf(doc_freqs, texts)
    weights = (np.bincount(codes)[codes[first_indices]] * idf).astype(np.float32)

    sizes = np.bincount(rows)
    total_weight = np.bincount(rows, weights)
    shared_weight = np.bincount(rows, weights * (doc_freqs > 1))
    is_eligible = shared_weight >= (threshold - FLOAT_TOLERANCE) * total_weight
    eligible_rows = np.flatnonzero(is_eligible)
    stored_indices = np.flatnonzero(is_eligible[rows] & (doc_freqs > 1))
    stored_indices = stored_indices[
        np.lexsort(
            (keys[stored_indices], doc_freqs[stored_indices], rows[stored_indices])
        )
    ]
    stored_sizes = np.bincount(rows[stored_indices], minlength=len(sizes))[
        eligible_rows
    ]

    offsets = sizes_to_offsets(sizes)
    multipliers = weighted_minhash.generate_multipliers(bands * band_size)
    buckets = np.empty((len(eligible_rows), bands), np.int64)
    for i, row in enumerate(eligible_rows):
        row_slice = slice(offsets[row], offsets[row + 1])
        signature = weighted_minhash.sample(
            keys[row_slice], weights[row_slice], multipliers
        )
        buckets[i] = weighted_minhash.hash_bands(signature, bands)
    return {
        "node": block.number << 32 | eligible_rows,
        "digest": block.texts["digest"].take(eligible_rows),
        "total": total_weight[eligible_rows],
        "shared": shared_weight[eligible_rows],
        "rarity": (np.bincount(rows, idf) / sizes)[eligible_rows],
        "size": stored_sizes * (keys.itemsize + weights.itemsize),
        "shingles": pack_binary(keys[stored_indices], stored_sizes),
        "weights": pack_binary(weights[stored_indices], stored_sizes),
        "bands": to_list_array(buckets.ravel(), np.full(len(eligible_rows), bands)),
    }


def _verify_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidate pairs between a tile's two chunks, skipping pairs already in one cluster."""
    keys, sizes = unpack_binary(tile["shingles"], np.uint64)
    weights, _ = unpack_binary(tile["weights"], np.float32)
    (codes, vocabulary), offsets = pd.factorize(keys), sizes_to_offsets(sizes)
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    total_weight, shared_weight, chunk = (
        tile[name].to_numpy() for name in ("total", "shared", "chunk")
    )
    labels = tile["label"].to_numpy().copy()
    is_pending = chunk == tile["second"][0].as_py()

    def meets_threshold(overlap, left, right):
        return overlap >= (threshold - FLOAT_TOLERANCE) * (
            total_weight[left] + total_weight[right] - overlap
        )

    edges = []
    dense_weights = np.zeros(len(vocabulary), np.float32)
    for row in np.flatnonzero(chunk == tile["first"][0].as_py()):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (labels != labels[row]))
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_weight[row], shared_weight[candidates]),
                row,
                candidates,
            )
        ]
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        row_slice = slice(offsets[row], offsets[row + 1])
        candidate_entries = expand_ranges(offsets[candidates], sizes[candidates])
        dense_weights[codes[row_slice]] = weights[row_slice]
        min_weights = np.minimum(
            dense_weights[codes[candidate_entries]], weights[candidate_entries]
        )
        dense_weights[codes[row_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matched_labels = np.unique(
            labels[candidates[meets_threshold(overlap, row, candidates)]]
        )
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _verified(seats: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the verified edges between cluster labels. ``seats`` assigns nodes to tiles."""
    tiles = look_up(
        seats.distinct(), vectors.drop("digest", "rarity", "size"), "node", "inner"
    )
    return tiles.groupBy("first", "second").applyInArrow(
        lambda tile: _verify_tile_candidates(tile, threshold), "one long, other long"
    )


def _get_bucket_members(vectors: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, for buckets with multiple ``members``.

    Each row includes the bucket's representative node (``typical``, the one with the lowest mean
    IDF) and its minimum total weight (``lightest``).
    """
    rows = vectors.select("node", "rarity", "total", explode("bands").alias("bucket"))
    buckets = rows.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min(struct("rarity", "node"))["node"].alias("typical"),
        F.min("total").alias("lightest"),
    )
    return look_up(
        rows.select("node", "bucket"), buckets.where("members > 1"), "bucket", "inner"
    )


def _assign_chunks(
    vectors: DataFrame, members: DataFrame, chunk_texts: int
) -> DataFrame:
    """Assign each ``node`` to a size-bounded ``chunk``.

    Nodes connected through shared buckets (a ``family``) are co-located where they fit.
    """
    load = greatest(col("size") / CHUNK_BYTES, lit(1 / chunk_texts))
    nodes = vectors.select("node", load.alias("load"))
    # Components are hash-partitioned, so target 25% average utilization to allow for skew.
    num_chunks = int(4 * (nodes.agg(F.sum("load")).first()[0] or 0)) + 1
    components = nodes.join(
        find_connected_components(members.select("node", "typical")), "node", "left"
    )
    components = components.withColumn("root", coalesce("root", "node"))
    split_counts = components.groupBy("root").agg(ceil(F.sum("load")).alias("parts"))
    chunk = pmod(xxhash64("root"), lit(num_chunks)) + pmod(xxhash64("node"), "parts")
    return look_up(components, split_counts, "root").select(
        "node", col("root").alias("family"), (chunk % num_chunks).alias("chunk")
    )


def _assign_representative_tiles(hot_members: DataFrame) -> DataFrame:
    """Assign tiles that compare each chunk with the representatives of its hot buckets."""
    tile_key = lit(VISITORS).cast("long").alias("first"), col("chunk").alias("second")
    members = hot_members.select(*tile_key, "node", "chunk")
    representatives = hot_members.select(*tile_key, "typical", lit(VISITORS))
    return members.union(representatives).withColumn("label", col("node"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple labels.

    ``stray`` flags the members whose ``label`` is not the most common one in their bucket.
    """
    label_counts = members.groupBy("bucket", "label").count()
    most_common_label = F.max(struct("count", "label"))["label"].alias("commonest")
    buckets = label_counts.groupBy("bucket").agg(
        most_common_label, count("*").alias("labels")
    )
    unresolved = look_up(members, buckets.where("labels > 1"), "bucket", "inner")
    is_minority = (col("label") != col("commonest")).alias("stray")
    return materialize(unresolved.select(*members.columns, is_minority))


def _build_prefix_buckets(texts: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Emit a ``bucket`` for each shingle that could be the rarest one a text shares with a match.

    The pair's overlap is then at most the suffix weight starting at that shingle, so the matching
    text's total weight cannot exceed ``reach``.
    """
    keys, sizes = unpack_binary(texts["shingles"], np.uint64)
    weights, _ = unpack_binary(texts["weights"], np.float32)
    rows = np.repeat(np.arange(len(texts)), sizes)
    cumulative_weight = np.cumsum(weights, dtype=np.float64)
    suffix_weight = (
        cumulative_weight[sizes_to_offsets(sizes)[1:] - 1][rows]
        - cumulative_weight
        + weights
    )
    total_weight = texts["total"].to_numpy()[rows]
    min_similarity = threshold - 2 * FLOAT_TOLERANCE
    max_match_weight = suffix_weight * (1 + 1 / min_similarity) - total_weight
    in_prefix = max_match_weight >= np.maximum(
        min_similarity * total_weight, texts["lightest"].to_numpy()[rows]
    )
    prefix_rows = texts.select(["family", "node", "chunk", "label", "total"]).take(
        rows[in_prefix]
    )
    return pa.record_batch(
        {
            "bucket": salt_hashes(
                keys[in_prefix], prefix_rows["family"].to_numpy()
            ).view(np.int64),
            **{name: prefix_rows[name] for name in ("node", "chunk", "label", "total")},
            "reach": max_match_weight[in_prefix],
        }
    )


def _split_hot_buckets(
    hot_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Reassign hot bucket members to the much smaller buckets of :func:`_build_prefix_buckets`."""
    nodes = hot_members.groupBy("node", "family", "chunk", "label")
    texts = nodes.agg(F.min("lightest").alias("lightest")).join(
        vectors.select("node", "total", "shingles", "weights"), "node"
    )
    build_buckets = partial(_build_prefix_buckets, threshold=threshold)
    return materialize(
        texts.mapInArrow(lambda batches: map(build_buckets, batches), PREFIXES_SCHEMA)
    )


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles that compare a bucket's ``stray`` members with each other and with the rest.

    A member with a non-null ``reach`` is compared with either group only if the weight bounds
    allow a match in that group.
    """
    group_bounds = members.groupBy("bucket", col("stray").alias("facing")).agg(
        F.min("total").alias("least_total"), F.max("reach").alias("most_reach")
    )
    candidates = look_up(members, group_bounds, "bucket", "inner").where(
        "(stray OR facing) AND (reach IS NULL OR reach >= least_total AND total <= most_reach)"
    )
    other_chunks = candidates.selectExpr(
        "bucket", "facing AS stray", "stray AS facing", "chunk AS other"
    )
    chunk_pairs = look_up(
        candidates, other_chunks.distinct(), ["bucket", "stray", "facing"], "inner"
    )
    tile_key = least("chunk", "other").alias("first"), greatest("chunk", "other").alias(
        "second"
    )
    return chunk_pairs.select(*tile_key, "node", "chunk", "label")


def _cluster_vectors(
    vectors: DataFrame, threshold: float, chunk_texts: int
) -> DataFrame:
    """Map each vector's ``digest`` to the ``root`` node of its cluster."""
    members = materialize(_get_bucket_members(vectors))
    is_hot = col("members") > HOT_BUCKET_THRESHOLD * chunk_texts
    members = members.join(
        materialize(_assign_chunks(vectors, members, chunk_texts)), "node"
    )
    initial_clusters = find_connected_components(
        _verified(
            _assign_representative_tiles(members.where(is_hot)), vectors, threshold
        )
    )

    members = members.join(initial_clusters, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    members = _filter_unresolved_buckets(members.drop("root", "typical"))
    prefix_members = _filter_unresolved_buckets(
        _split_hot_buckets(members.where(is_hot), vectors, threshold)
    )
    tile_assignments = _assign_remaining_tiles(
        union_all([members.where(~is_hot), prefix_members])
    )
    roots = find_connected_components(
        initial_clusters.union(_verified(tile_assignments, vectors, threshold))
    )
    texts = vectors.select("node", "digest").join(roots, "node", "left")
    return texts.select("digest", coalesce("root", "node").alias("root"))


def find_near_duplicate_clusters(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 6,
    chunk_texts: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``class_id``, ``class_size`` and ``kept`` for each document.

    A cluster is a connected component of similar documents. Its ``class_id`` is its lowest
    ``doc_id``, and that document is marked ``kept``, with ties broken by digest. Words are compared
    in lowercase, and all texts without words form one cluster. Exact duplicates count once in the
    document frequencies. Rows with the same ID and text are treated as one document.

    The default bands miss one in 17,000 pairs at similarity 0.8, and almost none above it.
    ``chunk_texts`` bounds the work per task and does not affect the result.
    """
    rows = materialize(documents(docs).select("doc_id", "digest").distinct())
    num_texts = rows.select("digest").distinct().count()
    vectors = BlockedCorpus.of(docs).map_with_frequencies(
        partial(shingles_of, length=shingle_words),
        partial(
            _build_vectors,
            texts=num_texts,
            threshold=threshold,
            bands=bands,
            band_size=band_size,
        ),
        VECTORS_SCHEMA,
    )
    rows = look_up(
        rows, _cluster_vectors(materialize(vectors), threshold, chunk_texts), "digest"
    )
    rows = rows.withColumn("class", coalesce(F.hex("root"), F.hex("digest")))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    clusters = rows.groupBy("class").agg(
        F.min(sort_key).alias("head"), count("*").alias("class_size")
    )
    return look_up(rows, clusters, "class").select(
        "doc_id",
        "digest",
        col("head.doc_id").alias("class_id"),
        "class_size",
        (sort_key == col("head")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster of :func:`find_near_duplicate_clusters`, preserving all columns."""
    retained_keys = (
        find_near_duplicate_clusters(docs, **options).where("kept").select(identity())
    )
    rows = with_document_key(docs).join(retained_keys, "identity", "semi")
    return rows.dropDuplicates(["identity"]).select("row.*")
