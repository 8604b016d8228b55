"""Helpers for normalising, identifying and filtering documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from shelfline.session import materialize


def to_valid_utf8(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def compute_digest(text: Column) -> Column:
    """Return a 128-bit content hash (truncated SHA-256) of the text."""
    return unhex(substring(sha2(text, 256), 1, 32))


def documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``digest``, normalised ``text`` and any extra columns.

    Id and digest form a composite key, so different texts with the same id remain distinct.
    """
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        compute_digest(to_valid_utf8()).alias("digest"),
        to_valid_utf8().alias("text"),
        *extra_cols,
    )


def identity(*extra_cols: str) -> Column:
    """Build a document join key that matches even when the id is null."""
    return struct("doc_id", "digest", *extra_cols).alias("identity")


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``identity`` key, nesting its columns in ``row`` to avoid clashes."""
    return documents(docs, *extra_cols, struct("*").alias("row")).select(
        identity(*extra_cols), "row"
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_df`` on id and digest, preserving all columns.

    The keys are materialized first so that Spark knows their size and, if they are small enough,
    can broadcast them instead of shuffling the text.
    """
    rejected_keys = materialize(rejected_df.select("doc_id", "digest")).select(
        identity()
    )
    return (
        with_document_key(docs).join(rejected_keys, "identity", "anti").select("row.*")
    )


def estimate_corpus_bytes(docs: DataFrame) -> int:
    """Estimate the corpus size in bytes, with a per-row overhead so that empty texts count."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0


def compute_num_partitions(rows: DataFrame, total_size: int, target_size: int) -> int:
    """Return how many partitions of about ``target_size`` are needed, at least one per core."""
    return max(
        -(-total_size // target_size), rows.sparkSession.sparkContext.defaultParallelism
    )
