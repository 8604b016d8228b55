"""Jobs that run each operator with its production settings on the Parquet tables in a folder."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    count,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from shelfline.llm import quality_rules
from shelfline.llm.batches import sizes_to_offsets
from shelfline.llm.boilerplate import remove_boilerplate
from shelfline.llm.corpus import documents, identity
from shelfline.llm.decontamination import find_benchmark_overlaps
from shelfline.llm.line_quality import score_quality, train_line_model
from shelfline.llm.lm_scoring import UnigramModel, score_documents
from shelfline.llm.mixing import CYCLING_WEIGHTS, plan_mix
from shelfline.llm.near_duplicates import find_near_duplicate_clusters
from shelfline.llm.personal_data import PATTERNS, sanitise, format_spans
from shelfline.llm.ppm import PpmModel
from shelfline.llm.repeated_passages import remove_repeated_passages
from shelfline.llm.token_store import (
    SMALL_BATCH_CONF,
    read_token_store,
    write_token_store,
)
from shelfline.session import default_settings, materialize, make_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag documents in the held-out fold, one of ``n_folds`` hash buckets of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return a benchmark contamination flag and overlap metrics for each document."""
    docs = read_table(spark, folder)
    leaks = find_benchmark_overlaps(
        docs, read_table(spark, folder, "benchmark")
    ).filter("leaked")
    metrics = {
        "n_items": count("*"),
        "bm25_score": F.max("score"),
        "question_overlap": F.max("question_overlap"),
        "answer_overlap": F.max("answer_overlap"),
    }
    leaks = leaks.groupBy(identity()).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    df = (
        documents(docs)
        .select(identity())
        .join(leaks, "identity", "left")
        .fillna(0, [*metrics])
    )
    return df.select(
        "identity.doc_id", (col("n_items") > 0).alias("contaminated"), *metrics
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return PII counts by kind and all redacted spans for each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitise(read_table(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    usage = plan_mix(read_table(spark, folder), CYCLING_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document duplicates earlier ones, and a checksum of the rest."""
    return remove_repeated_passages(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and its results under the basic and standard policies.

    For documents rejected by exactly one rule, also include the ablation count: the number of
    documents that would be kept if that rule were removed.
    """
    metrics_df = quality_rules.write_quality_metrics(read_table(spark, folder))
    policy = quality_rules.STANDARD_POLICY
    results_df = metrics_df.withColumn("rule", policy.deciding_rule())
    return results_df.join(
        broadcast(quality_rules.compute_rule_ablation(metrics_df, policy)),
        "rule",
        "left",
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        quality_rules.BASIC_POLICY.rejects().alias("base_failed"),
        (~policy.rejects()).alias("kept"),
        "failures",
        array_join(quality_rules.failed_rules(), ",").alias("failed_rules"),
        col("rule").alias("deciding_rule"),
        col("decided_documents").alias("saved_without_rule"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a line quality model with a third of the documents held out, then score them all."""
    docs = read_table(spark, folder)
    model = train_line_model(
        docs, read_table(spark, folder, "labels").filter(~held_out(3))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out(3).alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return find_near_duplicate_clusters(read_table(spark, folder)).drop("digest")


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store to the shared scratch directory and read it back.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = make_scratch_path(docs.sparkSession, "tokens")
    write_token_store(docs, path, tokenizer_file, EOS_TOKEN_ID, by_word=True)
    return read_token_store(docs.sparkSession, path)


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    bounds = pairwise(sizes_to_offsets(pc.list_value_length(ids).to_numpy()))
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset, length and CRC-32 of each document's ids, read back from a token store."""
    checksum = arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    tokens_df = tokenize_documents(read_table(spark, folder))
    with default_settings(spark, SMALL_BATCH_CONF):
        return materialize(tokens_df.select("doc_id", "start", "n_tokens", checksum))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with PPM and unigram models trained on an 80% split."""
    docs = read_table(spark, folder)
    train_df = docs.filter(~held_out(5))
    baseline = UnigramModel.train(train_df)
    return score_documents(docs, PpmModel.train(train_df), baseline).select(
        "doc_id",
        held_out(5).alias("held_out"),
        *("n_tokens", "n_known"),
        lit(baseline.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "bits_per_byte"),
    )


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    return remove_boilerplate(read_table(spark, folder))
