"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize a table of documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. Null text is treated as empty, a null id
or source is treated as a regular value, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.decontamination import decontaminate
from shelfline.llm.jobs import read_table, tokenize_documents
from shelfline.llm.mixing import CYCLING_WEIGHTS, plan_mix
from shelfline.llm.near_duplicates import drop_near_duplicates
from shelfline.llm.quality_rules import apply_policy, write_quality_metrics
from shelfline.session import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including empty ones."""
    return apply_policy(docs, write_quality_metrics(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix; each appears zero to three times."""
    return plan_mix(docs, CYCLING_WEIGHTS).whole_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to a token store; return ``doc_id``, ``start``, ``n_tokens``, ``ids``."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    *selection_stages, (_, final_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
