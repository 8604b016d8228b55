"""Mix sources according to target weights, interleaving them evenly across the training order.

Each source's documents are shuffled, concatenated, repeated until the source reaches its target,
and split into blocks with a fixed word count. The training order is a sequence of slots, one per
block. Slot ``i`` takes the ``i``-th point of a golden-ratio low-discrepancy sequence, which the
cumulative weights map to a source. The slot's rank within that source then selects one of the
source's shuffled blocks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfline.llm.batches import Columns, map_slices
from shelfline.llm.corpus import (
    documents,
    with_document_key,
    identity,
    compute_num_partitions,
)
from shelfline.llm.words import concat_texts, is_non_whitespace
from shelfline.operators.merge import null_safe_join
from shelfline.operators.relational import look_up, sum_if
from shelfline.session import create_local_dataframe, materialize

# Assigns the weights 1, 2, 3, 1, 2, ... in source order.
CYCLING_WEIGHTS = "number % 3 + 1"

# Window partitions per source for running totals, so that no task sorts an entire source.
CELLS = 1024
SLOTS_PER_TASK = 2**22

DOC_SIZES_SCHEMA = "doc_id long, digest binary, source string, size long"


def with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column allocating ``budget`` times the total ``source_size`` by ``weight``.

    Sources are capped at ``max_epochs``. The excess is redistributed until none exceeds its cap.
    """
    cap = col("source_size") * float(max_epochs)
    is_capped = lit(False)
    prev_num_capped = None
    while True:
        sums = (
            F.sum("source_size"),
            sum_if(is_capped, "source_size"),
            sum_if(~is_capped, "weight"),
        )
        total_size, capped_size, uncapped_weight, num_capped = sources.agg(
            *sums, count_if(is_capped)
        ).first()
        allocation = lit(0.0)
        if uncapped_weight:
            allocation = (
                col("weight")
                * (budget * total_size - max_epochs * capped_size)
                / uncapped_weight
            )
        if num_capped == prev_num_capped:
            return sources.withColumn(
                "target", when(is_capped, cap).otherwise(allocation)
            )
        is_capped = is_capped | (allocation > cap)
        prev_num_capped = num_capped


def golden_stride(count: int) -> int:
    """Return a low-discrepancy stride that is close to ``count`` / phi and coprime to ``count``.

    The multiples of stride / count approximate the golden-ratio sequence on a grid, so every
    interval receives exactly its share of points. The sum of that fraction's partial quotients
    bounds the discrepancy of any contiguous subsequence, and is used to rank candidate strides.
    """

    def discrepancy_bound(stride: int) -> float:
        dividend, quotient_sum = count, 0
        while stride:
            quotient_sum, dividend, stride = (
                quotient_sum + dividend // stride,
                stride,
                dividend % stride,
            )
        return quotient_sum if dividend == 1 else math.inf

    ideal = round(count * (math.sqrt(5) - 1) / 2)
    candidates = range(max(ideal - 64, 1), ideal + 65)
    return min(
        candidates, key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal))
    )


def _multiply_mod(value: Column, stride: Column, count: Column) -> Column:
    return (value.cast("decimal(19, 0)") * stride % count).cast("long")


def _with_running_total(
    rows: DataFrame,
    output_col: str,
    amount: Column,
    group: Column,
    cell: Column,
    *order: Column | str,
) -> DataFrame:
    """Add an exclusive running total of ``amount`` per group, ordered by ``cell`` and ``order``."""
    rows = rows.withColumn("cell", struct(group.alias("group"), cell.alias("place")))
    cell_totals = rows.groupBy("cell").agg(F.sum(amount).alias("total"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy("cell.group").orderBy("cell.place")
    )
    cell_offsets = cell_totals.select(
        "cell", (cumulative_total - col("total")).alias("base")
    )
    cell_window = (
        Window.partitionBy("cell")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("base") + F.sum(amount).over(cell_window) - amount
    return (
        rows.join(cell_offsets, "cell")
        .withColumn(output_col, running_total)
        .drop("cell", "base")
    )


def _sizes(batch: pa.RecordBatch) -> Columns:
    text = concat_texts(batch["text"])
    is_word_byte = is_non_whitespace(text.data)
    key_columns = {name: batch[name] for name in ("doc_id", "digest", "source")}
    return {**key_columns, "size": text.count(is_word_byte & ~np.roll(is_word_byte, 1))}


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Mapping | str,
    budget: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute each source's ``number``, ``target``, ``words``, ``blocks`` and block offset."""
    source_order = col("source").asc_nulls_last()

    def with_prefix_sum(rows: DataFrame, output_col: str, amount: Column) -> DataFrame:
        return _with_running_total(
            rows, output_col, amount, lit(0), col("part"), source_order
        )

    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.repartitionByRange(source_order).withColumn(
        "part", spark_partition_id()
    )
    sources = with_prefix_sum(materialize(sources), "number", lit(1))
    if isinstance(weights, str):
        sources = sources.withColumn("weight", expr(weights).cast("double"))
    else:
        weights_df = create_local_dataframe(
            doc_sizes.sparkSession, weights.items(), "source string, weight double"
        )
        sources = null_safe_join(sources, weights_df, ["source"], "left")
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))

    stride_udf = pandas_udf(lambda counts: counts.map(golden_stride), "long")
    sources = (
        with_targets(sources, budget, max_epochs)
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(words + {block_words - 1}) div {block_words}"))
        .transform(with_prefix_sum, "blocks_before", col("blocks"))
        .withColumn("stride", stride_udf("blocks"))
    )
    return materialize(sources.drop("part"))


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: one row per source, and each document's ``start`` offset in its source."""

    sources: DataFrame
    placed: DataFrame
    block_words: int

    def _with_source(self, rows: DataFrame) -> DataFrame:
        return look_up(rows, self.sources.drop("source"), "number", "inner")

    def schedule(self) -> DataFrame:
        """Return the source ``number`` and ``block`` for each ``slot`` of the training order."""
        active_sources = self.sources.where("blocks > 0")
        num_slots, num_sources = (
            n or 1 for n in active_sources.agg(F.sum("blocks"), F.count("*")).first()
        )
        num_partitions = compute_num_partitions(
            active_sources, num_slots, SLOTS_PER_TASK
        )
        slots = active_sources.sparkSession.range(0, num_slots, 1, num_partitions).toDF(
            "slot"
        )
        point = _multiply_mod(
            col("slot"), lit(golden_stride(num_slots)), lit(num_slots)
        )

        # Binned range join on the cumulative weights: check only the few sources in a point's bin.
        bin_width = num_slots // num_sources
        last_block = "blocks_before + blocks - 1"
        bins = expr(
            f"explode(sequence(blocks_before div {bin_width}, ({last_block}) div {bin_width}))"
        )
        slots = (
            slots.withColumn("point", point)
            .withColumn("stretch", expr(f"point div {bin_width}"))
            .join(active_sources.withColumn("stretch", bins), "stretch")
            .where(f"point BETWEEN blocks_before AND {last_block}")
        )
        cell = expr(f"slot div {num_slots // CELLS + 1}")
        slots = _with_running_total(slots, "rank", lit(1), col("number"), cell, "slot")
        block = _multiply_mod(col("rank"), col("stride"), col("blocks"))
        return slots.select("slot", "number", block.alias("block"))

    def pieces(self) -> DataFrame:
        """Return the document segments that fill each slot.

        Each row places ``n_words`` words, starting at ``first_word``, at ``offset`` in ``slot``.
        Every slot holds ``block_words`` words, except one per source that holds the remainder.
        """
        block_size = self.block_words
        rows = self._with_source(self.placed).where("size > 0 AND start < words")
        epoch_offsets = sequence("start", col("words") - 1, "source_size")
        rows = rows.withColumn("begin", explode(epoch_offsets))
        rows = rows.withColumn("stop", least(col("begin") + col("size"), "words"))
        block = explode(
            expr(f"sequence(begin div {block_size}, (stop - 1) div {block_size})")
        )
        rows = rows.withColumn("block", block).join(
            self.schedule(), ["number", "block"]
        )
        block_start = col("block") * block_size
        segment_start = greatest("begin", block_start)
        return rows.select(
            "slot",
            (segment_start - block_start).alias("offset"),
            *("source", "number", "start", "doc_id", "digest"),
            (segment_start - col("begin")).alias("first_word"),
            (least("stop", block_start + block_size) - segment_start).alias("n_words"),
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source statistics and sampled words (``taken``)."""
        sampled_words = (
            self.pieces()
            .groupBy("number", "start")
            .agg(F.sum("n_words").alias("taken"))
        )
        rows = self.placed.withColumn("start", when(col("size") > 0, col("start")))
        rows = self._with_source(
            look_up(rows, sampled_words, ["number", "start"]).fillna({"taken": 0})
        )
        return rows.select(
            "doc_id", "digest", "source", "size", "source_size", "target", "taken"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned ``docs``, each repeated as often as it is sampled.

        The one document per source that the target truncates counts if at least half is sampled.
        """
        num_repeats = floor(col("taken") / col("size") + 0.5)
        repeat_counts = self.usage().where("size > 0").groupBy(identity("source"))
        repeat_counts = repeat_counts.agg(
            F.sum(num_repeats).alias("times"), F.count("*").alias("rows")
        )
        rows = with_document_key(docs, "source").join(
            repeat_counts.where("times > 0"), "identity"
        )
        # Distribute the combined repeat count round-robin across duplicate rows.
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("times")
        )
        rows = rows.withColumn("turn", row_number).where("turn <= times")
        return rows.select("row", explode(sequence("turn", "times", "rows"))).select(
            "row.*"
        )


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | str,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with ``budget`` times as many whitespace-delimited words as ``docs``.

    ``weights`` maps sources to weights, or is a SQL expression over ``source``, ``source_size``
    and ``number`` (the source's index in code point order), such as ``pow(source_size, 0.7)``.
    Null is treated as its own source and sorts last. Sources without a weight and texts without
    words contribute nothing. Each source contributes exactly its target word count, and no
    document is sampled more than ``ceil(max_epochs)`` times. Duplicate rows are treated as separate
    documents. The result depends only on the rows and the seed, not on row order or partitioning.
    There is no limit on the number of sources.
    """
    rows = documents(docs, col("source").cast("string").alias("source"))
    rows = materialize(map_slices(rows, _sizes, DOC_SIZES_SCHEMA))
    sources = _plan_sources(rows, weights, budget, max_epochs, block_words)
    rows = null_safe_join(rows, sources.select("source", "number"), ["source"], "inner")
    shuffle_key = xxhash64(lit(seed), "doc_id", "digest")
    sort_keys = pmod(shuffle_key, lit(CELLS)), shuffle_key, "doc_id", "digest"
    doc_offsets = _with_running_total(
        rows, "start", col("size"), col("number"), *sort_keys
    )
    return MixPlan(sources, materialize(doc_offsets), block_words)
