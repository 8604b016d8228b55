"""Streaming volume and data quality monitoring for the daily feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, sequence

from shelfline.feeds import DELIVERIES, INVENTORY, ORDERS, Feed
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    is_aligned_line,
    is_shifted_line,
)
from shelfline.functions.parsing import mixed_date, stock_count
from shelfline.operators.profiling import feed_name_column
from shelfline.operators.relational import safe_divide, union_all
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.runner import run_stream

WINDOW_DAYS = 7


def _build_quality_checks(sheet_layout: SheetLayout) -> dict[Feed, Column]:
    return {
        ORDERS: mixed_date(col("order_date")).isNull(),
        DELIVERIES: is_shifted_line(sheet_layout) | ~is_aligned_line(sheet_layout),
        INVENTORY: stock_count(col("quantity_on_hand")).isNull(),
    }


def _aggregate_sliding_windows(daily_counts: DataFrame) -> DataFrame:
    window_starts = sequence(date_sub("day", WINDOW_DAYS - 1), "day")
    return (
        daily_counts.withColumn("window_start", explode(window_starts))
        .groupBy("feed", "window_start")
        .agg(F.sum("rows").alias("row_count"), F.sum("flawed").alias("flawed_count"))
        .withColumn("flawed_share", safe_divide("flawed_count", "row_count"))
    )


def monitor_quality(
    raw_streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    sheet_layout: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> DataFrame:
    """Track total and invalid row counts per feed over a 7-day window with a 1-day slide.

    Each row is counted once by arrival date, and the daily counts are rolled up into windows.
    State is only one row per feed and day, so no watermark is needed and late data is never dropped.
    """
    failure_conditions = _build_quality_checks(sheet_layout)
    arrival_date = col("arrived_at").cast("date").alias("day")
    daily_counts = (
        union_all(
            df.select(
                feed_name_column(feed),
                arrival_date,
                failure_conditions[feed].alias("is_flawed"),
            )
            for feed, df in raw_streams.items()
        )
        .groupBy("feed", "day")
        .agg(count("*").alias("rows"), count_if("is_flawed").alias("flawed"))
    )
    table = warehouse.table("monitoring", "weekly_quality").create(
        _aggregate_sliding_windows(daily_counts).schema
    )

    def refresh_metrics(batch_df: DataFrame, tag: str) -> None:
        table.replace(_aggregate_sliding_windows(batch_df), tag)

    run_stream(
        daily_counts,
        refresh_metrics,
        warehouse,
        "weekly_quality",
        computed_by=table,
        mode="complete",
    )
    return table.read()
