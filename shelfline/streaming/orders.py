"""Structured Streaming jobs for the orders feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct, trunc

from shelfline.feeds import ORDERS
from shelfline.functions.rules import is_delivered
from shelfline.operators.refine import refine_feed
from shelfline.operators.relational import (
    all_not_null,
    get_latest_per_key,
    safe_divide,
    union_all,
)
from shelfline.sources.table import Layout
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.runner import run_stream


def refine_new_orders(raw_orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate and refine incoming order rows, append them, and return the full table.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas an
    aggregation combines them before the shuffle. A row is new if its first batch is also its latest.
    """
    new_orders = (
        raw_orders.withColumn("batch_time", current_timestamp())
        .groupBy(*ORDERS.columns)
        .agg(
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
        .filter(col("first_batch") == col("last_batch"))
    )
    refined_orders = refine_feed(new_orders, ORDERS)
    table = warehouse.table("streams", "refined_orders").create(refined_orders.schema)
    run_stream(
        refined_orders, table.append, warehouse, "refined_orders", computed_by=table
    )
    return table.read()


def _compute_count_deltas(entries: DataFrame, sign: int) -> DataFrame:
    return entries.select(
        "store_id",
        lit(sign).alias("order_count"),
        (sign * col("delivered").cast("int")).alias("delivered_order_count"),
    )


def track_fill_rate(raw_orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally update each store's fill rate using the latest version of each order.

    Streaming state holds each order's latest version and a ledger table records how it was
    previously counted, so each micro-batch applies only the delta. Ledger entries are partitioned by
    the month the order was first ingested, so a batch reads only the partitions of its own orders.
    """
    count_columns = ["order_count", "delivered_order_count"]
    first_ingest_date = F.min(struct("batch_time", "ingest_date")).ingest_date
    version = struct(*(column for column in ORDERS.recency if column != "order_id"))
    latest_orders = (
        raw_orders.filter(all_not_null("order_id"))
        .withColumn("batch_time", current_timestamp())
        .groupBy("order_id")
        .agg(
            F.max(version).alias("version"),
            count("*").alias("rows_seen"),
            trunc(first_ingest_date, "month").alias("first_month"),
        )
        .select("order_id", "version.*", "rows_seen", "first_month")
        .withColumn("delivered", is_delivered())
        .select("order_id", "store_id", "delivered", "rows_seen", "first_month")
    )
    ledger = warehouse.table(
        "streams", "fill_rate_ledger", Layout("first_month", regroup=False)
    )
    rates_table = warehouse.table("streams", "store_fill_rate").create(
        "store_id string, order_count bigint, delivered_order_count bigint, fill_rate double"
    )

    def update_fill_rates(batch_df: DataFrame, tag: str) -> None:
        new_entries = ledger.append(batch_df, tag).read(only=tag)
        prior_entries = ledger.read(before=tag).filter(
            col("first_month").isin(ledger.dates(tag))
        )
        retractions = get_latest_per_key(
            prior_entries.join(new_entries, "order_id", "semi"),
            ["order_id"],
            ["rows_seen"],
        )
        updated_rates = (
            union_all(
                [
                    rates_table.read(),
                    _compute_count_deltas(new_entries, 1),
                    _compute_count_deltas(retractions, -1),
                ]
            )
            .groupBy("store_id")
            .agg(*(F.sum(column).alias(column) for column in count_columns))
            .filter(col("order_count") > 0)
            .withColumn(
                "fill_rate", safe_divide("delivered_order_count", "order_count")
            )
        )
        rates_table.replace(updated_rates, tag)

    run_stream(
        latest_orders,
        update_fill_rates,
        warehouse,
        "store_fill_rate",
        computed_by=ledger,
    )
    return rates_table.read()
