"""Fulfilment metrics that compare store receipts with ordered quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, least, max_by

from shelfline.operators.relational import (
    all_not_null,
    safe_divide,
    sum_if,
    widen_to_decimal,
)
from shelfline.operators.reliability import ON_TIME_DAYS


def compute_daily_received_units(
    deliveries: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Sum received ``units`` and count ``unmeasured`` deliveries per order and delivery date.

    Each delivery uses its latest receipt with a non-negative quantity, and is unmeasured without
    one. ``units`` is null if all of the day's deliveries are unmeasured. Aggregating by day
    limits skew from placeholder order IDs.
    """
    latest_receipts = (
        receipts.filter(col("quantity_received") >= 0)
        .groupBy("delivery_id")
        .agg(max_by("quantity_received", "receipt_id").alias("units"))
    )
    with_receipts = deliveries.join(
        latest_receipts.hint("merge"), "delivery_id", "left"
    )
    return with_receipts.groupBy("order_id", "actual_delivery_date").agg(
        F.sum(widen_to_decimal("units")).alias("units"),
        count_if(~all_not_null("units")).alias("unmeasured"),
    )


def compute_on_time_in_full(
    orders: DataFrame,
    deliveries: DataFrame,
    receipts: DataFrame,
    within_days: int = ON_TIME_DAYS,
) -> DataFrame:
    """Compute on-time in-full (OTIF) metrics per store and supplier from facts and receipts."""
    ordered_qty = col("quantity_ordered")
    is_on_time = col("lead_days").between(0, within_days)
    outcomes = (
        orders.filter(all_not_null("order_date") & (ordered_qty > 0))
        .join(
            compute_daily_received_units(deliveries, receipts).hint("merge"),
            "order_id",
            "left",
        )
        .fillna(0, ["units", "unmeasured"])
        .withColumn("lead_days", datediff("actual_delivery_date", "order_date"))
        .groupBy("order_id", "store_id", "supplier_id", ordered_qty)
        .agg(
            (F.sum("unmeasured") == 0).alias("measured"),
            F.sum("units").alias("units"),
            sum_if(is_on_time, "units").alias("timely_units"),
        )
        .withColumns(
            {
                "ordered": widen_to_decimal("quantity_ordered"),
                "filled": least("units", ordered_qty),
            }
        )
    )
    is_measured = col("measured")
    return (
        outcomes.groupBy("store_id", "supplier_id")
        .agg(
            count_if(~is_measured).alias("unmeasured_count"),
            count_if(is_measured).alias("order_count"),
            sum_if(is_measured, "ordered").try_cast("bigint").alias("ordered_units"),
            sum_if(is_measured, "filled").try_cast("bigint").alias("filled_units"),
            count_if(is_measured & (col("units") >= ordered_qty)).alias(
                "in_full_count"
            ),
            count_if(is_measured & (col("timely_units") >= ordered_qty)).alias(
                "on_time_in_full_count"
            ),
        )
        .withColumn("unit_fill_rate", safe_divide("filled_units", "ordered_units"))
    )
