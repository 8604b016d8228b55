"""Actual daily consumption per store and SKU, and a review of reorder levels against it.

The stock views use the mean order quantity as daily demand, regardless of order frequency.
Inventory snapshots and deliveries give actual consumption: opening stock plus received units,
minus closing stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from shelfline.functions.rules import has_status, is_delivered
from shelfline.operators.facts import STORE_SKU_KEY
from shelfline.operators.receipts import compute_daily_received_units
from shelfline.operators.relational import all_not_null, sum_if, widen_to_decimal

# A reorder level above this multiple of the required level ties up excess stock.
EXCESS_FACTOR = 2


def _compute_daily_receipts(
    orders: DataFrame, deliveries: DataFrame, receipts: DataFrame
) -> DataFrame:
    # After the join, each order has one row per delivery date.
    order_window = Window.partitionBy("order_id")
    delivery_date = col("actual_delivery_date")
    has_receipt = count("units").over(order_window) > 0
    is_first_delivery = delivery_date == F.min(delivery_date).over(order_window)
    imputed_units = when(
        is_first_delivery & is_delivered(), widen_to_decimal("quantity_ordered")
    )
    lead_days = datediff(delivery_date, "order_date")
    return (
        orders.filter(
            has_status("DELIVERED", "PARTIAL") & (col("quantity_ordered") > 0)
        )
        .join(
            compute_daily_received_units(deliveries, receipts).hint("merge"), "order_id"
        )
        .filter(all_not_null(*STORE_SKU_KEY, "actual_delivery_date"))
        .select(
            *STORE_SKU_KEY,
            delivery_date.alias("received_on"),
            when(has_receipt, col("units")).otherwise(imputed_units).alias("units"),
            (is_first_delivery & ~has_receipt & ~is_delivered()).alias("is_partial"),
            when(is_first_delivery & (lead_days >= 0), lead_days).alias("lead_days"),
        )
        .groupBy(*STORE_SKU_KEY, "received_on")
        .agg(
            sum_if(all_not_null("units"), "units").alias("units"),
            count_if("is_partial").alias("partial_orders"),
            F.sum("lead_days").alias("lead_days"),
            count("lead_days").alias("timed_orders"),
        )
    )


def compute_consumption(
    inventory: DataFrame, orders: DataFrame, deliveries: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute daily consumption per store-SKU pair between its first and last snapshot.

    Delivered and partial orders contribute their receipt quantities, applied before any snapshot
    on the same day. Without a receipt, a delivered order is assumed to arrive in full with its
    first delivery, and a partial order is counted in ``unmeasured_partials``.

    ``use_state`` describes the reliability of the result: ``MEASURED``, ``LOWER_BOUND`` (there are
    unmeasured partial orders), ``NO_USE``, ``UNEXPLAINED_GAIN`` (stock rose by more than was
    received) or ``COUNTED_ONCE``. The last two leave ``daily_use`` null.
    """
    snapshot_summary = inventory.groupBy(*STORE_SKU_KEY).agg(
        F.min("snapshot_date").alias("first_count_date"),
        F.max("snapshot_date").alias("last_count_date"),
        count("*").alias("times_counted"),
        min_by("quantity_on_hand", "snapshot_date").alias("opening_stock"),
        max_by("quantity_on_hand", "snapshot_date").alias("closing_stock"),
        max_by("reorder_level", "snapshot_date").alias("reorder_level"),
    )
    in_period = col("received_on").between(
        date_add("first_count_date", 1), col("last_count_date")
    )
    consumed_units = (
        widen_to_decimal("opening_stock") + col("received") - col("closing_stock")
    )
    period_days = datediff("last_count_date", "first_count_date")
    use_state = (
        when(period_days == 0, "COUNTED_ONCE")
        .when(consumed_units < 0, "UNEXPLAINED_GAIN")
        .when(col("unmeasured_partials") > 0, "LOWER_BOUND")
        .when(consumed_units == 0, "NO_USE")
        .otherwise("MEASURED")
    )
    available_stock = greatest("closing_stock", lit(0))
    return (
        snapshot_summary.join(
            _compute_daily_receipts(orders, deliveries, receipts), STORE_SKU_KEY, "left"
        )
        .groupBy(*snapshot_summary.columns)
        .agg(
            sum_if(in_period, "units").try_cast("bigint").alias("received"),
            sum_if(in_period, "partial_orders").alias("unmeasured_partials"),
            try_divide(F.sum("lead_days"), F.sum("timed_orders")).alias(
                "mean_lead_days"
            ),
        )
        .withColumn("use_state", use_state)
        .withColumn(
            "daily_use",
            when(
                consumed_units >= 0,
                try_divide(consumed_units.cast("double"), period_days),
            ),
        )
        .withColumn("days_of_cover", try_divide(available_stock, "daily_use"))
    )


def review_reorder_levels(consumption: DataFrame) -> DataFrame:
    """Compare each store-SKU pair's reorder level with the level its consumption requires.

    ``consumption`` is the output of ``compute_consumption``. Stock just above the reorder level is
    not reordered until the next snapshot, so the level must cover the snapshot interval plus the
    lead time. If the level cannot be evaluated, ``verdict`` holds the reason: the pair's
    ``use_state``, or ``NO_LEAD_TIME``.
    """
    period_days = datediff("last_count_date", "first_count_date")
    snapshot_interval = try_divide(period_days, col("times_counted") - 1)
    reorder_level = col("reorder_level")
    needed_level = col("needed_level")
    use_state = col("use_state")
    verdict = (
        when(reorder_level.isNull(), "NOT_SET")
        .when(reorder_level < needed_level, "TOO_LOW")
        .when(use_state != "MEASURED", use_state)
        .when(needed_level.isNull(), "NO_LEAD_TIME")
        .when(reorder_level > needed_level * EXCESS_FACTOR, "TOO_HIGH")
        .otherwise("FITS")
    )
    return (
        consumption.withColumn(
            "days_to_bridge", snapshot_interval + col("mean_lead_days")
        )
        .withColumn("needed_level", col("daily_use") * col("days_to_bridge"))
        .select(
            *STORE_SKU_KEY,
            "daily_use",
            "days_to_bridge",
            needed_level,
            reorder_level,
            verdict.alias("verdict"),
        )
    )
