"""Stock analysis on the fact tables: days of cover, spoilage, reordering and stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    max_by,
    try_subtract,
    try_sum,
    when,
)

from shelfline.functions.rules import (
    is_high_risk,
    is_open_order,
    reorder_flag,
    stock_metrics_sql,
)
from shelfline.operators.facts import (
    SNAPSHOT_COLUMNS,
    STORE_SKU_KEY,
    snapshot_history_window,
)
from shelfline.operators.relational import all_not_null, look_up, widen_to_decimal
from shelfline.operators.temporal import DayRange, compute_daily_totals, join_as_of


def current_metrics(
    orders: DataFrame, latest_snapshots: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute stock metrics per store-SKU pair from its latest snapshot and mean order quantity.

    Reversals (negative quantities) are excluded from the mean. A pair with orders but no snapshot
    stays in the report, marked as invalid data.
    """
    quantity = col("quantity_ordered")
    demand = (
        orders.filter(all_not_null(*STORE_SKU_KEY))
        .groupBy(*STORE_SKU_KEY)
        .agg(avg(when(quantity >= 0, quantity)).alias("demand"))
    )
    perishables = products.filter(all_not_null("shelf_life_days")).select(
        "sku_id", "shelf_life_days"
    )
    store_skus = look_up(
        demand.join(latest_snapshots, STORE_SKU_KEY, "full"),
        perishables,
        "sku_id",
        "inner",
    )
    return store_skus.selectExpr(
        *STORE_SKU_KEY,
        "shelf_life_days",
        "quantity_on_hand",
        "demand",
        *stock_metrics_sql("quantity_on_hand", "reorder_level"),
    )


def value_at_risk(
    metrics: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute on-hand stock value and the value at high risk of spoilage, by region and category."""
    units = col("quantity_on_hand")
    stock_value = units * col("unit_cost")
    with_region = look_up(
        metrics.filter(units > 0), stores.select("store_id", "region"), "store_id"
    )
    with_cost = look_up(
        with_region, products.select("sku_id", "category", "unit_cost"), "sku_id"
    )
    return (
        with_cost.groupBy("region", "category")
        .agg(
            count("*").alias("pair_count"),
            count_if(is_high_risk()).alias("risk_pair_count"),
            try_sum(when(is_high_risk(), units).otherwise(0)).alias("units_at_risk"),
            F.sum(stock_value).alias("stock_value"),
            F.sum(when(is_high_risk(), stock_value)).alias("value_at_risk"),
        )
        .fillna(0.0, ["stock_value", "value_at_risk"])
    )


def build_reorder_worklist(
    latest_snapshots: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """List store-SKU pairs to reorder, with their shortfall, open quantity and primary supplier."""
    on_order = (
        orders.filter(is_open_order() & (col("quantity_ordered") > 0))
        .groupBy(*STORE_SKU_KEY)
        .agg(F.sum(widen_to_decimal("quantity_ordered")).alias("on_order"))
    )
    low_stock = latest_snapshots.filter(reorder_flag() == "YES").join(
        on_order, STORE_SKU_KEY, "left"
    )
    return look_up(
        low_stock, stores.select("store_id", "primary_supplier"), "store_id"
    ).select(
        *SNAPSHOT_COLUMNS,
        try_subtract("reorder_level", "quantity_on_hand").alias("shortfall"),
        coalesce("on_order", lit(0)).try_cast("bigint").alias("open_quantity"),
        "primary_supplier",
    )


def find_stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock snapshots into episodes, each with its restock date."""
    history_window = snapshot_history_window()
    on_hand = col("quantity_on_hand")
    is_stockout_start = (on_hand <= 0) & (
        lag(on_hand, default=1).over(history_window) > 0
    )
    running_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        inventory.withColumn(
            "start_date", when(is_stockout_start, col("snapshot_date"))
        )
        .withColumn("start_date", F.max("start_date").over(running_window))
        .filter(on_hand <= 0)
        .groupBy(*STORE_SKU_KEY, "start_date")
        .agg(
            F.max("snapshot_date").alias("last_empty_date"),
            count("*").alias("empty_count"),
            max_by("next_snapshot_date", "snapshot_date").alias("restocked_date"),
        )
        .withColumn("days_out", datediff("restocked_date", "start_date"))
    )


def get_stock_at_order_time(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join each dated order to the latest snapshot of its store and SKU as of the order date."""
    dated_orders = orders.filter(
        all_not_null("order_date") & (col("quantity_ordered") > 0)
    ).select("order_id", *STORE_SKU_KEY, "order_date")
    snapshots = inventory.select(*SNAPSHOT_COLUMNS, reorder_flag())
    return join_as_of(
        dated_orders, snapshots, STORE_SKU_KEY, "order_date", "snapshot_date"
    ).select(
        *dated_orders.columns,
        "snapshot_date",
        "quantity_on_hand",
        "reorder_level",
        "reorder_flag",
    )


def compute_daily_stock(inventory: DataFrame, period: DayRange) -> DataFrame:
    """Compute daily chain-wide stock per SKU, forward-filling each store's latest snapshot."""
    intervals = inventory.select(
        "sku_id",
        col("snapshot_date").alias("valid_from"),
        col("next_snapshot_date").alias("valid_to"),
        lit(1).alias("store_count"),
        widen_to_decimal("quantity_on_hand").alias("total_on_hand"),
        (col("quantity_on_hand") <= 0).cast("int").alias("empty_store_count"),
    )
    measures = ["store_count", "total_on_hand", "empty_store_count"]
    return compute_daily_totals(intervals, ["sku_id"], measures, period, "stock_date")
