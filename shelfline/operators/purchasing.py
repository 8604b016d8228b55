"""Purchasing analysis on the fact tables: backlog, spend, prices and reversals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    trunc,
    try_subtract,
    when,
)

from shelfline.feeds import PRODUCTS
from shelfline.functions.parsing import money_amount
from shelfline.functions.rules import has_status, is_delivered
from shelfline.operators.facts import with_delivery_outcome
from shelfline.operators.relational import (
    all_not_null,
    get_latest_per_key,
    look_up,
    safe_divide,
    union_all,
    widen_to_decimal,
)
from shelfline.operators.temporal import DayRange, compute_daily_totals, join_as_of
from shelfline.session import materialize

SUPPLY_LINE_KEYS = ["store_id", "sku_id", "supplier_id"]


def order_value() -> Column:
    """Return quantity times unit cost, which is negative for a reversal."""
    return col("quantity_ordered") * col("unit_cost")


def is_dated_purchase() -> Column:
    """Return whether an order has an order date and a positive quantity."""
    return all_not_null("order_date") & (col("quantity_ordered") > 0)


def compute_open_backlog(
    orders: DataFrame, deliveries: DataFrame, period: DayRange
) -> DataFrame:
    """Compute each supplier's daily backlog of orders awaiting their first delivery."""

    def build_interval(
        start: Column, open_count: int, quantity: Column, overdue_count: int
    ) -> Column:
        return struct(
            start.alias("valid_from"),
            lit(open_count).alias("open_count"),
            quantity.alias("open_quantity"),
            lit(overdue_count).alias("overdue_count"),
        )

    order_date = col("order_date")
    due_date = col("expected_delivery_date")
    overdue_from = when(
        due_date.isNotNull(), greatest(order_date, date_add(due_date, 1))
    )
    open_and_overdue = array(
        build_interval(order_date, 1, widen_to_decimal("quantity_ordered"), 0),
        build_interval(overdue_from, 0, lit(0), 1),
    )
    placed_orders = orders.filter(is_dated_purchase() & ~has_status("CANCELLED"))
    intervals = with_delivery_outcome(placed_orders, deliveries).select(
        "supplier_id",
        col("first_delivery_date").alias("valid_to"),
        inline(open_and_overdue),
    )
    measures = ["open_count", "open_quantity", "overdue_count"]
    return compute_daily_totals(
        intervals.filter(all_not_null("valid_from")),
        ["supplier_id"],
        measures,
        period,
        "backlog_date",
    )


def build_spend_cube(
    orders: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate spend on delivered orders by region, category and month, with all subtotals.

    Orders are pre-aggregated to the finest grain so the cube does not expand each one eight times.
    """
    dimensions = ["region", "category", "order_month"]
    delivered = orders.filter(
        is_delivered() & all_not_null("unit_cost") & (col("quantity_ordered") >= 0)
    )
    with_region = look_up(delivered, stores.select("store_id", "region"), "store_id")
    base_totals = (
        look_up(with_region, products.select("sku_id", "category"), "sku_id")
        .withColumn("order_month", trunc("order_date", "month"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("order_count"),
            F.sum(widen_to_decimal("quantity_ordered")).alias("total_quantity"),
            F.sum(order_value()).alias("spend"),
        )
    )
    return (
        base_totals.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("order_count").alias("order_count"),
            F.sum("total_quantity").try_cast("bigint").alias("total_quantity"),
            F.sum("spend").alias("spend"),
        )
        .select("rolled_up", *dimensions, "order_count", "total_quantity", "spend")
    )


def get_catalogue_cost_history(raw_products: DataFrame) -> DataFrame:
    """Return the latest positive catalogue cost per SKU and ingest date (its effective date)."""
    with_cost = raw_products.withColumn(
        "catalogue_cost", money_amount(col("unit_cost"))
    )
    version_keys = ["sku_id", "ingest_date"]
    latest = get_latest_per_key(
        with_cost.filter(col("catalogue_cost") > 0), version_keys, PRODUCTS.recency
    )
    return latest.select(*version_keys, "catalogue_cost")


def compute_price_variance(orders: DataFrame, cost_history: DataFrame) -> DataFrame:
    """Compare supplier charges per SKU with the catalogue cost as of each order date."""
    daily_totals = (
        orders.filter(is_dated_purchase() & all_not_null("unit_cost", "sku_id"))
        .groupBy("supplier_id", "sku_id", "order_date")
        .agg(
            count("*").alias("orders"),
            F.sum(col("quantity_ordered").cast("double")).alias("units"),
            F.sum(order_value()).alias("charged"),
        )
    )
    return (
        join_as_of(daily_totals, cost_history, ["sku_id"], "order_date", "ingest_date")
        .filter(all_not_null("catalogue_cost"))
        .groupBy("supplier_id", "sku_id")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("charged").alias("charged_value"),
            F.sum(col("units") * col("catalogue_cost")).alias("catalogue_value"),
        )
        .withColumn("price_ratio", safe_divide("charged_value", "catalogue_value"))
    )


def _add_latest_eligible_date(needs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the latest date, on or before each reversal, with an order that covers its quantity."""
    # One array entry per order date, regardless of how many orders the supply line has.
    daily_maxima = (
        purchases.groupBy(*SUPPLY_LINE_KEYS, "order_date")
        .agg(F.max("quantity").alias("largest"))
        .groupBy(*SUPPLY_LINE_KEYS)
        .agg(collect_list(struct("order_date", "largest")).alias("days"))
    )
    eligible_days = F.filter(
        "days",
        lambda day: (day.order_date <= col("reversal_date"))
        & (day.largest >= col("quantity")),
    )
    return look_up(needs, daily_maxima, SUPPLY_LINE_KEYS, "inner").select(
        *needs.columns, array_max(eligible_days).order_date.alias("order_date")
    )


def _add_matching_order_id(needs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the highest-ID order on each reversal's matched date that covers its quantity."""
    day_keys = [*SUPPLY_LINE_KEYS, "order_date"]
    candidates = get_latest_per_key(
        purchases, [*day_keys, "quantity"], ["order_id"]
    ).select(*day_keys, "quantity", struct("order_id", "quantity").alias("offer"))
    quantity_window = Window.partitionBy(*day_keys).orderBy(desc("quantity"))
    return (
        union_all([candidates, needs.filter(all_not_null("order_date"))])
        .withColumn("original", F.max("offer").over(quantity_window))
        .filter(col("offer").isNull())
    )


def match_reversals(orders: DataFrame) -> DataFrame:
    """Match each reversal to the latest prior order on its supply line that covers its quantity.

    To avoid joining reversals to every candidate order, the date is selected from daily maximum
    quantities, and the order by a running maximum over that date's distinct quantities.
    """
    quantity = col("quantity_ordered")
    orders = materialize(
        orders.select("order_id", *SUPPLY_LINE_KEYS, "order_date", quantity)
    )
    reversals = orders.filter(quantity < 0).select(
        col("order_id").alias("reversal_id"),
        *SUPPLY_LINE_KEYS,
        col("order_date").alias("reversal_date"),
        try_subtract(lit(0), quantity).alias("quantity"),
    )
    match_keys = [*SUPPLY_LINE_KEYS, "reversal_date", "quantity"]
    purchases = (
        orders.filter(is_dated_purchase())
        .withColumnRenamed("quantity_ordered", "quantity")
        .transform(
            look_up,
            reversals.select(*SUPPLY_LINE_KEYS).distinct(),
            SUPPLY_LINE_KEYS,
            "semi",
        )
    )
    matches = (
        reversals.select(*match_keys)
        .distinct()
        .transform(_add_latest_eligible_date, purchases)
        .transform(_add_matching_order_id, purchases)
    )
    return look_up(reversals, matches, match_keys).select(
        "reversal_id",
        col("quantity").alias("reversed_quantity"),
        col("original.order_id").alias("original_order_id"),
        col("original.quantity").alias("original_quantity"),
        datediff("reversal_date", "order_date").alias("days_between"),
    )
