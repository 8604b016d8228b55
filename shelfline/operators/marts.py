"""Denormalized data marts for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shelfline.functions.rules import is_high_risk
from shelfline.operators.facts import with_delivery_outcome
from shelfline.operators.purchasing import SUPPLY_LINE_KEYS, order_value
from shelfline.operators.relational import all_not_null, look_up


def order_fulfilment(
    orders: DataFrame, deliveries: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich each order with store and product attributes and its delivery outcome."""
    return (
        with_delivery_outcome(orders, deliveries)
        .transform(look_up, stores.select("store_id", "region", "format"), "store_id")
        .transform(look_up, products.select("sku_id", "category"), "sku_id")
        .select(
            "order_id",
            *SUPPLY_LINE_KEYS,
            "order_date",
            "status",
            "region",
            "format",
            "category",
            order_value().alias("order_value"),
            "delivery_count",
            "on_time_count",
            "first_delivery_date",
            "last_delivery_date",
            "lead_days",
        )
    )


def _primary_supplier_share(orders: DataFrame, stores: DataFrame) -> DataFrame:
    supplier_counts = orders.groupBy("store_id", "supplier_id").agg(
        count("*").alias("orders")
    )
    primary_count = when(col("supplier_id") == col("primary_supplier"), col("orders"))
    return (
        supplier_counts.join(stores.select("store_id", "primary_supplier"), "store_id")
        .groupBy("store_id")
        .agg(
            (F.sum(primary_count.otherwise(0)) / F.sum("orders")).alias(
                "primary_supplier_share"
            )
        )
    )


def store_scorecard(
    stores: DataFrame,
    fill_rates: DataFrame,
    on_time_rates: DataFrame,
    orders: DataFrame,
    metrics: DataFrame,
) -> DataFrame:
    """Build one scorecard row per store. Every input is reduced to store grain before joining."""
    stores = stores.filter(all_not_null("store_id"))
    sku_counts = metrics.groupBy("store_id").agg(
        count("*").alias("sku_count"),
        count_if(col("reorder_flag") == "YES").alias("reorder_sku_count"),
        count_if(is_high_risk()).alias("high_risk_sku_count"),
    )
    return (
        stores.select("store_id", "region", "format")
        .join(fill_rates.select("store_id", "fill_rate"), "store_id", "left")
        .join(on_time_rates.select("store_id", "on_time_rate"), "store_id", "left")
        .join(_primary_supplier_share(orders, stores), "store_id", "left")
        .join(sku_counts, "store_id", "left")
        .fillna(0, ["sku_count", "reorder_sku_count", "high_risk_sku_count"])
    )
