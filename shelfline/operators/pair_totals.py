"""Incremental store-SKU metrics, computed from totals that are additive across loads.

Each totals row aggregates a store-SKU pair's orders, its inventory snapshots, or a SKU's records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from shelfline.feeds import INVENTORY, ORDERS, PRODUCTS, Feed
from shelfline.functions.rules import stock_metrics_sql
from shelfline.operators.facts import STORE_SKU_KEY
from shelfline.operators.refine import refine_feed
from shelfline.operators.relational import (
    all_not_null,
    look_up,
    union_all,
    widen_to_decimal,
)
from shelfline.session import create_local_dataframe

_TOTALS_SCHEMA = """store_id string, sku_id string, order_rows long, quantity_rows long,
    ordered decimal(30, 0), stock decimal(30, 0), level decimal(30, 0), shelf_life_days long,
    product_rows long"""
_SUM_COLUMNS = ["order_rows", "quantity_rows", "ordered", "stock", "level"]


def _aggregate_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy(*STORE_SKU_KEY).agg(
        count("*").alias("order_rows"),
        count("quantity_ordered").alias("quantity_rows"),
        F.sum(greatest(widen_to_decimal("quantity_ordered"), lit(0))).alias("ordered"),
    )


def _aggregate_snapshots(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*STORE_SKU_KEY).agg(
        F.sum(widen_to_decimal("quantity_on_hand")).alias("stock"),
        F.sum(
            when(all_not_null("quantity_on_hand"), widen_to_decimal("reorder_level"))
        ).alias("level"),
    )


def _aggregate_products(products: DataFrame) -> DataFrame:
    return products.groupBy("sku_id", "shelf_life_days").agg(
        count("*").alias("product_rows")
    )


def compute_pair_totals(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate a batch of raw orders, inventory snapshots and product records into totals."""
    aggregators = {
        ORDERS: _aggregate_orders,
        INVENTORY: _aggregate_snapshots,
        PRODUCTS: _aggregate_products,
    }
    feed_totals = [aggregators[feed](refine_feed(df, feed)) for feed, df in raw.items()]
    return union_all(
        [
            create_local_dataframe(feed_totals[0].sparkSession, [], _TOTALS_SCHEMA),
            *feed_totals,
        ]
    )


def filter_affected_pairs(rows: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Keep the rows whose store-SKU pair or product has new totals."""
    changed_pairs = new_totals.select(
        *STORE_SKU_KEY, lit(True).alias("_own")
    ).distinct()
    products = new_totals.filter(all_not_null("product_rows"))
    changed_skus = products.select("sku_id", lit(True).alias("_product")).distinct()
    flagged = look_up(
        look_up(rows, changed_pairs, STORE_SKU_KEY), changed_skus, "sku_id"
    )
    return flagged.filter("_own OR _product").select(*rows.columns)


def verdicts(
    pair_totals: DataFrame, product_totals: DataFrame | None = None
) -> DataFrame:
    """Compute the ``store_sku_metrics`` view from totals, which must be complete for each pair."""
    pairs = (
        pair_totals.filter(all_not_null(*STORE_SKU_KEY))
        .groupBy(*STORE_SKU_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .filter(all_not_null("order_rows", "stock"))
        .withColumn(
            "demand", try_divide(col("ordered").cast("double"), "quantity_rows")
        )
    )
    perishable_skus = (
        (pair_totals if product_totals is None else product_totals)
        .filter(all_not_null("shelf_life_days"))
        .groupBy("sku_id", "shelf_life_days")
        .agg(F.sum("product_rows").alias("product_rows"))
    )
    return look_up(pairs, perishable_skus, "sku_id", "inner").selectExpr(
        *STORE_SKU_KEY,
        "shelf_life_days",
        *stock_metrics_sql("stock", "level", "order_rows * product_rows"),
    )
