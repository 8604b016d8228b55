"""Purchasing reports: backlog, spend, price variance, order sizes and reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import ORDERS, PRODUCTS, STORES
from shelfline.operators import purchasing, sketches
from shelfline.operators.temporal import get_ingest_date_range
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count open and overdue orders per supplier and day.

    A growing backlog is an early sign of supplier problems. A non-cancelled order stays open until
    its first delivery. Covers the ingest date range of the orders feed.
    """
    datasets = Datasets(spark, source)
    date_range = get_ingest_date_range(datasets.raw(ORDERS))
    return purchasing.compute_open_backlog(
        datasets.order_fact(), datasets.delivery_fact(), date_range
    )


def purchase_spend_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of spend on delivered orders by region, category and month.

    The ``rolled_up`` bitmask distinguishes subtotals from unknown values: bits 4, 2 and 1 are set
    when region, category and month, respectively, are rolled up.
    """
    datasets = Datasets(spark, source)
    return purchasing.build_spend_cube(
        datasets.order_fact(), datasets.refined(STORES), datasets.product_dimension()
    )


def purchase_price_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Detect overcharging by comparing order prices with the catalogue cost as of the order date.

    Returns one row per supplier and product. A ``price_ratio`` above 1 indicates an overcharge.
    """
    datasets = Datasets(spark, source)
    cost_history_df = purchasing.get_catalogue_cost_history(datasets.raw(PRODUCTS))
    return purchasing.compute_price_variance(
        datasets.order_fact(up_to="order_date"), cost_history_df
    )


def reversal_matching(spark: SparkSession, source: Source) -> DataFrame:
    """Match each reversal (a negative-quantity order) to its most likely original order.

    Reversals do not reference the original order. The match is the latest order on or before the
    reversal with a sufficient quantity and the same store, product and supplier.
    """
    return purchasing.match_reversals(
        Datasets(spark, source).order_fact(up_to="order_date")
    )


def approx_order_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's mean order size with its approximate median and upper quantiles.

    Inventory metrics use the mean as demand, which is misleading when a few large orders skew it.
    """
    return sketches.estimate_order_size_quantiles(
        Datasets(spark, source).refined(ORDERS)
    )
