"""Delivery reliability reports for suppliers and carriers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import DELIVERIES, ORDERS
from shelfline.operators import receipts, reliability
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source


def supplier_on_time_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's on-time rate from the reported delivery status.

    Deliveries without a status are excluded, and duplicate records are counted once.
    """
    datasets = Datasets(spark, source)
    return reliability.compute_supplier_on_time_rate(
        datasets.refined(ORDERS), datasets.refined(DELIVERIES)
    )


def supplier_on_time_by_date(
    spark: SparkSession, source: Source, within_days: int = reliability.ON_TIME_DAYS
) -> DataFrame:
    """Compute each supplier's on-time rate from order and delivery dates.

    A delivery is on time if it arrives at most ``within_days`` days after the order. Status is
    ignored, so deliveries with a missing status are included.
    """
    datasets = Datasets(spark, source)
    return reliability.compute_date_based_on_time_rate(
        datasets.refined(ORDERS), datasets.refined(DELIVERIES), within_days
    )


def on_time_in_full(
    spark: SparkSession, source: Source, within_days: int = reliability.ON_TIME_DAYS
) -> DataFrame:
    """Compute units received and on-time in-full (OTIF) orders per store and supplier.

    Uses store receipts and ignores status. Over-delivery on one order never offsets a shortfall on
    another. An order with any delivery missing a receipt is counted only as unmeasured.
    """
    datasets = Datasets(spark, source)
    orders_df = datasets.order_fact(up_to="order_date")
    return receipts.compute_on_time_in_full(
        orders_df, datasets.delivery_fact(), datasets.receipts(), within_days
    )


def supplier_monthly_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank suppliers by on-time rate for each month, including their previous month's rank.

    A supplier needs at least ten deliveries in the month to be ranked.
    """
    datasets = Datasets(spark, source)
    return reliability.rank_suppliers_by_month(
        datasets.refined(ORDERS), datasets.refined(DELIVERIES)
    )


def supplier_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each supplier's p50, p90 and p99 lead times in days.

    Shows how far ahead a store must order. Lead time is measured to an order's first delivery.
    """
    datasets = Datasets(spark, source)
    orders_df = datasets.order_fact(up_to="order_date")
    return reliability.compute_lead_time_percentiles(
        orders_df, datasets.delivery_fact()
    )


def carrier_promise_keeping(spark: SparkSession, source: Source) -> DataFrame:
    """Count deliveries before, on and after the promised date, per carrier and month.

    Also counts late deliveries that were reported as on time.
    """
    datasets = Datasets(spark, source)
    return reliability.compute_carrier_timeliness(
        datasets.order_fact(), datasets.delivery_fact()
    )
