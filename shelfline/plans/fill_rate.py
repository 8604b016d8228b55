"""Reports on fill rate: the share of orders that were delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import ORDERS, STORES
from shelfline.operators import fill_rate, sketches
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source
from shelfline.sources.warehouse import Warehouse


def store_fill_rate_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each store's orders that were delivered.

    Each order is counted once, and counts as delivered if any of its versions has that status.
    """
    return fill_rate.fill_rate(Datasets(spark, source).refined(ORDERS), ["store_id"])


def fill_rate_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Break the chain's fill rate down by region, by city and by store format.

    Orders are counted by distinct id within each group, so counts are not additive across levels.
    """
    datasets = Datasets(spark, source)
    return fill_rate.compute_fill_rate_rollup(
        datasets.refined(ORDERS), datasets.refined(STORES)
    )


def fill_rate_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each store's weekly fill rate, with a rolling four-week rate to smooth out noise.

    Weeks start on Monday and are based on order date, so orders with an ambiguous date are excluded.
    """
    return fill_rate.compute_fill_rate_trend(Datasets(spark, source).refined(ORDERS))


def fill_rate_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each store's weekly fill rate as first reported with its restated value.

    The difference shows how reliable a recent rate is before late-arriving rows are included.
    """
    return fill_rate.compute_fill_rate_restatement(
        Datasets(spark, source).refined(ORDERS, "arrived_at")
    )


def approx_fill_rate_rollup(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate each region's fill rate per month and overall, from daily sketches.

    Summing daily counts would double-count an order with rows on two days. The sketches in
    ``marts.order_sketches`` can be merged for any period, with an error of about one percent.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    datasets = Datasets(spark, source)
    daily_sketches = sketches.build_daily_order_sketches(
        datasets.refined(ORDERS), datasets.refined(STORES)
    )
    return sketches.estimate_monthly_fill_rates(
        warehouse.save("marts", "order_sketches", daily_sketches)
    )
