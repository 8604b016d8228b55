"""Inventory reports: days of inventory, spoilage risk, reorders and stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import INVENTORY, STORES
from shelfline.operators import replenishment, stock
from shelfline.operators.temporal import get_ingest_date_range
from shelfline.operators.views import store_sku_view
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source


def store_sku_metrics_dedup(
    spark: SparkSession, source: Source, exclude_reversals: bool = False
) -> DataFrame:
    """Compute the original view's store-SKU metrics, summing each stock count only once.

    The original view overstates days of inventory for frequently ordered store-SKU pairs.
    """
    view = store_sku_view(count_once=True, exclude_reversals=exclude_reversals)
    return view.over(Datasets(spark, source).refined_feeds(view.feeds))


def store_sku_metrics_current(spark: SparkSession, source: Source) -> DataFrame:
    """Compute current inventory metrics from the latest stock count per store and SKU.

    Demand is the mean of the current orders, excluding reversals. A perishable product that was
    ordered but never counted is reported as invalid data.
    """
    return Datasets(spark, source).current_metrics()


def spoilage_value_at_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Sum total stock value and value at risk of spoilage, in pesos, by region and category.

    Shows where the potential savings are largest. Stock is valued at its current catalogue cost.
    """
    datasets = Datasets(spark, source)
    return stock.value_at_risk(
        datasets.current_metrics(),
        datasets.refined(STORES),
        datasets.product_dimension(),
    )


def reorder_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List the products whose latest stock count is at or below their reorder level.

    Each row includes the shortfall, the quantity on order and the store's supplier.
    """
    datasets = Datasets(spark, source)
    return stock.build_reorder_worklist(
        datasets.latest_counts(), datasets.order_fact(), datasets.refined(STORES)
    )


def stock_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily consumption and days of cover per store and SKU.

    Consumption is the first stock count plus received quantities minus the last count. Returns a
    row for every counted store-SKU pair, with ``use_state`` indicating whether its value is usable.
    """
    datasets = Datasets(spark, source)
    facts = datasets.inventory_fact(), datasets.order_fact(), datasets.delivery_fact()
    return replenishment.compute_consumption(*facts, datasets.receipts())


def reorder_level_review(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each reorder level as too low, too high or appropriate for actual consumption.

    A level must cover the interval between stock counts plus the lead time. Returns a row for every
    counted store-SKU pair; if its level cannot be evaluated, the verdict gives the reason.
    """
    return replenishment.review_reorder_levels(stock_consumption(spark, source))


def stockout_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """List stockout episodes, which represent days of lost sales.

    An episode ends at the next count that shows stock. Ongoing episodes have no end date.
    """
    return stock.find_stockout_episodes(Datasets(spark, source).inventory_fact())


def stock_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the store's last known stock level as of each order.

    A reorder flag of NO marks an order placed while stock was still sufficient.
    """
    datasets = Datasets(spark, source)
    return stock.get_stock_at_order_time(
        datasets.order_fact(up_to="order_date"), datasets.inventory_fact()
    )


def sku_daily_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Compute total daily stock per SKU across all stores from sparse stock counts.

    Each count is forward-filled until the store's next one, over the inventory feed's date range.
    """
    datasets = Datasets(spark, source)
    return stock.compute_daily_stock(
        datasets.inventory_fact(), get_ingest_date_range(datasets.raw(INVENTORY))
    )
