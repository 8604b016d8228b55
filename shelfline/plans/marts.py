"""Jobs that maintain the dimension, fact and dashboard tables of the ``marts`` layer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import DELIVERIES, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from shelfline.operators import dimensions, facts, marts
from shelfline.operators.fill_rate import fill_rate
from shelfline.operators.refine import STORE_PRECEDENCE, current_stores
from shelfline.operators.reliability import compute_store_on_time_rate
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source, raw_version
from shelfline.sources.intake import read_full_batch
from shelfline.sources.sheets import resolve_sheet
from shelfline.sources.table import Layout, Table
from shelfline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class VersionedTableSpec:
    """Definition of a ``marts`` table deduplicated on ``keys``, keeping the highest ``precedence``.

    ``current`` builds the table's rows from raw rows. ``columns`` lists the columns that jobs
    return, and ``derived`` is the subset computed from other rows.
    """

    name: str
    layout: Layout
    current: Callable[..., DataFrame]
    keys: Sequence[str]
    precedence: Sequence[str]
    columns: Sequence[str]
    derived: Sequence[str] = ()

    @property
    def values(self) -> list[str]:
        return [column for column in self.columns if column not in self.derived]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table("marts", self.name, self.layout)


VERSIONED_TABLES = {
    ORDERS: VersionedTableSpec(
        "order_fact",
        Layout("ingest_date", facts.STORE_SKU_KEY),
        facts.current_orders,
        ["order_id"],
        facts.ORDER_PRECEDENCE,
        facts.ORDER_FACT_COLUMNS,
    ),
    DELIVERIES: VersionedTableSpec(
        "delivery_fact",
        Layout("actual_delivery_date"),
        facts.current_deliveries,
        ["delivery_id"],
        ["recency"],
        facts.DELIVERY_FACT_COLUMNS,
    ),
    INVENTORY: VersionedTableSpec(
        "inventory_fact",
        Layout("snapshot_date", facts.STORE_SKU_KEY),
        facts.current_counts,
        facts.SNAPSHOT_KEY,
        ["precedence"],
        facts.INVENTORY_FACT_COLUMNS,
        derived=["next_snapshot_date"],
    ),
    STORES: VersionedTableSpec(
        "store_dimension",
        Layout(),
        current_stores,
        ["store_id"],
        STORE_PRECEDENCE,
        STORES.columns,
    ),
}


def get_current_versions(
    raw_df: DataFrame, source: Source, warehouse: Warehouse, feed: Feed
) -> DataFrame:
    """Transform a feed's raw rows into versioned table rows, with the current version per key."""
    options = {"sheet": resolve_sheet(warehouse, source)} if feed is DELIVERIES else {}
    return VERSIONED_TABLES[feed].current(raw_df, **options)


def rebuild_versioned_table(
    source: Source, warehouse: Warehouse, feed: Feed
) -> DataFrame:
    """Rebuild a feed's versioned table from all its raw rows and return the stored result."""
    spec = VERSIONED_TABLES[feed]
    batch = read_full_batch(warehouse.spark, source, feed)
    table = spec.table(warehouse)
    tag = raw_version(source, warehouse, feed)
    current_df = get_current_versions(batch.rows, source, warehouse, feed)
    table.publish(table.stage(current_df), tag=tag, inputs=batch.inputs)
    return table.read().select(*spec.columns)


def _save(warehouse: Warehouse | None, name: str, rows: DataFrame) -> DataFrame:
    return (warehouse or Warehouse.scratch(rows.sparkSession)).save("marts", name, rows)


def extract_pack_size(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the pack size from the product name, since the catalogue has no column for it.

    Uses the last quantity in ml, L, g, kg or pcs. Returns one row per raw product row.
    """
    products_df = Datasets(spark, source).raw(PRODUCTS)
    return dimensions.with_pack_size(products_df.select("sku_id", "product_name"))


def product_dimension(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest record for each product, with its cost per kilogram, litre or piece.

    The normalised cost makes pack sizes comparable. Overwrites ``marts.product_dimension``.
    """
    return _save(
        warehouse, "product_dimension", Datasets(spark, source).product_dimension()
    )


def supplier_dimension(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Derive the supplier dimension from IDs in orders and stores, as there is no supplier feed.

    Each row summarises the orders, stores and products that the supplier serves. Overwrites
    ``marts.supplier_dimension``.
    """
    datasets = Datasets(spark, source)
    suppliers_df = dimensions.supplier_dimension(
        datasets.raw(ORDERS), datasets.refined(STORES)
    )
    return _save(warehouse, "supplier_dimension", suppliers_df)


def store_history_dimension(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an SCD Type 2 store dimension, with versions valid from one opening date to the next.

    This lets historical orders be reported under the format and region in effect at the time.
    ``valid_to`` is exclusive. Overwrites ``marts.store_history_dimension``.
    """
    history_df = dimensions.build_store_history(Datasets(spark, source).raw(STORES))
    return _save(warehouse, "store_history_dimension", history_df)


def order_fact(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest version of each order, so that corrected orders are not double-counted.

    Overwrites ``marts.order_fact``, partitioned by ingest date and sorted by store and product.
    """
    return rebuild_versioned_table(
        source, warehouse or Warehouse.scratch(spark), ORDERS
    )


def delivery_fact(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest version of each delivery, including those dropped during refinement.

    A row is treated as shifted if its second column holds a delivery ID, regardless of line number.
    Overwrites ``marts.delivery_fact``, partitioned by delivery date. Rows with a null date are kept.
    """
    return rebuild_versioned_table(
        source, warehouse or Warehouse.scratch(spark), DELIVERIES
    )


def inventory_fact(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the latest inventory snapshot per store, product and day, with the next snapshot date.

    Recounts are deduplicated by keeping the most recently updated one. Overwrites
    ``marts.inventory_fact``, partitioned by snapshot date and sorted by store and product.
    """
    return rebuild_versioned_table(
        source, warehouse or Warehouse.scratch(spark), INVENTORY
    )


def order_fulfilment_mart(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write orders denormalised with region, format, category and delivery dates.

    Dashboards can filter ``marts.order_fulfilment`` without a join. It has one row per order.
    """
    datasets = Datasets(spark, source)
    fulfilment_df = marts.order_fulfilment(
        datasets.order_fact(),
        datasets.delivery_fact(),
        datasets.refined(STORES),
        datasets.product_dimension(),
    )
    return _save(warehouse, "order_fulfilment", fulfilment_df)


def store_scorecard(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a scorecard of KPIs for each store.

    ``marts.store_scorecard`` has each store's fill rate, on-time rate, share of orders from its
    primary supplier, and counts of products that are low on stock or at risk of spoilage.
    """
    datasets = Datasets(spark, source)
    scorecard_df = marts.store_scorecard(
        datasets.refined(STORES),
        fill_rate(datasets.refined(ORDERS), ["store_id"]),
        compute_store_on_time_rate(
            datasets.refined(ORDERS), datasets.refined(DELIVERIES)
        ),
        datasets.order_fact(up_to="quantity_ordered"),
        datasets.current_metrics(),
    )
    return _save(warehouse, "store_scorecard", scorecard_df)
