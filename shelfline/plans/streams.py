"""Streaming jobs.

Each run processes all source files added since the last run against the same warehouse, updates
its tables and exits. Schedule runs as often as data freshness requires.
"""

from __future__ import annotations

import math
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull

from shelfline.feeds import DAILY_FEEDS, DELIVERIES, INVENTORY, ORDERS
from shelfline.operators.profiling import feed_name_column
from shelfline.operators.relational import all_not_null, union_all
from shelfline.sources.archive import land_files, stage_files
from shelfline.sources.inputs import Source, count_raw, read_landing_lines, stream_raw
from shelfline.sources.sheets import resolve_sheet
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming import deliveries, inventory, orders, quality
from shelfline.streaming.file_pickup import ingest_new_files, get_or_create_raw_tables
from shelfline.streaming.runner import configure_state_partitions


def stream_file_pickup(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    runs: int = 3,
) -> DataFrame:
    """Replay the archived files in arrival order over several incremental runs.

    Each file is appended exactly once to its raw table, such as ``raw.orders``, with its folder's
    date as the ingest date. Returns the row count and null field count per file.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = warehouse.path("landing")
    files = stage_files(read_landing_lines(spark, source), landing_dir)
    for file_batch in batched(files, max(1, math.ceil(len(files) / runs))):
        land_files(spark, file_batch)
        ingest_new_files(landing_dir, warehouse)

    loaded_df = union_all(
        table.read().select(
            "file_path",
            feed_name_column(feed),
            "ingest_date",
            sum(isnull(column).cast("int") for column in feed.columns).alias(
                "null_fields"
            ),
        )
        for feed, table in get_or_create_raw_tables(warehouse).items()
    )
    return (
        loaded_df.filter(all_not_null("file_path"))
        .groupBy("file_path", "feed", "ingest_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("null_fields").alias("null_field_count"),
        )
    )


def stream_refine_orders(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain a deduplicated table of refined orders.

    A row is appended to ``streams.refined_orders`` unless its raw text exactly matches an earlier
    row. Deduplication has no time limit.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with configure_state_partitions(spark, count_raw(spark, source, ORDERS)):
        return orders.refine_new_orders(stream_raw(spark, source, ORDERS), warehouse)


def stream_store_fill_rate(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally update store fill rates from new and corrected orders.

    ``streams.store_fill_rate`` counts only the latest version of each order, even if that version
    reassigns the order to another store.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with configure_state_partitions(spark, count_raw(spark, source, ORDERS)):
        return orders.track_fill_rate(stream_raw(spark, source, ORDERS), warehouse)


def stream_order_delivery_match(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join the delivery and order streams to enrich each delivery with its supplier.

    Both records must arrive within two weeks of each other. ``streams.delivery_matches`` records
    when they were matched and whether the delivery was on time.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    streams = stream_raw(spark, source, ORDERS), stream_raw(spark, source, DELIVERIES)
    return deliveries.match_deliveries(
        *streams, warehouse, resolve_sheet(warehouse, source)
    )


def stream_missing_delivery_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Alert on orders that are marked as delivered but have no delivery record 72 hours later.

    Each alert is written to ``monitoring.missing_delivery_alerts`` once and is not retracted by a
    later record. Orders with out-of-order rows are logged in ``monitoring.late_order_records``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    streams = stream_raw(spark, source, ORDERS), stream_raw(spark, source, DELIVERIES)
    with configure_state_partitions(
        spark, count_raw(spark, source, ORDERS, DELIVERIES)
    ):
        return deliveries.alert_missing_deliveries(
            *streams, warehouse, resolve_sheet(warehouse, source)
        )


def stream_inventory_position(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the inventory position per store and SKU from the latest stock count.

    A late-arriving older count does not update ``streams.stock_positions``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    with configure_state_partitions(spark, count_raw(spark, source, INVENTORY)):
        return inventory.track_positions(
            stream_raw(spark, source, INVENTORY), warehouse
        )


def stream_reorder_alerts(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    complete: bool = False,
) -> DataFrame:
    """Alert when a store runs low on a product, suppressing repeats until its stock recovers.

    Alerts are written to ``monitoring.reorder_alerts``, dated by the stock count's arrival. Alerts
    for the latest arrival are returned, but persisted only once later data arrives, the input is
    marked ``complete``, or there is no warehouse to resume from. Out-of-order counts are logged
    in ``monitoring.late_counts``.
    """
    inventory_stream = stream_raw(spark, source, INVENTORY)
    complete = complete or warehouse is None
    return inventory.alert_reorders(
        inventory_stream, warehouse or Warehouse.scratch(spark), complete
    )


def stream_quality_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track total and invalid row counts over sliding seven-day windows to detect degrading feeds.

    ``monitoring.weekly_quality`` has one window per daily feed and start date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    streams = {feed: stream_raw(spark, source, feed) for feed in DAILY_FEEDS}
    return quality.monitor_quality(streams, warehouse, resolve_sheet(warehouse, source))
