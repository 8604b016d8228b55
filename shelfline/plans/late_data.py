"""Jobs that incrementally merge late-arriving files into stored tables.

Each job first brings its table up to date with the raw rows, building it if the warehouse doesn't
have it yet, and then ingests the landed files. The jobs are idempotent: reprocessing the same
files changes nothing, even if they are later loaded into the raw tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, isnull, lit, when

from shelfline.feeds import DAILY_FEEDS, DELIVERIES, INVENTORY, ORDERS, STORES, Feed
from shelfline.operators import pair_totals
from shelfline.operators.facts import relink_snapshots
from shelfline.operators.merge import null_safe_join, upsert, get_rows_to_upsert
from shelfline.operators.profiling import feed_name_column
from shelfline.operators.relational import union_all
from shelfline.operators.views import STORE_SKU_METRICS
from shelfline.plans.datasets import Datasets
from shelfline.plans.marts import (
    VERSIONED_TABLES,
    get_current_versions,
    rebuild_versioned_table,
)
from shelfline.plans.refined_layer import update_refined_tables
from shelfline.session import materialize
from shelfline.sources.inputs import Source, raw_version
from shelfline.sources.intake import (
    LandedFile,
    read_full_batch,
    read_incremental_batch,
    list_pending_files,
)
from shelfline.sources.keyed import KeyedTable
from shelfline.sources.table import APPEND, PATCH, REPLACE, Inputs, Table
from shelfline.sources.warehouse import Warehouse


def late_partition_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write late-arriving rows to their date partitions, leaving other partitions unchanged.

    The rows go to the refined orders, deliveries and inventory tables, so the reporting views show
    them immediately. Returns the row counts before and after the refresh, per feed and date.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table_snapshots = [
        table.read().select(
            feed_name_column(feed), "ingest_date", lit(is_after).alias("is_after")
        )
        for is_after, files in ((False, []), (True, list_pending_files(spark, source)))
        for feed, table in update_refined_tables(
            source, warehouse, DAILY_FEEDS, files
        ).items()
    ]
    action = (
        when(col("rows_before") == 0, "CREATED")
        .when(col("rows_after") > col("rows_before"), "EXTENDED")
        .otherwise("UNTOUCHED")
    )
    return (
        union_all(table_snapshots)
        .groupBy("feed", "ingest_date")
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )
        .withColumn("refresh_action", action)
    )


def _get_affected_partitions(
    upserts: DataFrame, partition_col: str
) -> list[date | None]:
    """Collect the partitions that gain or lose a row; the result is bounded by the number of dates."""
    old_partition = when(isnull("replaced"), col(partition_col)).otherwise(
        col(f"replaced.{partition_col}")
    )
    return [
        row[0]
        for row in upserts.select(explode(array(partition_col, old_partition)))
        .distinct()
        .collect()
    ]


def _merge(
    table: Table,
    feed: Feed,
    incoming: DataFrame,
    tag: str | None = None,
    inputs: Inputs | None = None,
) -> DataFrame:
    """Upsert rows that take precedence over existing ones; return their keys and ``merge_action``.

    In a partitioned table, only the partitions that gain or lose a row are rewritten.
    """
    spec = VERSIONED_TABLES[feed]
    existing = table.read()
    changes = materialize(incoming)
    upserts = materialize(
        get_rows_to_upsert(
            existing, changes, spec.keys, spec.precedence, spec.values, spec.derived
        )
    )
    if feed is INVENTORY:
        upserts = materialize(relink_snapshots(existing, upserts))
    if inputs or not upserts.isEmpty():
        if partition_col := table.layout.partition_by:
            dates = _get_affected_partitions(upserts, partition_col)
            iso_dates = [day.isoformat() for day in dates if day]
            is_affected = col(partition_col).isin(iso_dates) | (
                isnull(partition_col) & (None in dates)
            )
            staged = table.stage_dates(
                upsert(existing.filter(is_affected), upserts, spec.keys), dates
            )
            table.publish(staged, PATCH, tag, inputs)
        else:
            staged = table.stage(upsert(existing, upserts, spec.keys))
            table.publish(staged, REPLACE, tag, table.inputs(and_also=inputs))
    return upserts.select(*spec.keys, "merge_action")


def update_versioned_table(source: Source, warehouse: Warehouse, feed: Feed) -> Table:
    """Incrementally update a fact table or the store dimension by merging only new raw rows."""
    table = VERSIONED_TABLES[feed].table(warehouse)
    if batch := read_incremental_batch(table, source, feed):
        if batch.restart:
            rebuild_versioned_table(source, warehouse, feed)
        else:
            incoming = get_current_versions(batch.rows, source, warehouse, feed)
            _merge(
                table,
                feed,
                incoming,
                raw_version(source, warehouse, feed),
                batch.inputs,
            )
    return table


def _upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, feed: Feed
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    table = update_versioned_table(source, warehouse, feed)
    incoming = get_current_versions(
        Datasets(spark, source).landed(feed), source, warehouse, feed
    )
    spec = VERSIONED_TABLES[feed]
    actions = _merge(table, feed, incoming)
    merged = null_safe_join(
        table.read().select(*spec.columns), actions, spec.keys, "left"
    )
    return merged.fillna({"merge_action": "UNCHANGED"})


def orders_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert landed files into the order fact table without rebuilding it.

    An incoming row replaces a stored order only if it is newer, so a late file for an earlier date
    cannot overwrite a correction. Returns ``marts.order_fact`` with each order's ``merge_action``.
    """
    return _upsert(spark, source, warehouse, ORDERS)


def deliveries_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert landed files into the delivery fact table without rebuilding it.

    A row with shifted columns is matched on its realigned id, and a delivery whose date is
    corrected moves to that date's partition. Returns ``marts.delivery_fact`` with each delivery's
    ``merge_action``.
    """
    return _upsert(spark, source, warehouse, DELIVERIES)


def inventory_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert landed snapshots into the inventory fact table without rebuilding it.

    A recount replaces a stored snapshot only if it was updated later. A snapshot inserted between
    two others becomes the successor of the earlier one, which is marked ``RELINKED``. Returns
    ``marts.inventory_fact`` with each snapshot's ``merge_action``.
    """
    return _upsert(spark, source, warehouse, INVENTORY)


def stores_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert landed files into the store dimension.

    Precedence is by opening date rather than arrival time, so a stale record that arrives late is
    ignored. Returns ``marts.store_dimension`` with each store's ``merge_action``. Subsequent
    reports on that warehouse read the updated table.
    """
    return _upsert(spark, source, warehouse, STORES)


def _update_totals(
    totals: Table, source: Source, landed_files: Sequence[LandedFile]
) -> None:
    feeds = STORE_SKU_METRICS.feeds
    batches = {
        feed: new_batch
        for feed in feeds
        if (new_batch := read_incremental_batch(totals, source, feed, landed_files))
    }
    mode = REPLACE if any(batch.restart for batch in batches.values()) else APPEND
    if mode == REPLACE:
        batches = {
            feed: read_full_batch(totals.spark, source, feed, landed_files)
            for feed in feeds
        }
    if batches:
        batch_totals = pair_totals.compute_pair_totals(
            {feed: batch.rows for feed, batch in batches.items()}
        )
        inputs = {
            kind: entries
            for batch in batches.values()
            for kind, entries in batch.inputs.items()
        }
        totals.publish(totals.stage(batch_totals, mode), mode, inputs=inputs)


def _update_metrics(
    source: Source, warehouse: Warehouse, landed_files: Sequence[LandedFile]
) -> DataFrame:
    """Add unprocessed rows to the store-SKU totals and recompute metrics for the affected pairs."""
    view = STORE_SKU_METRICS
    totals = warehouse.table("marts", "store_sku_totals")
    _update_totals(totals, source, landed_files)
    all_metrics = pair_totals.verdicts(totals.read())
    metrics = KeyedTable(warehouse, "marts", view.name, view.sorted_by).create(
        all_metrics.schema
    )
    processed_version = metrics.log.version()
    latest_version = totals.version()
    if not totals.has(processed_version):
        metrics.replace(all_metrics, latest_version)
    elif processed_version != latest_version:
        affected_totals = pair_totals.filter_affected_pairs(
            totals.read(), totals.read(after=processed_version)
        )
        metrics.upsert(
            pair_totals.verdicts(affected_totals, totals.read()), latest_version
        )
    return metrics.read()


def store_sku_metrics_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recompute stock metrics for only the store-SKU pairs affected by new rows.

    An order or snapshot affects its own pair; a product record affects every pair with that SKU.
    Totals per pair are stored in ``marts.store_sku_totals``, so old rows are not rescanned, and
    only affected rows are written to ``marts.store_sku_metrics``. Returns those rows with their
    previous reorder flag and spoilage risk.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    view = STORE_SKU_METRICS
    previous = _update_metrics(source, warehouse, []).select(
        *view.sorted_by,
        col("reorder_flag").alias("previous_reorder_flag"),
        col("spoilage_risk").alias("previous_spoilage_risk"),
    )
    current = _update_metrics(source, warehouse, list_pending_files(spark, source))
    datasets = Datasets(spark, source)
    landed_totals = pair_totals.compute_pair_totals(
        {feed: datasets.landed(feed) for feed in view.feeds}
    )
    return pair_totals.filter_affected_pairs(current, landed_totals).join(
        previous, list(view.sorted_by), "left"
    )
