"""Streaming jobs for the inventory feed, whose snapshots may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    greatest,
    lag,
    lead,
    struct,
    trunc,
)

from shelfline.functions.parsing import moment
from shelfline.functions.rules import reorder_flag
from shelfline.operators.facts import (
    SNAPSHOT_PRECEDENCE,
    STORE_SKU_KEY,
    get_valid_snapshots,
)
from shelfline.operators.relational import all_not_null, union_all
from shelfline.session import materialize
from shelfline.sources.keyed import KeyedTable
from shelfline.sources.table import Layout, Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.runner import run_stream

# Queued snapshots are processed in spans of whole days. A span ends once it reaches this row count.
ROWS_PER_SPAN = 1_000_000_000

_POSITION_COLUMNS = ["snapshot_date", "quantity_on_hand", "reorder_level"]
_ONE_MICROSECOND = timedelta(microseconds=1)
_UNTIL = "until"
_LATE_ARRIVALS_SQL = (
    "SELECT store_id, sku_id, arrived_at FROM {queue} WHERE due_at > arrived_at"
)


def _pack_positions(raw_inventory_df: DataFrame) -> DataFrame:
    """Pack valid snapshots into a ``position`` struct whose maximum value takes precedence."""
    position = struct(*SNAPSHOT_PRECEDENCE, "quantity_on_hand", "reorder_level")
    return get_valid_snapshots(raw_inventory_df).select(
        *STORE_SKU_KEY, "arrived_at", position.alias("position")
    )


def _unpack_positions(positions: DataFrame) -> DataFrame:
    position_cols = {name: col("position")[name] for name in _POSITION_COLUMNS}
    return positions.withColumns(position_cols).withColumn(
        "reorder_flag", reorder_flag()
    )


def track_positions(raw_inventory_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest stock and reorder flag per store and SKU. A batch writes only its keys."""
    latest_df = (
        _pack_positions(raw_inventory_df)
        .groupBy(*STORE_SKU_KEY)
        .agg(F.max("position").alias("position"))
        .transform(_unpack_positions)
        .drop("position")
    )
    table = KeyedTable(warehouse, "streams", "stock_positions", STORE_SKU_KEY).create(
        latest_df.schema
    )
    run_stream(
        latest_df, table.upsert, warehouse, "stock_positions", computed_by=table.log
    )
    return table.read()


def _compute_position_changes(
    positions: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Apply new snapshots in arrival order to the previous position of each store and SKU.

    Returns the changes that trigger an alert, plus the final position of each affected key. A key's
    window has one row per arrival time, regardless of how many snapshots share that time.
    """
    snapshots_df = _get_latest_position_per_arrival(snapshots_df)
    previous_df = positions.join(snapshots_df, STORE_SKU_KEY, "semi")
    arrival_window = Window.partitionBy(*STORE_SKU_KEY).orderBy(
        asc_nulls_first("arrived_at")
    )
    was_above_reorder_level = (
        lag("reorder_flag", default="NO").over(arrival_window) == "NO"
    )
    return (
        union_all([previous_df, snapshots_df])
        .withColumn("position", F.max("position").over(arrival_window))
        .transform(_unpack_positions)
        .withColumn(
            "is_alert",
            all_not_null("arrived_at")
            & was_above_reorder_level
            & (col("reorder_flag") == "YES"),
        )
        .withColumn("is_last", lead("arrived_at").over(arrival_window).isNull())
        .filter("is_alert OR is_last")
    )


def _get_latest_position_per_arrival(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.groupBy(*STORE_SKU_KEY, "arrived_at").agg(
        F.max("position").alias("position")
    )


def _alerts(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("is_alert").select(
        *STORE_SKU_KEY, col("arrived_at").alias("alerted_at"), *_POSITION_COLUMNS
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def _with_due_time(snapshots_df: DataFrame, high_water_mark: datetime) -> DataFrame:
    """Add ``due_at``: the arrival time, or just after the high-water mark for late snapshots."""
    due_at = greatest("arrived_at", moment(high_water_mark + _ONE_MICROSECOND))
    return _get_latest_position_per_arrival(snapshots_df).withColumns(
        {"due_at": due_at, "due_month": _truncate_to_month(due_at)}
    )


def _is_due(after: datetime, until: datetime = datetime.max) -> Column:
    partition_filter = col("due_month").between(
        _truncate_to_month(moment(after)), _truncate_to_month(moment(until))
    )
    return (
        partition_filter
        & (col("due_at") > moment(after))
        & (col("due_at") <= moment(until))
    )


def _iter_span_ends(
    queue_df: DataFrame, high_water_mark: datetime, input_complete: bool
) -> Iterator[datetime]:
    """Yield each queued span's end time, excluding the latest arrival unless ``input_complete``."""
    daily_stats = queue_df.filter(_is_due(high_water_mark)).groupBy(
        col("due_at").cast("date")
    )
    daily_stats = sorted(daily_stats.agg(F.max("due_at"), count("*")).collect())
    span_row_count = 0
    for day_number, (_, max_due_at, row_count) in enumerate(daily_stats, 1):
        span_row_count += row_count
        if day_number == len(daily_stats):
            if (
                end := max_due_at if input_complete else max_due_at - _ONE_MICROSECOND
            ) > high_water_mark:
                yield end
        elif span_row_count >= ROWS_PER_SPAN:
            high_water_mark, span_row_count = max_due_at, 0
            yield max_due_at


def _get_high_water_mark(table: Table) -> datetime:
    """Return the end time of the last span written to the table, parsed from the write's tag."""
    tag = table.version()
    if not tag.startswith(_UNTIL):
        return datetime.min
    return datetime.fromisoformat(tag.removeprefix(_UNTIL).replace("_", ":"))


def alert_reorders(
    raw_inventory_df: DataFrame, warehouse: Warehouse, input_complete: bool
) -> DataFrame:
    """Alert each time a store's stock of a SKU falls to its reorder level, and return all alerts.

    Files are read out of order, so the stream only queues its micro-batches by arrival time. The
    queue is then processed in order, one bounded span at a time. More rows may follow for the
    latest arrival time, so its alerts are returned but not persisted unless ``input_complete``.

    A late snapshot whose arrival time has already been processed cannot retract an alert. It is
    applied in the next span and listed in ``monitoring.late_counts``.
    """
    snapshots_df = _pack_positions(raw_inventory_df)
    queue_table = warehouse.table(
        "streams", "queued_counts", Layout("due_month", regroup=False)
    )
    queue_table.create(_with_due_time(snapshots_df, datetime.min).schema)
    positions_table = KeyedTable(
        warehouse, "streams", "watched_positions", STORE_SKU_KEY
    )
    positions_table.create(snapshots_df.drop("arrived_at").schema)
    alerts_table = warehouse.table("monitoring", "reorder_alerts").create(
        "store_id string, sku_id string, alerted_at timestamp_ntz, snapshot_date date, "
        "quantity_on_hand bigint, reorder_level bigint"
    )

    def compute_changes_until(end: datetime) -> DataFrame:
        pending_df = queue_table.read().filter(
            _is_due(_get_high_water_mark(positions_table.log), end)
        )
        return _compute_position_changes(positions_table.read(), pending_df)

    def process_until(end: datetime) -> None:
        changes_df = materialize(compute_changes_until(end))
        tag = _UNTIL + end.isoformat().replace(":", "_")
        alerts_table.append(_alerts(changes_df), tag)
        positions_table.upsert(
            changes_df.filter("is_last").select(*STORE_SKU_KEY, "position"), tag
        )

    high_water_mark = _get_high_water_mark(alerts_table)
    if _get_high_water_mark(positions_table.log) < high_water_mark:
        process_until(high_water_mark)

    def enqueue_batch(batch_df: DataFrame, tag: str) -> None:
        queue_table.append(_with_due_time(batch_df, high_water_mark), tag)

    run_stream(snapshots_df, enqueue_batch, warehouse, "reorder_alerts")
    warehouse.publish_view(
        "monitoring",
        "late_counts",
        _LATE_ARRIVALS_SQL.format(queue=queue_table.register().name),
    )
    for end in _iter_span_ends(queue_table.read(), high_water_mark, input_complete):
        process_until(end)
    return (
        alerts_table.read()
        if input_complete
        else alerts_table.read().union(_alerts(compute_changes_until(datetime.max)))
    )
