"""Streaming jobs that reconcile the orders and deliveries feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    trunc,
    when,
)

from shelfline.feeds import DELIVERIES
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    is_aligned_line,
    is_shifted_line,
)
from shelfline.functions.parsing import moment
from shelfline.functions.rules import is_delivered, is_on_time
from shelfline.operators.refine import refine_feed
from shelfline.operators.relational import all_not_null, look_up, union_all
from shelfline.session import materialize
from shelfline.sources.table import Layout, Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.runner import run_stream

MATCH_WINDOW = timedelta(weeks=2)
DELIVERY_GRACE = timedelta(hours=72)

_MATCH_KEYS = ["delivery_id", "order_id", "supplier_id"]
_DEDUPLICATE_MATCHES_SQL = """
    SELECT delivery_id, order_id, supplier_id, bool_or(on_time) AS on_time,
        min(matched_at) AS matched_at
    FROM {rows}
    GROUP BY delivery_id, order_id, supplier_id
"""
_WATERMARK_COLUMNS = ["orders_until", "deliveries_until"]
_LATE_ARRIVALS_SQL = """
    SELECT DISTINCT order_id, late_arrival AS arrived_at
    FROM {changes}
    WHERE order_id IS NOT NULL AND late_arrival IS NOT NULL
"""


def _get_weekly_arrival_bounds(events_df: DataFrame) -> DataFrame:
    """Return the first and last arrival time of each order or delivery per week.

    A week is shorter than the match window, so intermediate arrivals cannot produce an additional
    match or an earlier match time.
    """
    week = trunc(col("arrived_at").cast("date"), "week").alias("arrival_week")
    return events_df.groupBy(*_MATCH_KEYS, "on_time", week).agg(
        F.min("arrived_at").alias("first_at"), F.max("arrived_at").alias("last_at")
    )


def _join_within_window(
    order_bounds_df: DataFrame, delivery_bounds_df: DataFrame
) -> DataFrame:
    orders_df = order_bounds_df.filter(~all_not_null("delivery_id")).select(
        "order_id", "supplier_id", struct("first_at", "last_at").alias("order")
    )
    deliveries_df = delivery_bounds_df.filter(all_not_null("delivery_id")).drop(
        "supplier_id"
    )
    matched_at = greatest("order.first_at", "first_at")
    return (
        look_up(deliveries_df, orders_df, "order_id", "inner")
        .filter(matched_at <= least("order.last_at", "last_at") + lit(MATCH_WINDOW))
        .select(*_MATCH_KEYS, "on_time", matched_at.alias("matched_at"))
    )


def match_deliveries(
    raw_orders_df: DataFrame,
    raw_deliveries_df: DataFrame,
    warehouse: Warehouse,
    sheet: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> DataFrame:
    """Match deliveries to orders that arrive within ``MATCH_WINDOW`` before or after them.

    A stream-stream join would compare every copy of a heavily duplicated order with each of its
    deliveries in a single task. Instead, events are pre-aggregated and partitioned by arrival week.
    Each micro-batch is joined to the weeks in its match window, so Spark can split skewed keys.
    Resent rows produce duplicate matches, which the returned view deduplicates.
    """
    deliveries_df = refine_feed(
        raw_deliveries_df, DELIVERIES, "arrived_at", sheet=sheet
    )
    deliveries_df = deliveries_df.filter(all_not_null("delivery_status"))
    on_time = is_on_time().alias("on_time")
    events_df = union_all(
        [
            raw_orders_df.select("order_id", "supplier_id", "arrived_at"),
            deliveries_df.select("order_id", "delivery_id", on_time, "arrived_at"),
        ]
    ).filter(all_not_null("order_id"))
    arrivals_table = warehouse.table("streams", "sightings", Layout("arrival_week"))
    arrivals_table.create(_get_weekly_arrival_bounds(events_df).schema)
    matches_table = warehouse.table("streams", "matches_found").create(
        "delivery_id string, order_id string, supplier_id string, on_time boolean, "
        "matched_at timestamp_ntz"
    )

    def match_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = arrivals_table.append(_get_weekly_arrival_bounds(batch_df), tag).read(
            only=tag
        )
        weeks = arrivals_table.dates(tag)
        in_match_window = lit(False)
        if weeks:
            in_match_window = col("arrival_week").between(
                weeks[0] - MATCH_WINDOW, weeks[-1] + MATCH_WINDOW
            )
        history_df = arrivals_table.read(before=tag).filter(in_match_window)
        matches_df = _join_within_window(
            new_df, new_df.unionByName(history_df)
        ).unionByName(_join_within_window(history_df, new_df))
        matches_table.append(
            warehouse.spark.sql(_DEDUPLICATE_MATCHES_SQL, rows=matches_df), tag
        )

    run_stream(events_df, match_batch, warehouse, "delivery_matches")
    view_sql = _DEDUPLICATE_MATCHES_SQL.format(rows=matches_table.register().name)
    return warehouse.publish_view("streams", "delivery_matches", view_sql)


def _build_order_events(
    raw_df: DataFrame,
    order_id: Column,
    event_col: str,
    watermark_col: str,
    watermarks: Row,
) -> DataFrame:
    """Convert a feed's rows to order events with event time, watermark and late-arrival columns."""
    arrived_at = col("arrived_at")
    late_arrival = when(
        arrived_at < moment(watermarks[watermark_col] or datetime.min), arrived_at
    ).alias("late_arrival")
    return raw_df.select(
        order_id.alias("order_id"),
        arrived_at.alias(event_col),
        arrived_at.alias(watermark_col),
        late_arrival,
    )


def _aggregate_order_events(events_df: DataFrame, *max_cols: str) -> DataFrame:
    return events_df.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in ("reported_at", "delivered_at")),
        *(F.max(name).alias(name) for name in max_cols),
    )


def _compute_watermarks(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).agg(*(F.max(name).alias(name) for name in _WATERMARK_COLUMNS))


def alert_missing_deliveries(
    raw_orders_df: DataFrame,
    raw_deliveries_df: DataFrame,
    warehouse: Warehouse,
    sheet: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> DataFrame:
    """Alert once for each order reported as delivered with no delivery record by its deadline.

    The streaming state retains each order's first report and first delivery indefinitely, and
    bounded micro-batches append to a change log. Files are read out of order, so orders are
    evaluated only after all available files are processed. An order with no delivery stays in a
    small pending table until both feeds' watermarks pass its deadline, so a stalled feed raises
    no alerts.

    A row older than its feed's watermark from a previous run cannot retract an alert. Its order
    is listed in ``monitoring.late_order_records``.
    """
    watermarks_table = warehouse.table("streams", "feed_progress")
    watermarks_table.create(
        ", ".join(f"{name} timestamp_ntz" for name in _WATERMARK_COLUMNS)
    )
    watermarks = _compute_watermarks(watermarks_table.read()).first()
    # A delivery row dropped by refinement yields no order ID but still advances the feed watermark.
    candidate_order_ids = array(
        when(is_aligned_line(sheet), col("order_id")),
        when(is_shifted_line(sheet), col("actual_delivery_date")),
    )
    reported_order_id = when(is_delivered(), col("order_id"))
    delivered_order_id = explode_outer(array_compact(candidate_order_ids))
    event_dfs = [
        _build_order_events(
            raw_orders_df, reported_order_id, "reported_at", "orders_until", watermarks
        ),
        _build_order_events(
            raw_deliveries_df,
            delivered_order_id,
            "delivered_at",
            "deliveries_until",
            watermarks,
        ),
    ]
    order_state_df = _aggregate_order_events(
        union_all(event_dfs), *_WATERMARK_COLUMNS, "late_arrival"
    )
    changes_table = warehouse.table("streams", "order_record_changes").create(
        order_state_df.schema
    )
    run_stream(
        order_state_df,
        changes_table.append,
        warehouse,
        "missing_deliveries",
        computed_by=changes_table,
    )
    late_arrivals_sql = _LATE_ARRIVALS_SQL.format(changes=changes_table.register().name)
    warehouse.publish_view("monitoring", "late_order_records", late_arrivals_sql)
    return _alert_overdue_orders(changes_table, watermarks_table, warehouse)


def _alert_overdue_orders(
    changes_table: Table, watermarks_table: Table, warehouse: Warehouse
) -> DataFrame:
    """Alert on changed or pending orders that are overdue, and return all alerts."""
    tag = changes_table.version()
    pending_table = warehouse.table("streams", "awaited_deliveries")
    pending_table.create(_aggregate_order_events(changes_table.read()).schema)
    alerts_table = warehouse.table("monitoring", "missing_delivery_alerts")
    alerts_table.create(
        "order_id string, reported_at timestamp_ntz, deadline timestamp_ntz"
    )
    if (processed_tag := pending_table.version()) != tag:
        changes_df = (
            changes_table.read(after=processed_tag)
            if changes_table.has(processed_tag)
            else changes_table.read()
        )
        watermarks = (
            watermarks_table.replace(
                _compute_watermarks(watermarks_table.read(), changes_df), tag
            )
            .read()
            .first()
        )
        deadline = (col("reported_at") + lit(DELIVERY_GRACE)).alias("deadline")
        met_deadline = coalesce(col("delivered_at") <= deadline, lit(False))
        is_overdue = deadline < moment(
            min(watermark or datetime.min for watermark in watermarks)
        )
        candidates_df = union_all([pending_table.read(), changes_df]).filter(
            all_not_null("order_id", "reported_at")
        )
        unmatched_df = materialize(
            _aggregate_order_events(candidates_df).filter(~met_deadline)
        )
        new_alerts_df = unmatched_df.filter(is_overdue).join(
            alerts_table.read(), "order_id", "anti"
        )
        alerts_table.append(
            new_alerts_df.select("order_id", "reported_at", deadline), tag
        )
        pending_table.replace(unmatched_df.filter(~is_overdue), tag)
    return alerts_table.read()
