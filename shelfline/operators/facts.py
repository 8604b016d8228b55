"""Deduplicated fact tables for orders, deliveries and inventory snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lead, struct, when

from shelfline.feeds import DELIVERIES, INVENTORY, ORDERS
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    has_shifted_content,
)
from shelfline.functions.parsing import mixed_date
from shelfline.functions.rules import normalize_name, is_on_time
from shelfline.operators.refine import (
    ORDER_DATE_COLUMNS,
    realign_shifted_columns,
    parse_typed_columns,
    get_typed_recency_columns,
)
from shelfline.operators.relational import all_not_null, get_latest_per_key, union_all

STORE_SKU_KEY = ["store_id", "sku_id"]

ORDER_FACT_COLUMNS = [*ORDERS.columns, "ingest_date"]
ORDER_PRECEDENCE = get_typed_recency_columns(ORDERS, *ORDER_DATE_COLUMNS)

DELIVERY_FACT_COLUMNS = [*DELIVERIES.columns, "was_shifted"]

SNAPSHOT_KEY = [*STORE_SKU_KEY, "snapshot_date"]
SNAPSHOT_COLUMNS = [*SNAPSHOT_KEY, "quantity_on_hand", "reorder_level"]
INVENTORY_FACT_COLUMNS = [*SNAPSHOT_COLUMNS, "last_updated", "next_snapshot_date"]
# Omit the raw ``last_updated`` tiebreaker: snapshots still tied at that point have equal values.
SNAPSHOT_PRECEDENCE = [
    "snapshot_date",
    "last_updated",
    *get_typed_recency_columns(INVENTORY)[:-1],
]


def _take_columns_through(columns: Sequence[str], last_column: str) -> Sequence[str]:
    return columns[: columns.index(last_column) + 1]


def current_orders(
    raw: DataFrame, recency: Sequence[str] = ORDERS.recency
) -> DataFrame:
    """Return the latest row per order, typed, with the tiebreaker columns for later merges."""
    latest = get_latest_per_key(
        raw.filter(all_not_null("order_id")), ["order_id"], recency
    )
    return parse_typed_columns(latest, ORDERS, keep_text=True).withColumns(
        {name: mixed_date(col(name)) for name in ORDER_DATE_COLUMNS}
        | {f"{name}_raw": col(name) for name in ORDER_DATE_COLUMNS}
    )


def order_fact(raw: DataFrame, up_to: str | None = None) -> DataFrame:
    """Return one row per order, with all values from its latest raw row. Ambiguous dates are null.

    ``up_to`` is the last feed column to include. Later columns only break ties between rows that
    match up to that column, so they can be pruned from the scan and the shuffle.
    """
    if up_to is None:
        return current_orders(raw).select(*ORDER_FACT_COLUMNS)
    return current_orders(raw, _take_columns_through(ORDERS.recency, up_to)).select(
        *_take_columns_through(ORDERS.columns, up_to)
    )


def current_deliveries(
    raw: DataFrame, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Return the latest row per delivery, realigned and typed, with its ``recency`` sort key."""
    resolved_id = when(col("was_shifted"), col("order_id")).otherwise(
        col("delivery_id")
    )
    keyed = raw.withColumn("was_shifted", has_shifted_content(sheet)).withColumn(
        "true_id", resolved_id
    )
    latest = get_latest_per_key(
        keyed.filter(all_not_null("true_id")), ["true_id"], DELIVERIES.recency
    )
    with_recency = latest.withColumn("recency", struct(*DELIVERIES.recency))
    return parse_typed_columns(
        realign_shifted_columns(with_recency), DELIVERIES
    ).select(*DELIVERY_FACT_COLUMNS, "recency")


def delivery_fact(
    raw: DataFrame, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Return one row per delivery. Shifted rows are detected by content so none are dropped."""
    return current_deliveries(raw, sheet).select(*DELIVERY_FACT_COLUMNS)


def get_valid_snapshots(raw: DataFrame) -> DataFrame:
    """Return typed inventory snapshots with a non-null store, SKU, date and quantity."""
    snapshots = parse_typed_columns(raw, INVENTORY, keep_text=True)
    return snapshots.filter(
        all_not_null(*STORE_SKU_KEY, "snapshot_date", "quantity_on_hand")
    )


def current_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate snapshots by store, SKU and day; add ``next_snapshot_date`` and ``precedence``."""
    daily = get_latest_per_key(
        get_valid_snapshots(raw), SNAPSHOT_KEY, SNAPSHOT_PRECEDENCE
    )
    linked = daily.withColumn(
        "next_snapshot_date", lead("snapshot_date").over(snapshot_history_window())
    )
    return linked.select(
        *INVENTORY_FACT_COLUMNS, struct(*SNAPSHOT_PRECEDENCE).alias("precedence")
    )


def inventory_fact(raw: DataFrame) -> DataFrame:
    """Return one snapshot per store, SKU and day, with the date of the next snapshot."""
    return current_counts(raw).select(*INVENTORY_FACT_COLUMNS)


def relink_snapshots(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the upserts and affected existing rows, with ``next_snapshot_date`` recomputed."""
    min_upsert_date = upserts.agg(F.min("snapshot_date")).scalar()
    next_date = col("next_snapshot_date")
    relink_candidates = (
        existing.filter(next_date.isNull() | (next_date > min_upsert_date))
        .join(upserts, STORE_SKU_KEY, "semi")
        .join(upserts, SNAPSHOT_KEY, "anti")
    )
    upserts_with_old_links = upserts.withColumn(
        "next_snapshot_date", col("replaced.next_snapshot_date")
    )
    action = col("merge_action")
    link_changed = ~next_date.eqNullSafe(col("following"))
    values_unchanged = action.isNull() | (action == "UNCHANGED")
    return (
        union_all([upserts_with_old_links, relink_candidates])
        .withColumn("following", lead("snapshot_date").over(snapshot_history_window()))
        .withColumn(
            "merge_action",
            when(values_unchanged & link_changed, "RELINKED").otherwise(action),
        )
        .filter(all_not_null("merge_action"))
        .withColumn("next_snapshot_date", col("following"))
        .select(*upserts.columns)
    )


def latest_counts(raw: DataFrame) -> DataFrame:
    """Return the latest snapshot per store and SKU without building the full inventory fact."""
    return get_latest_per_key(
        get_valid_snapshots(raw), STORE_SKU_KEY, SNAPSHOT_PRECEDENCE
    ).select(*SNAPSHOT_COLUMNS)


def snapshot_history_window() -> WindowSpec:
    """Return a date-ordered store-SKU window (at most one row per day in the inventory fact)."""
    return Window.partitionBy(*STORE_SKU_KEY).orderBy("snapshot_date")


def with_delivery_outcome(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add each order's delivery and on-time counts, delivery date range and lead time."""
    outcomes = deliveries.groupBy("order_id").agg(
        count("*").alias("delivery_count"),
        count("delivery_status").alias("reported_count"),
        count_if(is_on_time()).alias("on_time_count"),
        F.min("actual_delivery_date").alias("first_delivery_date"),
        F.max("actual_delivery_date").alias("last_delivery_date"),
    )
    return (
        orders.join(outcomes.hint("merge"), "order_id", "left")
        .fillna(0, ["delivery_count", "reported_count", "on_time_count"])
        .withColumn("lead_days", datediff("first_delivery_date", "order_date"))
    )


def aggregate_daily_deliveries(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Count deliveries per order, carrier and day, then join the order columns.

    Aggregating before the join reduces even a skewed order key to a few rows.
    """
    group_keys = [
        "order_id",
        normalize_name("carrier").alias("carrier"),
        "actual_delivery_date",
    ]
    daily_counts = deliveries.groupBy(*group_keys).agg(
        count("*").alias("deliveries"), count_if(is_on_time()).alias("on_time_claims")
    )
    return daily_counts.join(orders.hint("merge"), "order_id")
