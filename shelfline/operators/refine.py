"""Cleaning and type conversion for the five feeds. Unparseable values become null."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from shelfline.feeds import DELIVERIES, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from shelfline.functions import parsing
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    is_aligned_line,
    is_shifted_line,
)
from shelfline.operators.relational import get_latest_per_key

# Parsers for the columns that must be parseable. The two order date columns are excluded because
# they arrive in mixed formats and may remain unresolved.
PARSERS: dict[Feed, dict[str, Callable[[Column], Column]]] = {
    ORDERS: {
        "quantity_ordered": parsing.whole_number,
        "unit_cost": parsing.decimal_number,
    },
    DELIVERIES: {"actual_delivery_date": parsing.iso_date},
    INVENTORY: {
        "snapshot_date": parsing.iso_date,
        "quantity_on_hand": parsing.stock_count,
        "reorder_level": parsing.whole_number,
        "last_updated": parsing.iso_timestamp,
    },
    PRODUCTS: {
        "unit_cost": parsing.money_amount,
        "shelf_life_days": parsing.whole_number,
    },
    STORES: {"opened_date": parsing.iso_date},
}

ORDER_DATE_COLUMNS = ("order_date", "expected_delivery_date")


def parse_typed_columns(
    rows: DataFrame, feed: Feed, keep_text: bool = False
) -> DataFrame:
    """Parse a feed's typed columns; ``keep_text`` retains the raw strings as ``<column>_raw``."""
    parsed_cols = {name: parse(col(name)) for name, parse in PARSERS[feed].items()}
    raw_cols = {f"{name}_raw": col(name) for name in parsed_cols if keep_text}
    return rows.withColumns(parsed_cols | raw_cols)


def get_typed_recency_columns(feed: Feed, *extra_typed_cols: str) -> list[str]:
    """Return the feed's recency sort columns for rows parsed with ``keep_text``."""
    typed_cols = {*PARSERS[feed], *extra_typed_cols}
    return [f"{name}_raw" if name in typed_cols else name for name in feed.recency]


def with_order_dates(raw: DataFrame) -> DataFrame:
    """Add the raw string, parsed date and ambiguity flag for each order date column."""
    date_cols = {}
    for name in ORDER_DATE_COLUMNS:
        is_ambiguous = parsing.is_ambiguous_date(col(name))
        date_cols[f"{name}_raw"] = col(name)
        date_cols[f"{name}_refined"] = parsing.mixed_date(col(name))
        date_cols[f"is_ambiguous_{name}"] = when(is_ambiguous, "YES").otherwise("NO")
    return raw.withColumns(date_cols)


def realign_shifted_columns(raw: DataFrame) -> DataFrame:
    """Move the values of ``was_shifted`` deliveries one column left. Their status becomes null."""
    source_cols = [*map(col, DELIVERIES.columns[1:]), lit(None)]
    return raw.withColumns(
        {
            name: when(col("was_shifted"), source_col).otherwise(col(name))
            for name, source_col in zip(DELIVERIES.columns, source_cols, strict=True)
        }
    )


def realign_by_line_number(
    raw: DataFrame, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Keep the deliveries on aligned lines and repair those on shifted lines, in one scan.

    A row whose IDs match both conditions is duplicated, and one that matches neither is dropped.
    """
    shift_flags = array(
        when(is_aligned_line(sheet), False), when(is_shifted_line(sheet), True)
    )
    matched = raw.withColumn("was_shifted", explode(shift_flags)).filter(
        "was_shifted IS NOT NULL"
    )
    return realign_shifted_columns(matched)


STORE_PRECEDENCE = ["opened_date", *get_typed_recency_columns(STORES)]


def current_stores(raw: DataFrame) -> DataFrame:
    """Return each store's record with the latest opening date, including tie-breaker columns."""
    return get_latest_per_key(
        parse_typed_columns(raw, STORES, keep_text=True), ["store_id"], STORE_PRECEDENCE
    )


def refine_feed(
    raw: DataFrame,
    feed: Feed,
    *extra_cols: str,
    sheet: SheetLayout = DEFAULT_SHEET_LAYOUT,
) -> DataFrame:
    """Build a feed's refined table, appending any ``extra_cols`` such as ``ingest_date``.

    Include ``<column>_raw`` in ``extra_cols`` to keep a parsed column's raw string.
    """
    if feed is ORDERS:
        raw = with_order_dates(raw)
    elif feed is DELIVERIES:
        raw = realign_by_line_number(raw, sheet)
    rows = (
        current_stores(raw)
        if feed is STORES
        else parse_typed_columns(raw, feed, keep_text=True)
    )
    return rows.select(*feed.refined_types, *extra_cols)
