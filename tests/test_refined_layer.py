"""Tests for refining feeds and writing the results. The corrupted values are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from shelfline.feeds import DELIVERIES, STORES
from shelfline.operators.quality import dropped_deliveries
from shelfline.operators.refine import refine_feed
from shelfline.plans import quality
from tests.comparing import assert_same_rows, values
from tests.rows import add_rows, count, day, delivery, order, make_raw_df, store


def make_shifted_delivery(delivery_id: str, stale_id: str | None = None) -> dict:
    return delivery(
        stale_id,
        order_id=delivery_id,
        actual_delivery_date="O9",
        carrier="2026-01-09",
        delivery_status="Swift",
    )


def test_deliveries_are_realigned_by_line_number(spark):
    rows = [
        delivery("DEL-200"),
        delivery("DEL-201"),
        delivery("MANUAL"),
        make_shifted_delivery("DEL-200"),
        make_shifted_delivery("DEL-201"),
        make_shifted_delivery("DEL-300", stale_id="DEL-3"),
    ]
    raw_df = make_raw_df(spark, DELIVERIES, rows)
    assert_same_rows(
        refine_feed(raw_df, DELIVERIES),
        [
            ("DEL-200", "O1", day(7), "Swift", "On Time"),
            ("DEL-201", "O9", day(9), "Swift", None),
            ("DEL-300", "O9", day(9), "Swift", None),
            ("DEL-3", "DEL-300", None, "2026-01-09", "Swift"),
        ],
    )
    reasons = values(dropped_deliveries(raw_df), "reason")
    assert reasons == ["ALIGNED_ABOVE_200", "NO_NUMBER", "SHIFTED_UP_TO_200", "DOUBLED"]


def test_store_deduplication_keeps_latest_opened_date(spark):
    rows = [
        store("by date", opened_date="2020-9-1", on=9),
        store("by date", opened_date="2020-10-1", city=None),
        store("undated", opened_date="soon", on=9),
        store("undated", city="dated"),
        store("tied", city="older"),
        store("tied", city="newer", on=6),
    ]
    refined_df = refine_feed(make_raw_df(spark, STORES, rows), STORES).select(
        "store_id", "city", "opened_date"
    )
    assert_same_rows(
        refined_df,
        [
            ("by date", None, date(2020, 10, 1)),
            ("undated", "dated", date(2020, 1, 1)),
            ("tied", "newer", date(2020, 1, 1)),
        ],
    )


def test_cast_failure_quarantines_entire_row(spark, warehouse, tmp_path):
    invalid_order = order("O2", quantity_ordered="ten", unit_cost="₱5")
    source = add_rows(tmp_path, raw_orders=[order(), invalid_order])
    quality.cast_failure_quarantine(spark, source, warehouse)

    cast_failures = [("quantity_ordered", "ten"), ("unit_cost", "₱5")]
    quarantined_df = warehouse.table("quarantine", "unreadable_orders").read()
    assert_same_rows(quarantined_df, [(*invalid_order.values(), cast_failures)])
