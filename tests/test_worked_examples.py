"""Report tests with hand-calculated expected results. The corrupted values are synthetic.

By default, an order is for 10 units at 2.5, placed on Monday the 5th, expected on the 8th and
marked as delivered. A delivery defaults to order O1, delivered on time on the 7th.
"""

from __future__ import annotations

from datetime import date

import pytest

from shelfline.feeds import DELIVERIES
from shelfline.plans import fill_rate, marts, purchasing, quality, stock, suppliers
from tests.comparing import assert_same_rows
from tests.rows import (
    add_rows,
    count,
    make_archived_lines,
    day,
    delivery,
    header,
    night_after,
    order,
    product,
    make_receipt,
    store,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, add_rows(tmp_path, **tables))


def make_delivery(
    number: int, order_id: str, delivery_day: int | None, **overrides
) -> dict:
    delivery_date = delivery_day and str(day(delivery_day))
    return delivery(
        f"DEL-1-{number}",
        order_id=order_id,
        actual_delivery_date=delivery_date,
        **overrides,
    )


def make_shifted_delivery(delivery_id: str) -> dict:
    shifted_values = [None, delivery_id, "O1", "2026-01-07", "Swift"]
    return delivery() | dict(zip(DELIVERIES.columns, shifted_values, strict=True))


def make_stock_count(snapshot_day: int, units: int, **overrides) -> dict:
    return count(
        on=snapshot_day,
        snapshot_date=str(day(snapshot_day)),
        quantity_on_hand=str(units),
        **overrides,
    )


def test_fill_rate_rollup_counts_multi_store_order_once_per_group(run):
    orders = [
        order("O1"),
        order("O1", store_id="S2", status="Pending"),
        order("O2", status=None),
    ]
    rollup_df = run(
        fill_rate.fill_rate_rollup,
        raw_orders=[*orders, order(None, store_id="unknown")],
        raw_stores=[store("S1"), store("S2", city="Bay")],
    )
    assert_same_rows(
        rollup_df,
        [
            ("TOTAL", None, None, None, 2, 1, 0.5),
            ("REGION", "North", None, None, 2, 1, 0.5),
            ("CITY", "North", "Alba", None, 2, 1, 0.5),
            ("CITY", "North", "Bay", None, 1, 0, 0.0),
            ("FORMAT", None, None, "Kiosk", 2, 1, 0.5),
            *(
                (level, None, None, None, 0, 0, None)
                for level in ("REGION", "CITY", "FORMAT")
            ),
        ],
    )


def test_trailing_fill_rate_covers_four_calendar_weeks(run):
    orders = [order("O1"), order("O2", order_date="2026-01-11", status="Pending")]
    orders += [order("O2", order_date="2026-01-26")]
    orders += [order("O3", order_date="2026-02-02", status="")]
    assert_same_rows(
        run(
            fill_rate.fill_rate_trend,
            raw_orders=[*orders, order("O4", order_date="01/06/2026")],
        ),
        [
            ("S1", day(5), 2, 0.5, 2, 0.5),
            ("S1", day(26), 1, 1.0, 2, 1.0),
            ("S1", day(33), 1, 0.0, 2, 0.5),
        ],
    )


def test_initial_weekly_report_cutoff_is_2am_next_monday(run):
    orders = [
        order("O1", status="Pending", arrived_at=night_after(11, hour=2)),
        order("O1", arrived_at=night_after(11, hour=3)),
        order("O2", status="Cancelled", on=20),
        order("O3", store_id=None, on=20),
    ]
    assert_same_rows(
        run(fill_rate.fill_rate_restatement, raw_orders=orders),
        [("S1", day(5), 1, 0.0, 2, 0.5), (None, day(5), 0, None, 1, 1.0)],
    )


def test_delivery_is_on_time_zero_to_three_days_after_order(run):
    deliveries = [make_delivery(n, "O1", n) for n in (4, 5, 8, 9)] + [
        make_delivery(0, "O1", None)
    ]
    assert_same_rows(
        run(
            suppliers.supplier_on_time_by_date,
            raw_orders=[order()],
            raw_deliveries=deliveries,
        ),
        [("V1", 4, 2, 1, 0.5)],
    )


def test_supplier_ranking_shares_rank_on_ties_and_excludes_low_volume(run):
    # (supplier ID, delivery day, total deliveries, on-time deliveries)
    stats = [("A", 7, 10, 9), ("B", 7, 10, 9), ("C", 7, 10, 5), ("D", 7, 9, 9)]
    stats += [("C", 40, 10, 10), ("A", 70, 10, 1)]
    deliveries = [
        (supplier, day_num, n < on_time)
        for supplier, day_num, total, on_time in stats
        for n in range(total)
    ]
    ranking_df = run(
        suppliers.supplier_monthly_ranking,
        raw_orders=[order(supplier, supplier_id=supplier) for supplier in "ABCD"],
        raw_deliveries=[
            make_delivery(
                number,
                supplier,
                day_num,
                delivery_status="On Time" if is_on_time else "Late",
            )
            for number, (supplier, day_num, is_on_time) in enumerate(deliveries)
        ],
    )
    assert_same_rows(
        ranking_df,
        [
            ("A", date(2026, 1, 1), 10, 0.9, 1, None),
            ("B", date(2026, 1, 1), 10, 0.9, 1, None),
            ("C", date(2026, 1, 1), 10, 0.5, 3, None),
            ("C", date(2026, 2, 1), 10, 1.0, 1, 3),
            ("A", date(2026, 3, 1), 10, 0.1, 1, None),
        ],
    )


def test_lead_time_percentiles_are_discrete(run):
    lead_times = range(-1, 10)
    deliveries = [make_delivery(days, f"O{days}", 5 + days) for days in lead_times] + [
        make_delivery(99, "O0", 50)
    ]
    orders = [order(f"O{days}") for days in lead_times]
    assert_same_rows(
        run(
            suppliers.supplier_lead_times, raw_orders=orders, raw_deliveries=deliveries
        ),
        [("V1", 10, 4, 8, 9)],
    )


def test_carrier_is_on_time_when_delivering_by_expected_date(run):
    deliveries = [
        make_delivery(1, "O1", 7),
        make_delivery(2, "O1", 8, carrier=" swift"),
        make_delivery(3, "O1", 9),
    ]
    deliveries += [
        make_delivery(4, "O1", 9, delivery_status="Late"),
        make_delivery(5, "unknown", 9),
    ]
    assert_same_rows(
        run(
            suppliers.carrier_promise_keeping,
            raw_orders=[order()],
            raw_deliveries=deliveries,
        ),
        [("SWIFT", day(1), 4, 1, 1, 2, 1, 0.5)],
    )


def test_on_time_in_full_uses_receipt_quantities_and_delivery_dates_per_order(run):
    deliveries = [
        make_delivery(1, "split", 5),
        make_delivery(2, "split", 8),
        make_delivery(3, "slow", 9),
    ]
    deliveries += [make_delivery(4, "short", 7), make_delivery(5, "blank", 7)]
    receipts = [(1, 4), (2, 1), (2, 6), (2, None), (3, 30), (4, 3), (5, -1)]
    metrics_df = run(
        suppliers.on_time_in_full,
        raw_orders=[
            order(order_id) for order_id in ("split", "slow", "short", "blank", "never")
        ],
        raw_deliveries=deliveries,
        delivery_receipts=[
            make_receipt(n, f"DEL-1-{d}", units)
            for n, (d, units) in enumerate(receipts)
        ],
    )
    assert_same_rows(metrics_df, [("S1", "V1", 1, 4, 40, 23, 2, 1, 23 / 40)])


def test_order_stays_open_until_first_delivery_date(run):
    orders = [
        order("O1"),
        order("O2", order_date="2026-01-06", quantity_ordered="1", on=9),
    ]
    orders += [order("O3", status="cancelled"), order("O4", quantity_ordered="-1")]
    assert_same_rows(
        run(
            purchasing.open_order_backlog,
            raw_orders=orders,
            raw_deliveries=[delivery()],
        ),
        [
            ("V1", day(5), 1, 10, 0),
            ("V1", day(6), 2, 11, 0),
            ("V1", day(7), 1, 1, 0),
            ("V1", day(8), 1, 1, 0),
            ("V1", day(9), 1, 1, 1),
        ],
    )


def test_spend_cube_distinguishes_null_region_from_subtotal(run):
    orders = [order("O1"), order("O2", store_id="unknown", quantity_ordered="2")]
    orders += [order("O3", status="Pending"), order("O4", quantity_ordered="-1")]
    cube_df = run(
        purchasing.purchase_spend_cube,
        raw_orders=orders,
        raw_stores=[store()],
        raw_products=[product()],
    )
    by_region = [
        (0, "North", 1, 10, 25.0),
        (0, None, 1, 2, 5.0),
        (4, None, 2, 12, 30.0),
    ]
    category_months = [
        (0, "Grain", day(1)),
        (1, "Grain", None),
        (2, None, day(1)),
        (3, None, None),
    ]
    assert_same_rows(
        cube_df,
        [
            (a + b, region, *dims, *totals)
            for a, region, *totals in by_region
            for b, *dims in category_months
        ],
    )


def test_price_variance_uses_catalog_cost_as_of_order_date(run):
    products = [product(unit_cost="2", on=5), product(unit_cost="₱4", on=7)]
    products += [product(unit_cost="0", on=8)]
    orders = [
        order(f"O{order_day}", order_date=str(day(order_day)))
        for order_day in (4, 5, 9)
    ]
    assert_same_rows(
        run(
            purchasing.purchase_price_variance, raw_orders=orders, raw_products=products
        ),
        [("V1", "K1", 2, 50.0, 60.0, 50 / 60)],
    )


def test_stock_is_at_risk_when_days_of_supply_exceed_shelf_life(run):
    counts = [
        make_stock_count(5, 50),
        make_stock_count(5, 100, store_id="S2"),
        make_stock_count(5, 1, store_id="S3"),
    ]
    at_risk_df = run(
        stock.spoilage_value_at_risk,
        raw_inventory=[*counts, make_stock_count(5, 0, store_id="S4")],
        raw_orders=[order("O1"), order("O2", store_id="S2")],
        raw_products=[product()],
        raw_stores=[store("S1"), store("S2")],
    )
    assert_same_rows(
        at_risk_df,
        [
            ("North", "Grain", 2, 1, 100, 6000.0, 4000.0),
            (None, "Grain", 1, 1, 1, 40.0, 40.0),
        ],
    )


def test_reorder_worklist_uses_latest_stock_count(run):
    counts = [
        make_stock_count(1, 99),
        make_stock_count(2, 20),
        make_stock_count(2, 99, store_id="S2", reorder_level=None),
    ]
    counts += [
        make_stock_count(1, 1, sku_id="K2"),
        make_stock_count(2, 21, sku_id="K2"),
    ]
    orders = [
        order("O1", status="pending"),
        order("O2", status="In Transit"),
        order("O3"),
    ]
    assert_same_rows(
        run(
            stock.reorder_worklist,
            raw_inventory=counts,
            raw_orders=orders,
            raw_stores=[store()],
        ),
        [
            ("S1", "K1", day(2), 20, 20, 0, 20, "V1"),
            ("S2", "K1", day(2), 99, None, None, 0, None),
        ],
    )


def test_stock_at_order_time_uses_latest_count_as_of_order_date(run):
    orders = [
        order(f"O{order_day}", order_date=str(day(order_day)))
        for order_day in (1, 4, 5)
    ]
    counts = [make_stock_count(2, 50), make_stock_count(5, 9)]
    assert_same_rows(
        run(stock.stock_at_order_time, raw_orders=orders, raw_inventory=counts),
        [
            ("O1", "S1", "K1", day(1), None, None, None, None),
            ("O4", "S1", "K1", day(4), day(2), 50, 20, "NO"),
            ("O5", "S1", "K1", day(5), day(5), 9, 20, "YES"),
        ],
    )


def test_daily_stock_forward_fills_between_counts(run):
    counts = [
        make_stock_count(1, 5),
        make_stock_count(4, 0),
        make_stock_count(2, -2, store_id="S2"),
    ]
    assert_same_rows(
        run(stock.sku_daily_stock, raw_inventory=counts),
        [
            ("K1", day(1), 1, 5, 0),
            ("K1", day(2), 2, 3, 1),
            ("K1", day(3), 2, 3, 1),
            ("K1", day(4), 2, -2, 2),
        ],
    )


def test_data_quality_report_counts_failures_per_check(run):
    dates = [None, "03/04/2026", "05/05/2026", "soon", "13/04/2026"]
    report_df = run(
        quality.data_quality_report,
        raw_orders=[
            *(order(order_date=text) for text in dates),
            order(quantity_ordered="-1"),
        ],
        raw_deliveries=[
            make_shifted_delivery("DEL-201"),
            make_shifted_delivery("DEL-200"),
            delivery(delivery_status=None),
        ],
        raw_inventory=[
            count(quantity_on_hand=text) for text in ("wala", "WALA", "N/A", None)
        ],
        raw_products=[product(unit_cost="₱5"), product()],
    )
    assert_same_rows(
        report_df,
        [
            ("order_date_missing", day(5), 6, 1),
            ("order_date_ambiguous", day(5), 6, 2),
            ("order_date_unreadable", day(5), 6, 1),
            ("quantity_negative", day(5), 6, 1),
            ("delivery_realigned", day(5), 3, 1),
            ("delivery_dropped", day(5), 3, 1),
            ("delivery_status_missing", day(5), 3, 2),
            ("stock_wala", day(5), 4, 1),
            ("stock_unknown", day(5), 4, 2),
            ("cost_decorated", day(5), 2, 1),
            ("shelf_life_missing", day(5), 2, 0),
        ],
    )


def test_misspelled_and_null_keys_are_reported_as_orphans(run):
    orphans_df = run(
        quality.orphan_key_report,
        raw_orders=[order(), order(store_id="s1 "), order(store_id="s1 ")],
        raw_deliveries=[delivery(), delivery(order_id=None)],
        raw_inventory=[count(), count(sku_id="k2")],
        raw_products=[product(), product("K2"), product(" K2")],
        raw_stores=[store()],
    )
    assert_same_rows(
        orphans_df,
        [
            ("deliveries_orders", None, None, None, 1),
            ("orders_stores", None, "s1 ", None, 2),
            ("inventory_products", None, None, "k2", 1),
            ("orders_inventory", None, "s1 ", "K1", 2),
        ],
    )
    # "k2" is omitted because it is an ambiguous match for two products.
    assert_same_rows(
        run(quality.misspelled_key_report), [("orders_stores", "s1 ", "S1", 2)]
    )


def test_duplicate_key_report_distinguishes_exact_duplicates_from_conflicts(run):
    orders = [
        order("O1"),
        order("O1", on=9),
        order("O2"),
        order("O2", sku_id=None, status="x"),
    ]
    assert_same_rows(
        run(
            quality.duplicate_key_report,
            raw_orders=[*orders, order("O3"), *[order(None)] * 2],
        ),
        [
            ("orders", "O1", 2, 1, [], day(5), day(9)),
            ("orders", "O2", 2, 2, ["sku_id", "status"], day(5), day(5)),
        ],
    )


def test_column_profile_treats_empty_string_as_non_null(run):
    stores = [store(city=city, region=None) for city in ("Peña", "Peña", "", "", None)]
    profile_df = run(quality.column_profile, raw_stores=stores)
    assert profile_df.count() == 34
    assert_same_rows(
        profile_df.filter("column_name IN ('city', 'region', 'format', 'uom')"),
        [
            ("stores", "city", 5, 1, 2, "", 2, 4, False),
            ("stores", "region", 5, 5, 0, None, 0, None, True),
            ("stores", "format", 5, 0, 1, "Kiosk", 5, 5, True),
            ("products", "uom", 0, 0, 0, None, 0, None, True),
        ],
    )


def test_pattern_profile_groups_values_by_character_pattern(run):
    ingest_day_by_value = {"07-Nov-2025": 3, "01-jan-2020": 4, "año 1": 5, None: 6}
    stores = [
        store(opened_date=text, on=ingest_day)
        for text, ingest_day in ingest_day_by_value.items()
    ]
    assert_same_rows(
        run(quality.value_pattern_profile, raw_stores=stores),
        [
            ("stores", "opened_date", "99-AAA-9999", 2, "01-jan-2020", day(3)),
            ("stores", "opened_date", "AñA 9", 1, "año 1", day(5)),
            ("stores", "opened_date", None, 1, None, day(6)),
        ],
    )


def test_missing_status_report_attributes_deliveries_to_supplier(run):
    deliveries = [
        delivery("DEL-1"),
        delivery("DEL-2", delivery_status=None),
        make_shifted_delivery("DEL-201"),
    ]
    deliveries += [
        delivery("DEL-3", carrier="Sound"),
        make_delivery(4, "unknown", 7, delivery_status=None),
    ]
    assert_same_rows(
        run(
            quality.missing_status_report,
            raw_orders=[order()],
            raw_deliveries=deliveries,
        ),
        [("V1", "Swift", 3, 2, 1, 2 / 3), (None, "Swift", 1, 1, 0, 1.0)],
    )


def test_reconciliation_reports_each_order_delivery_mismatch(run):
    orders = [order("sound"), order("lost"), order("open", status="In Transit")]
    orders += [
        order("void", status="Cancelled"),
        order("reversal", quantity_ordered="-1"),
    ]
    deliveries = [make_delivery(1, "sound", 5), make_delivery(2, "open", None)]
    deliveries += [make_delivery(3, "void", 4), make_delivery(4, "void", 7)]
    assert_same_rows(
        run(
            quality.order_delivery_reconciliation,
            raw_orders=orders,
            raw_deliveries=deliveries,
        ),
        [
            ("lost", "NO_DELIVERY", "S1", "V1", 0),
            ("open", "NOT_CLOSED", "S1", "V1", 1),
            ("void", "CANCELLED_BUT_DELIVERED", "S1", "V1", 2),
            ("void", "DELIVERED_BEFORE_ORDER", "S1", "V1", 2),
        ],
    )


def test_malformed_line_is_reported_with_first_matching_reason(run):
    path = "deliveries/2026/01/05/a.csv"
    header_line = header(DELIVERIES)
    data_lines = ["", 'a"b', header_line, ",,,,,", '"a,b",c', "a,b,c,d,e"]
    lines = make_archived_lines(
        path, f"\N{BYTE ORDER MARK}{header_line}", *data_lines
    ) + make_archived_lines("stray.csv", "x")
    assert_same_rows(
        run(quality.csv_malformed_lines, landing_lines=lines),
        [
            (path, 2, "EMPTY", None, ""),
            (path, 3, "BAD_QUOTING", None, 'a"b'),
            (path, 4, "REPEATED_HEADER", None, header_line),
            (path, 5, "TOO_MANY_FIELDS", 6, ",,,,,"),
            (path, 6, "TOO_FEW_FIELDS", 2, '"a,b",c'),
            ("stray.csv", 1, "BAD_PATH", None, "x"),
        ],
    )


def test_store_version_is_valid_until_next_opened_date(run):
    stores = [
        store(opened_date="2020-9-1"),
        store(opened_date="2020-09-01", city="Bay", on=6),
    ]
    stores += [store(opened_date="2020-10-1"), store(opened_date="soon"), store(None)]
    history_df = run(marts.store_history_dimension, raw_stores=stores)
    assert_same_rows(
        history_df.select("store_id", "valid_from", "valid_to", "is_current", "city"),
        [
            ("S1", date(2020, 9, 1), date(2020, 10, 1), False, "Bay"),
            ("S1", date(2020, 10, 1), None, True, "Alba"),
        ],
    )


def test_supplier_dimension_combines_orders_and_current_store_records(run):
    orders = [
        order("O1"),
        order("O1", on=2),
        order("O2", sku_id="K2"),
        order(None, sku_id=None),
    ]
    stores = [
        store(primary_supplier="V2"),
        store(primary_supplier="old", opened_date="1999-1-1"),
    ]
    assert_same_rows(
        run(marts.supplier_dimension, raw_orders=orders, raw_stores=stores),
        [("V1", 2, 1, 2, 0, day(2), day(5)), ("V2", 0, 0, 0, 1, None, None)],
    )


def test_fulfilment_mart_retains_unmatched_orders(run):
    mart_df = run(
        marts.order_fulfilment_mart,
        raw_orders=[
            order("O1"),
            order("O2", store_id=None, sku_id="k1", quantity_ordered="-2"),
        ],
        raw_deliveries=[
            make_delivery(1, "O1", 4),
            make_delivery(2, "O1", 9, delivery_status="Late"),
        ],
        raw_products=[product()],
        raw_stores=[store(), store(None)],
    )
    assert_same_rows(
        mart_df.drop("store_id", "sku_id", "supplier_id", "order_date", "status"),
        [
            ("O1", "North", "Kiosk", "Grain", 25.0, 2, 1, day(4), day(9), -1),
            ("O2", None, None, None, -5.0, 0, 0, None, None, None),
        ],
    )
