"""Test the reports on cases whose expected results can be calculated by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_format, to_date

from shelfline.feeds import ORDERS, PRODUCTS
from shelfline.functions.parsing import iso_date
from shelfline.operators.quality import suggest_date_resolutions
from shelfline.plans import (
    loads,
    marts,
    purchasing,
    quality,
    stock,
)
from shelfline.sources.inputs import read_raw
from tests.comparing import assert_same_rows, values
from tests.rows import (
    add_rows,
    count,
    make_archived_lines,
    day,
    delivery,
    order,
    product,
    make_receipt,
    store,
)


def counts(*quantities: int, every: int = 1, **overrides: str | None) -> list[dict]:
    """Build inventory snapshots for one store-SKU pair, `every` days apart from January 1."""
    return [
        count(
            snapshot_date=str(day(1 + every * i)),
            quantity_on_hand=str(quantity),
            **overrides,
        )
        for i, quantity in enumerate(quantities)
    ]


def test_deliveries_corrected_from_placeholder_id_count_once_per_store(spark, tmp_path):
    # Each delivery is first reported as late under the placeholder order ID, then as on time
    # under its real order ID.
    num_stores = 20_000
    orders, deliveries = [], []
    for n in range(num_stores):
        for order_id, status in [("N/A", "Late"), (f"O{n}", "On Time")]:
            orders.append(order(order_id, store_id=f"S{n}"))
            deliveries.append(
                delivery(f"DEL-1-{n}", order_id=order_id, delivery_status=status)
            )
    source = add_rows(
        tmp_path, raw_orders=orders, raw_deliveries=deliveries, raw_stores=[store()]
    )
    assert values(marts.store_scorecard(spark, source), "on_time_rate") == [
        1 / num_stores
    ]


@pytest.fixture(scope="module")
def verdict_cases(tmp_path_factory) -> str:
    """Write source data with one store per test case.

    Each store with a snapshot holds 50 units of a product with a ten-day shelf life.
    """
    quantities_by_case = {
        "low": ["10"],
        "boundary": ["5"],
        "reversed": ["-4"],
        "unknown": [None],
        "thrice": ["15", "15", "-4"],
    }
    reorder_levels = {"boundary": "50", "unknown": None}
    snapshots = [
        count(store_id=case, reorder_level=reorder_levels.get(case, "20"))
        for case in quantities_by_case
    ]
    return add_rows(
        tmp_path_factory.mktemp("verdicts"),
        raw_products=[product(), product("K2", shelf_life_days=None)],
        raw_orders=[
            order(f"{case}{i}", store_id=case, quantity_ordered=quantity)
            for case, quantities in (quantities_by_case | {"uncounted": ["1"]}).items()
            for i, quantity in enumerate(quantities)
        ]
        + [order(sku_id="K2")],
        raw_inventory=[*snapshots, count(sku_id="K2")],
    )


@pytest.mark.parametrize(
    ("exclude_reversals", "days"), [(False, 50 / 10), (True, 50 / 15)]
)
def test_deduplicated_metrics_count_inventory_once(
    spark, verdict_cases, exclude_reversals, days
):
    metrics_df = stock.store_sku_metrics_dedup(spark, verdict_cases, exclude_reversals)
    actual_df = metrics_df.filter("store_id = 'thrice'").select(
        "days_of_inventory", "spoilage_risk"
    )
    assert_same_rows(actual_df, [(days, "LOW RISK")])


def test_current_metrics_flag_store_sku_without_snapshot_as_invalid(
    spark, verdict_cases
):
    metrics_df = stock.store_sku_metrics_current(spark, verdict_cases)
    assert values(metrics_df.filter("spoilage_risk = 'INVALID DATA'"), "store_id") == [
        "uncounted"
    ]


def test_stockout_ends_only_when_quantity_on_hand_is_positive(spark, tmp_path):
    source = add_rows(tmp_path, raw_inventory=counts(0, -2, 5, 0))
    assert_same_rows(
        stock.stockout_episodes(spark, source).drop("store_id", "sku_id"),
        [(day(1), day(2), 2, day(3), 2), (day(4), day(4), 1, None, None)],
    )


def test_reversal_matches_latest_prior_order_with_sufficient_quantity(spark, tmp_path):
    purchases = {
        "A": (1, 9),
        "B": (2, 9),
        "C": (2, 7),
        "D": (2, 1),
        "E": (3, 1),
        "F": (5, 99),
    }
    reversals = {"R1": (4, -5), "R2": (4, -8), "R3": (4, -10)}
    orders = [
        order(order_id, order_date=str(day(order_day)), quantity_ordered=str(quantity))
        for order_id, (order_day, quantity) in (purchases | reversals).items()
    ]
    assert_same_rows(
        purchasing.reversal_matching(spark, add_rows(tmp_path, raw_orders=orders)),
        [("R1", 5, "C", 7, 2), ("R2", 8, "B", 9, 2), ("R3", 10, None, None, None)],
    )


def test_reorder_level_must_cover_review_period_and_lead_time(spark, tmp_path):
    source = add_rows(
        tmp_path,
        raw_inventory=counts(50, 40, 32, every=7, reorder_level="17"),
        raw_orders=[order("O1"), order("O2", status="Returned")],
        raw_deliveries=[delivery("DEL-1"), delivery("DEL-2", order_id="O2")],
    )
    consumption_df = stock.stock_consumption(spark, source).select(
        "received", "daily_use", "days_of_cover"
    )
    assert_same_rows(consumption_df, [(10, 2.0, 16.0)])
    reorder_levels_df = stock.reorder_level_review(spark, source)
    assert_same_rows(
        reorder_levels_df, [("S1", "K1", 2.0, 7.0 + 2.0, 18.0, 17, "TOO_LOW")]
    )


def test_every_store_sku_with_a_snapshot_has_a_consumption_status(spark, tmp_path):
    on_hand = {"once": [5], "gain": [5, 9], "idle": [5, 5], "sold out": [5, -2]}
    on_hand |= {"partial": [12, 5], "receipted": [8, 5]}
    source = add_rows(
        tmp_path,
        raw_inventory=[
            row
            for case in on_hand
            for row in counts(*on_hand[case], every=7, store_id=case)
        ],
        raw_orders=[
            order("O1", store_id="partial", status="Partial"),
            order("O2", store_id="receipted", status="Partial"),
        ],
        raw_deliveries=[delivery("DEL-1"), delivery("DEL-2", order_id="O2")],
        delivery_receipts=[make_receipt(1, "DEL-2", 4)],
    )
    columns = [
        "store_id",
        "unmeasured_partials",
        "use_state",
        "daily_use",
        "days_of_cover",
    ]
    assert_same_rows(
        stock.stock_consumption(spark, source).select(columns),
        [
            ("once", 0, "COUNTED_ONCE", None, None),
            ("gain", 0, "UNEXPLAINED_GAIN", None, None),
            ("idle", 0, "NO_USE", 0.0, None),
            ("sold out", 0, "MEASURED", 1.0, 0.0),
            ("partial", 1, "LOWER_BOUND", 1.0, 5.0),
            ("receipted", 0, "MEASURED", 1.0, 5.0),
        ],
    )
    verdicts_df = stock.reorder_level_review(spark, source).select(
        "store_id", "verdict"
    )
    assert dict(verdicts_df.collect()) == {
        "once": "COUNTED_ONCE",
        "gain": "UNEXPLAINED_GAIN",
        "idle": "NO_USE",
        "sold out": "NO_LEAD_TIME",
        "partial": "LOWER_BOUND",
        "receipted": "TOO_HIGH",
    }


@pytest.mark.parametrize(
    ("job", "table", "is_alert"),
    [
        (
            loads.load_completeness,
            "load_completeness_alerts",
            "load_state IN ('MISSING', 'LATE')",
        ),
        (loads.load_volume_alerts, "load_volume_alerts", "is_incomplete"),
        (loads.reporting_outage_alerts, "reporting_outage_alerts", "severity <> 'OK'"),
    ],
)
def test_only_loads_that_fail_checks_raise_alerts(
    spark, warehouse, sample_dir, job, table, is_alert
):
    report_df = job(spark, sample_dir, warehouse)
    alerts_df = warehouse.table("monitoring", table).read()
    assert 0 < alerts_df.count() < report_df.count()
    assert_same_rows(alerts_df, report_df.filter(is_alert))


def test_schema_drift_repair_maps_columns_by_name(spark, tmp_path):
    drifted_header = "SKU_ID,title,unit_cost,shelf_life_days,uom"
    lines = make_archived_lines(
        "products/2026/01/05/a.csv", drifted_header, "K1,Rice,40,10,unit"
    )
    source = add_rows(tmp_path, landing_lines=lines)
    (repaired,) = quality.drifted_file_repair(spark, source).collect()
    assert repaired.field_values == ["K1", "Rice", None, "40", "10", "unit"]
    assert repaired.misread_columns == list(PRODUCTS.columns[2:])


@pytest.mark.parametrize("column", ["order_date", "expected_delivery_date"])
def test_suggestions_resolve_ambiguous_dates_to_original_values(
    spark, larger_sample_dir, column
):
    orders_df = read_raw(spark, larger_sample_dir, ORDERS)
    ambiguous_df = orders_df.withColumn(
        column, date_format(iso_date(col(column)), "d/M/yyyy")
    )
    suggestions_df = suggest_date_resolutions(ambiguous_df).filter(
        col("column_name") == column
    )
    is_correct = col("suggested_date").eqNullSafe(to_date("raw_value", "d/M/yyyy"))

    total_count, correct_count = suggestions_df.agg(
        F.count("*"), count_if(is_correct)
    ).first()
    assert total_count > 1000 and correct_count / total_count > 0.98
