"""Tests for merging late-arriving files into existing tables."""

from __future__ import annotations

import pytest

from shelfline.feeds import DELIVERIES, FEEDS, INVENTORY, ORDERS, PRODUCTS, STORES
from shelfline.plans import fill_rate, late_data, marts
from tests.comparing import assert_same_rows, values
from tests.rows import (
    add_rows,
    count,
    day,
    delivery,
    make_landed_file,
    night_after,
    order,
    product,
    store,
)


def list_partition_files(table, partition_day: int) -> set[str]:
    return {
        file for file in table.read().inputFiles() if f"={day(partition_day)}/" in file
    }


def test_refresh_updates_only_partitions_with_new_files(spark, warehouse, tmp_path):
    source = add_rows(tmp_path, raw_orders=[order("O1", on=1), order("O2", on=2)])
    late_data.late_partition_refresh(spark, source, warehouse)
    table = warehouse.table("refined", "orders")
    original_files = list_partition_files(table, 1)

    late_lines = make_landed_file(ORDERS, 2, order("O2")) + make_landed_file(
        DELIVERIES, 3, delivery()
    )
    add_rows(tmp_path, landing_lines=late_lines)
    assert_same_rows(
        late_data.late_partition_refresh(spark, source, warehouse),
        [
            ("orders", day(1), 1, 1, "UNTOUCHED"),
            ("orders", day(2), 1, 2, "EXTENDED"),
            ("deliveries", day(3), 0, 1, "CREATED"),
        ],
    )
    assert original_files and list_partition_files(table, 1) == original_files

    rerun_df = late_data.late_partition_refresh(spark, source, warehouse)
    assert values(rerun_df, "refresh_action") == ["UNTOUCHED"] * 3


@pytest.fixture
def order_changes(tmp_path) -> str:
    existing_rows = [
        order("kept", on=1),
        order("moved", on=2),
        order("stale", on=4),
        order("same", on=3),
    ]
    updates = [
        order("moved", status=None),
        order("stale", status="Pending"),
        order("same"),
    ]
    late_lines = make_landed_file(ORDERS, 3, *updates, order("new"), order(None))
    return add_rows(tmp_path, raw_orders=existing_rows, landing_lines=late_lines)


def test_orders_upsert_merges_only_newer_rows_and_rewrites_only_affected_partitions(
    spark, warehouse, order_changes
):
    marts.order_fact(spark, order_changes, warehouse)
    table = warehouse.table("marts", "order_fact")
    original_files = list_partition_files(table, 1) | list_partition_files(table, 4)

    merged_df = late_data.orders_upsert(spark, order_changes, warehouse)
    assert_same_rows(
        merged_df.select("order_id", "status", "ingest_date", "merge_action"),
        [
            ("kept", "Delivered", day(1), "UNCHANGED"),
            ("moved", None, day(3), "UPDATED"),
            ("stale", "Delivered", day(4), "UNCHANGED"),
            ("same", "Delivered", day(3), "UNCHANGED"),
            ("new", "Delivered", day(3), "INSERTED"),
        ],
    )
    assert (
        original_files
        and list_partition_files(table, 1) | list_partition_files(table, 4)
        == original_files
    )
    assert spark.table(table.name).count() == 5

    version = table.version()
    rerun_df = late_data.orders_upsert(spark, order_changes, warehouse)
    assert values(rerun_df, "merge_action") == ["UNCHANGED"] * 5
    assert table.version() == version


def test_interrupted_merge_leaves_table_unchanged(
    spark, warehouse, order_changes, stopped_before
):
    original_df = marts.order_fact(spark, order_changes, warehouse)
    with stopped_before("marts.order_fact"):
        late_data.orders_upsert(spark, order_changes, warehouse)
    assert_same_rows(
        spark.table(f"{warehouse.name}_marts.order_fact").select(original_df.columns),
        original_df,
    )


def test_stores_upsert_resolves_conflicts_by_opened_date_not_arrival_time(
    spark, warehouse, tmp_path
):
    updates = [
        store("S1", opened_date="2019-1-1", city="earlier"),
        store("S2", opened_date=None, city="undated"),
        store(None, opened_date="2021-1-1", city="later"),
        store("S3"),
    ]
    source = add_rows(
        tmp_path,
        raw_stores=[store("S1"), store("S2"), store(None)],
        landing_lines=make_landed_file(STORES, 9, *updates),
    )
    merged_df = late_data.stores_upsert(spark, source, warehouse)
    assert_same_rows(
        merged_df.select("store_id", "city", "merge_action"),
        [
            ("S1", "Alba", "UNCHANGED"),
            ("S2", "Alba", "UNCHANGED"),
            (None, "later", "UPDATED"),
            ("S3", "Alba", "INSERTED"),
        ],
    )
    rerun_df = late_data.stores_upsert(spark, source, warehouse)
    assert values(rerun_df, "merge_action") == ["UNCHANGED"] * 4


def test_deliveries_upsert_moves_row_to_corrected_date_partition(
    spark, warehouse, tmp_path
):
    existing_rows = [
        delivery("DEL-1", actual_delivery_date="2026-01-01"),
        delivery("DEL-2", actual_delivery_date="soon"),
        delivery("DEL-3"),
        delivery("DEL-4", actual_delivery_date="2026-01-01", on=9),
    ]
    shifted_row = dict(
        zip(DELIVERIES.columns, [None, "DEL-2", "O1", "2026-01-02", "Swift"])
    )
    updates = [
        shifted_row,
        delivery("DEL-3", actual_delivery_date=None),
        delivery("DEL-4"),
    ]
    late_lines = make_landed_file(DELIVERIES, 6, *updates, delivery("MANUAL"))
    source = add_rows(tmp_path, raw_deliveries=existing_rows, landing_lines=late_lines)
    table = late_data.update_versioned_table(source, warehouse, DELIVERIES)
    original_files = list_partition_files(table, 1)

    merged_df = late_data.deliveries_upsert(spark, source, warehouse)
    assert_same_rows(
        merged_df.select(
            "delivery_id", "actual_delivery_date", "was_shifted", "merge_action"
        ),
        [
            ("DEL-1", day(1), False, "UNCHANGED"),
            ("DEL-2", day(2), True, "UPDATED"),
            ("DEL-3", None, False, "UPDATED"),
            ("DEL-4", day(1), False, "UNCHANGED"),
            ("MANUAL", day(7), False, "INSERTED"),
        ],
    )
    assert original_files and list_partition_files(table, 1) == original_files


def test_inventory_upsert_links_late_snapshot_between_adjacent_snapshots(
    spark, warehouse, tmp_path
):
    def make_snapshot(snapshot_day: int, units: int = 50, hour: str = "08") -> dict:
        updated_at = f"{day(snapshot_day)} {hour}:00:00"
        return count(
            snapshot_date=str(day(snapshot_day)),
            quantity_on_hand=str(units),
            last_updated=updated_at,
        )

    updates = [
        make_snapshot(1, 7, hour="07"),
        make_snapshot(3),
        make_snapshot(4, 8, hour="09"),
    ]
    source = add_rows(
        tmp_path,
        raw_inventory=[
            make_snapshot(1),
            make_snapshot(2),
            make_snapshot(4),
            make_snapshot(5),
        ],
        landing_lines=make_landed_file(
            INVENTORY, 9, *updates, make_snapshot(5), make_snapshot(6)
        ),
    )
    table = late_data.update_versioned_table(source, warehouse, INVENTORY)
    original_files = list_partition_files(table, 1)

    merged_df = late_data.inventory_upsert(spark, source, warehouse)
    assert_same_rows(
        merged_df.select(
            "snapshot_date", "quantity_on_hand", "next_snapshot_date", "merge_action"
        ),
        [
            (day(1), 50, day(2), "UNCHANGED"),
            (day(2), 50, day(3), "RELINKED"),
            (day(3), 50, day(4), "INSERTED"),
            (day(4), 8, day(5), "UPDATED"),
            (day(5), 50, day(6), "RELINKED"),
            (day(6), 50, None, "INSERTED"),
        ],
    )
    assert original_files and list_partition_files(table, 1) == original_files


def landing(batch_day: int) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build one nightly batch for all feeds, as both raw rows and archived file lines."""
    partition_day = batch_day % 3
    arrival = {"on": partition_day, "arrived_at": night_after(batch_day)}
    rows = {
        ORDERS: [
            order(key, quantity_ordered=str(batch_day), **arrival)
            for key in ("O", f"O{batch_day}")
        ],
        DELIVERIES: [
            delivery(f"DEL-{n}", carrier=f"C{batch_day}", **arrival)
            for n in (1, batch_day)
        ],
        INVENTORY: [count(snapshot_date=str(day(batch_day * 3 % 7)), **arrival)],
        PRODUCTS: [product(shelf_life_days=str(batch_day % 2), **arrival)],
        STORES: [
            store(key, city=f"C{batch_day}", **arrival)
            for key in ("S", f"S{batch_day}")
        ],
    }
    files = (
        make_landed_file(feed, partition_day, *rows[feed], on=batch_day)
        for feed in FEEDS
    )
    return {f"raw_{feed.name}": rows[feed] for feed in FEEDS}, sum(files, [])
