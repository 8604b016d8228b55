"""Tests for streaming jobs, including restarts between incremental runs."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from shelfline.feeds import ORDERS
from shelfline.plans import raw_layer, streams
from shelfline.sources import inputs
from shelfline.sources.storage import Storage
from shelfline.streaming import runner
from tests import awkward
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.rows import (
    add_rows,
    count,
    day,
    delivery,
    make_landed_file,
    night_after,
    order,
)

RAW_TABLES = {
    name: rows for name, rows in awkward.tables().items() if name.startswith("raw_")
}


def get_rows_arriving_between(start_day: int, end_day: int) -> dict[str, list[dict]]:
    return {
        name: [
            row
            for row in rows
            if day(start_day) <= row["arrived_at"].date() < day(end_day)
        ]
        for name, rows in RAW_TABLES.items()
    }


def test_stream_skips_rows_superseded_by_reload(spark, warehouse, tmp_path):
    source = add_rows(tmp_path, landing_lines=make_landed_file(ORDERS, 5, order()))
    for _ in range(2):
        raw_layer.raw_layer_load(spark, source, warehouse)
    windows_df = streams.stream_quality_monitor(spark, warehouse, warehouse)
    assert values(windows_df, "row_count") == [1] * 7


def test_stream_reads_ingest_date_from_partition_directories(
    spark, awkward_dir, tmp_path
):
    orders_df = inputs.read_raw(spark, awkward_dir, ORDERS)
    orders_df.write.partitionBy("ingest_date").parquet(
        str(tmp_path / "raw_orders.parquet")
    )
    fill_rates_df = streams.stream_store_fill_rate(spark, str(tmp_path))
    assert_matches_sql(fill_rates_df, "stream_store_fill_rate", awkward_dir)


def test_order_delivery_join_is_bounded_to_two_weeks_in_each_direction(
    spark, warehouse, tmp_path
):
    after_join_window = night_after(29) + timedelta(seconds=1)
    batches = [
        {"raw_deliveries": [delivery("DEL-1", on=0), delivery("DEL-2", on=1)]},
        {"raw_orders": [order(on=15)]},
        {
            "raw_deliveries": [
                delivery("DEL-3", on=29),
                delivery("DEL-4", arrived_at=after_join_window),
            ]
        },
    ]
    for batch in batches:
        matches_df = streams.stream_order_delivery_match(
            spark, add_rows(tmp_path, **batch), warehouse
        )
    assert_same_rows(
        matches_df.select("delivery_id", "matched_at"),
        [("DEL-2", night_after(15)), ("DEL-3", night_after(29))],
    )


def test_missing_delivery_alert_fires_after_both_feeds_advance(
    spark, warehouse, tmp_path
):
    def ingest_and_get_alerts(**tables: list[dict]) -> list[str]:
        source = add_rows(tmp_path, **tables)
        return values(
            streams.stream_missing_delivery_alerts(spark, source, warehouse), "order_id"
        )

    orders = [order("O1", on=1), order("O2", on=1), order("O3", on=9, status="Pending")]
    assert ingest_and_get_alerts(raw_orders=orders) == []
    assert ingest_and_get_alerts(raw_deliveries=[delivery(order_id="O1", on=4)]) == []
    assert ingest_and_get_alerts(raw_deliveries=[delivery("MANUAL", on=5)]) == ["O2"]
    assert ingest_and_get_alerts(raw_deliveries=[delivery(order_id="O2", on=6)]) == [
        "O2"
    ]
    assert warehouse.view("monitoring", "late_order_records").collect() == []

    assert ingest_and_get_alerts(raw_deliveries=[delivery(order_id="O2", on=2)]) == [
        "O2"
    ]
    assert_same_rows(
        warehouse.view("monitoring", "late_order_records"), [("O2", night_after(2))]
    )


def test_reorder_alert_repeats_only_after_stock_recovers(spark, tmp_path):
    snapshots = [(1, 5), (2, 4), (0, 99), (4, 99), (3, 1), (6, 20)]
    rows = [
        count(
            on=arrival_day,
            snapshot_date=str(day(snapshot_day)),
            quantity_on_hand=str(units),
        )
        for arrival_day, (snapshot_day, units) in enumerate(snapshots, 1)
    ]
    alerts_df = streams.stream_reorder_alerts(
        spark, add_rows(tmp_path, raw_inventory=rows)
    )
    assert_same_rows(
        alerts_df.select("alerted_at", "quantity_on_hand"),
        [(night_after(1), 5), (night_after(6), 20)],
    )


def test_rows_with_same_arrival_time_are_applied_together_across_runs(
    spark, warehouse, tmp_path
):
    def ingest_and_count_alerts(
        arrival_day: int, snapshot_day: int, units: int, **options
    ) -> tuple[int, int]:
        row = count(
            on=arrival_day,
            snapshot_date=str(day(snapshot_day)),
            quantity_on_hand=str(units),
        )
        source = add_rows(tmp_path, raw_inventory=[row])
        alerts_df = streams.stream_reorder_alerts(spark, source, warehouse, **options)
        return (
            alerts_df.count(),
            warehouse.table("monitoring", "reorder_alerts").read().count(),
        )

    assert ingest_and_count_alerts(5, snapshot_day=1, units=3) == (1, 0)
    assert ingest_and_count_alerts(5, snapshot_day=2, units=99) == (0, 0)
    assert ingest_and_count_alerts(6, snapshot_day=3, units=3, complete=True) == (1, 1)
    assert warehouse.view("monitoring", "late_counts").collect() == []

    assert ingest_and_count_alerts(4, snapshot_day=4, units=99) == (1, 1)
    assert_same_rows(
        warehouse.view("monitoring", "late_counts"), [("S1", "K1", night_after(4))]
    )


def count_state_partitions(warehouse, stream: str) -> int:
    state_dir = warehouse.path("checkpoints", stream, "state", "0")
    return len(Storage(warehouse.spark, state_dir).names(state_dir))


@pytest.mark.parametrize(
    ("job", "stream"),
    [
        (streams.stream_refine_orders, "refined_orders"),
        (streams.stream_missing_delivery_alerts, "missing_deliveries"),
        (streams.stream_inventory_position, "stock_positions"),
    ],
)
def test_state_partition_count_scales_with_backlog(
    spark, warehouse, tmp_path, monkeypatch, job, stream
):
    monkeypatch.setattr(runner, "ROWS_PER_STATE_PARTITION", 2)
    source = add_rows(
        tmp_path,
        raw_orders=[order(f"O{n}") for n in range(22)],
        raw_inventory=[count(store_id=f"S{n}") for n in range(22)],
    )
    assert_matches_sql(job(spark, source, warehouse), job.__name__, source)
    assert count_state_partitions(warehouse, stream) == 11
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
