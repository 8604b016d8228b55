"""Tests for warehouse runs from a landing directory, covering restarts, alerts and the CLI."""

from __future__ import annotations

import pytest

from shelfline import Warehouse, cli
from shelfline.feeds import FEEDS, INVENTORY, ORDERS
from shelfline.plans import marts
from shelfline.plans.runs import run_warehouse, warehouse_full_run
from shelfline.plans.scheduled import (
    run_and_alert,
    read_run_journal,
    scheduled_run_monitoring,
)
from shelfline.sources.inputs import read_load_schedule
from tests.comparing import assert_same_rows, values
from tests.rows import (
    VALID_LINES,
    add_rows,
    count,
    day,
    make_schedule_row,
    header,
    make_landed_file,
    night_after,
    order,
    store,
    write_file,
)

# A synthetic order line with a non-numeric quantity.
UNPARSEABLE_ORDER = VALID_LINES[ORDERS].replace("O1", "O2").replace(",10,", ",ten,")


@pytest.fixture
def landing_dir(tmp_path):
    """Create a landing directory with one valid row per feed."""
    landing_path = tmp_path / "landing"
    for feed in FEEDS:
        write_file(
            landing_path,
            f"{feed.name}/2026/01/05/a.csv",
            header(feed),
            VALID_LINES[feed],
        )
    return landing_path


def test_failed_loads_and_transformations_raise_one_alert_each(
    spark, warehouse, landing_dir, tmp_path
):
    schedule_rows = [
        make_schedule_row("orders", 5),
        make_schedule_row("orders", 6),
        make_schedule_row("orders", 7),
    ]
    schedule_df = read_load_schedule(
        spark, add_rows(tmp_path / "source", load_schedule=schedule_rows)
    )
    write_file(
        landing_dir,
        "orders/2026/01/05/b.csv",
        header(ORDERS),
        UNPARSEABLE_ORDER,
        '"open',
    )
    run_args = (str(landing_dir), warehouse, schedule_df, night_after(6, hour=2))

    assert not run_and_alert(*run_args, strict=True)
    assert run_and_alert(*run_args)
    assert_same_rows(
        read_run_journal(warehouse).select(
            "stage", "attempt_count", "severity", "alert", "subject"
        ),
        [
            ("raw", 1, "WARNING", "LOAD_LATE", "orders/2026-01-05"),
            ("raw", 1, "WARNING", "LOAD_MISSING", "orders/2026-01-06"),
            ("raw", 1, "CRITICAL", "NOTHING_ARRIVED", "2026-01-05"),
            ("raw", 1, "CRITICAL", "NOTHING_ARRIVED", "2026-01-06"),
            ("raw", 1, "WARNING", "LINES_SET_ASIDE", "orders/2026/01/05/b.csv"),
            ("refined", 2, "CRITICAL", "TRANSFORMATION_FAILED", "2026-01-07T02:00:00"),
            ("refined", 2, "WARNING", "VALUES_LOST", "orders/batch0/quantity_ordered"),
            ("reporting", 1, "OK", None, None),
        ],
    )


def test_unreadable_landing_dir_raises_critical_alert(spark, warehouse, tmp_path):
    schedule_df = read_load_schedule(spark, add_rows(tmp_path))
    assert not run_and_alert(
        str(tmp_path / "absent"), warehouse, schedule_df, night_after(5)
    )
    journal_df = read_run_journal(warehouse).select(
        "stage", "outcome", "severity", "alert"
    )
    assert_same_rows(journal_df, [("raw", "FAILED", "CRITICAL", "INGESTION_FAILED")])


def test_each_deadline_triggers_a_run_over_only_files_already_arrived(
    spark, warehouse, tmp_path
):
    source = add_rows(
        tmp_path,
        raw_orders=[order("O1", on=4)],
        raw_stores=[store(on=-6), store(on=1)],
        load_schedule=[
            make_schedule_row("orders", 4),
            make_schedule_row("orders", 5),
            make_schedule_row("stores", -6),
            make_schedule_row("stores", 1),
        ],
        landing_lines=make_landed_file(ORDERS, 6, order("O2"), on=6)
        + make_landed_file(ORDERS, 5, order("O3"), on=8)
        + make_landed_file(ORDERS, 8, order("O4"), on=8),
    )
    journal_df = scheduled_run_monitoring(spark, source, warehouse)
    assert set(values(journal_df, "outcome")) == {"SUCCEEDED"}
    raw_stage_df = journal_df.filter("stage = 'raw'")
    assert_same_rows(
        raw_stage_df.select("run_id", "row_count", "severity", "alert", "subject"),
        [
            (f"{day(6)}T02:00:00", 3, "WARNING", "LOAD_MISSING", "orders/2026-01-05"),
            (f"{day(6)}T02:00:00", 3, "CRITICAL", "NOTHING_ARRIVED", "2026-01-05"),
            (f"{day(7)}T02:00:00", 4, "OK", None, None),
            (f"{day(8)}T02:00:00", 4, "WARNING", "LOAD_MISSING", "orders/2026-01-07"),
            (f"{day(8)}T02:00:00", 4, "CRITICAL", "NOTHING_ARRIVED", "2026-01-07"),
            (f"{day(9)}T02:00:00", 6, "WARNING", "LOAD_LATE", "orders/2026-01-05"),
            (f"{day(9)}T02:00:00", 6, "WARNING", "LOAD_MISSING", "stores/2026-01-08"),
        ],
    )
    # The nightly run with no new files writes no key counts.
    assert len(warehouse.table("monitoring", "raw_load_keys").folders()) == 3


def test_cli_updates_warehouse_and_runs_reports(spark, landing_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "from_command_line")
    cli_args = [
        "--landing",
        str(landing_dir),
        "--warehouse",
        warehouse.root,
        "--name",
        warehouse.name,
    ]

    def run_job(job_name: str):
        assert (
            cli.main(["job", job_name, "--output", str(tmp_path / job_name), *cli_args])
            == 0
        )
        return spark.read.parquet(str(tmp_path / job_name))

    assert cli.main(["run", "--facts", *cli_args]) == 0
    cancelled_line = VALID_LINES[ORDERS].replace("Delivered", "Cancelled")
    write_file(landing_dir, "orders/2026/01/06/a.csv", "renamed", cancelled_line)
    refreshed_df = run_job("late_partition_refresh").filter(
        "refresh_action <> 'UNTOUCHED'"
    )
    assert_same_rows(refreshed_df, [("orders", day(6), 0, 1, "CREATED")])
    assert (
        sorted(values(run_job("csv_header_drift"), "verdict"))
        == ["CHANGED"] + ["MATCH"] * 5
    )

    assert cli.main(["run", "--facts", *cli_args]) == 0
    assert_same_rows(run_job("stream_store_fill_rate"), [("S1", 1, 0, 0.0)])
    fact_table = warehouse.table("marts", "order_fact")
    assert values(fact_table.read(), "status") == ["Cancelled"]
    assert fact_table.version() == warehouse.table("raw", "orders").version()
    assert fact_table.superseded() == []


def test_cli_reports_missing_table_error(warehouse, capsys):
    cli_args = ["--warehouse", warehouse.root, "--name", warehouse.name]
    assert cli.main(["job", "raw_key_check", *cli_args]) == 1
    assert "raw.orders has not been written" in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_jobs == list(cli.find_jobs())


def test_stored_raw_rows_are_refined_without_a_shuffle_and_parsed_once(
    warehouse, landing_dir, written, capsys
):
    run_warehouse(str(landing_dir), warehouse)
    (refined_df,) = (df for path, df in written.items() if "/refined/orders/" in path)
    refined_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert not [line for line in plan_lines if "Exchange" in line]
    assert not [
        line for line in plan_lines if "CollectMetrics" in line and "RLIKE" in line
    ]


def test_backlog_is_repartitioned_only_if_files_have_mixed_dates(
    warehouse, tmp_path, written, capsys
):
    for part in range(6):
        orders = [order(on=part)]
        snapshots = [count(on=ingest_day) for ingest_day in range(6)]
        backlog_dir = add_rows(
            tmp_path / "backlog", raw_orders=orders, raw_inventory=snapshots
        )
    (tmp_path / "landing").mkdir()
    run_warehouse(str(tmp_path / "landing"), warehouse, backlog=backlog_dir)
    for feed, expect_shuffle in ((ORDERS, False), (INVENTORY, True)):
        (raw_df,) = (df for path, df in written.items() if f"/raw/{feed.name}/" in path)
        raw_df.explain()
        assert ("Exchange" in capsys.readouterr().out) == expect_shuffle
        assert len(warehouse.table("raw", feed.name).read().inputFiles()) == 6
