"""Tests for table storage and reader isolation during writes."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from shelfline import Warehouse, session
from shelfline.plans import marts
from shelfline.session import create_local_dataframe
from shelfline.sources import keyed
from shelfline.sources.table import PATCH, UNPARTITIONED, Layout
from tests.comparing import assert_same_rows, values
from tests.rows import day

DAILY_LAYOUT = Layout("day")
OLD_ROWS = [("a", day(1)), ("b", day(2)), ("c", None)]
NEW_ROWS = [("d", day(2)), ("e", day(3))]

parametrize_layouts = pytest.mark.parametrize(
    "layout", [UNPARTITIONED, DAILY_LAYOUT], ids=["flat", "by_day"]
)


@pytest.fixture
def frame(spark):
    return lambda rows: create_local_dataframe(spark, rows, "id string, day date")


def assert_table_rows(table, rows):
    """Assert that the table returns the expected rows when read by path and by catalog name."""
    assert_same_rows(table.read(), rows)
    assert_same_rows(table.spark.table(table.name), rows)


@parametrize_layouts
def test_replace_preserves_snapshot_for_existing_readers(warehouse, frame, layout):
    table = warehouse.table("marts", "things", layout).replace(frame(OLD_ROWS))
    assert_table_rows(table, OLD_ROWS)
    snapshot_df = table.read()

    assert_table_rows(table.replace(frame(NEW_ROWS)), NEW_ROWS)
    assert_table_rows(table.replace(frame([])), [])
    assert_same_rows(snapshot_df, OLD_ROWS)
    assert len(table.superseded()) == 2


@parametrize_layouts
def test_failed_write_leaves_table_unchanged(spark, warehouse, frame, layout):
    table = warehouse.table("marts", "things", layout).replace(frame(OLD_ROWS))
    failing_id = when(col("id") == 99, raise_error("task lost")).otherwise("x")
    failing_df = spark.range(100).select(
        failing_id.alias("id"), lit(day(1)).alias("day")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="task lost"):
            write(failing_df)
    table.stage(frame(NEW_ROWS))
    assert_table_rows(table, OLD_ROWS)
    assert table.superseded() and all(
        "/_staged-" in folder for folder in table.superseded()
    )


@parametrize_layouts
def test_tagged_append_is_idempotent(warehouse, frame, layout):
    table = warehouse.table("marts", "things", layout)
    for rows, tag in [
        (OLD_ROWS, "first"),
        (NEW_ROWS, "second"),
        (NEW_ROWS, "second"),
        (OLD_ROWS, "first"),
    ]:
        table.append(frame(rows), tag)

    assert_table_rows(table, OLD_ROWS + NEW_ROWS)
    assert table.version() == "second"
    assert_same_rows(table.read(before="second"), OLD_ROWS)
    assert_same_rows(table.read(after="first"), NEW_ROWS)
    assert_same_rows(table.read(after="second"), [])


def test_partition_overwrite_can_clear_a_partition_and_preserves_others(
    warehouse, frame
):
    table = warehouse.table("marts", "things", DAILY_LAYOUT).replace(frame(OLD_ROWS))
    table.publish(table.stage_dates(frame(NEW_ROWS), map(day, [1, 2, 3])), PATCH)
    assert_table_rows(table, [("c", None), *NEW_ROWS])
    assert_table_rows(
        table.publish(table.stage_dates(frame([]), [None]), PATCH), NEW_ROWS
    )


@parametrize_layouts
def test_replace_is_atomic_for_catalog_readers(
    spark, warehouse, frame, layout, monkeypatch
):
    table = (
        warehouse.table("marts", "things", layout)
        .replace(frame([]))
        .replace(frame(OLD_ROWS))
    )
    original_sql, observed_counts = spark.sql, set()

    def execute_and_record_count(statement):
        result = original_sql(statement)
        observed_counts.add(spark.table(table.name).count())
        return result

    monkeypatch.setattr(spark, "sql", execute_and_record_count)
    table.replace(frame(NEW_ROWS))
    assert observed_counts == {len(OLD_ROWS), len(NEW_ROWS)}


def test_keyed_table_upsert_writes_only_changed_rows_until_compaction(
    warehouse, frame, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_WRITES", 3)
    table = keyed.KeyedTable(warehouse, "marts", "things", ["id"]).create(
        frame([]).schema
    )
    table.replace(frame(OLD_ROWS))
    for step, expected_rows_written in enumerate([1, 1, 3, 1], 10):
        for _ in range(2):
            table.upsert(frame([("a", day(step))]), f"step{step}")
        assert table.log.read(only=f"step{step}").count() == expected_rows_written
        assert_same_rows(table.read(), [("a", day(step)), *OLD_ROWS[1:]])
        assert_same_rows(warehouse.view("marts", "things"), table.read())


def test_schema_change_is_allowed_on_replace_and_rejected_on_append(
    spark, warehouse, frame
):
    table = warehouse.table("marts", "things").replace(frame(OLD_ROWS))
    with pytest.raises(ValueError, match="has the columns"):
        table.append(spark.range(1))
    assert_table_rows(table.replace(spark.range(1)), [(0,)])


def test_replace_does_not_drop_table_created_outside_warehouse(spark, warehouse, frame):
    table = warehouse.table("marts", "things")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="is taken"):
        table.replace(frame(OLD_ROWS))
    assert spark.table(table.name).count() == 3


def test_attach_registers_existing_tables_under_another_warehouse_name(
    spark, tmp_path, frame
):
    root = str(tmp_path / "Ana's warehouse")
    Warehouse(spark, root, "first").save(
        "marts", "things", frame(OLD_ROWS), DAILY_LAYOUT
    )
    Warehouse(spark, root, "second").attach()
    assert_same_rows(spark.table("second_marts.things"), OLD_ROWS)


@pytest.mark.parametrize(
    ("job", "table", "date_column"),
    [
        (marts.order_fact, "marts.order_fact", "ingest_date"),
        (marts.inventory_fact, "marts.inventory_fact", "snapshot_date"),
    ],
)
def test_facts_are_partitioned_by_date_and_sorted_by_store_and_sku(
    spark, warehouse, awkward_dir, job, table, date_column
):
    job(spark, awkward_dir, warehouse)
    fact_df = spark.table(f"{warehouse.name}_{table}")
    partition_date = fact_df.first()[date_column]
    partition_df = fact_df.filter(col(date_column) == partition_date)
    files = values(partition_df.select(input_file_name().alias("file")), "file")

    assert files and all(f"/{date_column}={partition_date}/" in file for file in files)
    for file in fact_df.inputFiles():
        rows = (
            pq.ParquetFile(urlsplit(file).path).read(["store_id", "sku_id"]).to_pylist()
        )
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files = session.materialize(spark.range(5)).inputFiles()
    assert all(
        Path(urlsplit(file).path).is_relative_to(checkpoint_dir) for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.make_scratch_path(spark, "rows")
