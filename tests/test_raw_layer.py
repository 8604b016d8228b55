"""Tests for loading landed files into the raw layer. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json

import pytest

from shelfline.feeds import DELIVERIES, FEEDS, ORDERS, PRODUCTS
from shelfline.plans import raw_layer
from shelfline.session import materialize
from shelfline.sources import archive, formats
from shelfline.sources.inputs import read_landing_lines
from shelfline.sources.landing import read_lines_to_load, read_landed_files
from shelfline.streaming.file_pickup import ingest_new_files
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.rows import (
    VALID_LINES,
    add_rows,
    make_archived_lines,
    day,
    header,
    make_landed_file,
    order,
    product,
    make_raw_df,
    write_file,
)

LINE_COLUMNS = ["file_path", "line_no", "line_text"]


def test_raw_load_preserves_values_and_is_idempotent(spark, warehouse, tmp_path):
    lines = [
        '007, a ,"x, ""y""","",₱,dropped',
        "short",
        "",
        " ",
        'open,"quote',
        "short",
    ]
    write_file(
        tmp_path, "deliveries/2026/01/05/a.csv", "any header", *lines, ending="\r\n"
    )
    write_file(tmp_path, "deliveries/2026/02/30/a.csv", "any header", "impossible date")
    for _ in range(2):
        raw_layer.load_raw_layer(str(tmp_path), warehouse)

    raw_df = spark.table(f"{warehouse.name}_raw.deliveries")
    assert_same_rows(
        raw_df.select(*DELIVERIES.columns),
        [
            ("007", " a ", 'x, "y"', None, "₱"),
            *(
                (delivery_id, None, None, None, None)
                for delivery_id in ["short", " ", "short"]
            ),
        ],
    )
    assert set(values(raw_df, "ingest_date")) == {day(5)}
    quarantined_df = warehouse.table("quarantine", "lines_set_aside").read()
    assert_same_rows(
        quarantined_df.select("line_no", "line_text"), [(6, 'open,"quote')]
    )
    non_unique_keys_df = (
        warehouse.table("monitoring", "raw_keys").read().filter("NOT is_unique")
    )
    assert_same_rows(
        non_unique_keys_df, [("deliveries", "delivery_id", 4, 3, 0, False)]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" + "x" * (line_no % 300) for line_no in range(1, 601)]
    write_file(tmp_path, "orders/2026/01/05/a.csv", *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)

    lines_df = read_landed_files(session, str(tmp_path))
    assert_same_rows(lines_df.select("line_no", "line_text"), enumerate(lines, 1))


def test_load_numbers_only_header_and_malformed_lines_across_file_splits(
    spark, tmp_path
):
    lines = [f"line {line_no}" + "x" * (line_no % 300) for line_no in range(1, 601)]
    irregular_lines = {1: "header", 2: "header", 77: 'a"b', 300: "header", 600: '"open'}
    lines = [
        irregular_lines.get(line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    write_file(tmp_path, "orders/2026/01/05/a[1].csv", *lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)

    result = read_lines_to_load(
        session, str(tmp_path), [f"{tmp_path}/orders/2026/01/05/a[1].csv"]
    )
    assert_same_rows(result.odd.select("line_no", "line_text"), irregular_lines.items())
    assert sorted(values(result.plain, "line_text")) == sorted(
        set(lines) - set(irregular_lines.values())
    )


def test_large_archived_file_is_restored_in_parts_and_read_as_one_file(spark, tmp_path):
    lines = make_archived_lines(
        "orders/2026/01/05/a b.csv", *(f"line {i}" for i in range(35))
    )
    archived_df = read_landing_lines(
        spark, add_rows(tmp_path / "source", landing_lines=lines)
    )
    landing_dir = tmp_path / "landing"
    archive.land_files(
        spark, archive.stage_files(archived_df, str(landing_dir), lines_per_part=10)
    )

    assert len(list(landing_dir.glob("orders/2026/01/05/*.csv/**/part-*"))) == 4
    restored_df = read_landed_files(spark, str(landing_dir))
    assert_same_rows(
        restored_df.select(*LINE_COLUMNS, "arrived_at"),
        archived_df.select(*LINE_COLUMNS, "arrived_at"),
    )


def test_multipart_export_is_read_as_one_file_with_one_header(spark, tmp_path):
    write_file(tmp_path, "orders/2026/01/05/a.csv/part-0.csv", "header", "first")
    write_file(tmp_path, "orders/2026/01/05/a.csv/part-1.csv", "header")
    write_file(tmp_path, "orders/2026/01/05/a.csv/part-2.csv", "header", "second")
    lines_df = read_landed_files(spark, str(tmp_path)).select(*LINE_COLUMNS)
    expected_lines = enumerate(["header", "first", "second"], 1)
    assert_same_rows(
        lines_df, [("orders/2026/01/05/a.csv", *line) for line in expected_lines]
    )


def test_files_are_ingested_exactly_once_including_late_arrivals(
    warehouse, tmp_path, stopped_before
):
    def ingest() -> list:
        orders_df = ingest_new_files(str(tmp_path), warehouse)[ORDERS].read()
        return sorted(values(orders_df, "ingest_date"))

    def write_landing_files(ingest_day: int) -> None:
        for feed in (ORDERS, PRODUCTS):
            path = f"{feed.name}/{day(ingest_day):%Y/%m/%d}/a.csv"
            write_file(tmp_path, path, header(feed), VALID_LINES[feed])

    write_landing_files(26)
    assert ingest() == ingest() == [day(26)]
    write_landing_files(2)
    write_landing_files(27)
    with stopped_before("raw.products"):
        ingest()
    assert ingest() == [day(2), day(26), day(27)]
    assert warehouse.table("raw", "products").read().count() == 3


@pytest.mark.parametrize("file_format", formats.BUILT_IN_FORMATS)
def test_format_round_trip_preserves_values(spark, tmp_path, file_format):
    null_row = product(None, on=6, **dict.fromkeys(PRODUCTS.columns[1:]))
    edge_case_row = product(
        "007", product_name='two\nlines, "₱"', category="", unit_cost="null"
    )
    raw_df = make_raw_df(spark, PRODUCTS, [edge_case_row, edge_case_row, null_row])
    formats.write_date_folders(raw_df, PRODUCTS, str(tmp_path), file_format)

    assert (tmp_path / "products/2026/01/06").is_dir()
    loaded_df = formats.read_date_folders(spark, PRODUCTS, str(tmp_path), file_format)
    assert_same_rows(loaded_df, raw_df.drop("arrived_at"))


def test_export_writes_one_file_per_date_regardless_of_input_file_count(
    spark, tmp_path
):
    raw_df = make_raw_df(
        spark, ORDERS, [order(on=n % 3) for n in range(40)]
    ).repartition(4)
    formats.write_date_folders(materialize(raw_df), ORDERS, str(tmp_path), "json")
    assert len(list(tmp_path.glob("orders/*/*/*/part-*"))) == 3


def test_external_tables_keep_all_rows_of_multipart_and_headerless_files(
    spark, warehouse, tmp_path
):
    order_ids = [f"O{i}" for i in range(25)]
    lines = make_archived_lines(
        "orders/2026/01/05/headless.csv", "dropped", *order_ids
    )[1:]
    for i, first_line in enumerate([header(ORDERS), "", " \t", "\N{BYTE ORDER MARK}"]):
        lines += make_archived_lines(
            f"orders/2026/01/05/{i}.csv", first_line, *order_ids
        )
    archived_df = read_landing_lines(
        spark, add_rows(tmp_path / "source", landing_lines=lines)
    )
    landing_dir = str(tmp_path / "landing")
    archive.land_files(
        spark, archive.stage_files(archived_df, landing_dir, lines_per_part=10)
    )

    for loader in (raw_layer.publish_external_tables, raw_layer.load_raw_layer):
        assert sorted(
            values(loader(landing_dir, warehouse)[ORDERS], "order_id")
        ) == sorted(order_ids * 5)


def test_external_tables_query_files_in_place(spark, warehouse, tmp_path):
    def publish_and_get_names() -> list[str]:
        raw_layer.publish_external_tables(str(tmp_path), warehouse, sep=";")
        return sorted(
            values(spark.table(f"{warehouse.name}_raw.products_files"), "product_name")
        )

    write_file(tmp_path, "products/2026/01/05/a.csv", "header", 'K1;"Rice; ""long"""')
    assert publish_and_get_names() == ['Rice; "long"']
    write_file(tmp_path, "products/2026/01/06/a.csv", "header", "K2;007")
    assert publish_and_get_names() == ["007", 'Rice; "long"']
    assert warehouse.tables() == []


def test_external_table_key_counts_match_raw_load(spark, warehouse, tmp_path):
    lines = make_landed_file(ORDERS, 5, order("O1"), order(None)) + make_landed_file(
        ORDERS, 6, order("O1")
    )
    source = add_rows(tmp_path, landing_lines=lines)
    key_checks = raw_layer.external_table_check(spark, source).collect()

    assert (
        len(key_checks) == len(FEEDS)
        and ("orders", "order_id", 3, 1, 1, False) in key_checks
    )
    raw_layer.raw_layer_load(spark, source, warehouse)
    assert_same_rows(key_checks, warehouse.table("monitoring", "raw_keys").read())


def test_json_lines_export_is_gzip_compressed(spark, tmp_path):
    formats.write_date_folders(
        make_raw_df(spark, ORDERS, [order()]), ORDERS, str(tmp_path), "json"
    )
    (part_file,) = tmp_path.glob("orders/2026/01/05/part-*")
    assert json.loads(gzip.decompress(part_file.read_bytes()))["order_id"] == "O1"


def test_mixed_date_files_are_not_reshuffled_for_each_format(
    spark, tmp_path, written, capsys
):
    for part in range(6):
        source = add_rows(
            tmp_path, raw_orders=[order(f"O{part}", on=n) for n in range(3)]
        )
    stats_df = raw_layer.raw_other_formats_load(spark, source)
    assert_matches_sql(stats_df, "raw_other_formats_load", source)
    for df in written.values():
        df.explain()
    assert len(written) == 15 and "Exchange" not in capsys.readouterr().out
