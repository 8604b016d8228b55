"""Builders for small input tables. All rows are synthetic test data."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfline.feeds import DELIVERIES, FEEDS, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from shelfline.sources.inputs import LINE_TYPES, RECEIPT_TYPES, SCHEDULE_TYPES

TABLE_TYPES = {
    **{f"raw_{feed.name}": feed.raw_types for feed in FEEDS},
    "landing_lines": LINE_TYPES,
    "load_schedule": SCHEDULE_TYPES,
    "delivery_receipts": RECEIPT_TYPES,
}
VALID_LINES = {
    ORDERS: "O1,S1,K1,V1,10,2.5,2026-01-05,2026-01-08,Delivered",
    DELIVERIES: "DEL-1,O1,2026-01-07,Swift,On Time",
    INVENTORY: "I1,S1,K1,2026-01-05,50,20,2026-01-05 08:00:00",
    PRODUCTS: "K1,Rice 1kg,Grain,40,10,unit",
    STORES: "S1,Corner,Alba,North,Kiosk,2020-01-01,V1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2026-01-01."""
    return date(2025, 12, 31) + timedelta(days=number)


def night_after(number: int, hour: int = 1) -> datetime:
    """Return the typical arrival time of a day's files: the given hour of the next day."""
    return datetime.combine(day(number + 1), time(hour))


def _make_row_builder(feed: Feed):
    defaults = dict(zip(feed.columns, VALID_LINES[feed].split(","), strict=True))

    def build_row(
        key: str | None = defaults[feed.key], on: int = 5, **overrides: object
    ) -> dict:
        assert overrides.keys() <= feed.raw_types.keys()
        ingest_metadata = {"ingest_date": day(on), "arrived_at": night_after(on)}
        return defaults | {feed.key: key} | ingest_metadata | overrides

    return build_row


order, delivery, count, product, store = map(_make_row_builder, FEEDS)


def header(feed: Feed) -> str:
    return ",".join(feed.columns)


def make_archived_lines(path: str, *lines: str, on: int = 20) -> list[dict]:
    """Build the `landing_lines` rows for one file."""
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "arrived_at": night_after(on),
        }
        for line_no, text in enumerate(lines, 1)
    ]


def make_landed_file(
    feed: Feed, partition_day: int, *rows: dict, on: int = 20
) -> list[dict]:
    """Build the `landing_lines` rows for a well-formed CSV file containing the given rows."""
    lines = (",".join(row[column] or "" for column in feed.columns) for row in rows)
    path = f"{feed.name}/{day(partition_day):%Y/%m/%d}/{feed.name}-{on}.csv"
    return make_archived_lines(path, header(feed), *lines, on=on)


def make_schedule_row(feed: str, on: int) -> dict:
    return {"feed": feed, "ingest_date": day(on), "due_at": night_after(on, hour=2)}


def make_receipt(number: int, delivery_id: str | None, units: int | None) -> dict:
    return dict(
        zip(RECEIPT_TYPES, (number, delivery_id, units, night_after(7)), strict=True)
    )


def _make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLE_TYPES[name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(f"raw_{feed.name}", rows))


def add_rows(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given source table and create other missing tables empty."""
    for name in TABLE_TYPES:
        table_dir = source_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = _make_arrow_table(name, tables.pop(name, []))
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    assert not tables
    return str(source_dir)


def write_file(landing_dir: Path, path: str, *lines: str, ending: str = "\n") -> None:
    """Write the given lines to a file in the landing directory."""
    file = landing_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(line + ending for line in lines).encode())
