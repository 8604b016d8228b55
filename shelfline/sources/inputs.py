"""Readers for job input tables.

A source is either a folder containing ``raw_orders.parquet`` and the other input tables, each a
Parquet file or folder, or a warehouse whose raw layer has been loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.feeds import Feed, to_ddl
from shelfline.functions.csv_lines import parse_path_metadata
from shelfline.session import create_local_dataframe
from shelfline.sources.storage import Storage
from shelfline.sources.warehouse import Warehouse

Source = str | Warehouse

LINE_TYPES = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
    "arrived_at": "timestamp_ntz",
}
SCHEDULE_TYPES = {"feed": "string", "ingest_date": "date", "due_at": "timestamp_ntz"}
RECEIPT_TYPES = {
    "receipt_id": "bigint",
    "delivery_id": "string",
    "quantity_received": "bigint",
    "recorded_at": "timestamp_ntz",
}

# By default, a file stream ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Cap the micro-batch size to limit how much input is reprocessed after a failure.
BOUNDED_BATCH_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30}


def _read(
    spark: SparkSession, source: Source, table_name: str, column_types: dict[str, str]
) -> DataFrame:
    if isinstance(source, Warehouse):
        df = source.table("raw", table_name.removeprefix("raw_")).read()
    else:
        df = spark.read.schema(to_ddl(column_types)).parquet(
            f"{source}/{table_name}.parquet"
        )
    return df.select(*column_types)


def read_raw(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read a feed's raw table: its string columns, ``ingest_date`` and ``arrived_at``."""
    return _read(spark, source, f"raw_{feed.name}", feed.raw_types)


def count_raw(spark: SparkSession, source: Source, *feeds: Feed) -> int:
    """Return the total row count of the feeds' raw tables, reading only Parquet footers."""
    return sum(read_raw(spark, source, feed).count() for feed in feeds)


def raw_version(source: Source, warehouse: Warehouse, feed: Feed) -> str | None:
    """Return the version tag for a ``warehouse`` table built from the full feed in ``source``.

    The tag identifies the latest load included. Returns None unless ``source`` is ``warehouse``.
    """
    return warehouse.table("raw", feed.name).version() if source == warehouse else None


def raw_relation(source: Source, feed: Feed) -> str:
    """Return the SQL identifier of a feed's raw table, which exposes the stored schema as is."""
    if isinstance(source, Warehouse):
        return source.table("raw", feed.name).register().name
    return f"parquet.`{source.replace('`', '``')}/raw_{feed.name}.parquet`"


def read_landing_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read the archive of landed CSV files, one row per line, with ``feed`` and ``ingest_date``."""
    return _read(spark, source, "landing_lines", LINE_TYPES).withColumns(
        parse_path_metadata(col("file_path"))
    )


def read_load_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Read the schedule of expected loads, one row per feed and date."""
    return _read(spark, source, "load_schedule", SCHEDULE_TYPES)


def read_receipts(spark: SparkSession, source: Source) -> DataFrame:
    """Read the quantities received per delivery. The result is empty if the table is absent."""
    table_name = "delivery_receipts"
    if isinstance(source, Warehouse):
        table_exists = source.table("raw", table_name).exists()
    else:
        table_exists = Storage(spark, source).exists(f"{source}/{table_name}.parquet")
    if not table_exists:
        return create_local_dataframe(spark, [], to_ddl(RECEIPT_TYPES))
    return _read(spark, source, table_name, RECEIPT_TYPES)


def stream_raw(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read a feed's raw table as a stream that picks up newly added files.

    A large backlog is split into micro-batches of bounded size. Files that were written together
    have no ordering guarantee.
    """
    options = UNLIMITED_FILE_AGE_OPTIONS | BOUNDED_BATCH_OPTIONS
    if isinstance(source, Warehouse):
        return (
            source.table("raw", feed.name)
            .read_stream(**options)
            .select(*feed.raw_types)
        )
    name = f"raw_{feed.name}.parquet"
    # A file stream accepts a single file only if its path is a glob pattern.
    pattern = (
        name if Storage(spark, source).is_folder(f"{source}/{name}") else f"{{{name}}}"
    )
    reader = spark.readStream.schema(to_ddl(feed.raw_types)).options(**options)
    return reader.parquet(f"{source}/{pattern}").select(*feed.raw_types)
