"""Jobs that load files into the raw layer, where all values are stored as unmodified strings."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from shelfline.feeds import FEEDS, Feed
from shelfline.operators.profiling import (
    fingerprint_columns,
    key_uniqueness,
    feed_name_column,
)
from shelfline.operators.relational import needs_repartition, union_all
from shelfline.plans.datasets import Datasets
from shelfline.session import (
    SMALL_TASK_CONF,
    run_concurrently,
    default_settings,
    materialize,
    make_scratch_path,
)
from shelfline.sources.archive import restore_files
from shelfline.sources.formats import (
    BUILT_IN_FORMATS,
    read_date_folders,
    write_date_folders,
)
from shelfline.sources.inputs import Source, read_landing_lines
from shelfline.sources.landing import read_lines_to_load
from shelfline.sources.table import Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.file_pickup import get_or_create_raw_tables, store_lines

# Comma-delimited with a single header line. Embedded quotes are escaped by doubling.
CSV_OPTIONS = {"header": "true", "sep": ",", "escape": '"'}


def publish_external_tables(
    landing_dir: str, warehouse: Warehouse, file_format: str = "csv", **options: str
) -> dict[Feed, DataFrame]:
    """Register each feed's landed files as the all-string external table ``raw.FEED_files``.

    The tables are for ad hoc SQL and copy no data. They use Spark's built-in reader with
    ``options``, so unlike a load they read every file and parse badly quoted lines permissively.
    """
    if file_format == "csv":
        options = CSV_OPTIONS | options

    def publish_feed(feed: Feed) -> DataFrame:
        table_name = f"{feed.name}_files"
        feed_dir = f"{landing_dir}/{feed.name}"
        return warehouse.publish_files(
            table_name, feed.text_types, feed_dir, file_format, **options
        )

    return {feed: publish_feed(feed) for feed in FEEDS}


def external_table_check(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rows and keys of pending CSV files in place, before loading them.

    Archived files are restored and registered as external tables such as ``raw.orders_files``, so
    that they can also be queried in SQL. Returns one row per feed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = restore_files(
        read_landing_lines(spark, source), warehouse.path("landing")
    )
    return key_uniqueness(publish_external_tables(landing_dir, warehouse))


def load_raw_layer(landing_dir: str, warehouse: Warehouse) -> dict[Feed, DataFrame]:
    """Overwrite the five raw tables with the contents of a landing directory and return them.

    Writes badly quoted lines to ``quarantine.lines_set_aside``, and each table's row and key counts
    to ``monitoring.raw_keys``.
    """
    store_lines(
        read_lines_to_load(warehouse.spark, landing_dir), warehouse, Table.replace
    )
    raw_feeds = {
        feed: table.read()
        for feed, table in get_or_create_raw_tables(warehouse).items()
    }
    warehouse.save("monitoring", "raw_keys", key_uniqueness(raw_feeds))
    return raw_feeds


def raw_layer_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the raw layer from the archived CSV files without modifying any values.

    All values stay strings, so bad data cannot fail a load and the source values remain available.
    Overwrites all five raw tables, ``quarantine.lines_set_aside`` and ``monitoring.raw_keys``.
    Returns each loaded row as an array of values, with its source file path.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = restore_files(
        read_landing_lines(spark, source), make_scratch_path(spark, "landing")
    )
    return union_all(
        df.select(
            feed_name_column(feed),
            "ingest_date",
            "file_path",
            array(*feed.columns).alias("field_values"),
        )
        for feed, df in load_raw_layer(landing_dir, warehouse).items()
    )


def raw_other_formats_load(
    spark: SparkSession,
    source: Source,
    file_formats: tuple[str, ...] = BUILT_IN_FORMATS,
) -> DataFrame:
    """Check that feeds round-trip through JSON, ORC and Parquet, before a sender switches format.

    Each feed is written to date partitions in each format and read back. Returns one row per format
    and column with counts and lengths, which must match across formats.
    """
    raw_feeds = Datasets(spark, source).raw_feeds()
    export_dir = make_scratch_path(spark, "exports")

    def partition_by_date(feed: Feed) -> DataFrame:
        df = raw_feeds[feed].select(*feed.columns, "ingest_date")
        if needs_repartition(df, "ingest_date"):
            return materialize(df.hint("rebalance", "ingest_date"), "ingest_date")
        return df

    def round_trip_feed(format_and_feed: tuple[str, Feed]) -> DataFrame:
        file_format, feed = format_and_feed
        write_date_folders(
            partitioned_feeds[feed],
            feed,
            f"{export_dir}/{file_format}",
            file_format,
            regroup=False,
        )
        return read_date_folders(
            spark, feed, f"{export_dir}/{file_format}", file_format
        )

    with default_settings(spark, SMALL_TASK_CONF):
        partitioned_feeds = run_concurrently(spark, partition_by_date, FEEDS)
        reloaded_feeds = run_concurrently(
            spark, round_trip_feed, product(file_formats, FEEDS)
        )
    return union_all(
        fingerprint_columns(
            {feed: reloaded_feeds[file_format, feed] for feed in FEEDS}
        ).select(lit(file_format).alias("file_format"), "*")
        for file_format in file_formats
    )
