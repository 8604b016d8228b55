"""Ingest each landed CSV file into the raw layer exactly once, however late it arrives."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfline.feeds import FEEDS, Feed, to_ddl
from shelfline.operators.csv_load import lines_set_aside, parse_feed
from shelfline.session import run_concurrently
from shelfline.sources.inputs import UNLIMITED_FILE_AGE_OPTIONS, BOUNDED_BATCH_OPTIONS
from shelfline.sources.landing import LinesToLoad, read_lines_to_load
from shelfline.sources.table import Layout, Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.runner import run_stream

# Each landed file has a single ingest date, so partitioning by date needs no shuffle.
_RAW_LAYOUT = Layout("ingest_date", regroup=False)
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def get_or_create_raw_tables(warehouse: Warehouse) -> dict[Feed, Table]:
    """Return the raw table for each feed, creating an empty one if it does not exist."""
    return {
        feed: warehouse.table("raw", feed.name, _RAW_LAYOUT).create(
            to_ddl(feed.loaded_types)
        )
        for feed in FEEDS
    }


def store_lines(
    lines: LinesToLoad,
    warehouse: Warehouse,
    write_fn: Callable[[Table, DataFrame], Table],
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Write each feed's rows to its raw table and quarantine lines with invalid quoting."""
    all_lines_df = lines.plain.unionByName(lines.odd)
    df_builders = {
        warehouse.table("raw", feed.name, _RAW_LAYOUT): partial(
            parse_feed, all_lines_df, feed
        )
        for feed in feeds
    } | {
        warehouse.table("quarantine", "lines_set_aside"): partial(
            lines_set_aside, lines.odd
        )
    }
    run_concurrently(
        warehouse.spark,
        lambda table: write_fn(table, df_builders[table]()),
        df_builders,
    )


def ingest_new_files(landing_dir: str, warehouse: Warehouse) -> dict[Feed, Table]:
    """Append the rows of all unprocessed files and return the raw tables.

    The stream only emits file paths, in bounded micro-batches. It does not read file contents.
    """
    spark = warehouse.spark
    tables = get_or_create_raw_tables(warehouse)

    def load_batch(batch_df: DataFrame, tag: str) -> None:
        paths = [row.path for row in batch_df.collect()]
        if feeds := [
            feed for feed in FEEDS if any(f"/{feed.name}/" in path for path in paths)
        ]:
            lines = read_lines_to_load(spark, landing_dir, paths)
            store_lines(lines, warehouse, partial(Table.append, tag=tag), feeds)

    reader = spark.readStream.options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS, **BOUNDED_BATCH_OPTIONS
    )
    paths_df = reader.load(landing_dir, "binaryFile", _FILE_SCHEMA).select("path")
    run_stream(paths_df, load_batch, warehouse, "file_pickup")
    return tables
