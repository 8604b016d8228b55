"""Incremental ingestion: find the rows that a table has not yet processed.

Every write records the inputs it consumed: files or writes of a raw table, and landed files
ingested before they reached the raw table. A job therefore reads only new data, and a landed file
is not double-counted when its rows later appear in the raw table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline.feeds import INGEST_COLUMN_TYPES, Feed, to_ddl
from shelfline.operators.csv_load import parse_feed, exclude_loaded_files
from shelfline.operators.relational import all_not_null, look_up, union_all
from shelfline.session import create_local_dataframe
from shelfline.sources.inputs import Source, read_landing_lines
from shelfline.sources.storage import Storage, literal_path
from shelfline.sources.table import APPEND, REPLACE, Inputs, Table
from shelfline.sources.warehouse import Warehouse


class LandedFile(NamedTuple):
    """A file pending ingestion. ``arrived_at`` is the latest arrival time of its lines."""

    file_path: str
    feed: str
    ingest_date: date
    arrived_at: datetime


class IngestBatch(NamedTuple):
    """Raw rows and the inputs they were read from. ``restart`` marks a full refresh.

    ``by_date`` means the rows are read directly from files partitioned by ``ingest_date``.
    """

    rows: DataFrame
    inputs: Inputs
    restart: bool
    by_date: bool = False

    @property
    def mode(self) -> str:
        """Write mode for a table that accumulates rows: replace on full refresh, else append."""
        return REPLACE if self.restart else APPEND


def list_pending_files(spark: SparkSession, source: Source) -> list[LandedFile]:
    """List the landed files, excluding paths without a valid ingest date."""
    lines_df = read_landing_lines(spark, source).filter(all_not_null("ingest_date"))
    files_df = lines_df.groupBy("file_path", "feed", "ingest_date").agg(
        F.max("arrived_at")
    )
    return sorted(LandedFile(*row) for row in files_df.collect())


def _list_raw_inputs(spark: SparkSession, source: Source, feed: Feed) -> dict[str, str]:
    if isinstance(source, Warehouse):
        return dict.fromkeys(source.table("raw", feed.name).folders(), "")
    return Storage(spark, source).files(f"{source}/raw_{feed.name}.parquet")


def _read_raw(
    spark: SparkSession, source: Source, feed: Feed, paths: Sequence[str]
) -> DataFrame:
    if isinstance(source, Warehouse):
        return source.table("raw", feed.name).read_folders(paths)
    if not paths:
        return create_local_dataframe(spark, [], to_ddl(feed.raw_types))
    reader = spark.read.schema(to_ddl(feed.raw_types)).option("basePath", source)
    return reader.parquet(*map(literal_path, paths))


def _is_partitioned_by_date(source: Source, feed: Feed) -> bool:
    is_warehouse = isinstance(source, Warehouse)
    return (
        is_warehouse
        and source.table("raw", feed.name).partition_column() == "ingest_date"
    )


def _exclude_ingested_files(
    raw_df: DataFrame, source: Source, ingested_files: Mapping[str, str]
) -> DataFrame:
    """Exclude raw rows whose files were already ingested directly from the landing zone."""
    spark = raw_df.sparkSession
    if isinstance(source, Warehouse):
        return exclude_loaded_files(
            raw_df,
            create_local_dataframe(spark, zip(ingested_files), "file_path string"),
        )
    # These rows have no file path, so match files no longer pending on ingest date and arrival time.
    loaded_paths = ingested_files.keys() - {
        file.file_path for file in list_pending_files(spark, source)
    }
    arrival_fields = (
        ingested_files[file_path].split(" ", 1) for file_path in loaded_paths
    )
    arrival_keys = [
        (date.fromisoformat(ingest_date), datetime.fromisoformat(arrived_at))
        for ingest_date, arrived_at in arrival_fields
    ]
    return look_up(
        raw_df,
        create_local_dataframe(spark, arrival_keys, to_ddl(INGEST_COLUMN_TYPES)),
        [*INGEST_COLUMN_TYPES],
        "anti",
    )


def _build_ingest_batch(
    spark: SparkSession,
    source: Source,
    feed: Feed,
    landed_files: Sequence[LandedFile],
    ingested_inputs: Inputs,
) -> IngestBatch | None:
    raw_key = f"raw_{feed.name}"
    landed_key = f"landed_{feed.name}"
    current_raw = _list_raw_inputs(spark, source, feed)
    full_refresh = (
        raw_key not in ingested_inputs
        or not ingested_inputs[raw_key].items() <= current_raw.items()
    )
    ingested_raw, ingested_landed = (
        ({}, {})
        if full_refresh
        else (ingested_inputs[raw_key], ingested_inputs.get(landed_key, {}))
    )
    new_raw = {
        path: fingerprint
        for path, fingerprint in current_raw.items()
        if path not in ingested_raw
    }
    new_files = [
        file
        for file in landed_files
        if file.feed == feed.name and file.file_path not in ingested_landed
    ]
    new_landed = {
        file.file_path: f"{file.ingest_date} {file.arrived_at}" for file in new_files
    }

    dfs = []
    if new_raw or full_refresh:
        df = _read_raw(spark, source, feed, list(new_raw))
        dfs.append(
            _exclude_ingested_files(df, source, ingested_landed)
            if ingested_landed
            else df
        )
    if new_files:
        lines_df = read_landing_lines(spark, source).filter(
            col("file_path").isin(*new_landed)
        )
        df = parse_feed(lines_df, feed)
        if isinstance(source, Warehouse):
            date_filter = col("ingest_date").isin(
                {str(file.ingest_date) for file in new_files}
            )
            df = exclude_loaded_files(
                df, _read_raw(spark, source, feed, current_raw).filter(date_filter)
            )
        dfs.append(df)
    if not dfs:
        return None
    df = union_all(input_df.select(*feed.raw_types) for input_df in dfs)
    is_date_partitioned = (
        not new_files and not ingested_landed and _is_partitioned_by_date(source, feed)
    )
    return IngestBatch(
        df,
        {raw_key: new_raw, landed_key: new_landed},
        full_refresh,
        is_date_partitioned,
    )


def read_full_batch(
    spark: SparkSession,
    source: Source,
    feed: Feed,
    landed_files: Sequence[LandedFile] = (),
) -> IngestBatch:
    """Read all of a feed's raw rows, plus its rows in ``landed_files``, for a full refresh."""
    return _build_ingest_batch(spark, source, feed, landed_files, {})


def read_incremental_batch(
    table: Table, source: Source, feed: Feed, landed_files: Sequence[LandedFile] = ()
) -> IngestBatch | None:
    """Return the subset of ``read_full_batch`` not yet ingested, or None if nothing is new.

    Falls back to a full refresh if a previously ingested input has been modified or removed.
    """
    return _build_ingest_batch(table.spark, source, feed, landed_files, table.inputs())


def is_up_to_date(table: Table, source: Source, feed: Feed) -> bool:
    """Return whether the table has ingested all of the feed's raw rows, ignoring landed files."""
    return table.inputs().get(f"raw_{feed.name}") == _list_raw_inputs(
        table.spark, source, feed
    )


def summarise_new_writes(
    summary_table: Table,
    tables: Mapping[Feed, Table],
    summarise: Callable[[Mapping[Feed, DataFrame]], DataFrame],
) -> DataFrame:
    """Update ``summary_table`` with aggregates of new writes to ``tables`` and return all its rows."""
    folders = {feed: table.folders() for feed, table in tables.items()}
    processed = summary_table.inputs().get("writes", {}).keys()
    full_refresh = not processed or not processed <= set().union(*folders.values())
    new_folders = {
        feed: [path for path in paths if full_refresh or path not in processed]
        for feed, paths in folders.items()
    }
    if new_dfs := {
        feed: tables[feed].read_folders(paths)
        for feed, paths in new_folders.items()
        if paths
    }:
        mode = REPLACE if full_refresh else APPEND
        inputs = {
            "writes": {path: "" for paths in new_folders.values() for path in paths}
        }
        summary_table.publish(
            summary_table.stage(summarise(new_dfs), mode), mode, inputs=inputs
        )
    return summary_table.read()
