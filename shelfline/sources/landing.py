"""Read CSV files from the landing directory, laid out as FEED/YYYY/MM/DD/NAME.csv.

A distributed exporter may deliver NAME.csv as a directory of ``part-*`` or ``part=N/part-*`` files,
each with its own header. Such a directory is treated as one logical file. Characters that are
invalid in file names are percent-encoded. A file's arrival time is its modification time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    struct,
    substr,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from shelfline.functions.csv_lines import (
    extract_feed_name,
    folder_date,
    has_valid_quoting,
)
from shelfline.session import materialize
from shelfline.sources.storage import Storage, literal_path

_SPLIT_KEYS = ["uri", "split_start"]
_LINE_COLUMNS = [
    "file_path",
    "line_no",
    "line_text",
    "arrived_at",
    "feed",
    "ingest_date",
]


class LinesToLoad(NamedTuple):
    """``odd`` lines have invalid quoting or match the header; only they have a ``line_no``."""

    plain: DataFrame
    odd: DataFrame


def _percent_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def _with_file_metadata(rows: DataFrame) -> DataFrame:
    logical_file_uri = regexp_replace(
        "uri", r"(?<=\.csv)(?:/part=[0-9]+)?/part-[^/]*\z", ""
    )
    # Decode twice: once for the URI encoding and once for the file name's own encoding.
    with_path_df = rows.withColumn(
        "file_path", _percent_decode(_percent_decode(logical_file_uri))
    )
    return with_path_df.withColumn("ingest_date", folder_date(col("file_path")))


def _relative_path(base_uri: str, uri: Column) -> Column:
    """Return ``uri`` relative to ``base_uri``, using path depth as their formats may differ."""
    depth = urlsplit(base_uri).path.rstrip("/").count("/") + 1
    prefix = when(uri.contains("://"), substring_index(uri, "/", depth + 2)).otherwise(
        substring_index(uri, "/", depth)
    )
    return substr(uri, length(prefix) + 2)


def _scan_lines(
    spark: SparkSession, landing_dir: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read lines from the landing directory or the given files, with file and split metadata."""
    # Split on line feeds only, so an embedded carriage return stays inside its field.
    reader = spark.read.options(recursiveFileLookup=True, lineSep="\n")
    uri = _relative_path(
        Storage(spark, landing_dir).qualified(landing_dir), col("_metadata.file_path")
    )
    return reader.text([literal_path(path) for path in files or [landing_dir]]).select(
        uri.alias("uri"),
        extract_feed_name(uri).alias("feed"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("arrived_at"),
        when(col("value").endswith("\r"), left("value", length("value") - 1))
        .otherwise(col("value"))
        .alias("line_text"),
    )


def _with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add line IDs, which are consecutive within a split because one task reads it in order."""
    return lines_df.withColumn("line_id", monotonically_increasing_id())


def _id_range(first_col: str, last_col: str) -> list[Column]:
    return [F.min(first_col).alias("first_id"), F.max(last_col).alias("last_id")]


def _assign_line_numbers(lines_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Convert line IDs to line numbers using split sizes, so no task processes a whole file."""
    file_window = Window.partitionBy("file_path").orderBy(*_SPLIT_KEYS)
    has_duplicate_header = (col("split_start") == 0) & (
        row_number().over(file_window) > 1
    )
    cumulative_lines = F.sum(col("last_id") - col("first_id") + 1).over(file_window)
    splits_df = materialize(
        _with_file_metadata(splits_df)
        .withColumn("first_id", col("first_id") + has_duplicate_header.cast("int"))
        .withColumn("id_to_line_no", cumulative_lines - col("last_id"))
    )
    return (
        lines_df.join(splits_df, _SPLIT_KEYS)
        .filter(col("line_id") >= col("first_id"))
        .withColumn("line_no", col("line_id") + col("id_to_line_no"))
        .select(*_LINE_COLUMNS)
    )


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all landed files as numbered lines for archiving."""
    lines_df = materialize(_with_line_ids(_scan_lines(spark, landing_dir)))
    return _assign_line_numbers(
        lines_df, lines_df.groupBy(*_SPLIT_KEYS).agg(*_id_range("line_id", "line_id"))
    )


def read_lines_to_load(
    spark: SparkSession, landing_dir: str, files: Sequence[str] = ()
) -> LinesToLoad:
    """Read the landing directory or the given ``files`` without materializing regular lines.

    A load only needs line numbers to identify headers and report malformed lines. Regular lines
    are read directly from the files, and filtering on ``feed`` prunes the files of other feeds.
    """
    lines_df = _scan_lines(spark, landing_dir, files)
    line_hash = xxhash64("line_text")
    first_splits_by_uri = _with_line_ids(
        lines_df.filter(col("split_start") == 0)
    ).groupBy("uri")
    header_hash = min_by(line_hash, "line_id").alias("header")
    headers_df = materialize(_with_file_metadata(first_splits_by_uri.agg(header_hash)))
    is_regular = (line_hash != col("header")) & has_valid_quoting(col("line_text"))

    # Keep one row per header or malformed line, and collapse regular lines to one row per split.
    flagged_line = when(
        ~is_regular, struct("line_id", "line_text", "arrived_at", "feed")
    ).alias("odd")
    grouped = (
        _with_line_ids(lines_df)
        .join(headers_df, "uri")
        .groupBy(*_SPLIT_KEYS, flagged_line)
    )
    id_ranges_df = materialize(grouped.agg(*_id_range("line_id", "line_id")))
    splits_df = id_ranges_df.groupBy(*_SPLIT_KEYS).agg(
        *_id_range("first_id", "last_id")
    )
    regular_df = lines_df.join(headers_df, "uri").filter(is_regular)
    return LinesToLoad(
        regular_df.withColumn("line_no", lit(None).cast("long")).select(*_LINE_COLUMNS),
        _assign_line_numbers(
            id_ranges_df.filter("odd IS NOT NULL").select(*_SPLIT_KEYS, "odd.*"),
            splits_df,
        ),
    )
