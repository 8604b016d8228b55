"""Parse landed CSV lines into raw rows, and report malformed lines and header drift.

Each line has the ``feed`` and ``ingest_date`` of its file path. Invalid paths have a null date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from shelfline.feeds import FEEDS, Feed
from shelfline.functions.csv_lines import (
    field_value,
    has_valid_quoting,
    split_fields,
    strip_bom,
)
from shelfline.operators.relational import all_not_null, look_up
from shelfline.session import materialize


def _has_ingest_date() -> Column:
    return col("ingest_date").isNotNull()


def _is_data_line() -> Column:
    return ~col("line_no").eqNullSafe(1) & (col("line_text") != "")


def _lookup_by_feed(get_value: Callable[[Feed], object]) -> Column:
    """Build a column that maps each line's feed to the literal ``get_value(feed)``."""
    return coalesce(
        *(when(col("feed") == feed.name, lit(get_value(feed))) for feed in FEEDS)
    )


def _extract_headers(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    header = strip_bom(col("line_text")).alias("header")
    return lines.filter(col("line_no") == 1).select(
        "file_path", *passthrough_columns, header
    )


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines into raw rows with ``file_path``, mapping fields by position.

    Extra fields are dropped, and missing or empty ones are null. Values are not trimmed or cast.
    """
    line = col("line_text")
    # Generator output is opaque to the optimiser, which would otherwise re-split for each filter.
    fields = explode(when(has_valid_quoting(line), array(split_fields(line))))
    should_parse = (col("feed") == feed.name) & _is_data_line() & _has_ingest_date()
    parsed = lines.filter(should_parse).withColumn("fields", fields)
    return parsed.select(
        *(
            field_value(get("fields", i)).alias(name)
            for i, name in enumerate(feed.columns)
        ),
        "ingest_date",
        "arrived_at",
        "file_path",
    )


def exclude_loaded_files(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop rows whose ``file_path`` already appears in ``existing``."""
    loaded_files = (
        existing.filter(all_not_null("file_path")).select("file_path").distinct()
    )
    return look_up(rows, materialize(loaded_files), "file_path", "anti")


def lines_set_aside(lines: DataFrame) -> DataFrame:
    """Return the data lines that cannot be parsed because of invalid quoting."""
    return lines.filter(
        _is_data_line() & ~has_valid_quoting(col("line_text")) & _has_ingest_date()
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return repeated headers and lines that a load skips, truncates or pads, with the reason."""
    line = col("line_text")
    field_count = size(split_fields(line))
    expected_count = _lookup_by_feed(lambda feed: len(feed.columns))
    reason = (
        when(~_has_ingest_date(), "BAD_PATH")
        .when(col("line_no") == 1, None)
        .when(line == "", "EMPTY")
        .when(~has_valid_quoting(line), "BAD_QUOTING")
        .when(strip_bom(line) == col("header"), "REPEATED_HEADER")
        .when(field_count > expected_count, "TOO_MANY_FIELDS")
        .when(field_count < expected_count, "TOO_FEW_FIELDS")
    )
    return (
        lines.join(materialize(_extract_headers(lines)), "file_path", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .withColumn("field_count", when(col("reason").endswith("_FIELDS"), field_count))
        .select("file_path", "line_no", "reason", "field_count", "line_text")
    )


def _parse_header_names() -> Column:
    """Parse ``header`` into trimmed, lowercase names. Invalid quoting gives an empty array."""
    header = col("header")
    names = transform(
        split_fields(header), lambda field: lower(trim(field_value(field)))
    )
    return when(has_valid_quoting(header), names).otherwise(
        array().cast("array<string>")
    )


def _get_expected_names() -> Column:
    return _lookup_by_feed(lambda feed: list(feed.columns))


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its feed's columns, since fields are read by position."""
    names = col("names")
    expected = col("expected")
    drift_status = (
        when(names == expected, "MATCH")
        .when(sort_array(names) == sort_array(expected), "REORDERED")
        .otherwise("CHANGED")
    )
    files = lines.filter(_has_ingest_date()).select("file_path", "feed").distinct()
    return (
        files.join(_extract_headers(lines), "file_path", "left")
        .withColumn("names", F.filter(_parse_header_names(), lambda name: name != ""))
        .withColumn("expected", _get_expected_names())
        .select(
            "file_path",
            "feed",
            drift_status.alias("verdict"),
            array_except(expected, names).alias("missing_columns"),
            array_except(names, expected).alias("extra_columns"),
        )
    )


def _find_reordered_headers(lines: DataFrame) -> DataFrame:
    """Find files with columns out of position. ``places`` holds each feed column's field index."""
    names = col("names")
    expected = col("expected")

    def resolve_index(name: Column, expected_index: Column) -> Column:
        header_index = array_position(names, name).cast("int") - 1
        has_conflict = array_contains(expected, get(names, expected_index))
        return (
            when(header_index >= 0, header_index)
            .when(has_conflict, None)
            .otherwise(expected_index)
        )

    return (
        _extract_headers(lines.filter(_has_ingest_date()), "feed")
        .withColumns(
            {"names": _parse_header_names(), "expected": _get_expected_names()}
        )
        .select(
            "file_path", "expected", transform(expected, resolve_index).alias("places")
        )
        .filter(col("places") != sequence(lit(0), size(expected) - 1))
    )


def reparse_by_header(lines: DataFrame) -> DataFrame:
    """Return the data lines that positional parsing misreads, with values mapped by header name.

    A column absent from the header is assumed to be renamed and is read from its expected
    position. If another feed column occupies that position, it is treated as missing and is null.
    """
    line = col("line_text")
    fields = col("fields")
    values = col("field_values")
    misread = F.filter(
        "expected", lambda _, i: ~get(values, i).eqNullSafe(get(fields, i))
    )
    return (
        lines.filter(_is_data_line() & has_valid_quoting(line))
        .join(materialize(_find_reordered_headers(lines)), "file_path")
        .withColumn("fields", transform(split_fields(line), field_value))
        .withColumn(
            "field_values", transform("places", lambda index: get(fields, index))
        )
        .select(
            "file_path", "line_no", "feed", misread.alias("misread_columns"), values
        )
        .filter(size("misread_columns") > 0)
    )
