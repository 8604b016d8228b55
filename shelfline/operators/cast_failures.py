"""Count, locate and summarise raw values that fail to cast during refinement."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfline.feeds import DELIVERIES, Feed
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    is_aligned_line,
    is_shifted_line,
)
from shelfline.functions.parsing import UNKNOWN_STOCK_MARKERS
from shelfline.operators.refine import PARSERS
from shelfline.operators.relational import union_all


class _CastCheck(NamedTuple):
    column_name: str
    text: Column
    failed: Column


def _is_cast_failure(name: str, raw_value: Column, parsed_value: Column) -> Column:
    failed = raw_value.isNotNull() & parsed_value.isNull()
    if name == "quantity_on_hand":
        failed &= ~raw_value.isin(*UNKNOWN_STOCK_MARKERS)
    return failed


def _build_cast_check(
    feed: Feed, name: str, raw_value: Column, condition: Column | bool = True
) -> _CastCheck:
    return _CastCheck(
        name,
        raw_value,
        _is_cast_failure(name, raw_value, PARSERS[feed][name](raw_value)) & condition,
    )


def _build_feed_checks(feed: Feed, sheet: SheetLayout) -> list[_CastCheck]:
    """Build the cast checks for a feed. Shifted delivery rows have their date in ``carrier``."""
    if feed is DELIVERIES:
        name = "actual_delivery_date"
        return [
            _build_cast_check(feed, name, col(name), is_aligned_line(sheet)),
            _build_cast_check(feed, name, col("carrier"), is_shifted_line(sheet)),
        ]
    return [_build_cast_check(feed, name, col(name)) for name in PARSERS[feed]]


def failure_counters(
    feed: Feed, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> list[Column]:
    """Build aggregates that count cast failures in raw rows, each aliased to its column name."""
    checks = _build_feed_checks(feed, sheet)
    return [
        sum(
            count_if(check.failed) for check in checks if check.column_name == name
        ).alias(name)
        for name in PARSERS[feed]
    ]


def typed_failure_counters(feed: Feed) -> list[Column]:
    """Like ``failure_counters``, but for typed rows with ``*_raw`` columns. Avoids reparsing."""
    return [
        count_if(_is_cast_failure(name, col(f"{name}_raw"), col(name))).alias(name)
        for name in PARSERS[feed]
    ]


def find_cast_failures(
    raw: DataFrame, feed: Feed, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Return the raw rows with at least one cast failure, adding a ``failures`` array."""
    checks = _build_feed_checks(feed, sheet)
    failures = [
        when(
            failed, struct(lit(name).alias("column_name"), raw_value.alias("raw_value"))
        )
        for name, raw_value, failed in checks
    ]
    return raw.filter(
        greatest(lit(False), *(check.failed for check in checks))
    ).withColumn("failures", array_compact(array(*failures)))


def summarise_cast_failures(failures_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the failure count and first ingest date per feed, column and raw value."""
    failures = union_all(
        df.select(lit(feed.name).alias("feed"), "ingest_date", inline("failures"))
        for feed, df in failures_by_feed.items()
    )
    return failures.groupBy("feed", "column_name", "raw_value").agg(
        count("*").alias("row_count"), F.min("ingest_date").alias("first_ingest_date")
    )
