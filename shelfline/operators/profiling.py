"""Data profiling of keys, columns and value patterns for any set of feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    length,
    lit,
    stack,
    struct,
    translate,
    when,
)

from shelfline.feeds import ORDERS, Feed
from shelfline.operators.refine import ORDER_DATE_COLUMNS, PARSERS
from shelfline.operators.relational import all_not_null, look_up, sum_if, union_all
from shelfline.session import (
    SMALL_TASK_CONF,
    default_settings,
    materialize,
    shuffle_partitions,
)

Tables = Mapping[Feed, DataFrame]

# Shuffling a file's distinct values can take up to twice the size of the file.
_PARTITIONS_PER_SPLIT = 2


def feed_name_column(feed: Feed) -> Column:
    """Return the feed name as a literal column named ``feed``."""
    return lit(feed.name).alias("feed")


class _UnpivotedColumns:
    """Columns from multiple tables, unpivoted into ``(column_no, value)`` rows.

    Grouping by an index is a third faster than by feed and column name, so names are added last.
    """

    def __init__(self, tables: Tables, columns: Callable[[Feed], Sequence[str]]):
        self._tables = tables
        self._columns = [(feed, name) for feed in tables for name in columns(feed)]

    def rows(self, *extra_cols: str) -> DataFrame:
        def stack_columns(feed: Feed) -> Column:
            feed_cols = [
                (i, name)
                for i, (source, name) in enumerate(self._columns)
                if source is feed
            ]
            stack_args = (arg for i, name in feed_cols for arg in (lit(i), col(name)))
            return stack(lit(len(feed_cols)), *stack_args).alias("column_no", "value")

        return union_all(
            df.select(stack_columns(feed), *extra_cols)
            for feed, df in self._tables.items()
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Replace ``column_no`` with ``feed`` and ``column_name``."""
        index = col("column_no")
        feed_name = lit([feed.name for feed, _ in self._columns])[index].alias("feed")
        column_name = lit([name for _, name in self._columns])[index].alias(
            "column_name"
        )
        return rows.select(feed_name, column_name, "*").drop("column_no")

    def computed(self, stats: DataFrame) -> DataFrame:
        """Materialize ``stats``, scaling the partition count with the input to keep tasks small.

        Each task holds all of its distinct values in memory, both before and after the shuffle.
        """
        spark = stats.sparkSession
        with default_settings(spark, SMALL_TASK_CONF):
            num_splits = sum(df.rdd.getNumPartitions() for df in self._tables.values())
            with shuffle_partitions(spark, num_splits * _PARTITIONS_PER_SPLIT):
                return self.named(materialize(stats))

    def summary(self, *extra_aggs: Column) -> DataFrame:
        """Compute row, null and distinct counts per column, plus any ``extra_aggs``.

        The extra aggregates can reference ``value`` and its frequency, ``rows``.
        """
        value_counts = (
            self.rows().groupBy("column_no", "value").agg(count("*").alias("rows"))
        )
        # Pad each column with a zero-count null so that empty tables still appear in the result.
        indices = value_counts.sparkSession.range(len(self._columns), numPartitions=1)
        padding = indices.select(
            col("id").cast("int").alias("column_no"), lit(0).alias("rows")
        )
        return self.computed(
            union_all([value_counts, padding])
            .groupBy("column_no")
            .agg(
                F.sum("rows").alias("row_count"),
                sum_if(~all_not_null("value"), "rows").alias("null_count"),
                count("value").alias("distinct_count"),
                *extra_aggs,
            )
        )


def key_uniqueness(tables: Tables) -> DataFrame:
    """Compare each table's row count with its exact distinct key count."""
    stats = _UnpivotedColumns(tables, lambda feed: [feed.key]).summary()
    return stats.select(
        "feed",
        col("column_name").alias("key_column"),
        "row_count",
        col("distinct_count").alias("distinct_row_count"),
        col("null_count").alias("null_key_count"),
        (col("row_count") == col("distinct_count")).alias("is_unique"),
    )


def find_duplicate_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Find a feed's duplicate keys, with their version counts and the columns that differ.

    Most keys are unique, so counting by key first avoids comparing their rows.
    """

    def has_multiple_values(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    duplicate_keys = raw.groupBy(feed.key).count().filter("count > 1").select(feed.key)
    versions = (
        look_up(raw, duplicate_keys, feed.key, "semi")
        .groupBy(*feed.columns)
        .agg(
            count("*").alias("copies"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )
    differing_cols = array(
        *(when(has_multiple_values(name), name) for name in feed.columns[1:])
    )
    return versions.groupBy(
        feed_name_column(feed), col(feed.key).alias("key_value")
    ).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        array_compact(differing_cols).alias("differing_columns"),
        F.min("first_seen").alias("first_ingest_date"),
        F.max("last_seen").alias("last_ingest_date"),
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute null and distinct counts, the mode and the maximum length of each string column."""
    sort_key = when(
        all_not_null("value"), struct((-col("rows")).alias("rarity"), "value")
    )
    stats = _UnpivotedColumns(tables, lambda feed: feed.columns).summary(
        F.min(sort_key).value.alias("top_value"),
        coalesce(-F.min(sort_key).rarity, lit(0)).alias("top_count"),
        F.max(length("value")).alias("max_length"),
    )
    return stats.withColumn("is_redundant", col("distinct_count") <= 1)


def fingerprint_columns(tables: Tables) -> DataFrame:
    """Compute statistics per string column to detect values or partitions changed in transit."""
    # Profile the partition value as an extra column so that the files are scanned only once.
    partition_value = col("ingest_date").cast("string")
    with_partition = {
        feed: df.withColumn("folder", partition_value) for feed, df in tables.items()
    }
    is_partition_col = col("column_name") == "folder"
    partition_count = F.max(when(is_partition_col, col("distinct_count")))
    total_length = coalesce(F.sum(length("value") * col("rows")), lit(0))
    return (
        _UnpivotedColumns(with_partition, lambda feed: [*feed.columns, "folder"])
        .summary(total_length.alias("total_length"))
        .withColumn("folder_count", partition_count.over(Window.partitionBy("feed")))
        .filter(~is_partition_col)
    )


def profile_value_patterns(tables: Tables) -> DataFrame:
    """Profile the formats of date and numeric columns, masking digits as 9 and letters as A."""

    def get_parsed_columns(feed: Feed) -> list[str]:
        return [*PARSERS[feed], *(ORDER_DATE_COLUMNS if feed is ORDERS else ())]

    unpivoted = _UnpivotedColumns(tables, get_parsed_columns)
    by_value = unpivoted.rows("ingest_date").groupBy("column_no", "value")
    value_counts = by_value.agg(
        count("*").alias("rows"), F.min("ingest_date").alias("first_seen")
    )
    mask_chars = "9" * len(digits) + "A" * len(ascii_letters)
    pattern = translate("value", digits + ascii_letters, mask_chars).alias("pattern")
    patterns = value_counts.groupBy("column_no", pattern).agg(
        F.sum("rows").alias("row_count"),
        F.min("value").alias("example_value"),
        F.min("first_seen").alias("first_ingest_date"),
    )
    return unpivoted.computed(patterns)
