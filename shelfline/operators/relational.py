"""General DataFrame helpers, designed to avoid single-task bottlenecks on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, allows predicate pushdown."""
    return reduce(and_, (col(column).isNotNull() for column in columns))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order`` descending, nulls last.

    Spark also applies the one-row-per-key limit before the shuffle, so even a heavily skewed key
    shuffles only one row from each input task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(col(column).desc_nulls_last() for column in order if column not in keys)
    )
    return (
        rows.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def look_up(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a dimension of any size on a possibly skewed key. Null keys never match.

    Spark broadcasts the dimension only if it is small. Otherwise it splits skewed partitions,
    unless an adjacent operation, such as a group-by on the join key, shares the join's
    partitioning. Wrapping the join key in a struct prevents that partitioning from being shared.
    """
    keys = [on] if isinstance(on, str) else on
    keyed_dim = (
        dimension.filter(all_not_null(*keys))
        .withColumn("_key", struct(*keys))
        .drop(*keys)
    )
    return rows.join(keyed_dim, struct(*keys) == col("_key"), how).drop("_key")


def needs_repartition(rows: DataFrame, column: str) -> bool:
    """Return whether a write partitioned by ``column`` needs a repartition to avoid excess files.

    Each task writes one file per partition value it holds. This check reads only ``column``.
    """
    task_values = rows.select(
        spark_partition_id().alias("task"), struct(column).alias("value")
    )
    aggs = count("*"), count_distinct("value"), coalesce(F.max("task") + 1, lit(0))
    num_files, num_values, num_tasks = task_values.distinct().agg(*aggs).first()
    return num_files > 1.5 * num_values + num_tasks


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is zero or null."""
    return try_divide(col(numerator), col(denominator))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``; other rows contribute 0."""
    return F.sum(when(condition, col(column)).otherwise(0))


def widen_to_decimal(column: str) -> Column:
    """Cast a 64-bit integer to decimal so that an outlier cannot overflow an intermediate sum."""
    return col(column).cast("decimal(20, 0)")
