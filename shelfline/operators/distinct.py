"""Exact distinct id counts per group, robust to skew in both groups and ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, lit, when

from shelfline.operators.relational import all_not_null, look_up, sum_if

# Maps each output column to a condition that one of an id's rows must meet, or ``None`` for all ids.
CountConditions = Mapping[str, Column | None]


def _resolve_conditions(conditions: CountConditions) -> dict[str, Column]:
    return {
        name: lit(True) if condition is None else condition
        for name, condition in conditions.items()
    }


def count_distinct_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, conditions: CountConditions
) -> DataFrame:
    """Count the distinct non-null ids per group for each condition.

    Multiple ``count_distinct`` calls would duplicate every row once per call. Aggregating by group
    and id first computes all counts in one pass and distributes a skewed group by id.
    """
    per_id = rows.groupBy(*keys, id_column).agg(
        *(
            bool_or(condition).alias(name)
            for name, condition in _resolve_conditions(conditions).items()
        )
    )
    return per_id.groupBy(*keys).agg(
        *(
            count_if(all_not_null(id_column) & col(name)).alias(name)
            for name in conditions
        )
    )


def preaggregate_ids(rows: DataFrame, id_column: str) -> DataFrame:
    """Pre-aggregate rows before a fan-out, preserving exact distinct id counts.

    Nearly all ids have a single distinct row. Those with identical values collapse into one row
    with a null id and their count as ``bundle_size``. Other ids keep their distinct rows, with a
    ``bundle_size`` of 0, so each is counted once even if several of its rows fall in one group.
    """
    # Both branches reuse this shuffle, so the input is scanned only once.
    rows = rows.filter(all_not_null(id_column)).distinct()
    multi_version_ids = (
        rows.groupBy(id_column)
        .agg(count("*").alias("_versions"))
        .filter("_versions > 1")
    )
    return (
        look_up(rows, multi_version_ids, id_column)
        .withColumn(id_column, when(all_not_null("_versions"), col(id_column)))
        .groupBy(*rows.columns)
        .agg(count_if(~all_not_null(id_column)).alias("bundle_size"))
    )


def count_preaggregated_ids(
    rows: DataFrame, keys: Sequence[str], id_column: str, conditions: CountConditions
) -> DataFrame:
    """Count distinct ids in ``preaggregate_ids`` output. Aggregated rows must not repeat in a group."""

    def count_matching_ids(flag_column: str) -> Column:
        return greatest(
            sum_if(col(flag_column), "bundle_size"), bool_or(flag_column).cast("bigint")
        )

    per_id = (
        rows.withColumns(_resolve_conditions(conditions))
        .groupBy(*keys, id_column)
        .agg(*(count_matching_ids(name).alias(name) for name in conditions))
    )
    return per_id.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in conditions))
