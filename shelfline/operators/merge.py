"""Upsert helpers for tables with one row per key. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``changes`` applied, replacing matched rows and inserting new ones."""
    return null_safe_join(target, changes, keys, "anti").unionByName(
        changes.select(*target.columns)
    )


def get_rows_to_upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    precedence_cols: Sequence[str],
    compare_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the changes that are new or supersede their target row, dropping stale ones.

    Adds a ``replaced`` struct with the target row's ``compare_cols`` and ``extra_cols``, and a
    ``merge_action``: INSERTED for a new key, UPDATED if ``compare_cols`` differ, else UNCHANGED.
    """
    matched_target = null_safe_join(target, changes, keys, "semi").select(
        *keys,
        struct(*precedence_cols).alias("_rank"),
        struct(*compare_cols, *extra_cols).alias("replaced"),
    )
    old_values = struct(*(col("replaced")[name].alias(name) for name in compare_cols))
    is_new = col("replaced").isNull()
    merge_action = (
        when(is_new, "INSERTED")
        .when(struct(*compare_cols) == old_values, "UNCHANGED")
        .otherwise("UPDATED")
    )
    return (
        null_safe_join(changes, matched_target, keys, "left")
        .filter(is_new | (struct(*precedence_cols) > col("_rank")))
        .select(*changes.columns, "replaced", merge_action.alias("merge_action"))
    )
