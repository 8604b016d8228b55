"""As-of joins and daily totals that avoid joining each row to every date or every version."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    last,
    lead,
    lit,
    sequence,
    struct,
)

from shelfline.operators.relational import all_not_null, look_up, union_all
from shelfline.session import materialize

DayRange = tuple[date | None, date | None]


def get_ingest_date_range(raw_df: DataFrame) -> DayRange:
    """Return the min and max ``ingest_date`` of a raw table; both are ``None`` if it is empty."""
    return tuple(raw_df.agg(F.min("ingest_date"), F.max("ingest_date")).first())


def join_as_of(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the version of its key effective on ``date_col``, or nulls if there is none.

    ``versions`` must have one row per key and ``valid_from_col``. Only the distinct dates per key
    in ``rows`` are unioned with the versions, so each window partition is bounded by the number of
    calendar days, however skewed the key is.
    """
    rows = materialize(rows)
    lookup_keys = (
        rows.select(*keys, date_col).filter(all_not_null(*keys, date_col)).distinct()
    )
    version_struct = struct(
        *(column for column in versions.columns if column not in keys)
    )
    version_rows = versions.select(
        *keys, col(valid_from_col).alias(date_col), version_struct.alias("_offered")
    )
    is_lookup_row = col("_offered").isNull()
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    effective_versions = (
        union_all([version_rows, lookup_keys])
        .withColumn(
            "_in_force", last("_offered", ignorenulls=True).over(running_window)
        )
        .filter(is_lookup_row)
        .select(*keys, date_col, "_in_force.*")
    )
    return look_up(rows, effective_versions, [*keys, date_col])


def compute_daily_totals(
    intervals: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    period: DayRange,
    date_col: str,
) -> DataFrame:
    """Sum the measures of the intervals active on each day of ``period``.

    An interval runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if
    open-ended). Totals are running sums of a positive delta at each start and a negative delta at
    each end, so the cost scales with intervals plus days rather than their product. The first
    measure must count the intervals: days where it is zero are dropped. A total that overflows
    64 bits is null.
    """
    period_start, period_end = (lit(bound).cast("date") for bound in period)
    interval_start = greatest("valid_from", period_start)
    boundaries = array(
        struct(interval_start.alias(date_col), lit(1).alias("_sign")),
        struct(col("valid_to").alias(date_col), lit(-1).alias("_sign")),
    )
    deltas = (
        intervals.filter(col("valid_to").isNull() | (col("valid_to") > interval_start))
        .select(*keys, *measures, inline(boundaries))
        .filter(col(date_col) <= period_end)
        .groupBy(*keys, date_col)
        .agg(
            *(F.sum(col(measure) * col("_sign")).alias(measure) for measure in measures)
        )
    )
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    running_totals = deltas.select(
        *keys,
        date_col,
        coalesce(date_sub(lead(date_col).over(date_window), 1), period_end).alias(
            "_until"
        ),
        *(
            F.sum(measure).over(date_window).try_cast("bigint").alias(measure)
            for measure in measures
        ),
    )
    return running_totals.filter(col(measures[0]) > 0).select(
        *keys, explode(sequence(date_col, "_until")).alias(date_col), *measures
    )
