"""Fill rate (the share of orders delivered) by store, rollup level and week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from shelfline.functions.rules import is_delivered
from shelfline.operators.distinct import (
    preaggregate_ids,
    count_preaggregated_ids,
    count_distinct_ids,
)
from shelfline.operators.relational import all_not_null, look_up, safe_divide, union_all

ROLLUP_LEVELS = {
    "TOTAL": (),
    "REGION": ("region",),
    "CITY": ("region", "city"),
    "FORMAT": ("format",),
}
TRAILING_WEEKS = 4
# Each week is first reported at 02:00 on the following Monday.
FIRST_REPORT_DELAY = timedelta(days=7, hours=2)


def _week_start() -> Column:
    return trunc("order_date_refined", "week")


def fill_rate(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct order count per group and the share with at least one delivered row."""
    conditions = {"order_count": None, "delivered_order_count": is_delivered()}
    return count_distinct_ids(orders, keys, "order_id", conditions).withColumn(
        "fill_rate", safe_divide("delivered_order_count", "order_count")
    )


def compute_fill_rate_rollup(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute the fill rate at each of the ``ROLLUP_LEVELS``, counting an order once per group."""
    dimensions = ["region", "city", "format"]
    grouping_sets = [
        struct(
            lit(level).alias("rollup_level"),
            *(when(lit(dim in group_keys), col(dim)).alias(dim) for dim in dimensions),
        )
        for level, group_keys in ROLLUP_LEVELS.items()
    ]
    outcomes = orders.select("order_id", "store_id", is_delivered().alias("delivered"))
    # Rows with a null id are not counted, but their groups still appear in the output.
    null_id_rows = outcomes.filter(~all_not_null("order_id")).distinct()
    preaggregated = union_all([preaggregate_ids(outcomes, "order_id"), null_id_rows])
    enriched = look_up(
        preaggregated, stores.select("store_id", *dimensions), "store_id"
    )
    exploded = enriched.select(*preaggregated.columns, inline(array(*grouping_sets)))
    is_countable = all_not_null("bundle_size")
    conditions = {
        "order_count": is_countable,
        "delivered_order_count": is_countable & col("delivered"),
    }
    counts = count_preaggregated_ids(
        exploded, ["rollup_level", *dimensions], "order_id", conditions
    )
    return counts.withColumn(
        "fill_rate", safe_divide("delivered_order_count", "order_count")
    )


def compute_fill_rate_trend(orders: DataFrame) -> DataFrame:
    """Compute each store's weekly and trailing four-week fill rates.

    Distinct counts are not additive across weeks, so orders are pre-aggregated and each row is
    exploded into every week whose trailing window includes it.
    """
    last_week = date_add("week", 7 * (TRAILING_WEEKS - 1))
    weeks = sequence("week", last_week, lit(timedelta(weeks=1)))
    outcome_columns = _week_start().alias("week"), is_delivered().alias("delivered")
    preaggregated = preaggregate_ids(
        orders.select("order_id", "store_id", *outcome_columns), "order_id"
    )
    exploded = preaggregated.withColumn("week_start", explode(weeks))
    is_current_week = col("week") == col("week_start")
    conditions = {
        "order_count": is_current_week,
        "delivered_count": is_current_week & col("delivered"),
        "order_count_4w": None,
        "delivered_count_4w": col("delivered"),
    }
    return (
        count_preaggregated_ids(
            exploded, ["store_id", "week_start"], "order_id", conditions
        )
        .filter(col("order_count") > 0)
        .select(
            "store_id",
            "week_start",
            "order_count",
            safe_divide("delivered_count", "order_count").alias("fill_rate"),
            "order_count_4w",
            safe_divide("delivered_count_4w", "order_count_4w").alias("fill_rate_4w"),
        )
    )


def compute_fill_rate_restatement(orders: DataFrame) -> DataFrame:
    """Compute each store's weekly fill rate as first reported and after late-arriving rows.

    ``orders`` must be refined rows that include ``arrived_at``.
    """
    weekly = orders.withColumn("week_start", _week_start()).filter(
        all_not_null("week_start")
    )
    first_report_cutoff = col("week_start").cast("timestamp_ntz") + lit(
        FIRST_REPORT_DELAY
    )
    arrived_by_cutoff = col("arrived_at") <= first_report_cutoff
    conditions = {
        "first_order_count": arrived_by_cutoff,
        "first_delivered_count": arrived_by_cutoff & is_delivered(),
        "final_order_count": None,
        "final_delivered_count": is_delivered(),
    }
    return count_distinct_ids(
        weekly, ["store_id", "week_start"], "order_id", conditions
    ).select(
        "store_id",
        "week_start",
        "first_order_count",
        safe_divide("first_delivered_count", "first_order_count").alias(
            "first_fill_rate"
        ),
        "final_order_count",
        safe_divide("final_delivered_count", "final_order_count").alias(
            "final_fill_rate"
        ),
    )
