"""Supplier and carrier on-time performance, based on reported status and on delivery dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    arrays_overlap,
    bool_or,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    desc,
    isnull,
    lag,
    lit,
    rank,
    size,
    trunc,
    when,
)

from shelfline.functions.rules import is_on_time
from shelfline.operators.distinct import preaggregate_ids, count_preaggregated_ids
from shelfline.operators.facts import aggregate_daily_deliveries, with_delivery_outcome
from shelfline.operators.relational import (
    all_not_null,
    get_latest_per_key,
    look_up,
    safe_divide,
    sum_if,
    union_all,
)
from shelfline.session import materialize

ON_TIME_DAYS = 3
MIN_RANKED_DELIVERIES = 10
LEAD_PERCENTILES = (50, 90, 99)


def _join_deliveries_to_orders(
    deliveries: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pre-aggregate deliveries and join them to every order row with the same ``order_id``.

    The join key is skewed: a placeholder id can have millions of deliveries and appear under every
    supplier. Pre-aggregation reduces those deliveries to a few rows. Both sides grow with the
    data, so neither is ever broadcast.
    """
    return preaggregate_ids(deliveries, "delivery_id").join(
        orders.hint("merge"), "order_id", how
    )


def _select_reported_deliveries(deliveries: DataFrame, *extra_cols: str) -> DataFrame:
    return deliveries.filter(all_not_null("order_id", "delivery_status")).select(
        "delivery_id", "order_id", is_on_time().alias("on_time"), *extra_cols
    )


def _with_on_time_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "on_time_rate", safe_divide("on_time_delivery_count", "delivery_count")
    )


def compute_supplier_on_time_rate(
    orders: DataFrame, deliveries: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute the on-time rate of deliveries with a status, per supplier and ``group_cols``."""
    suppliers = orders.select("order_id", "supplier_id").distinct()
    joined = _join_deliveries_to_orders(
        _select_reported_deliveries(deliveries, *group_cols), suppliers
    )
    count_conditions = {
        "delivery_count": None,
        "on_time_delivery_count": col("on_time"),
    }
    return _with_on_time_rate(
        count_preaggregated_ids(
            joined, ["supplier_id", *group_cols], "delivery_id", count_conditions
        )
    )


def _compute_secondary_order_adjustments(
    versions: DataFrame, main_orders: DataFrame, order_stores: DataFrame
) -> DataFrame:
    """Compute store count increments from secondary orders that the main order does not cover."""
    main_orders = main_orders.withColumnsRenamed(
        {"order_id": "main_order", "on_time": "main_on_time"}
    )
    main_stores = order_stores.toDF("main_order", "store_id").withColumn(
        "is_main_store", lit(True)
    )
    is_counted = all_not_null("is_main_store")
    is_newly_on_time = col("on_time") & ~(is_counted & col("main_on_time"))
    return (
        look_up(versions, main_orders, "delivery_id", "inner")
        .filter(col("order_id") != col("main_order"))
        .transform(look_up, order_stores, "order_id", "inner")
        .groupBy(*main_orders.columns, "store_id")
        .agg(bool_or("on_time").alias("on_time"))
        .transform(look_up, main_stores, ["main_order", "store_id"])
        .select(
            "store_id",
            (~is_counted).cast("int").alias("deliveries"),
            is_newly_on_time.cast("int").alias("on_time_deliveries"),
        )
    )


def compute_store_on_time_rate(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the on-time rate of deliveries with a status, per ordering store.

    Unlike suppliers, the number of stores grows with the data, so joining even the few
    multi-version deliveries to every store of a placeholder id would cause too much fan-out. Each
    such delivery is aggregated under its main order (the one with the most stores), and only its
    secondary orders are joined row by row.
    """
    order_stores = orders.select("order_id", "store_id").dropna()
    preaggregated = materialize(
        preaggregate_ids(_select_reported_deliveries(deliveries), "delivery_id")
    )
    versions = materialize(
        preaggregated.filter(all_not_null("delivery_id")).drop("bundle_size")
    )
    version_order_ids = versions.select("order_id").distinct()
    version_stores = materialize(
        look_up(order_stores, version_order_ids, "order_id", "semi").distinct()
    )
    with_store_counts = look_up(
        versions, version_stores.groupBy("order_id").count(), "order_id", "inner"
    )
    main_orders = get_latest_per_key(
        with_store_counts, ["delivery_id"], ["count", "order_id", "on_time"]
    ).drop("count")

    per_main_order = (
        union_all(
            [
                preaggregated.filter(~all_not_null("delivery_id")),
                main_orders.withColumn("bundle_size", lit(1)),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.sum("bundle_size").alias("deliveries"),
            sum_if(col("on_time"), "bundle_size").alias("on_time_deliveries"),
        )
    )
    base_counts = look_up(
        order_stores.distinct(), per_main_order.hint("merge"), "order_id", "inner"
    )
    return _with_on_time_rate(
        union_all(
            [
                base_counts,
                _compute_secondary_order_adjustments(
                    versions, main_orders, version_stores
                ),
            ]
        )
        .groupBy("store_id")
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            F.sum("on_time_deliveries").alias("on_time_delivery_count"),
        )
    )


def compute_date_based_on_time_rate(
    orders: DataFrame, deliveries: DataFrame, within_days: int = ON_TIME_DAYS
) -> DataFrame:
    """Compute supplier on-time rates from dates only. A delivery before its order is not on time."""
    # The collected set is bounded by the number of calendar days, however often an order id is reused.
    order_dates = (
        orders.groupBy("order_id", "supplier_id")
        .agg(collect_set("order_date_refined").alias("order_dates"))
        .filter(size("order_dates") > 0)
    )
    delivery_date = col("actual_delivery_date")
    dated_deliveries = deliveries.select(
        "delivery_id", "order_id", delivery_date
    ).dropna()
    lookback_dates = array(
        *(date_sub(delivery_date, days) for days in range(within_days + 1))
    )
    count_conditions = {
        "delivery_count": None,
        "on_time_delivery_count": arrays_overlap("order_dates", lookback_dates),
        "before_order_count": delivery_date < array_max("order_dates"),
    }
    joined = _join_deliveries_to_orders(dated_deliveries, order_dates)
    return _with_on_time_rate(
        count_preaggregated_ids(
            joined, ["supplier_id"], "delivery_id", count_conditions
        )
    )


def rank_suppliers_by_month(
    orders: DataFrame,
    deliveries: DataFrame,
    min_deliveries: int = MIN_RANKED_DELIVERIES,
) -> DataFrame:
    """Rank suppliers by on-time rate within each month and include their previous month's rank."""
    keys = ["supplier_id", "delivery_month"]
    with_month = deliveries.withColumn(
        "delivery_month", trunc("actual_delivery_date", "month")
    )
    # Both windows run over aggregated data, with one row per supplier and month.
    rank_window = Window.partitionBy("delivery_month").orderBy(desc("on_time_rate"))
    supplier_window = Window.partitionBy("supplier_id").orderBy("delivery_month")
    is_consecutive = lag("delivery_month").over(supplier_window) == add_months(
        "delivery_month", -1
    )
    return (
        compute_supplier_on_time_rate(orders, with_month, "delivery_month")
        .filter(all_not_null(*keys) & (col("delivery_count") >= min_deliveries))
        .withColumn("month_rank", rank().over(rank_window))
        .withColumn(
            "previous_rank",
            when(is_consecutive, lag("month_rank").over(supplier_window)),
        )
        .drop("on_time_delivery_count")
    )


def compute_lead_time_percentiles(
    order_facts: DataFrame, delivery_facts: DataFrame
) -> DataFrame:
    """Compute exact lead time percentiles per supplier from a histogram of whole days."""
    histogram = (
        with_delivery_outcome(order_facts, delivery_facts)
        .filter(col("lead_days") >= 0)
        .groupBy("supplier_id", "lead_days")
        .agg(count("*").alias("orders"))
    )
    supplier_window = Window.partitionBy("supplier_id")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("orders").over(supplier_window.orderBy("lead_days")),
            "order_count": F.sum("orders").over(supplier_window),
        }
    )
    return cumulative_counts.groupBy("supplier_id", "order_count").agg(
        *(
            F.min(
                when(
                    col("so_far") * 100 >= col("order_count") * percentile,
                    col("lead_days"),
                )
            ).alias(f"p{percentile}_days")
            for percentile in LEAD_PERCENTILES
        )
    )


def compute_carrier_timeliness(
    order_facts: DataFrame, delivery_facts: DataFrame
) -> DataFrame:
    """Count deliveries before, on and after the expected date, per carrier and month."""
    delay_days = datediff("actual_delivery_date", "expected_delivery_date")
    return (
        aggregate_daily_deliveries(delivery_facts, order_facts)
        .filter(delay_days.isNotNull())
        .groupBy(
            "carrier", trunc("actual_delivery_date", "month").alias("delivery_month")
        )
        .agg(
            F.sum("deliveries").alias("delivery_count"),
            sum_if(delay_days < 0, "deliveries").alias("early_count"),
            sum_if(delay_days == 0, "deliveries").alias("on_day_count"),
            sum_if(delay_days > 0, "deliveries").alias("late_count"),
            sum_if(delay_days > 0, "on_time_claims").alias("contradicted_count"),
            (sum_if(delay_days <= 0, "deliveries") / F.sum("deliveries")).alias(
                "kept_rate"
            ),
        )
    )


def count_missing_statuses(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count deliveries excluded from on-time rates by a null status, per supplier and carrier.

    ``deliveries`` must be refined rows that include the ``was_shifted`` column.
    """
    lacks_status = isnull("delivery_status").alias("lacks_status")
    joined = _join_deliveries_to_orders(
        deliveries.select(
            "delivery_id", "order_id", "carrier", lacks_status, "was_shifted"
        ),
        orders.select("order_id", "supplier_id").distinct(),
        "left",
    )
    count_conditions = {
        "delivery_count": None,
        "missing_count": col("lacks_status"),
        "realigned_count": col("was_shifted"),
    }
    return (
        count_preaggregated_ids(
            joined, ["supplier_id", "carrier"], "delivery_id", count_conditions
        )
        .filter(col("missing_count") > 0)
        .withColumn("missing_share", safe_divide("missing_count", "delivery_count"))
    )
