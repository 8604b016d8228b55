"""Demand forecasting per store and SKU.

Most store-SKU pairs have intermittent demand, so last month's total is mostly noise. As in
Croston's method, order frequency and order size are estimated separately from the full history.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log,
    try_divide,
    try_sum,
    when,
)

from shelfline.operators.facts import STORE_SKU_KEY
from shelfline.operators.purchasing import is_dated_purchase
from shelfline.operators.relational import all_not_null
from shelfline.session import materialize

HORIZON_DAYS = 28
# Half-life of the exponential decay that weights past orders when estimating the order rate.
HALF_LIFE_DAYS = 56
# Expected order count at which the size estimate is halfway from geometric to arithmetic mean.
SHRINKAGE_ORDERS = 5


def _estimate_median_order_count(expected_orders: Column) -> Column:
    """Approximate the Poisson median, the point estimate that minimizes absolute error."""
    return when(expected_orders > math.log(2), expected_orders - 1 / 6).otherwise(0.0)


def _estimate_order_size(expected_orders: Column) -> Column:
    """Interpolate from the typical to the mean order size as the expected order count grows.

    A single order is likely to be near the typical size, whereas many orders average to the mean.
    """
    typical = col("typical_order")
    mean = col("mean_order")
    return typical * F.pow(
        mean / typical, expected_orders / (expected_orders + SHRINKAGE_ORDERS)
    )


def forecast_demand(
    orders: DataFrame, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast demand over ``days`` days from ``start`` for each store-SKU pair with prior orders.

    The chain-wide order count is assumed to match the previous period and is allocated to pairs by
    their recency-weighted share. The typical order size is the geometric mean, which is robust to
    mistyped quantities. Orders on or after ``start`` contribute only to ``actual_quantity``.
    """
    age = datediff(lit(start), "order_date")
    quantity = col("quantity_ordered")
    is_past = age > 0
    is_previous = age.between(1, days)
    is_actual = age.between(1 - days, 0)
    pair_stats = materialize(
        orders.filter(is_dated_purchase() & all_not_null(*STORE_SKU_KEY))
        .groupBy(*STORE_SKU_KEY)
        .agg(
            try_sum(when(is_previous, quantity).otherwise(0)).alias(
                "previous_quantity"
            ),
            try_sum(when(is_actual, quantity).otherwise(0)).alias("actual_quantity"),
            count_if(is_previous).alias("previous_orders"),
            F.sum(when(is_past, F.pow(0.5, age / HALF_LIFE_DAYS))).alias("pace"),
            exp(avg(when(is_past, log(quantity)))).alias("typical_order"),
            avg(when(is_past, quantity)).alias("mean_order"),
        )
        .filter(all_not_null("pace"))
    )
    rate_scale = pair_stats.select(
        try_divide(F.sum("previous_orders"), F.sum("pace"))
    ).scalar()
    expected_orders = col("pace") * coalesce(rate_scale, lit(0.0))
    forecast = F.round(
        _estimate_median_order_count(expected_orders)
        * _estimate_order_size(expected_orders),
        3,
    )
    return pair_stats.select(
        *STORE_SKU_KEY,
        "previous_quantity",
        "actual_quantity",
        forecast.alias("forecast_quantity"),
    )
