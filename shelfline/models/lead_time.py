"""Attribute lead time to suppliers, carriers and stores by backfitting an additive model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct

from shelfline.operators.facts import aggregate_daily_deliveries
from shelfline.operators.relational import all_not_null
from shelfline.session import materialize

FACTORS = ("supplier", "carrier", "store")
BACKFIT_ITERATIONS = 10
MAX_LEAD_DAYS = 60

_LANE_KEY = ["supplier", "carrier"]


def aggregate_lead_times(
    order_facts: DataFrame, delivery_facts: DataFrame
) -> DataFrame:
    """Count and average the in-range delivery lead times per supplier, carrier and store."""
    return (
        aggregate_daily_deliveries(delivery_facts, order_facts)
        .withColumnsRenamed({"supplier_id": "supplier", "store_id": "store"})
        .withColumn("lead", datediff("actual_delivery_date", "order_date"))
        .filter(col("lead").between(0, MAX_LEAD_DAYS) & all_not_null(*FACTORS))
        .groupBy(*FACTORS)
        .agg(*_weighted_mean_aggs("lead"))
    )


def _weighted_mean_aggs(*columns: str) -> list[Column]:
    """Build aggregates for total deliveries and the delivery-weighted mean of each column."""
    deliveries = F.sum("deliveries")
    return [
        deliveries.alias("deliveries"),
        *(
            (F.sum(col("deliveries") * col(name)) / deliveries).alias(name)
            for name in columns
        ),
    ]


def _refit_effect(factor: str) -> Column:
    """Estimate each member's effect as its weighted mean residual after the other two factors."""
    window = Window.partitionBy(factor)
    residual = col("excess") - sum(
        col(f"{other}_effect") for other in FACTORS if other != factor
    )
    return F.sum(col("deliveries") * residual).over(window) / F.sum("deliveries").over(
        window
    )


def attribute_lead_time(
    lead_times: DataFrame, iterations: int = BACKFIT_ITERATIONS
) -> DataFrame:
    """Return each factor member's mean lead time, both raw and adjusted for the other factors.

    Each iteration refits the supplier, carrier and store effects, in that order. The first two
    need only the means per lane (supplier-carrier pair), so an iteration scans ``lead_times`` once
    and materializes only the lane effects. Window partitions hold at most one row per lane.
    """
    lead_times = materialize(lead_times)
    global_mean = lit(lead_times.agg(*_weighted_mean_aggs("lead")).first().lead).cast(
        "double"
    )
    lead_times = lead_times.withColumn("excess", col("lead") - global_mean)

    fitted = lead_times.withColumns(
        {f"{factor}_effect": lit(0.0) for factor in FACTORS}
    )
    lane_means = _weighted_mean_aggs("excess", "carrier_effect", "store_effect")
    supplier_effect, carrier_effect, store_effect = map(_refit_effect, FACTORS)
    for _ in range(iterations):
        lane_effects = materialize(
            fitted.groupBy(*_LANE_KEY)
            .agg(*lane_means)
            .withColumn("supplier_effect", supplier_effect)
            .select(
                *_LANE_KEY, "supplier_effect", carrier_effect.alias("carrier_effect")
            )
        )
        fitted = lead_times.join(lane_effects, _LANE_KEY).withColumn(
            "store_effect", store_effect
        )

    effect_structs = (
        struct(
            lit(factor).alias("factor"),
            col(factor).alias("member"),
            col(f"{factor}_effect").alias("effect"),
        )
        for factor in FACTORS
    )
    return (
        fitted.select("deliveries", "lead", inline(array(*effect_structs)))
        .groupBy("factor", "member")
        .agg(*_weighted_mean_aggs("lead", "effect"))
        .select(
            "factor",
            "member",
            col("deliveries").alias("delivery_count"),
            col("lead").alias("mean_lead_days"),
            (global_mean + col("effect")).alias("adjusted_lead_days"),
        )
    )
