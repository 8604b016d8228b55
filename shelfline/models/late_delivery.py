"""Predict the probability that an order is not delivered on time, using order-time features.

Suppliers and stores have too high a cardinality for one-hot encoding, so they are target encoded:
their outcome counts are stored in a table, joined to the orders and used as regression features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    weekday,
)

from shelfline.models import logistic
from shelfline.operators.facts import with_delivery_outcome
from shelfline.operators.relational import all_not_null, look_up
from shelfline.sources.warehouse import Warehouse

FACTORS = ("supplier_id", "store_id", "region")
# Weight of the smoothing prior, in orders. Shrinks small samples towards the global miss rate.
PRIOR_ORDERS = 20
MAX_PROMISED_LEAD_DAYS = 21

_OVERALL = "overall"


def label_orders(order_facts: DataFrame, delivery_facts: DataFrame) -> DataFrame:
    """Return dated orders with a reported delivery, labelled ``missed`` if none was on time."""
    return (
        with_delivery_outcome(
            order_facts.filter(all_not_null("order_date")), delivery_facts
        )
        .filter(col("reported_count") > 0)
        .select(
            "order_id",
            "store_id",
            "supplier_id",
            "quantity_ordered",
            "order_date",
            "expected_delivery_date",
            (col("on_time_count") == 0).alias("missed"),
        )
    )


def _features() -> dict[str, Column]:
    promised_days = datediff("expected_delivery_date", "order_date")
    return {
        **{f"{factor}_record": col(f"{factor}_record") for factor in FACTORS},
        **{f"weekday_{day}": weekday("order_date") == day for day in range(1, 7)},
        "promised_days": logistic.clamp(promised_days, 0, MAX_PROMISED_LEAD_DAYS),
        "no_promise": promised_days.isNull(),
        "log_quantity": log1p(greatest("quantity_ordered", lit(0))),
    }


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


class LateDeliveryModel:
    """Late delivery classifier, persisted in the warehouse so that any session can score orders."""

    def __init__(self, warehouse: Warehouse, stores: DataFrame):
        self._records = warehouse.table("models", "late_delivery_records")
        self._weights = warehouse.table("models", "late_delivery_weights")
        self._regions = stores.select("store_id", "region")

    def train(self, training_df: DataFrame) -> LateDeliveryModel:
        """Train on the output of ``label_orders`` and overwrite the stored model."""
        with_region = look_up(training_df, self._regions, "store_id")
        self._records.replace(
            with_region.withColumn(_OVERALL, lit(""))
            .unpivot("missed", [*FACTORS, _OVERALL], "factor", "member")
            .groupBy("factor", "member")
            .agg(count("*").alias("orders"), count_if("missed").alias("misses"))
        )
        # Leave-one-out encoding: exclude each row's own label to avoid target leakage.
        encoded = self._with_records(with_region, 1, col("missed").cast("int"))
        logistic.fit(encoded, _features(), "missed", self._weights)
        return self

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``miss_probability`` to order facts. Unseen ids fall back to the global miss rate."""
        encoded = self._with_records(look_up(orders, self._regions, "store_id"))
        probability = logistic.predict_probability(_features(), self._weights)
        return encoded.select(*orders.columns, probability.alias("miss_probability"))

    def _with_records(
        self,
        orders: DataFrame,
        excluded_orders: int = 0,
        excluded_misses: Column | int = 0,
    ) -> DataFrame:
        """Target encode each factor as its smoothed log odds of a miss minus the global value."""
        target_stats = self._records.read()
        totals = target_stats.filter(col("factor") == _OVERALL).first()
        prior_rate = lit((totals.misses + 1) / (totals.orders + 2) if totals else 0.5)
        smoothed_misses = col("misses") - excluded_misses + PRIOR_ORDERS * prior_rate
        smoothed_rate = smoothed_misses / (
            col("orders") - excluded_orders + PRIOR_ORDERS
        )
        for factor in FACTORS:
            factor_stats = target_stats.filter(col("factor") == factor).select(
                col("member").alias(factor), "orders", "misses"
            )
            orders = (
                look_up(orders, factor_stats, factor)
                .withColumn(
                    f"{factor}_record", _log_odds(smoothed_rate) - _log_odds(prior_rate)
                )
                .drop("orders", "misses")
            )
        return orders
