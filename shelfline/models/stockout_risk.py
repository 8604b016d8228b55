"""Predict the probability that an in-stock product is out of stock at its next snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    last,
    lead,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from shelfline.models import logistic
from shelfline.operators.facts import snapshot_history_window
from shelfline.sources.warehouse import Warehouse

# Caps on stock cover (in reorder levels) and days between snapshots. Larger values add no signal.
MAX_STOCK_COVER = 6
MAX_GAP_DAYS = 28
DEFAULT_GAP_DAYS = 7

_FEATURES = (
    "cover",
    "root_cover",
    "root_previous_cover",
    "root_usual_cover",
    "empty_share",
    "log_gap",
    "no_level",
)


def with_history_features(inventory: DataFrame) -> DataFrame:
    """Return in-stock snapshots with store-SKU history features and the ``ran_out`` label.

    Stock is scaled by reorder level to make large and small stores comparable. Only ``ran_out``
    uses future data; it is null for the latest snapshot of each store-SKU pair.
    """
    history_window = snapshot_history_window()
    running_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stock = greatest("quantity_on_hand", lit(0))
    reorder_level = last(
        when(col("reorder_level") > 0, col("reorder_level")), True
    ).over(running_window)
    scale = coalesce(reorder_level, avg(stock).over(running_window) / 2 + 1)
    snapshot_count = count("*").over(running_window)
    elapsed_days = datediff(
        "snapshot_date", F.min("snapshot_date").over(running_window)
    )
    mean_gap = coalesce(
        try_divide(elapsed_days, snapshot_count - 1), lit(DEFAULT_GAP_DAYS)
    )
    cover = col("cover")
    return (
        inventory.withColumn("cover", logistic.clamp(stock / scale, 0, MAX_STOCK_COVER))
        .withColumns(
            {
                "root_cover": sqrt(cover),
                "root_previous_cover": sqrt(
                    coalesce(lag(cover).over(history_window), cover)
                ),
                "root_usual_cover": sqrt(avg(cover).over(running_window)),
                "empty_share": count_if(stock == 0).over(running_window)
                / snapshot_count,
                "log_gap": log(logistic.clamp(mean_gap, 1, MAX_GAP_DAYS)),
                "no_level": reorder_level.isNull(),
                "ran_out": lead("quantity_on_hand").over(history_window) <= 0,
            }
        )
        .filter(stock > 0)
    )


class StockoutRiskModel:
    """Stockout classifier persisted in the warehouse. Takes ``with_history_features`` output."""

    def __init__(self, warehouse: Warehouse):
        self._weights = warehouse.table("models", "stockout_risk_weights")
        self._features = {name: col(name) for name in _FEATURES}

    def train(self, training_df: DataFrame) -> StockoutRiskModel:
        """Train on snapshots with a known outcome and overwrite the stored model."""
        logistic.fit(training_df, self._features, "ran_out", self._weights)
        return self

    def score(self, snapshots: DataFrame) -> DataFrame:
        """Add ``stockout_probability`` to each snapshot."""
        probability = logistic.predict_probability(self._features, self._weights)
        return snapshots.withColumn("stockout_probability", probability)
