"""Model training jobs. Predictive models train on data before a cutoff and score data after it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.feeds import STORES
from shelfline.models import demand, late_delivery, lead_time, segments, stockout_risk
from shelfline.operators.facts import STORE_SKU_KEY
from shelfline.operators.relational import all_not_null
from shelfline.plans.datasets import Datasets
from shelfline.session import materialize
from shelfline.sources.inputs import Source
from shelfline.sources.warehouse import Warehouse

DEFAULT_CUTOFF = date(2026, 2, 16)


def lead_time_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how much each supplier, carrier and store contributes to lead time.

    Unadjusted means penalise suppliers that serve distant stores. ``adjusted_lead_days`` is the
    expected lead time of a supplier, carrier or store with the other two factors at their average.
    """
    datasets = Datasets(spark, source)
    lead_times_df = lead_time.aggregate_lead_times(
        datasets.order_fact(up_to="order_date"), datasets.delivery_fact()
    )
    return lead_time.attribute_lead_time(lead_times_df)


def store_demand_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster stores into five segments with similar ordering patterns, for peer comparison.

    The features are each store's share of orders per category. A large ``distance`` indicates an
    outlier within its segment.
    """
    datasets = Datasets(spark, source)
    orders_df = datasets.order_fact(up_to="quantity_ordered")
    category_mixes_df = segments.compute_category_mixes(
        orders_df, datasets.refined(STORES), datasets.product_dimension()
    )
    return segments.segment_stores(category_mixes_df)


def late_delivery_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict, at order time, the probability that an order will not be delivered on time.

    The model is trained on orders before ``cutoff`` and saved to ``models.late_delivery_weights``
    and ``models.late_delivery_records``. Returns the remaining orders with predictions and labels.
    """
    datasets = Datasets(spark, source)
    labelled_df = materialize(
        late_delivery.label_orders(datasets.order_fact(), datasets.delivery_fact())
    )
    is_before_cutoff = col("order_date") < cutoff
    return (
        late_delivery.LateDeliveryModel(
            warehouse or Warehouse.scratch(spark), datasets.refined(STORES)
        )
        .train(labelled_df.filter(is_before_cutoff))
        .score(labelled_df.filter(~is_before_cutoff))
        .select("order_id", "missed", "miss_probability")
    )


def demand_forecast(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast the order quantity per store and product for the four weeks starting at ``cutoff``.

    For evaluation, the result includes actuals for the forecast horizon and for the preceding
    four weeks.
    """
    return demand.forecast_demand(
        Datasets(spark, source).order_fact(up_to="order_date"), cutoff
    )


def stockout_risk_model(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict, for each inventory snapshot, the probability of a stockout at the next snapshot.

    The model is trained on snapshots before ``cutoff`` and saved to
    ``models.stockout_risk_weights``. Returns snapshots from ``cutoff`` on with predictions and labels.
    """
    features_df = stockout_risk.with_history_features(
        Datasets(spark, source).inventory_fact()
    )
    labelled_df = materialize(features_df.filter(all_not_null("ran_out")))
    return (
        stockout_risk.StockoutRiskModel(warehouse or Warehouse.scratch(spark))
        .train(labelled_df.filter(col("next_snapshot_date") < cutoff))
        .score(labelled_df.filter(col("snapshot_date") >= cutoff))
        .select(*STORE_SKU_KEY, "snapshot_date", "ran_out", "stockout_probability")
    )
