"""Test the models against brute-force references or by their accuracy on post-cutoff data."""

from __future__ import annotations

from statistics import fmean

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfline import Warehouse
from shelfline.feeds import ORDERS, STORES
from shelfline.models import demand, stockout_risk
from shelfline.models.late_delivery import LateDeliveryModel
from shelfline.operators.facts import STORE_SKU_KEY, order_fact
from shelfline.plans import predictions
from shelfline.plans.datasets import Datasets
from tests import awkward
from tests.comparing import assert_same_rows, run_sql, values
from tests.rows import add_rows, day, order, product, make_raw_df, store

CUTOFF = predictions.DEFAULT_CUTOFF


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def brier_skill_score(scored: list[tuple[bool, float]], base_rate: float) -> float:
    assert len(scored) >= 1000 and all(
        0 <= probability <= 1 for _, probability in scored
    )
    brier_score = fmean((label - probability) ** 2 for label, probability in scored)
    return 1 - brier_score / fmean((label - base_rate) ** 2 for label, _ in scored)


def test_lead_time_effects_match_row_level_backfitting(spark, source):
    query = """
        SELECT supplier_id, upper(trim(carrier, ' ')), store_id,
            actual_delivery_date - order_date AS lead
        FROM {delivery_fact} JOIN {order_fact} USING (order_id) WHERE lead BETWEEN 0 AND 60
    """
    factors = ["supplier", "carrier", "store"]
    observed = pd.DataFrame(run_sql(source, query), columns=[*factors, "lead"]).dropna()
    effects = pd.DataFrame(0.0, observed.index, factors)
    global_mean = observed.lead.mean()
    for factor in factors * 10:
        residuals = (
            observed.lead - global_mean - effects.drop(columns=factor).sum(axis=1)
        )
        effects[factor] = residuals.groupby(observed[factor]).transform("mean")

    adjusted = effects + global_mean
    expected = [
        (
            factor,
            level,
            len(group),
            fmean(group.lead),
            fmean(adjusted.loc[group.index, factor]),
        )
        for factor in factors
        for level, group in observed.groupby(factor)
    ]
    assert_same_rows(predictions.lead_time_attribution(spark, source), expected)


def test_stores_are_assigned_to_nearest_centroid(spark, source):
    query = """
        SELECT store_id, upper(trim(category, ' '))
        FROM {order_fact} JOIN {refine_stores} USING (store_id)
        JOIN {product_dimension} USING (sku_id)
        WHERE quantity_ordered > 0 AND category IS NOT NULL
    """
    order_counts = pd.crosstab(
        *map(np.array, zip(*run_sql(source, query), strict=True))
    )
    category_shares = order_counts.div(order_counts.sum(axis=1), axis=0)
    segments_df = predictions.store_demand_segments(spark, source)
    segments_pdf = segments_df.toPandas().set_index("store_id").sort_index()

    assert segments_pdf.order_count.to_dict() == order_counts.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) == set(
        range(min(5, len(category_shares.drop_duplicates())))
    )
    centroids = category_shares.groupby(segments_pdf.segment).mean().to_numpy()
    distances = np.linalg.norm(category_shares.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(segments_pdf)), segments_pdf.segment]
    assert segments_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.98

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        predictions.store_demand_segments(other_session, source), segments_df
    )


def test_stores_with_same_category_mix_share_a_segment(spark, tmp_path):
    skus_by_store = {"S1": "12", "S2": "1122", "S3": "1"}
    source = add_rows(
        tmp_path,
        raw_stores=map(store, skus_by_store),
        raw_products=[product("K1"), product("K2", category="Dairy")],
        raw_orders=[
            order(f"{store_id}-{i}", store_id=store_id, sku_id=f"K{sku}")
            for store_id, skus in skus_by_store.items()
            for i, sku in enumerate(skus)
        ],
    )
    segments_df = predictions.store_demand_segments(spark, source).orderBy("store_id")
    s1_segment, s2_segment, s3_segment = values(segments_df, "segment")
    assert s1_segment == s2_segment != s3_segment


def test_late_delivery_model_outperforms_base_rate(spark, warehouse, larger_sample_dir):
    query = """
        SELECT order_id, on_time_count = 0, order_date FROM {order_outcomes}
        WHERE reported_count > 0 AND order_date IS NOT NULL
    """
    examples = run_sql(larger_sample_dir, query)
    scored = predictions.late_delivery_model(
        spark, larger_sample_dir, warehouse
    ).collect()

    holdout = [example[:2] for example in examples if example[2] >= CUTOFF]
    assert_same_rows([row[:2] for row in scored], holdout)
    base_rate = fmean(
        missed for _, missed, order_date in examples if order_date < CUTOFF
    )
    assert brier_skill_score([row[1:] for row in scored], base_rate) >= 0.05

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    model = LateDeliveryModel(
        reopened_warehouse, Datasets(spark, larger_sample_dir).refined(STORES)
    )
    unseen_orders = [order("O1"), order("O2", **dict.fromkeys(ORDERS.columns[1:]))]
    unseen_df = order_fact(make_raw_df(spark, ORDERS, unseen_orders))
    probabilities = values(model.score(unseen_df), "miss_probability")
    assert len(probabilities) == 2 and all(
        0 < probability < 1 for probability in probabilities
    )


def test_late_delivery_predictions_have_no_label_leakage(spark, tmp_path):
    tables = awkward.tables()
    before = predictions.late_delivery_model(
        spark, add_rows(tmp_path / "a", **tables)
    ).collect()
    scored_order_ids = {row.order_id for row in before}
    tables["raw_deliveries"] = [
        (
            row | {"delivery_status": row["delivery_status"] + "!"}
            if row["order_id"] in scored_order_ids and row["delivery_status"]
            else row
        )
        for row in tables["raw_deliveries"]
    ]
    after = predictions.late_delivery_model(
        spark, add_rows(tmp_path / "b", **tables)
    ).collect()

    assert not all(row.missed for row in before) and all(row.missed for row in after)
    assert_same_rows([row[::2] for row in after], [row[::2] for row in before])


def test_demand_forecast_outperforms_naive_four_week_baseline(spark, larger_sample_dir):
    query = """
        SELECT store_id, sku_id,
            coalesce(sum(quantity_ordered) FILTER (age BETWEEN 1 AND 28), 0),
            coalesce(sum(quantity_ordered) FILTER (age BETWEEN -27 AND 0), 0)
        FROM (SELECT *, DATE '2026-02-16' - order_date AS age FROM {order_fact})
        WHERE quantity_ordered > 0 AND store_id IS NOT NULL AND sku_id IS NOT NULL
        GROUP BY ALL HAVING max(age) > 0
    """
    forecasts = predictions.demand_forecast(spark, larger_sample_dir).collect()

    assert_same_rows([row[:4] for row in forecasts], run_sql(larger_sample_dir, query))
    assert len(forecasts) >= 500 and all(
        0 <= row.forecast_quantity < np.inf for row in forecasts
    )
    mae = fmean(abs(row.forecast_quantity - row.actual_quantity) for row in forecasts)
    naive_mae = fmean(
        abs(row.previous_quantity - row.actual_quantity) for row in forecasts
    )
    assert mae <= 0.95 * naive_mae


def test_high_volume_store_sku_forecast_uses_mean_order_quantity(spark):
    rows = [
        order(
            f"O{n}",
            order_date=str(day(n // 20)),
            quantity_ordered="90" if n % 2 else "10",
        )
        for n in range(2000)
    ]
    (forecast,) = demand.forecast_demand(
        order_fact(make_raw_df(spark, ORDERS, rows)), CUTOFF
    ).collect()
    assert forecast.forecast_quantity == pytest.approx(
        forecast.actual_quantity, rel=0.01
    )


def test_forecast_ignores_orders_on_or_after_cutoff(spark, awkward_dir):
    orders_df = Datasets(spark, awkward_dir).order_fact()
    full_forecast_df, pre_cutoff_forecast_df = (
        demand.forecast_demand(df, CUTOFF).select(*STORE_SKU_KEY, "forecast_quantity")
        for df in (orders_df, orders_df.where(col("order_date") < CUTOFF))
    )
    assert_same_rows(full_forecast_df, pre_cutoff_forecast_df)


def test_stockout_model_outperforms_base_rate(spark, warehouse, larger_sample_dir):
    query = """
        SELECT this.store_id, this.sku_id, this.snapshot_date, later.quantity_on_hand <= 0,
            later.snapshot_date
        FROM {inventory_fact} this JOIN {inventory_fact} later USING (store_id, sku_id)
        WHERE this.quantity_on_hand > 0 AND later.snapshot_date = this.next_snapshot_date
    """
    examples = run_sql(larger_sample_dir, query)
    scored = predictions.stockout_risk_model(
        spark, larger_sample_dir, warehouse
    ).collect()

    holdout = [example[:4] for example in examples if example[2] >= CUTOFF]
    assert_same_rows([row[:4] for row in scored], holdout)
    base_rate = fmean(
        label for *_, label, label_date in examples if label_date < CUTOFF
    )
    assert brier_skill_score([row[3:] for row in scored], base_rate) >= 0.02
    assert warehouse.table("models", "stockout_risk_weights").exists()


def test_history_features_ignore_future_snapshots(spark, awkward_dir):
    inventory_df = Datasets(spark, awkward_dir).inventory_fact()
    is_before_cutoff = col("snapshot_date") < CUTOFF
    assert_same_rows(
        stockout_risk.with_history_features(inventory_df)
        .where(is_before_cutoff)
        .drop("ran_out"),
        stockout_risk.with_history_features(inventory_df.where(is_before_cutoff)).drop(
            "ran_out"
        ),
    )
