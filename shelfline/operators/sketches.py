"""Approximate aggregations using bounded-size sketches.

Daily distinct counts are not additive, but their HyperLogLog sketches can be merged. Each day's
sketch is built once, and longer periods are estimated without rescanning raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    trunc,
    when,
    xxhash64,
)

from shelfline.feeds import Feed
from shelfline.functions.rules import is_delivered
from shelfline.operators.profiling import feed_name_column
from shelfline.operators.relational import all_not_null, look_up, safe_divide, union_all
from shelfline.session import create_local_dataframe

# 2^15 registers: at most 32 KiB per sketch, for a standard error of 0.6 percent.
SKETCH_BITS = 15
# A KLL sketch of this size has a rank error of about 0.1 percent. It stores 64-bit values
# exactly, so every percentile is a quantity present in the input.
QUANTILE_SKETCH_SIZE = 4000
ORDER_SIZE_PERCENTILES = (50, 90, 99)


def _build_hll_sketch(key_col: str, condition: Column) -> Column:
    # Hash the key first because the sketch ignores empty strings.
    return hll_sketch_agg(when(condition, xxhash64(key_col)), SKETCH_BITS)


def _estimate_merged_cardinality(sketch_col: str) -> Column:
    # The estimate of a sketch built key by key depends on insertion order. Unioning the sketch
    # with itself forces a deterministic estimate based only on its registers.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def _group_by_month_and_overall(
    daily_sketches: DataFrame, group_col: str, date_col: str, month_col: str
) -> GroupedData:
    with_month = daily_sketches.withColumn(month_col, trunc(date_col, "month"))
    return with_month.groupingSets(
        [[group_col, month_col], [group_col]], group_col, month_col
    )


def build_daily_key_sketches(raw_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows with a non-null key and build an HLL sketch of the keys, per feed and ingest date."""
    keys = union_all(
        df.select(feed_name_column(feed), "ingest_date", col(feed.key).alias("key"))
        for feed, df in raw_feeds.items()
    )
    return keys.groupBy("feed", "ingest_date").agg(
        count("key").alias("keyed_row_count"),
        _build_hll_sketch("key", all_not_null("key")).alias("keys"),
    )


def estimate_monthly_key_counts(
    sketches: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    """Return each feed's keyed row count and estimated distinct keys, monthly and overall (null month)."""
    counts = _group_by_month_and_overall(
        sketches, "feed", "ingest_date", "ingest_month"
    ).agg(
        F.sum("keyed_row_count").alias("keyed_row_count"),
        _estimate_merged_cardinality("keys").alias("approx_key_count"),
    )
    feed_names = create_local_dataframe(
        sketches.sparkSession, [[feed.name] for feed in feeds], "feed string"
    )
    return feed_names.join(counts, "feed", "left").fillna(0)


def build_daily_order_sketches(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Build HLL sketches of all order ids and of delivered order ids, per region and order date."""
    dated_orders = orders.filter(all_not_null("order_id", "order_date_refined"))
    return (
        look_up(dated_orders, stores.select("store_id", "region"), "store_id")
        .groupBy("region", col("order_date_refined").alias("order_date"))
        .agg(
            _build_hll_sketch("order_id", lit(True)).alias("orders"),
            _build_hll_sketch("order_id", is_delivered()).alias("delivered_orders"),
        )
    )


def estimate_monthly_fill_rates(sketches: DataFrame) -> DataFrame:
    """Estimate each region's fill rate, monthly and overall (null month)."""
    fill_rate = least(
        safe_divide("approx_delivered_count", "approx_order_count"), lit(1.0)
    )
    return (
        _group_by_month_and_overall(sketches, "region", "order_date", "order_month")
        .agg(
            _estimate_merged_cardinality("orders").alias("approx_order_count"),
            _estimate_merged_cardinality("delivered_orders").alias(
                "approx_delivered_count"
            ),
        )
        .withColumn("approx_fill_rate", fill_rate)
    )


def estimate_order_size_quantiles(orders: DataFrame) -> DataFrame:
    """Compute the exact mean and approximate percentiles of order quantity per SKU."""
    probabilities = lit([percentile / 100 for percentile in ORDER_SIZE_PERCENTILES])
    sketch = kll_sketch_agg_bigint("quantity_ordered", QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(sketch, probabilities)
    return (
        orders.filter(all_not_null("sku_id") & (col("quantity_ordered") >= 0))
        .groupBy("sku_id")
        .agg(
            count("*").alias("row_count"),
            avg("quantity_ordered").alias("mean_quantity"),
            *(
                quantiles[i].alias(f"p{percentile}_quantity")
                for i, percentile in enumerate(ORDER_SIZE_PERCENTILES)
            ),
        )
    )
