"""Grouping stores by the mix of product categories that they order."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from shelfline.functions.rules import normalize_name
from shelfline.operators.relational import all_not_null, look_up
from shelfline.session import materialize

NUM_SEGMENTS = 5
# The same for any number of stores and on any cluster, because the seeding depends on it.
NUM_PARTITIONS = 16
SEEDS = range(10)


def compute_category_mixes(
    orders: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Each known store's order count, and the share of its orders in each category as ``mix``."""
    catalogue = products.filter(all_not_null("category")).select(
        "sku_id", normalize_name("category").alias("category")
    )
    categories = sorted(
        row.category for row in catalogue.select("category").distinct().collect()
    )
    shares = transform(
        lit(categories).cast("array<string>"),
        lambda name: coalesce(try_element_at("counts", name), lit(0))
        / col("order_count"),
    )
    return (
        look_up(
            orders.filter(col("quantity_ordered") > 0), catalogue, "sku_id", "inner"
        )
        .groupBy("store_id", "category")
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("order_count"),
            map_from_entries(collect_list(struct("category", "count"))).alias("counts"),
        )
        .join(stores, "store_id", "semi")
        .select("store_id", "order_count", shares.alias("mix"))
    )


def _assign_segments(stores: DataFrame, segments: int) -> DataFrame:
    mixes = stores.groupBy("mix").agg(count("*").alias("store_count"))
    mix_count = mixes.count()
    if mix_count <= segments:
        every_mix = mixes.select(sort_array(collect_list("mix"))).scalar()
        position = array_position(every_mix, col("mix"))
        return stores.withColumn("segment", (position - 1).cast("int"))

    # The seeding draws by position, so the mixes are laid out by their values alone.
    points = (
        mixes.repartition(NUM_PARTITIONS, "mix")
        .sortWithinPartitions("mix")
        .withColumn("features", array_to_vector("mix"))
    )
    learner = KMeans(
        k=segments,
        weightCol="store_count",
        predictionCol="segment",
        maxIter=200,
        tol=1e-6,
    )
    for seed in SEEDS:
        model = learner.setParams(seed=seed, initSteps=2 + seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model.transform(
                stores.withColumn("features", array_to_vector("mix"))
            )
    raise RuntimeError(f"No seed divided {mix_count} mixes into {segments} segments.")


def segment_stores(mixes: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster the stores with k-means, and give each its distance from its segment's mean mix."""
    mixes = materialize(mixes)
    width = mixes.select(F.max(F.size("mix"))).first()[0] or 0
    stores = _assign_segments(mixes, segments)
    centre = array(*(avg(col("mix")[i]) for i in range(width))).cast("array<double>")
    centres = stores.groupBy("segment").agg(centre.alias("centre"))
    squares = zip_with("mix", "centre", lambda own, mean: (own - mean) * (own - mean))
    distance = sqrt(aggregate(squares, lit(0.0), lambda total, square: total + square))
    # There is one centre per segment.
    return stores.join(broadcast(centres), "segment").select(
        "store_id", "order_count", "segment", distance.alias("distance")
    )
