"""Dimension tables for products, suppliers and store history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, try_divide

from shelfline.feeds import PRODUCTS, STORES
from shelfline.functions.pack_size import (
    get_base_unit,
    convert_to_base_units,
    pack_quantity,
    pack_unit,
)
from shelfline.functions.parsing import iso_date
from shelfline.operators.refine import parse_typed_columns
from shelfline.operators.relational import all_not_null, get_latest_per_key


def with_pack_size(products: DataFrame) -> DataFrame:
    """Add ``no_of_units`` and ``std_uom``, parsed from the last pack size in the product name."""
    name = col("product_name")
    return products.withColumns(
        {"no_of_units": pack_quantity(name), "std_uom": pack_unit(name)}
    )


def product_dimension(raw: DataFrame) -> DataFrame:
    """Return the latest record for each product, with its cost per kilogram, litre or piece."""
    latest = get_latest_per_key(
        raw.filter(all_not_null("sku_id")), ["sku_id"], PRODUCTS.recency
    )
    base_units = convert_to_base_units(col("no_of_units"), col("std_uom"))
    return with_pack_size(parse_typed_columns(latest, PRODUCTS)).select(
        "sku_id",
        "product_name",
        "category",
        "unit_cost",
        "shelf_life_days",
        get_base_unit(col("std_uom")).alias("base_uom"),
        try_divide("unit_cost", base_units).alias("cost_per_base_unit"),
    )


def supplier_dimension(raw_orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Return every supplier in orders or current stores, with its order, store and SKU counts."""
    supplier_orders = raw_orders.filter(all_not_null("supplier_id"))
    first_ingest = "first_ingest_date"
    last_ingest = "last_ingest_date"
    coverage = (
        supplier_orders.groupBy("supplier_id", "store_id", "sku_id")
        .agg(
            F.min("ingest_date").alias(first_ingest),
            F.max("ingest_date").alias(last_ingest),
        )
        .groupBy("supplier_id")
        .agg(
            count_distinct("store_id").alias("store_count"),
            count_distinct("sku_id").alias("sku_count"),
            F.min(first_ingest).alias(first_ingest),
            F.max(last_ingest).alias(last_ingest),
        )
    )
    order_counts = supplier_orders.groupBy("supplier_id").agg(
        count_distinct("order_id").alias("order_count")
    )
    order_stats = order_counts.join(coverage, "supplier_id")
    store_stats = (
        stores.filter(all_not_null("primary_supplier"))
        .groupBy(col("primary_supplier").alias("supplier_id"))
        .agg(count("*").alias("primary_store_count"))
    )
    count_columns = ["order_count", "store_count", "sku_count", "primary_store_count"]
    return (
        order_stats.join(store_stats, "supplier_id", "full")
        .fillna(0, count_columns)
        .select("supplier_id", *count_columns, "first_ingest_date", "last_ingest_date")
    )


def build_store_history(raw: DataFrame) -> DataFrame:
    """Build SCD Type 2 store history: one version per opening date, valid until the next one."""
    versions = raw.withColumn("valid_from", iso_date(col("opened_date")))
    version_key = ["store_id", "valid_from"]
    valid_to = lead("valid_from").over(
        Window.partitionBy("store_id").orderBy("valid_from")
    )
    return get_latest_per_key(
        versions.filter(all_not_null(*version_key)), version_key, STORES.recency
    ).select(
        *version_key,
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "store_name",
        "city",
        "region",
        "format",
        "primary_supplier",
    )
