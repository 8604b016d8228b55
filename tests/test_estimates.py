"""Tests comparing approximate aggregates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, floor, length, lit

from shelfline.feeds import ORDERS
from shelfline.operators import sketches
from shelfline.plans import fill_rate, purchasing, quality
from tests.comparing import run_sql
from tests.rows import add_rows, day, order


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_group(rows) -> dict[tuple, tuple]:
    groups = {row[:2]: row[2:] for row in rows}
    assert len(groups) == len(rows)
    return groups


def test_key_counts_are_within_five_percent(spark, source):
    exact = run_sql(
        source,
        """
        SELECT feed, date_trunc('month', ingest_date)::DATE AS ingest_month,
            count(cells[1]), count(DISTINCT cells[1])
        FROM {raw_rows} WHERE feed IN ('orders', 'deliveries', 'inventory')
        GROUP BY feed, ROLLUP (ingest_month)
        """,
    )
    assert index_by_group(quality.approx_key_monitor(spark, source).collect()) == {
        group: (row_count, pytest.approx(key_count, rel=0.05, abs=2))
        for group, (row_count, key_count) in index_by_group(exact).items()
    }


def test_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    orders_df = spark.range(2_000_000).select(
        floor(col("id") / 2).cast("string").alias("order_id"),
        date_add(lit(day(1)), (col("id") % 3).cast("int")).alias("ingest_date"),
    )
    daily_sketches_df = sketches.build_daily_key_sketches({ORDERS: orders_df})
    assert daily_sketches_df.agg(F.max(length("keys"))).first()[0] < 33 * 1024
    for row in sketches.estimate_monthly_key_counts(
        daily_sketches_df, [ORDERS]
    ).collect():
        assert row.approx_key_count == pytest.approx(1_000_000, rel=0.03)


def test_estimate_is_independent_of_row_order_and_duplicates(spark):
    def estimate_key_count(ids_df, num_partitions: int) -> int:
        orders_df = ids_df.select(
            col("id").cast("string").alias("order_id"),
            date_add(lit(day(1)), (col("id") % 30).cast("int")).alias("ingest_date"),
        )
        daily_sketches_df = sketches.build_daily_key_sketches(
            {ORDERS: orders_df}
        ).repartition(num_partitions)
        return (
            sketches.estimate_monthly_key_counts(daily_sketches_df, [ORDERS])
            .first()
            .approx_key_count
        )

    ids_df = spark.range(30_000)
    assert estimate_key_count(ids_df, num_partitions=1) == estimate_key_count(
        ids_df.union(ids_df), num_partitions=3
    )


def test_fill_rates_are_within_three_percent(spark, source):
    exact = run_sql(
        source,
        """
        SELECT region, date_trunc('month', order_date_refined)::DATE AS order_month,
            count(DISTINCT order_id), count(DISTINCT order_id) FILTER (upper(status) = 'DELIVERED')
        FROM {refine_orders} LEFT JOIN {refine_stores} USING (store_id)
        WHERE order_id IS NOT NULL AND order_date_refined IS NOT NULL
        GROUP BY region, ROLLUP (order_month)
        """,
    )
    estimated = index_by_group(
        fill_rate.approx_fill_rate_rollup(spark, source).collect()
    )

    assert estimated.keys() == index_by_group(exact).keys()
    for group, counts in index_by_group(exact).items():
        order_count, delivered_count, rate = estimated[group]
        assert (order_count, delivered_count) == pytest.approx(counts, rel=0.03, abs=2)
        assert rate == min(delivered_count / order_count, 1)


def test_order_size_percentiles_are_within_one_percent_rank_error(spark, source):
    query = """
        SELECT sku_id, list_sort(list(quantity_ordered)) FROM {refine_orders}
        WHERE sku_id IS NOT NULL AND quantity_ordered >= 0 GROUP BY sku_id
    """
    exact = dict(run_sql(source, query))
    estimated = purchasing.approx_order_size_quantiles(spark, source).collect()

    assert sorted(row.sku_id for row in estimated) == sorted(exact)
    for sku_id, row_count, mean, *percentiles in estimated:
        sizes = exact[sku_id]
        assert (row_count, mean) == (len(sizes), pytest.approx(fmean(sizes)))
        assert percentiles == sorted(percentiles) and set(percentiles) <= set(sizes)
        for percent, size in zip((50, 90, 99), percentiles, strict=True):
            assert bisect_right(sizes, size) >= (percent - 1) / 100 * row_count - 1
            assert bisect_left(sizes, size) <= (percent + 1) / 100 * row_count + 1


def test_percentiles_preserve_quantities_beyond_double_precision(spark, tmp_path):
    orders = [order(quantity_ordered=str(2**62 + n)) for n in range(1, 102)]
    source = add_rows(tmp_path, raw_orders=orders)
    (row,) = purchasing.approx_order_size_quantiles(spark, source).collect()
    assert row[3:] == (2**62 + 51, 2**62 + 91, 2**62 + 100)
