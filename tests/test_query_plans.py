"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql.functions import expr

from shelfline.cli import find_jobs
from shelfline.feeds import DELIVERIES
from shelfline.operators import profiling
from shelfline.operators.relational import look_up
from shelfline.plans import fill_rate, quality, raw_layer, suppliers
from shelfline.plans.datasets import Datasets
from shelfline.session import SMALL_TASK_CONF, materialize
from tests.comparing import assert_matches_sql
from tests.rows import add_rows, order

# Jobs that write no warehouse tables, so their work is visible in the returned DataFrame's plan.
REPORTS = {
    name: job
    for name, job in find_jobs().items()
    if "warehouse" not in inspect.signature(job).parameters
}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_has_no_python_operators_or_cross_joins(
    spark, sample_dir, plan, name
):
    slow_operator_pattern = r"Python|Pandas|ExistingRDD|CartesianProduct|NestedLoopJoin"
    assert not re.findall(slow_operator_pattern, plan(REPORTS[name](spark, sample_dir)))


def test_deliveries_are_realigned_in_one_scan_without_a_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(Datasets(spark, sample_dir).refined(DELIVERIES))
    assert plan_text.count("FileScan") == 1 and "Exchange" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        suppliers.supplier_on_time_rate,
        suppliers.supplier_on_time_by_date,
    ],
)
def test_supplier_scoring_scans_each_feed_once(spark, sample_dir, plan, job):
    scores_df = job(spark, sample_dir)
    scores_df.collect()
    final_plan, _ = plan(scores_df).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 2 and "SortAggregate" not in final_plan


def test_report_prunes_unused_columns(spark, sample_dir, plan):
    def get_scanned_columns(df) -> set[str]:
        (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", plan(df))
        return set(re.findall(r"(\w+)#", scan))

    fill_rates_df = fill_rate.store_fill_rate_ratio(spark, sample_dir)
    assert get_scanned_columns(fill_rates_df) == {"order_id", "store_id", "status"}
    orders_df = Datasets(spark, sample_dir).order_fact(up_to="store_id")
    assert get_scanned_columns(orders_df) == {
        "order_id",
        "store_id",
        "ingest_date",
        "arrived_at",
    }


def test_old_versions_are_dropped_before_the_shuffle(spark, sample_dir, plan):
    _, pre_shuffle_plan = plan(Datasets(spark, sample_dir).order_fact()).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert "PushedFilters: [IsNotNull(order_id)]" in pre_shuffle_plan


def test_fact_tables_are_not_broadcast_even_when_small(spark, sample_dir, plan):
    for job in (suppliers.supplier_lead_times, suppliers.carrier_promise_keeping):
        assert "Broadcast" not in plan(job(spark, sample_dir))


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, plan):
    session = spark.newSession()
    for key, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{key}", value)
    df = session.range(0, 100_000, 1, 8).withColumn(
        "key", expr("IF(id % 10 = 0, id, 1)")
    )

    totals_df = (
        look_up(df, df.groupBy("key").count(), "key").groupBy("key").sum("id", "count")
    )
    assert len(totals_df.collect()) == 10_001
    assert "skew=true" in plan(totals_df)


@pytest.mark.parametrize(
    "job",
    [
        quality.column_profile,
        quality.raw_key_check,
        quality.value_pattern_profile,
        raw_layer.raw_other_formats_load,
    ],
)
def test_value_count_partitions_scale_with_input_file_count(
    spark, tmp_path, monkeypatch, plan, job
):
    plans = []

    def explain_and_materialize(df):
        plans.append(plan(df))
        return materialize(df)

    monkeypatch.setattr(profiling, "materialize", explain_and_materialize)
    monkeypatch.setitem(SMALL_TASK_CONF, "spark.sql.files.maxPartitionBytes", "64k")
    for ingest_day in range(12):
        source = add_rows(tmp_path, raw_orders=[order(f"O{ingest_day}", on=ingest_day)])
    assert_matches_sql(job(spark, source), job.__name__, source)

    plan_text = "".join(plans)
    partition_counts = re.findall(
        r"hashpartitioning\(column_no#\d+, value#\d+, (\d+)\)", plan_text
    )
    assert min(map(int, partition_counts)) >= 24
    assert not re.findall(
        r"Python|Pandas|ExistingRDD|CartesianProduct|NestedLoopJoin", plan_text
    )
