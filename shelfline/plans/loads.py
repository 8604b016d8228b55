"""Jobs that monitor feed arrivals. Each writes its alerts to the ``monitoring`` layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.feeds import DAILY_FEEDS, FEEDS, Feed
from shelfline.operators import loads
from shelfline.plans.datasets import Datasets
from shelfline.sources.inputs import Source, read_load_schedule
from shelfline.sources.warehouse import Warehouse


def _compute_load_completeness(
    spark: SparkSession, source: Source, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    raw_feeds = Datasets(spark, source).raw_feeds(feeds)
    return loads.check_load_completeness(
        loads.count_landings(raw_feeds), read_load_schedule(spark, source)
    )


def _save_with_alerts(
    warehouse: Warehouse | None, table_name: str, report: DataFrame, is_alert: Column
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(report.sparkSession)
    saved_report = warehouse.save("monitoring", table_name, report)
    warehouse.save("monitoring", f"{table_name}_alerts", saved_report.filter(is_alert))
    return saved_report


def load_completeness(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify loads against the schedule as on time, topped up, late, missing or unexpected.

    Returns one row per feed and date. Loads with no data by their deadline are written to
    ``monitoring.load_completeness_alerts``.
    """
    is_absent = col("load_state").isin(*loads.ABSENT_STATES)
    return _save_with_alerts(
        warehouse,
        "load_completeness",
        _compute_load_completeness(spark, source),
        is_absent,
    )


def load_volume_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Detect truncated files by comparing row counts with the previous two weeks.

    A daily load with less than half the median row count of the previous 14 loads is written to
    ``monitoring.load_volume_alerts``.
    """
    volumes = loads.check_load_volume(
        _compute_load_completeness(spark, source, DAILY_FEEDS).filter(
            loads.is_daily_feed()
        )
    )
    return _save_with_alerts(warehouse, "load_volume", volumes, col("is_incomplete"))


def reporting_outage_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the feeds that missed each nightly deadline and the views left stale as a result.

    A night is critical if no feed arrived. Every night with a severity other than ``OK`` is written
    to ``monitoring.reporting_outage_alerts``, and remains there even if the files arrive later.
    """
    nightly_status = loads.find_nightly_outages(
        _compute_load_completeness(spark, source)
    )
    return _save_with_alerts(
        warehouse, "reporting_outage", nightly_status, col("severity") != "OK"
    )
