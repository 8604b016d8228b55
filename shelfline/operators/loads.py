"""Load monitoring: detect missing, late and low-volume loads against the schedule."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    make_dt_interval,
    max_by,
    mode,
    percentile,
    sequence,
    sort_array,
    timestamp_diff,
    when,
)

from shelfline.feeds import DAILY_FEEDS, Feed
from shelfline.functions.parsing import moment
from shelfline.operators.profiling import feed_name_column
from shelfline.operators.relational import union_all
from shelfline.operators.views import VIEWS

LOAD_KEY = ["feed", "ingest_date"]
# Load states in which no rows had arrived by the deadline.
ABSENT_STATES = ("MISSING", "LATE")
BASELINE_LOADS = 14

_MICROSECONDS_PER_DAY = 24 * 3600 * 10**6


def is_daily_feed() -> Column:
    """Return whether a load belongs to a daily feed, and so has a baseline volume."""
    return col("feed").isin([feed.name for feed in DAILY_FEEDS])


def extended(schedule: DataFrame, until: datetime) -> DataFrame:
    """Extend each feed's schedule at its usual cadence through the first deadline >= ``until``."""
    previous_date = lag("ingest_date").over(
        Window.partitionBy("feed").orderBy("ingest_date")
    )
    cadence = (
        schedule.withColumn("gap", datediff("ingest_date", previous_date))
        .groupBy("feed")
        .agg(
            coalesce(mode("gap", deterministic=True), lit(1)).alias("period"),
            F.max("ingest_date").alias("ingest_date"),
            max_by("due_at", "ingest_date").alias("due_at"),
        )
    )
    days_left = (
        timestamp_diff("MICROSECOND", "due_at", moment(until)) / _MICROSECONDS_PER_DAY
    )
    max_offset = (ceil(days_left / col("period")) * col("period")).cast("int")
    day_offset = explode(sequence("period", max_offset, "period"))
    future_offsets = cadence.filter(days_left > 0).withColumn("days", day_offset)
    due_at = col("due_at") + make_dt_interval("days")
    projected_loads = future_offsets.select(
        "feed", date_add("ingest_date", "days"), due_at
    )
    return schedule.select(*LOAD_KEY, "due_at").union(projected_loads)


def count_landings(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count rows per load and arrival time. The result grows with the dates, not the data volume."""
    arrivals = union_all(
        df.select(feed_name_column(feed), "ingest_date", "arrived_at")
        for feed, df in raw.items()
    )
    return arrivals.groupBy(*LOAD_KEY, "arrived_at").agg(count("*").alias("rows"))


def check_load_completeness(landings: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the row counts, arrival times and state of each scheduled or received load."""
    late_rows = when(col("arrived_at") > col("due_at"), col("rows"))
    load_state = (
        when(col("due_at").isNull(), "UNEXPECTED")
        .when(col("row_count") == 0, "MISSING")
        .when(col("late_row_count") == col("row_count"), "LATE")
        .when(col("late_row_count") > 0, "TOPPED_UP")
        .otherwise("ON_TIME")
    )
    return (
        landings.join(schedule, LOAD_KEY, "full")
        .groupBy(*LOAD_KEY, "due_at")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(late_rows).alias("late_row_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .fillna(0, ["row_count", "late_row_count"])
        .withColumn("load_state", load_state)
        .drop("due_at")
    )


def _filter_scheduled_loads(loads: DataFrame) -> DataFrame:
    return loads.filter(col("load_state") != "UNEXPECTED")


def check_load_volume(loads: DataFrame, window_size: int = BASELINE_LOADS) -> DataFrame:
    """Flag scheduled loads below half the median row count of the prior ``window_size`` loads."""
    window = (
        Window.partitionBy("feed").orderBy("ingest_date").rowsBetween(-window_size, -1)
    )
    has_baseline = count("*").over(window) == window_size
    median_count = when(has_baseline, percentile("row_count", 0.5).over(window))
    is_low_volume = col("row_count") < col("usual_count") / 2
    return (
        _filter_scheduled_loads(loads)
        .select(*LOAD_KEY, "row_count", median_count.alias("usual_count"))
        .withColumn("is_incomplete", coalesce(is_low_volume, lit(False)))
    )


def find_nightly_outages(loads: DataFrame) -> DataFrame:
    """List the feeds that missed their deadline and the resulting stale views per scheduled date."""
    is_absent = col("load_state").isin(*ABSENT_STATES)
    severity = (
        when(bool_and(is_absent), "CRITICAL")
        .when(bool_or(is_absent), "WARNING")
        .otherwise("OK")
    )
    absent_feeds = sort_array(collect_set(when(is_absent, col("feed"))))
    stale_views = [
        when(
            arrays_overlap(absent_feeds, lit([feed.name for feed in view.feeds])),
            view.name,
        )
        for view in VIEWS
    ]
    return (
        _filter_scheduled_loads(loads)
        .groupBy("ingest_date")
        .agg(
            absent_feeds.alias("absent_feeds"),
            sort_array(array_compact(array(*stale_views))).alias("stale_views"),
            severity.alias("severity"),
        )
    )
