"""Scheduler entry points that run the warehouse pipeline and raise alerts at each deadline."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, max_by

from shelfline.functions.parsing import moment
from shelfline.operators import loads
from shelfline.operators.relational import union_all
from shelfline.plans.runs import StageFailed, run_history, run_warehouse
from shelfline.session import create_local_dataframe, materialize
from shelfline.sources.archive import land_files, stage_files
from shelfline.sources.inputs import Source, read_landing_lines, read_load_schedule
from shelfline.sources.intake import summarise_new_writes
from shelfline.sources.table import Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.file_pickup import get_or_create_raw_tables

WARNING, CRITICAL = "WARNING", "CRITICAL"
FAILURE_ALERTS = {
    "raw": "INGESTION_FAILED",
    "refined": "TRANSFORMATION_FAILED",
    "reporting": "REPORT_REFRESH_FAILED",
}
# Warn when more than this fraction of a load's rows lose a value during refinement.
MAX_LOSS_RATIO = 0.01

_ALERT_SCHEMA = (
    "stage string, severity string, alert string, subject string, detail string"
)


def run_alerts(warehouse: Warehouse) -> Table:
    """Get or create the alerts table, which stores each alert with the run that first raised it."""
    return warehouse.table("monitoring", "run_alerts").create(
        f"run_id string, {_ALERT_SCHEMA}"
    )


def _build_alerts(
    rows: DataFrame,
    stage: str,
    alert: str,
    subject_columns: Sequence[str],
    metric_column: str,
    severity: str,
) -> DataFrame:
    """Build one alert per row, identified by ``subject_columns`` and reporting ``metric_column``."""
    return rows.select(
        lit(stage).alias("stage"),
        lit(severity).alias("severity"),
        lit(alert).alias("alert"),
        concat_ws("/", *subject_columns).alias("subject"),
        concat(lit(f"{metric_column} = "), col(metric_column).cast("string")).alias(
            "detail"
        ),
    )


def _build_ingestion_alerts(
    warehouse: Warehouse, due_loads_df: DataFrame
) -> Iterator[DataFrame]:
    landings_table = warehouse.table("monitoring", "landings")
    landings_df = summarise_new_writes(
        landings_table, get_or_create_raw_tables(warehouse), loads.count_landings
    )
    load_status_df = warehouse.save(
        "monitoring", "loads", loads.check_load_completeness(landings_df, due_loads_df)
    )
    for state in loads.ABSENT_STATES:
        absent_df = load_status_df.filter(col("load_state") == state)
        yield _build_alerts(
            absent_df, "raw", f"LOAD_{state}", loads.LOAD_KEY, "row_count", WARNING
        )
    load_volume_df = loads.check_load_volume(
        load_status_df.filter(loads.is_daily_feed())
    )
    incomplete_df = load_volume_df.filter(col("is_incomplete") & (col("row_count") > 0))
    yield _build_alerts(
        incomplete_df, "raw", "LOAD_INCOMPLETE", loads.LOAD_KEY, "row_count", WARNING
    )
    outages_df = loads.find_nightly_outages(load_status_df).filter(
        col("severity") == CRITICAL
    )
    yield _build_alerts(
        outages_df, "raw", "NOTHING_ARRIVED", ["ingest_date"], "absent_feeds", CRITICAL
    )


def _build_data_loss_alerts(warehouse: Warehouse) -> Iterator[DataFrame]:
    if (table := warehouse.table("quarantine", "lines_set_aside")).exists():
        line_counts_df = (
            table.read().groupBy("file_path").agg(count("*").alias("line_count"))
        )
        yield _build_alerts(
            line_counts_df,
            "raw",
            "LINES_SET_ASIDE",
            ["file_path"],
            "line_count",
            WARNING,
        )
    if (table := warehouse.table("monitoring", "refinement_losses")).exists():
        high_loss_df = table.read().filter(
            col("lost_count") > col("row_count") * MAX_LOSS_RATIO
        )
        subject_columns = ["feed", "raw_version", "subject"]
        yield _build_alerts(
            high_loss_df,
            "refined",
            "VALUES_LOST",
            subject_columns,
            "lost_count",
            WARNING,
        )


def run_and_alert(
    landing_dir: str,
    warehouse: Warehouse,
    schedule: DataFrame,
    deadline: datetime,
    *,
    backlog: Source | None = None,
    strict: bool = False,
) -> bool:
    """Run the pipeline for one deadline, save new alerts and return whether the run succeeded.

    A failed stage is critical because it leaves the reports stale. A night with no feed arrivals is
    also critical. Missing, late or incomplete loads, quarantined lines and too many unparseable
    values are warnings. Retrying the same deadline resumes its run without duplicating alerts.
    """
    run_id = deadline.isoformat()
    failures = []
    try:
        run_warehouse(
            landing_dir, warehouse, backlog=backlog, run_id=run_id, strict=strict
        )
    except StageFailed as error:
        failures.append(
            (error.stage, CRITICAL, FAILURE_ALERTS[error.stage], run_id, str(error))
        )

    due_loads_df = schedule.filter(col("due_at") <= moment(deadline))
    alerts_df = union_all(
        [
            create_local_dataframe(warehouse.spark, failures, _ALERT_SCHEMA),
            *_build_ingestion_alerts(warehouse, due_loads_df),
            *_build_data_loss_alerts(warehouse),
        ]
    )
    alerts_table = run_alerts(warehouse)
    new_alerts_df = alerts_df.join(alerts_table.read(), ["alert", "subject"], "anti")
    alerts_table.append(
        new_alerts_df.select(lit(run_id).alias("run_id"), *alerts_df.columns)
    )
    return not failures


def read_run_journal(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome per run and stage, left-joined with the stage's alerts."""
    outcomes_df = (
        run_history(warehouse)
        .read()
        .groupBy("run_id", "stage")
        .agg(
            max_by("outcome", "finished_at").alias("outcome"),
            count("*").alias("attempt_count"),
            max_by("row_count", "finished_at").alias("row_count"),
        )
    )
    journal_df = outcomes_df.join(
        run_alerts(warehouse).read(), ["run_id", "stage"], "left"
    )
    return journal_df.fillna({"severity": "OK"})


def scheduled_run_monitoring(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replay the archived files one deadline at a time, raising alerts for any problems.

    The schedule is extended at each feed's usual interval to cover the last file arrival. Starting
    from the last configured deadline, each deadline triggers a run over only the files that had
    arrived by then. Returns ``monitoring.run_history`` joined with ``monitoring.run_alerts``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = warehouse.path("landing")
    base_schedule_df = read_load_schedule(spark, source)
    pending_files = stage_files(read_landing_lines(spark, source), landing_dir)
    last_configured_deadline = (
        base_schedule_df.agg(F.max("due_at")).first()[0] or datetime.min
    )
    end_time = max(
        [last_configured_deadline, *(file.arrived_at for file in pending_files)]
    )
    schedule_df = materialize(loads.extended(base_schedule_df, end_time))

    deadlines_df = (
        schedule_df.filter(col("due_at") >= moment(last_configured_deadline))
        .select("due_at")
        .distinct()
    )
    deadlines = sorted(row.due_at for row in deadlines_df.collect()) or [end_time]
    for deadline in deadlines[: bisect_left(deadlines, end_time) + 1]:
        land_files(
            spark, [file for file in pending_files if file.arrived_at <= deadline]
        )
        pending_files = [file for file in pending_files if file.arrived_at > deadline]
        run_and_alert(
            landing_dir, warehouse, schedule_df, deadline, backlog=source, strict=strict
        )
    return read_run_journal(warehouse)
