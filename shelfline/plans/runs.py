"""End-to-end pipeline from landed files to reports, resumable at each stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelfline.feeds import FEEDS, Feed
from shelfline.functions.dispatch import SheetLayout
from shelfline.operators.profiling import key_uniqueness
from shelfline.operators.relational import needs_repartition, union_all
from shelfline.operators.schemas import require_schema
from shelfline.operators.views import VIEWS
from shelfline.plans.refined_layer import require_refined_schemas, update_refined_tables
from shelfline.plans.reporting_layer import publish_views
from shelfline.session import (
    SMALL_TASK_CONF,
    run_concurrently,
    default_settings,
    create_local_dataframe,
)
from shelfline.sources.archive import restore_files
from shelfline.sources.inputs import Source, read_landing_lines, read_raw
from shelfline.sources.intake import summarise_new_writes
from shelfline.sources.table import Table
from shelfline.sources.warehouse import Warehouse
from shelfline.streaming.file_pickup import ingest_new_files, get_or_create_raw_tables

logger = logging.getLogger(__name__)

STAGES = ("raw", "refined", "reporting")
SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"

_BACKLOG = "backlog"
_HISTORY_SCHEMA = (
    "run_id string, stage string, outcome string, started_at timestamp, finished_at timestamp, "
    "row_count bigint, error string"
)
# Map view-specific columns to common names so that the views can be unioned.
_UNION_COLUMN_RENAMES = {
    "delivery_status": "status",
    "order_count": "total_count",
    "delivery_count": "total_count",
    "delivered_order_count": "success_count",
    "on_time_delivery_count": "success_count",
}
_UNION_COLUMNS = [
    "view_name",
    "store_id",
    "sku_id",
    "supplier_id",
    "status",
    "shelf_life_days",
    "total_count",
    "success_count",
    "days_of_inventory",
    "reorder_flag",
    "remaining_shelf_life",
    "spoilage_risk",
]


class StageFailed(Exception):
    """Raised when a pipeline stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage


def run_history(warehouse: Warehouse) -> Table:
    """Get or create the run history table, which has one row per stage attempt."""
    return warehouse.table("monitoring", "run_history").create(_HISTORY_SCHEMA)


def _record_key_counts(
    warehouse: Warehouse, layer: str, tables: Mapping[Feed, Table]
) -> int:
    """Record row and key counts for new writes to the tables, and return the tables' total rows."""
    key_counts_table = warehouse.table("monitoring", f"{layer}_load_keys")
    return (
        summarise_new_writes(key_counts_table, tables, key_uniqueness)
        .agg(F.sum("row_count"))
        .first()[0]
    )


def _run_raw_stage(
    landing_dir: str, warehouse: Warehouse, backlog: Source | None
) -> int:
    spark = warehouse.spark
    tables = get_or_create_raw_tables(warehouse)

    def backfill_feed(feed: Feed) -> None:
        backlog_df = read_raw(spark, backlog, feed).withColumn(
            "file_path", lit(None).cast("string")
        )
        if needs_repartition(backlog_df, "ingest_date"):
            backlog_df = backlog_df.hint("rebalance", "ingest_date")
        tables[feed].append(backlog_df, _BACKLOG)

    with default_settings(spark, SMALL_TASK_CONF):
        run_concurrently(
            spark,
            backfill_feed,
            [f for f in FEEDS if backlog and not tables[f].has(_BACKLOG)],
        )
    ingest_new_files(landing_dir, warehouse)
    for feed, table in tables.items():
        require_schema(table.name, table.types(), feed.loaded_types)
    return _record_key_counts(warehouse, "raw", tables)


def _run_refined_stage(
    warehouse: Warehouse, strict: bool, sheet: SheetLayout | None
) -> int:
    tables = update_refined_tables(warehouse, warehouse, strict=strict, sheet=sheet)
    require_refined_schemas(tables)
    return _record_key_counts(warehouse, "refined", tables)


def _run_reporting_stage(warehouse: Warehouse) -> None:
    publish_views(warehouse)


def _find_resume_point(
    history_df: DataFrame, run_id: str | None
) -> tuple[str, tuple[str, ...]]:
    """Return the ID of the run to start or resume, and its remaining stages."""
    attempts_df = history_df.filter(col("run_id") == run_id) if run_id else history_df
    last_attempt = attempts_df.orderBy(desc("finished_at")).first()
    if last_attempt:
        remaining_stages = STAGES[
            STAGES.index(last_attempt.stage) + (last_attempt.outcome == SUCCEEDED) :
        ]
        if run_id or remaining_stages:
            return last_attempt.run_id, remaining_stages
    return run_id or datetime.now(UTC).isoformat(), STAGES


def run_warehouse(
    landing_dir: str,
    warehouse: Warehouse,
    *,
    backlog: Source | None = None,
    run_id: str | None = None,
    strict: bool = False,
    sheet: SheetLayout | None = None,
) -> str:
    """Ingest new files, refine their rows, publish the views and return the run ID.

    A run starts at its first incomplete stage. Without a ``run_id``, the latest run is resumed if
    incomplete; otherwise a new run starts. ``backlog`` holds historical rows that predate this
    warehouse and are backfilled once. A failed stage is recorded, raises ``StageFailed`` and leaves
    the existing reports unchanged. Processing is incremental, including the key counts in
    ``monitoring.raw_load_keys`` and ``monitoring.refined_load_keys``. A ``sheet`` layout applies to
    deliveries in this run and in all subsequent jobs on the warehouse.
    """
    stage_runners: dict[str, Callable[[], int | None]] = {
        "raw": lambda: _run_raw_stage(landing_dir, warehouse, backlog),
        "refined": lambda: _run_refined_stage(warehouse, strict, sheet),
        "reporting": lambda: _run_reporting_stage(warehouse),
    }
    history_table = run_history(warehouse)
    run_id, stages = _find_resume_point(history_table.read(), run_id)

    def record_attempt(
        stage: str, started_at: datetime, row_count: int | None, error: str | None
    ) -> None:
        outcome = FAILED if error else SUCCEEDED
        logger.info("Run %s, stage %s: %s", run_id, stage, outcome)
        row = (run_id, stage, outcome, started_at, datetime.now(UTC), row_count, error)
        history_table.append(
            create_local_dataframe(warehouse.spark, [row], _HISTORY_SCHEMA)
        )

    for stage in stages:
        started_at = datetime.now(UTC)
        try:
            row_count = stage_runners[stage]()
        except Exception as error:
            record_attempt(stage, started_at, None, f"{type(error).__name__}: {error}")
            raise StageFailed(stage, error) from error
        record_attempt(stage, started_at, row_count, None)
    return run_id


def warehouse_full_run(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the resumable pipeline end to end, from archived files to reports.

    The source's raw tables are backfilled once and each file is ingested once. Stages are recorded
    in ``monitoring.run_history``. Returns the union of the three reporting views.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    landing_dir = restore_files(
        read_landing_lines(spark, source), warehouse.path("landing")
    )
    run_warehouse(landing_dir, warehouse, backlog=source, strict=strict)
    return union_all(
        warehouse.view("reporting", view.name)
        .withColumnsRenamed(_UNION_COLUMN_RENAMES)
        .withColumn("view_name", lit(view.name))
        for view in VIEWS
    ).select(*_UNION_COLUMNS)
