"""Data quality jobs that identify records excluded from reports, so that they can be corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.feeds import DAILY_FEEDS, DELIVERIES, FEEDS, ORDERS, Feed
from shelfline.operators import (
    cast_failures,
    csv_load,
    profiling,
    quality,
    reliability,
    sketches,
)
from shelfline.operators.refine import refine_feed
from shelfline.operators.relational import union_all
from shelfline.plans.datasets import Datasets
from shelfline.session import run_concurrently
from shelfline.sources.inputs import Source, read_landing_lines
from shelfline.sources.sheets import resolve_sheet
from shelfline.sources.warehouse import Warehouse


def raw_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether the first column of each raw table is a unique key.

    Returns one row per feed. Keys are compared exactly, and a null key fails the check.
    """
    return profiling.key_uniqueness(Datasets(spark, source).raw_feeds())


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each duplicate key and the columns in which its rows differ.

    A single version means an exact duplicate was resent. Multiple versions need investigation.
    """
    raw_feeds = Datasets(spark, source).raw_feeds()
    return union_all(
        profiling.find_duplicate_keys(df, feed) for feed, df in raw_feeds.items()
    )


def approx_key_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly and overall distinct key counts for the daily feeds from daily sketches.

    A row count well above the key count suggests resent records. ``monitoring.key_sketches``
    supports estimates for any other date range without scanning raw data.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    daily_sketches_df = sketches.build_daily_key_sketches(
        Datasets(spark, source).raw_feeds(DAILY_FEEDS)
    )
    saved_sketches_df = warehouse.save("monitoring", "key_sketches", daily_sketches_df)
    return sketches.estimate_monthly_key_counts(saved_sketches_df, DAILY_FEEDS)


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the nulls, cardinality, most frequent value and value length of every raw column.

    This reveals constant columns, as well as hot keys before they slow a job down.
    """
    return profiling.profile_columns(Datasets(spark, source).raw_feeds())


def value_pattern_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Group date and numeric values by format pattern, such as 99/99/9999.

    A pattern first seen recently indicates an upstream format change, which may require a parser
    update.
    """
    return profiling.profile_value_patterns(Datasets(spark, source).raw_feeds())


def csv_header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each landed file's header with the expected columns of its feed.

    Columns are loaded by position, so a reordered or missing column would silently misalign
    values. Case, surrounding whitespace and a byte order mark are ignored.
    """
    return csv_load.detect_header_drift(read_landing_lines(spark, source))


def drifted_file_repair(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Recover lines from files with header drift by mapping their fields by column name.

    Writes each line that a positional load misparses to ``quarantine.drifted_lines``, with the
    corrected values.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    repaired_df = csv_load.reparse_by_header(read_landing_lines(spark, source))
    return warehouse.save("quarantine", "drifted_lines", repaired_df)


def csv_malformed_lines(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine malformed lines from landed files, so that they can be returned to the sender.

    ``quarantine.malformed_lines`` records the file, line number and first failure reason:
    unexpected path, empty line, invalid quoting, repeated header, or too many or too few fields.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    malformed_df = csv_load.malformed_lines(read_landing_lines(spark, source))
    return warehouse.save("quarantine", "malformed_lines", malformed_df)


def cast_failure_quarantine(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report raw values that fail to cast in refinement, and quarantine their rows for correction.

    These are exactly the values that fail in strict mode. Full rows are written to per-feed tables
    such as ``quarantine.unreadable_orders``. Returns one row per column and raw value.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    datasets = Datasets(spark, source)
    sheet = resolve_sheet(warehouse, source)

    def quarantine_failures(feed: Feed) -> DataFrame:
        failures_df = cast_failures.find_cast_failures(datasets.raw(feed), feed, sheet)
        return warehouse.save("quarantine", f"unreadable_{feed.name}", failures_df)

    return cast_failures.summarise_cast_failures(
        run_concurrently(spark, quarantine_failures, FEEDS)
    )


def data_quality_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count known data quality issues in each daily load, to track upstream quality over time.

    ``monitoring.data_quality`` has one row per check and ingest date, including zero counts.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    issue_counts_df = quality.count_quality_issues(
        Datasets(spark, source).raw_feeds(), resolve_sheet(warehouse, source)
    )
    return warehouse.save("monitoring", "data_quality", issue_counts_df)


def orphan_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report foreign keys with no matching order, store, product or inventory snapshot.

    Joins silently drop these rows. Returns one row per relationship and key, with the number of
    affected rows.
    """
    return quality.find_orphan_keys(Datasets(spark, source).refined_feeds())


def misspelled_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest corrections for orphan keys that differ from a valid key only in case or padding.

    An orphan key with multiple candidate matches gets no suggestion.
    """
    return quality.find_misspelled_keys(Datasets(spark, source).refined_feeds())


def ambiguous_date_escalation(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine dates that could be month-first or day-first, for the stores to resolve.

    Until resolved, these orders are excluded from all time-based reports.
    ``quarantine.ambiguous_dates`` lists both interpretations without choosing one.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ambiguous_df = quality.ambiguous_dates(Datasets(spark, source).raw(ORDERS))
    return warehouse.save("quarantine", "ambiguous_dates", ambiguous_df)


def ambiguous_date_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the interpretation of each ambiguous date that is close to its first ingest date.

    Suggestions are for the store to confirm and are never applied to the refined tables.
    """
    return quality.suggest_date_resolutions(Datasets(spark, source).raw(ORDERS))


def dropped_delivery_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile the row counts of the raw and refined deliveries.

    Writes each duplicated or dropped raw row to ``quarantine.dropped_deliveries`` with the reason.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = Datasets(spark, source).raw(DELIVERIES)
    dropped_df = quality.dropped_deliveries(raw_df, resolve_sheet(warehouse, source))
    return warehouse.save("quarantine", "dropped_deliveries", dropped_df)


def missing_status_report(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report how many deliveries per supplier and carrier are unscored due to a missing status.

    Most missing statuses are caused by shifted columns. The affected rows are written to
    ``quarantine.deliveries_without_status``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    datasets = Datasets(spark, source)
    sheet = resolve_sheet(warehouse, source)
    deliveries_df = refine_feed(
        datasets.raw(DELIVERIES), DELIVERIES, "was_shifted", sheet=sheet
    )
    missing_status_df = deliveries_df.filter(col("delivery_status").isNull())
    warehouse.save("quarantine", "deliveries_without_status", missing_status_df)
    return reliability.count_missing_statuses(datasets.refined(ORDERS), deliveries_df)


def order_delivery_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Flag orders that are inconsistent between the orders and deliveries feeds.

    Returns one row per order and issue: marked delivered with no delivery record, open or cancelled
    with a delivery record, or delivered before the order date. Reversals are not checked.
    """
    datasets = Datasets(spark, source)
    return quality.find_order_delivery_conflicts(
        datasets.order_fact(), datasets.delivery_fact()
    )
