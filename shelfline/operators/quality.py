"""Data quality reports on known feed issues and cross-feed inconsistencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from shelfline.feeds import DELIVERIES, INVENTORY, ORDERS, PRODUCTS, STORES, Feed
from shelfline.functions import parsing
from shelfline.functions.dispatch import (
    DEFAULT_SHEET_LAYOUT,
    SheetLayout,
    is_aligned_line,
    is_shifted_line,
    line_number,
)
from shelfline.functions.rules import (
    normalize_name,
    has_status,
    is_delivered,
    is_open_order,
)
from shelfline.operators.facts import with_delivery_outcome
from shelfline.operators.refine import ORDER_DATE_COLUMNS
from shelfline.operators.relational import all_not_null, union_all

# Each entry is (child table, parent table, foreign key columns).
FOREIGN_KEYS = (
    (DELIVERIES, ORDERS, ["order_id"]),
    (ORDERS, STORES, ["store_id"]),
    (INVENTORY, STORES, ["store_id"]),
    (ORDERS, PRODUCTS, ["sku_id"]),
    (INVENTORY, PRODUCTS, ["sku_id"]),
    (ORDERS, INVENTORY, ["store_id", "sku_id"]),
)
# Plausible range of each date column, in days from its first ingest date. Day-first and
# month-first dates that differ are at least 27 days apart, so at most one can be in range.
PLAUSIBLE_DAY_OFFSETS = {"order_date": (-26, 0), "expected_delivery_date": (-16, 10)}

_AMBIGUOUS_DATE_KEYS = ["store_id", "order_id", "column_name", "raw_value"]


def is_dropped_delivery(sheet: SheetLayout = DEFAULT_SHEET_LAYOUT) -> Column:
    """Return whether realignment by line number drops this raw row."""
    return ~(is_aligned_line(sheet) | is_shifted_line(sheet))


def _build_quality_checks(sheet: SheetLayout) -> dict[Feed, dict[str, Column]]:
    order_date = col("order_date")
    stock = col("quantity_on_hand")
    is_ambiguous = parsing.is_ambiguous_date(order_date)
    is_unparsed = order_date.isNotNull() & parsing.mixed_date(order_date).isNull()
    aligned_without_status = col("delivery_status").isNull() & is_aligned_line(sheet)
    return {
        ORDERS: {
            "order_date_missing": order_date.isNull(),
            "order_date_ambiguous": is_ambiguous,
            "order_date_unreadable": is_unparsed & ~is_ambiguous,
            "quantity_negative": parsing.whole_number(col("quantity_ordered")) < 0,
        },
        DELIVERIES: {
            "delivery_realigned": is_shifted_line(sheet),
            "delivery_dropped": is_dropped_delivery(sheet),
            "delivery_status_missing": is_shifted_line(sheet) | aligned_without_status,
        },
        INVENTORY: {
            "stock_wala": stock == parsing.OUT_OF_STOCK_MARKER,
            "stock_unknown": stock.isNull()
            | stock.isin(*parsing.UNKNOWN_STOCK_MARKERS),
        },
        PRODUCTS: {
            "cost_decorated": col("unit_cost").rlike(parsing.NON_NUMERIC_PATTERN),
            "shelf_life_missing": col("shelf_life_days").isNull(),
        },
    }


def count_quality_issues(
    raw: Mapping[Feed, DataFrame], sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Count the rows flagged by each quality check per ingest date, in one scan per feed."""
    return union_all(
        raw[feed]
        .groupBy("ingest_date")
        .agg(
            count("*").alias("row_count"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .unpivot(
            ["ingest_date", "row_count"], list(checks), "check_name", "flagged_count"
        )
        for feed, checks in _build_quality_checks(sheet).items()
    ).select("check_name", "ingest_date", "row_count", "flagged_count")


def _find_relation_orphans(
    refined: Mapping[Feed, DataFrame], child: Feed, parent: Feed, keys: Sequence[str]
) -> DataFrame:
    return (
        refined[child]
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .join(refined[parent].select(*keys).distinct(), list(keys), "anti")
        .withColumn("relation", lit(f"{child.name}_{parent.name}"))
    )


def find_orphan_keys(refined: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find foreign keys with no parent row. Both sides are deduplicated by key before the join."""
    return union_all(
        _find_relation_orphans(refined, *relation) for relation in FOREIGN_KEYS
    ).select("relation", "order_id", "store_id", "sku_id", "row_count")


def find_misspelled_keys(refined: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find orphan keys that match exactly one parent key, ignoring case and surrounding spaces."""

    def suggest_corrections(child: Feed, parent: Feed, key: str) -> DataFrame:
        normalized_key = normalize_name(key).alias("canonical")
        suggestions = (
            refined[parent]
            .groupBy(normalized_key)
            .agg(when(F.min(key) == F.max(key), F.min(key)).alias("suggested_key"))
        )
        return (
            _find_relation_orphans(refined, child, parent, [key])
            .select("relation", col(key).alias("sent_key"), "row_count", normalized_key)
            .join(suggestions.filter(all_not_null("suggested_key")), "canonical")
            .select("relation", "sent_key", "suggested_key", "row_count")
        )

    return union_all(
        suggest_corrections(child, parent, *keys)
        for child, parent, keys in FOREIGN_KEYS
        if len(keys) == 1
    )


def _find_ambiguous_dates(raw_orders: DataFrame) -> DataFrame:
    month_first, day_first = parsing.parse_date_candidates(col("raw_value"))
    id_cols = ["store_id", "order_id", "ingest_date"]
    return (
        raw_orders.unpivot(
            id_cols, list(ORDER_DATE_COLUMNS), "column_name", "raw_value"
        )
        .filter(parsing.is_ambiguous_date(col("raw_value")))
        .groupBy(*_AMBIGUOUS_DATE_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.min("ingest_date").alias("first_ingest_date"),
        )
        .withColumns({"month_first_date": month_first, "day_first_date": day_first})
        .withColumn("same_date", col("month_first_date") == col("day_first_date"))
    )


def ambiguous_dates(raw_orders: DataFrame) -> DataFrame:
    """Return ambiguous order dates with their month-first and day-first candidates."""
    return _find_ambiguous_dates(raw_orders).select(
        *_AMBIGUOUS_DATE_KEYS,
        "month_first_date",
        "day_first_date",
        "same_date",
        "row_count",
    )


def suggest_date_resolutions(raw_orders: DataFrame) -> DataFrame:
    """Suggest the candidate, if any, that fits each ambiguous date's first ingest date."""

    def keep_if_plausible(candidate_col: str) -> Column:
        day_offset = datediff(candidate_col, "first_ingest_date")
        return coalesce(
            *(
                when(
                    (col("column_name") == name) & day_offset.between(*bounds),
                    col(candidate_col),
                )
                for name, bounds in PLAUSIBLE_DAY_OFFSETS.items()
            )
        )

    suggested_date = coalesce(
        when(col("same_date"), col("day_first_date")),
        keep_if_plausible("month_first_date"),
        keep_if_plausible("day_first_date"),
    )
    return _find_ambiguous_dates(raw_orders).select(
        *_AMBIGUOUS_DATE_KEYS,
        "first_ingest_date",
        suggested_date.alias("suggested_date"),
    )


def dropped_deliveries(
    raw: DataFrame, sheet: SheetLayout = DEFAULT_SHEET_LAYOUT
) -> DataFrame:
    """Return the raw deliveries dropped or duplicated by line number realignment, with the reason.

    In the reason codes, 200 refers to the last aligned line, regardless of the sheet layout.
    """
    reason = (
        when(is_aligned_line(sheet), "DOUBLED")
        .when(line_number("delivery_id", sheet).isNotNull(), "ALIGNED_ABOVE_200")
        .when(line_number("order_id", sheet).isNotNull(), "SHIFTED_UP_TO_200")
        .otherwise("NO_NUMBER")
    )
    return raw.filter(is_aligned_line(sheet) == is_shifted_line(sheet)).select(
        *DELIVERIES.columns, "ingest_date", reason.alias("reason")
    )


def find_order_delivery_conflicts(
    order_facts: DataFrame, delivery_facts: DataFrame
) -> DataFrame:
    """Find orders whose status or date conflicts with their deliveries, excluding reversals."""
    has_delivery = col("delivery_count") > 0
    checks = {
        "NO_DELIVERY": ~has_delivery & is_delivered(),
        "NOT_CLOSED": has_delivery & is_open_order(),
        "CANCELLED_BUT_DELIVERED": has_delivery & has_status("CANCELLED"),
        "DELIVERED_BEFORE_ORDER": col("lead_days") < 0,
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    purchases = order_facts.filter(coalesce("quantity_ordered", lit(0)) >= 0)
    return (
        with_delivery_outcome(purchases, delivery_facts)
        .select(
            "order_id",
            issue.alias("issue"),
            "store_id",
            "supplier_id",
            "delivery_count",
        )
        .filter(col("issue").isNotNull())
    )
