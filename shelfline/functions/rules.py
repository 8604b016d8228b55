"""Business rules shared by several reports.

The stock rules are SQL strings built from column names, so both catalog views and DataFrames can
use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trim, upper


def has_status(*statuses: str) -> Column:
    """Check whether an order's status, uppercased but not trimmed, is in ``statuses``."""
    return col("status").isNotNull() & upper("status").isin(*statuses)


def is_delivered() -> Column:
    """Check whether an order counts as fulfilled."""
    return has_status("DELIVERED")


def is_open_order() -> Column:
    """Check whether an order is pending or in transit."""
    return has_status("PENDING", "IN TRANSIT")


def is_on_time() -> Column:
    """Check whether a delivery was reported as on time (case-insensitive, not trimmed)."""
    return upper("delivery_status").eqNullSafe("ON TIME")


def is_high_risk() -> Column:
    """Check whether stock is expected to spoil due to low or no demand."""
    return col("spoilage_risk").startswith("HIGH RISK")


def normalize_name(column: str) -> Column:
    """Normalize a name by trimming surrounding spaces and converting to uppercase."""
    return upper(trim(column))


def reorder_flag_sql(stock: str, reorder_level: str) -> str:
    """Build SQL that flags a reorder unless stock is known to exceed the reorder level."""
    return f"IF({stock} > {reorder_level}, 'NO', 'YES')"


def reorder_flag() -> Column:
    """Return the reorder flag for a single inventory record."""
    return expr(reorder_flag_sql("quantity_on_hand", "reorder_level")).alias(
        "reorder_flag"
    )


def stock_metrics_sql(stock: str, reorder_level: str, weight: str = "1") -> list[str]:
    """Build stock metric SELECT expressions using the ``demand`` and ``shelf_life_days`` columns.

    ``weight`` is a multiplier for both the stock and the reorder level.
    """
    inventory_days = f"double({stock}) * {weight} / nullif(demand, 0)"
    return [
        f"{inventory_days} AS days_of_inventory",
        f"{reorder_flag_sql(stock, reorder_level)} AS reorder_flag",
        f"shelf_life_days - {inventory_days} AS remaining_shelf_life",
        f"""CASE
            WHEN {stock} IS NULL THEN 'INVALID DATA'
            WHEN coalesce(demand, 0) = 0 THEN 'HIGH RISK (NO DEMAND)'
            WHEN {inventory_days} < shelf_life_days THEN 'LOW RISK'
            ELSE 'HIGH RISK'
        END AS spoilage_risk""",
    ]
