"""Detect raw delivery rows whose values are shifted one column to the right.

A delivery id contains its dispatch sheet line number, and the export shifts every line after the
first 200. In a shifted row, the delivery id therefore appears in the ``order_id`` column.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract


@dataclass(frozen=True)
class SheetLayout:
    """A dispatch sheet's delivery id prefix and last correctly aligned line number."""

    prefix: str = "DEL-"
    last_aligned_line: int = 200

    @property
    def pattern(self) -> str:
        return f"{re.escape(self.prefix)}([0-9]+)"


DEFAULT_SHEET_LAYOUT = SheetLayout()


def line_number(column: str, layout: SheetLayout = DEFAULT_SHEET_LAYOUT) -> Column:
    """Extract the line number from a delivery id; null if it is missing or overflows 64 bits."""
    return nullif(regexp_extract(column, layout.pattern, 1), lit("")).try_cast("long")


def is_aligned_line(layout: SheetLayout = DEFAULT_SHEET_LAYOUT) -> Column:
    """Check whether the line number in ``delivery_id`` is in the aligned range."""
    return coalesce(
        line_number("delivery_id", layout) <= layout.last_aligned_line, lit(False)
    )


def is_shifted_line(layout: SheetLayout = DEFAULT_SHEET_LAYOUT) -> Column:
    """Check whether the line number in ``order_id`` is in the shifted range."""
    return coalesce(
        line_number("order_id", layout) > layout.last_aligned_line, lit(False)
    )


def has_shifted_content(layout: SheetLayout = DEFAULT_SHEET_LAYOUT) -> Column:
    """Check whether ``order_id`` contains a delivery id, regardless of its line number."""
    return coalesce(col("order_id").rlike(layout.pattern), lit(False))
