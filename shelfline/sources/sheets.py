"""Persist and resolve the dispatch sheet layout used by a warehouse's deliveries.

The layout is stored in the refined deliveries table's input metadata, so all downstream jobs
parse shifted rows consistently.
"""

from __future__ import annotations

from shelfline.feeds import DELIVERIES
from shelfline.functions.dispatch import DEFAULT_SHEET_LAYOUT, SheetLayout
from shelfline.sources.inputs import Source
from shelfline.sources.table import Inputs
from shelfline.sources.warehouse import Warehouse


def sheet_to_inputs(sheet: SheetLayout) -> Inputs:
    """Serialize the sheet layout as input metadata for a write."""
    return {
        "sheet": {
            "prefix": sheet.prefix,
            "last_aligned_line": str(sheet.last_aligned_line),
        }
    }


def resolve_sheet(*sources: Source | None) -> SheetLayout:
    """Return the first sheet layout recorded by a warehouse in ``sources``, or the default."""
    for source in sources:
        if isinstance(source, Warehouse):
            if (
                metadata := source.table("refined", DELIVERIES.name)
                .inputs()
                .get("sheet")
            ):
                return SheetLayout(
                    metadata["prefix"], int(metadata["last_aligned_line"])
                )
    return DEFAULT_SHEET_LAYOUT
