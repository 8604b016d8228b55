"""Parse pack sizes from product names, since the catalogue's ``uom`` column is uninformative."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    lower,
    regexp_extract_all,
    try_element_at,
)

# Standard unit -> (base unit, standard units per base unit).
UNIT_CONVERSIONS = {
    "ml": ("L", 1000),
    "L": ("L", 1),
    "g": ("kg", 1000),
    "kg": ("kg", 1),
    "pcs": ("pcs", 1),
}

_PACK_SIZE_PATTERN = rf"(?i)(?<![0-9])([0-9]++(?:\.[0-9]++)?) *+({'|'.join(UNIT_CONVERSIONS)})(?![0-9a-z])"


def _extract_last_size_group(name: Column, group: int) -> Column:
    return try_element_at(
        regexp_extract_all(name, lit(_PACK_SIZE_PATTERN), group), lit(-1)
    )


def _map_lookup(key: Column, mapping: dict) -> Column:
    return try_element_at(create_map(*map(lit, chain(*mapping.items()))), key)


def pack_quantity(name: Column) -> Column:
    """Extract the quantity from the last pack size in a product name."""
    return _extract_last_size_group(name, 1).cast("double")


def pack_unit(name: Column) -> Column:
    """Extract and normalize the unit from the last pack size in a product name."""
    return _map_lookup(
        lower(_extract_last_size_group(name, 2)),
        {unit.lower(): unit for unit in UNIT_CONVERSIONS},
    )


def get_base_unit(unit: Column) -> Column:
    """Map a standard unit to the base unit used to compare products."""
    return _map_lookup(
        unit, {name: base for name, (base, _) in UNIT_CONVERSIONS.items()}
    )


def convert_to_base_units(quantity: Column, unit: Column) -> Column:
    """Convert a quantity from a standard unit to its base unit."""
    return quantity / _map_lookup(
        unit, {name: divisor for name, (_, divisor) in UNIT_CONVERSIONS.items()}
    )
