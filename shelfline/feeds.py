"""The five source feeds and their fixed schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

INGEST_COLUMN_TYPES = {"ingest_date": "date", "arrived_at": "timestamp_ntz"}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed sent by the stores, with its columns in file order and its refined schema."""

    name: str
    columns: tuple[str, ...]
    refined_types: dict[str, str]

    @property
    def key(self) -> str:
        """The business key column. Uniqueness is expected but not guaranteed."""
        return self.columns[0]

    @property
    def text_types(self) -> dict[str, str]:
        """The source columns typed as strings, so ingestion never fails on or alters a value."""
        return dict.fromkeys(self.columns, "string")

    @property
    def raw_types(self) -> dict[str, str]:
        """The string columns plus the landing folder date and file arrival time."""
        return self.text_types | INGEST_COLUMN_TYPES

    @property
    def loaded_types(self) -> dict[str, str]:
        """The warehouse's raw table schema, which adds each row's source file path."""
        return self.raw_types | {"file_path": "string"}

    @property
    def recency(self) -> tuple[str, ...]:
        """Sort keys for raw rows, oldest first. Source columns break ties deterministically."""
        return (*INGEST_COLUMN_TYPES, *self.columns)


ORDERS = Feed(
    "orders",
    (
        "order_id",
        "store_id",
        "sku_id",
        "supplier_id",
        "quantity_ordered",
        "unit_cost",
        "order_date",
        "expected_delivery_date",
        "status",
    ),
    {
        "order_id": "string",
        "store_id": "string",
        "sku_id": "string",
        "supplier_id": "string",
        "quantity_ordered": "bigint",
        "unit_cost": "double",
        "order_date_raw": "string",
        "order_date_refined": "date",
        "is_ambiguous_order_date": "string",
        "expected_delivery_date_raw": "string",
        "expected_delivery_date_refined": "date",
        "is_ambiguous_expected_delivery_date": "string",
        "status": "string",
    },
)

DELIVERIES = Feed(
    "deliveries",
    ("delivery_id", "order_id", "actual_delivery_date", "carrier", "delivery_status"),
    {
        "delivery_id": "string",
        "order_id": "string",
        "actual_delivery_date": "date",
        "carrier": "string",
        "delivery_status": "string",
    },
)

INVENTORY = Feed(
    "inventory",
    (
        "inventory_id",
        "store_id",
        "sku_id",
        "snapshot_date",
        "quantity_on_hand",
        "reorder_level",
        "last_updated",
    ),
    {
        "inventory_id": "string",
        "store_id": "string",
        "sku_id": "string",
        "snapshot_date": "date",
        "quantity_on_hand": "bigint",
        "reorder_level": "bigint",
        "last_updated": "timestamp_ntz",
    },
)

PRODUCTS = Feed(
    "products",
    ("sku_id", "product_name", "category", "unit_cost", "shelf_life_days", "uom"),
    {
        "sku_id": "string",
        "product_name": "string",
        "category": "string",
        "unit_cost": "double",
        "shelf_life_days": "bigint",
        "uom": "string",
    },
)

STORES = Feed(
    "stores",
    (
        "store_id",
        "store_name",
        "city",
        "region",
        "format",
        "opened_date",
        "primary_supplier",
    ),
    {
        "store_id": "string",
        "store_name": "string",
        "city": "string",
        "region": "string",
        "format": "string",
        "opened_date": "date",
        "primary_supplier": "string",
    },
)

DAILY_FEEDS = (ORDERS, DELIVERIES, INVENTORY)
FEEDS = (*DAILY_FEEDS, PRODUCTS, STORES)
