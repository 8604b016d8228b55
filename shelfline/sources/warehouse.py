"""A warehouse directory organized into layers, each mapped to a catalog schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import make_scratch_path
from shelfline.sources.catalog import register_external_table, quote_sql_string
from shelfline.sources.storage import Storage
from shelfline.sources.table import UNPARTITIONED, Layout, Table

LAYERS = (
    "raw",
    "refined",
    "reporting",
    "marts",
    "monitoring",
    "quarantine",
    "streams",
    "models",
)


class Warehouse:
    """Stores ``layer.table`` in ``root/layer/table`` and registers it as ``name_layer.table``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "supply"):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} cannot begin a schema name.")
        self.spark = spark
        self.name = name
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        self._created_schemas: set[str] = set()

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Warehouse) and other.root == self.root

    def __hash__(self) -> int:
        return hash(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory for an isolated run."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root, for example for a streaming checkpoint."""
        return "/".join([self.root, *parts])

    def table(self, layer: str, name: str, layout: Layout = UNPARTITIONED) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(
            self.spark, f"{self._schema(layer)}.{name}", self.path(layer, name), layout
        )

    def tables(self) -> list[Table]:
        """List all stored tables."""
        candidates = (
            self.table(layer, name)
            for layer in LAYERS
            for name in self._storage.names(self.path(layer))
        )
        return [table for table in candidates if table.exists()]

    def save(
        self, layer: str, name: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite a table and read back the stored rows."""
        return self.table(layer, name, layout).replace(rows).read()

    def publish_view(self, layer: str, name: str, query: str) -> DataFrame:
        """Create or replace a view and read it from the catalog."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._schema(layer)}.{name} AS {query}"
        )
        return self.view(layer, name)

    def publish_files(
        self,
        name: str,
        types: Mapping[str, str],
        directory: str,
        file_format: str,
        **options: str,
    ) -> DataFrame:
        """Register files as an external table in the raw layer and read it from the catalog."""
        table_name = f"{self._schema('raw')}.{name}"
        location = Storage(self.spark, directory).qualified(directory)
        register_external_table(
            self.spark, table_name, types, location, file_format, options
        )
        return self.spark.table(table_name)

    def view(self, layer: str, name: str) -> DataFrame:
        """Read a published view by name."""
        return self.spark.table(f"{self.name}_{layer}.{name}")

    def attach(self) -> None:
        """Register all stored tables in the catalog, for sessions with no persistent metastore."""
        for table in self.tables():
            table.register()

    def _schema(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"{layer!r} is not one of the layers {LAYERS}.")
        schema = f"{self.name}_{layer}"
        if schema not in self._created_schemas:
            location = quote_sql_string(self.path(layer))
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
            self._created_schemas.add(schema)
        return schema
