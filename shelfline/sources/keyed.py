"""A merge-on-read table with one row per key, suited to frequent, small, scattered upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shelfline.operators.relational import get_latest_per_key
from shelfline.sources.warehouse import Warehouse

# After this many writes, the next upsert compacts the log by dropping superseded rows.
MAX_WRITES = 32


class KeyedTable:
    """A changelog table ``layer.name_log`` with a view ``layer.name`` of the latest row per key."""

    def __init__(
        self, warehouse: Warehouse, layer: str, name: str, keys: Sequence[str]
    ):
        self.log = warehouse.table(layer, f"{name}_log")
        self._warehouse = warehouse
        self._place = (layer, name)
        self._keys = list(keys)

    def create(self, schema: StructType) -> KeyedTable:
        """Create an empty log table if it does not exist, and publish its view."""
        log = self.log.create(
            StructType(list(schema)).add("revision", "integer")
        ).register()
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY revision DESC)"
        ranked_query = f"SELECT *, {row_number_sql} AS age FROM {log.name}"
        query = f"SELECT {', '.join(schema.names)} FROM ({ranked_query}) WHERE age = 1"
        self._warehouse.publish_view(*self._place, query)
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the latest row per key, unaffected by later writes."""
        return get_latest_per_key(self.log.read(), self._keys, ["revision"]).drop(
            "revision"
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``tag`` has already been committed."""
        self.log.replace(rows.withColumn("revision", lit(0)), tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``tag`` has already been committed."""
        write_count = len(self.log.folders())
        rows = rows.withColumn("revision", lit(write_count))
        if write_count < MAX_WRITES:
            self.log.append(rows, tag)
        else:
            combined_df = self.log.read().unionByName(rows)
            self.replace(get_latest_per_key(combined_df, self._keys, ["revision"]), tag)
