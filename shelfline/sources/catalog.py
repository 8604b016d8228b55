"""Register data folders in the Spark catalog so that SQL can query them by name.

The entries are external tables and views, so altering or dropping one never deletes data files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from shelfline.feeds import to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Table property that marks a table as created by this module and identifies its definition.
_SIGNATURE_PROPERTY = "shelfline.signature"


def quote_sql_string(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name_conflict_error(name: str) -> ValueError:
    return ValueError(f"The name {name} is taken by a table or view of someone else.")


def _get_registered_signature(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if _SIGNATURE_PROPERTY not in properties:
        raise _name_conflict_error(name)
    return properties[_SIGNATURE_PROPERTY]


def _register_if_changed(
    spark: SparkSession, name: str, definition: str, signature: str
) -> bool:
    """Create or recreate the table unless its signature matches. Return whether it was created."""
    if _get_registered_signature(spark, name) == signature:
        return False
    properties = (
        f"TBLPROPERTIES ('{_SIGNATURE_PROPERTY}' = {quote_sql_string(signature)})"
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} {definition} {properties}")
    return True


def register_external_table(
    spark: SparkSession,
    name: str,
    column_types: Mapping[str, str],
    location: str,
    file_format: str,
    options: Mapping[str, str],
) -> None:
    """Register or refresh an external table over all files under ``location``, recursively."""
    table_options = {"recursiveFileLookup": "true", **options}.items()
    options_sql = ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(value)}"
        for key, value in table_options
    )
    source_clause = f"USING {file_format} OPTIONS ({options_sql}) LOCATION {quote_sql_string(location)}"
    definition = f"({to_ddl(column_types)}) {source_clause}"
    if not _register_if_changed(spark, name, definition, definition):
        spark.catalog.refreshTable(name)


def _build_partition_clause(
    root: str, folder: str, partition_keys: Sequence[str]
) -> str:
    values = dict(segment.split("=", 1) for segment in folder.split("/"))
    spec = ", ".join(
        f"{key} = {'NULL' if values[key] == NULL_PARTITION else quote_sql_string(values[key])}"
        for key in partition_keys
    )
    return f"PARTITION ({spec}) LOCATION {quote_sql_string(f'{root}/{folder}')}"


def _get_active_slot(spark: SparkSession, name: str) -> tuple[str | None, str | None]:
    """Return the view's active slot and version, or ``(None, None)`` if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None, None
    view_ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    if not (match := re.search(r"__([ab]) AS edition_(\w+)", view_ddl)):
        raise _name_conflict_error(name)
    return match[1], match[2]


def register_partitions(
    spark: SparkSession,
    name: str,
    column_types: Mapping[str, str],
    partition_types: Mapping[str, str],
    root: str,
    folders: Sequence[str],
    version: str,
) -> None:
    """Expose the partition ``folders`` under ``root`` as view ``name`` with ``column_types``.

    The view reads one of two external tables (blue-green slots). If ``version`` is unchanged,
    missing partitions are added to the active slot. A new version is registered in the inactive
    slot and the view is switched atomically, so readers never see a missing or partial table.
    """
    version = hashlib.sha256(f"{root}/{version}".encode()).hexdigest()[:16]
    active_slot, active_version = _get_active_slot(spark, name)
    is_new_version = version != active_version
    slot_table = f"{name}__{('b' if active_slot == 'a' else 'a') if is_new_version else active_slot}"
    if is_new_version:
        partitioning_sql = f"PARTITIONED BY ({', '.join(partition_types)}) LOCATION {quote_sql_string(root)}"
        _register_if_changed(
            spark,
            slot_table,
            f"({to_ddl({**column_types, **partition_types})}) USING parquet {partitioning_sql}",
            version,
        )
    registered_partitions = {
        row.partition for row in spark.sql(f"SHOW PARTITIONS {slot_table}").collect()
    }
    if missing_partitions := [
        folder for folder in folders if folder not in registered_partitions
    ]:
        clauses = " ".join(
            _build_partition_clause(root, folder, list(partition_types))
            for folder in missing_partitions
        )
        spark.sql(f"ALTER TABLE {slot_table} ADD IF NOT EXISTS {clauses}")
    if is_new_version:
        columns = ", ".join(f"`{column}`" for column in column_types)
        query = f"SELECT {columns} FROM {slot_table} AS edition_{version}"
        spark.sql(f"{'ALTER' if active_slot else 'CREATE'} VIEW {name} AS {query}")
