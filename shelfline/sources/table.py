"""Parquet tables updated with the write-audit-publish pattern.

Spark's built-in overwrite deletes the old files before the new ones are known to be complete.
Here each write is staged in a hidden directory, then published by renaming it to a numbered one::

    orders/write_id=000001-replace-3f9a61c2/ingest_date=2026-03-01/part-*.parquet
    orders/write_id=000002-append-batch7/ingest_date=2026-03-02/part-*.parquet

As a result, a failed job leaves the table unchanged, tags make batch retries idempotent, and
active readers never lose their files. A table supports one writer at a time, and its file system
must provide atomic directory renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.feeds import to_ddl
from shelfline.session import limit_listing_parallelism, create_local_dataframe
from shelfline.sources import catalog
from shelfline.sources.storage import Storage

REPLACE = "replace"
APPEND = "append"
PATCH = "patch"

# Lineage metadata for a write: input type -> input name -> fingerprint.
Inputs = dict[str, dict[str, str]]

_WRITE_ID_TYPES = {"write_id": "string"}
_WRITE_FOLDER_PATTERN = re.compile(r"write_id=(\d+)-([a-z]+)-(.+)")
_LAYOUT_FILE = "_layout.json"
_INPUTS_FILE = "_inputs.json"


@dataclass(frozen=True)
class Layout:
    """A table's date partition column and the sort order within its files.

    ``regroup`` shuffles rows by the partition column before writing. Disable it only when the
    input is known to be grouped by date already, at any data volume.
    """

    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    regroup: bool = True

    def write(
        self, rows: DataFrame, path: str, file_format: str = "parquet", **options: str
    ) -> None:
        """Write ``rows`` to a new directory in this layout, passing ``options`` to the writer."""
        partition_cols = [self.partition_by] if self.partition_by else []
        if partition_cols and self.regroup:
            # Unlike repartition, rebalance splits a skewed date partition across several tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.cluster_by)
        rows.write.partitionBy(*partition_cols).save(
            path, format=file_format, **options
        )


UNPARTITIONED = Layout()


class _Write(NamedTuple):
    number: int
    mode: str
    tag: str
    folder: str


class Table:
    """A directory of published writes, registered in the catalog as ``name``.

    ``layout`` applies when the table is created or replaced. Other writes use the stored layout.
    """

    def __init__(
        self, spark: SparkSession, name: str, path: str, layout: Layout = UNPARTITIONED
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.layout = layout
        self._storage = Storage(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return bool(self._writes())

    def version(self) -> str | None:
        """Return the tag of the latest write, or None if there are no writes."""
        return next((write.tag for write in reversed(self._writes())), None)

    def has(self, tag: str | None) -> bool:
        """Return whether the table has an active write with this tag."""
        return any(write.tag == tag for write in self._writes())

    def folders(self) -> list[str]:
        """Return the directories of the active writes, oldest first."""
        return [f"{self.path}/{write.folder}" for write in self._writes()]

    def inputs(self, and_also: Inputs | None = None) -> Inputs:
        """Return the input metadata of all active writes, merged with ``and_also``."""
        metadata_paths = (f"{directory}/{_INPUTS_FILE}" for directory in self.folders())
        json_texts = map(
            self._storage.read_text, filter(self._storage.exists, metadata_paths)
        )
        merged: Inputs = {}
        for inputs in [*map(json.loads, json_texts), and_also or {}]:
            for input_type, fingerprints in inputs.items():
                merged.setdefault(input_type, {}).update(fingerprints)
        return merged

    def read(
        self,
        *,
        only: str | None = None,
        before: str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Read a snapshot of the published rows. Later writes don't affect the DataFrame.

        Pass a tag as one of ``only``, ``before`` or ``after`` to read just that write, the writes
        before it, or the writes after it.
        """
        writes = self._writes()
        if tag := only or before or after:
            index = [write.tag for write in writes].index(tag)
            writes = (
                writes[:index]
                if before
                else writes[index + 1 :] if after else [writes[index]]
            )
        if any(write.mode == PATCH for write in writes):
            directories = self._live_partitions(writes)
        else:
            directories = [write.folder for write in writes]
        return self.read_folders(
            [f"{self.path}/{directory}" for directory in directories]
        )

    def read_folders(self, directories: Collection[str]) -> DataFrame:
        """Read the rows in the given table directories."""
        types = self.types()
        if not directories:
            return create_local_dataframe(self.spark, [], to_ddl(types))
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.path)
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*directories).select(*types)

    def read_stream(self, **options: object) -> DataFrame:
        """Read the currently published rows as a file stream that skips already processed files."""
        writes = self._writes()
        types, _ = self._stored(writes)
        directories = ",".join(write.folder for write in writes)
        reader = self.spark.readStream.schema(to_ddl(types | _WRITE_ID_TYPES))
        reader = reader.options(basePath=self.path, **options)
        return reader.parquet(f"{self.path}/{{{directories}}}").select(*types)

    def types(self) -> dict[str, str]:
        """Return the stored schema, which every append and patch must match."""
        return self._stored(self._writes())[0]

    def partition_column(self) -> str | None:
        """Return the stored partition column, or None if the table is unpartitioned."""
        return self._stored(self._writes())[1].partition_by

    def file_types(self) -> dict[str, str]:
        """Return the schema declared by the Parquet files of the latest write."""
        writes = self._writes()
        types, layout = self._stored(writes)
        directories = (
            self._live_partitions(writes[-1:])
            if layout.partition_by
            else [writes[-1].folder]
        )
        if not directories:
            return {
                name: dtype
                for name, dtype in types.items()
                if name != layout.partition_by
            }
        return dict(self.spark.read.parquet(f"{self.path}/{directories[-1]}").dtypes)

    def dates(self, tag: str) -> list[date]:
        """Return the non-null partition dates of the tagged write, oldest first."""
        partition_dirs = self._live_partitions(
            [write for write in self._writes() if write.tag == tag]
        )
        values = (directory.rsplit("=", 1)[1] for directory in partition_dirs)
        return [
            date.fromisoformat(value)
            for value in values
            if value != catalog.NULL_PARTITION
        ]

    def superseded(self) -> list[str]:
        """List directories of replaced and failed writes. Expire them only between writes."""
        active_dirs = {write.folder for write in self._writes()}
        directories = self._storage.names(self.path, hidden=True)
        return [
            f"{self.path}/{directory}"
            for directory in directories
            if directory not in active_dirs
        ]

    def create(self, schema: StructType | str) -> Table:
        """Create an empty table if it does not exist."""
        if self.exists():
            return self
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        staging_dir = self._new_staging_folder()
        self._describe(
            staging_dir, {field.name: field.dataType.simpleString() for field in struct}
        )
        return self.publish(staging_dir)

    def replace(self, rows: DataFrame, tag: str | None = None) -> Table:
        """Overwrite the table with ``rows``, unless it already has a write with ``tag``."""
        return self._write_once(rows, REPLACE, tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> Table:
        """Append ``rows`` to the table, unless it already has a write with ``tag``."""
        return self._write_once(rows, APPEND, tag)

    def stage_dates(self, rows: DataFrame, dates: Iterable[date | None]) -> str:
        """Stage a ``PATCH`` that overwrites only the given date partitions with ``rows``."""
        staging_dir = self.stage(rows, PATCH)
        _, layout = self._stored(self._writes())
        partition_dirs = {
            f"{layout.partition_by}={day or catalog.NULL_PARTITION}" for day in dates
        }
        # A partition with no remaining rows needs an empty directory to supersede its old data.
        for empty_partition in partition_dirs.difference(
            self._storage.names(staging_dir)
        ):
            self._storage.make_folder(f"{staging_dir}/{empty_partition}")
        return staging_dir

    def stage(self, rows: DataFrame, mode: str = REPLACE) -> str:
        """Write ``rows`` to a staging directory hidden from readers and return its path."""
        staging_dir = self._new_staging_folder()
        if mode != REPLACE and (writes := self._writes()):
            types, layout = self._stored(writes)
            if dict(rows.dtypes) != types:
                raise ValueError(
                    f"{self.name} has the columns {types}, not {dict(rows.dtypes)}."
                )
            layout.write(rows, staging_dir)
        else:
            self.layout.write(rows, staging_dir)
            self._describe(staging_dir, dict(rows.dtypes))
        return staging_dir

    def publish(
        self,
        staging_dir: str,
        mode: str = REPLACE,
        tag: str | None = None,
        inputs: Inputs | None = None,
    ) -> Table:
        """Commit a staging directory to the table, generating a unique tag if none is given."""
        if inputs:
            self._storage.write_text(
                f"{staging_dir}/{_INPUTS_FILE}", json.dumps(inputs)
            )
        sequence_number = max((write.number for write in self._writes()), default=0) + 1
        write_dir = (
            f"write_id={sequence_number:06d}-{mode}-{tag or uuid.uuid4().hex[:8]}"
        )
        self._storage.move(staging_dir, f"{self.path}/{write_dir}")
        return self.register()

    def register(self) -> Table:
        """Register the published files in the catalog."""
        writes = self._writes()
        types, layout = self._stored(writes)
        partition_types = _WRITE_ID_TYPES
        directories = [write.folder for write in writes]
        if partition_col := layout.partition_by:
            partition_types = partition_types | {partition_col: types[partition_col]}
            directories = self._live_partitions(writes)
        # Appends leave existing directories valid, so only other modes start a new generation.
        generation = max(
            (write for write in writes if write.mode != APPEND), default=writes[0]
        ).folder
        catalog.register_partitions(
            self.spark,
            self.name,
            types,
            partition_types,
            self.path,
            directories,
            generation,
        )
        return self

    def _write_once(self, rows: DataFrame, mode: str, tag: str | None) -> Table:
        return (
            self.register()
            if self.has(tag)
            else self.publish(self.stage(rows, mode), mode, tag)
        )

    def _writes(self) -> list[_Write]:
        """Return the active writes (from the latest replace onwards), oldest first."""
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._storage.names(self.path))
        )
        writes = sorted(
            _Write(int(match[1]), match[2], match[3], match[0]) for match in matches
        )
        start = max(
            (i for i, write in enumerate(writes) if write.mode == REPLACE), default=0
        )
        return writes[start:]

    def _live_partitions(self, writes: list[_Write]) -> list[str]:
        dirs_by_partition: dict[str, list[str]] = {}
        for write in writes:
            for partition in self._storage.names(f"{self.path}/{write.folder}"):
                retained_dirs = (
                    dirs_by_partition.get(partition, []) if write.mode == APPEND else []
                )
                dirs_by_partition[partition] = [
                    *retained_dirs,
                    f"{write.folder}/{partition}",
                ]
        return [
            directory
            for directories in dirs_by_partition.values()
            for directory in directories
        ]

    def _new_staging_folder(self) -> str:
        return f"{self.path}/_staged-{uuid.uuid4().hex}"

    def _describe(self, directory: str, types: dict[str, str]) -> None:
        metadata = {"types": types, "layout": asdict(self.layout)}
        self._storage.write_text(f"{directory}/{_LAYOUT_FILE}", json.dumps(metadata))

    def _stored(self, writes: list[_Write]) -> tuple[dict[str, str], Layout]:
        if not writes:
            raise FileNotFoundError(
                f"Table {self.name} has not been written to {self.path}."
            )
        text = self._storage.read_text(f"{self.path}/{writes[0].folder}/{_LAYOUT_FILE}")
        metadata = json.loads(text)
        return metadata["types"], Layout(**metadata["layout"])
