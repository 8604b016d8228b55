"""Restore archived lines as CSV files so that they can be replayed in their original form."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    floor,
    greatest,
    lit,
    lpad,
    sha2,
    unix_millis,
    when,
)

from shelfline.session import materialize
from shelfline.sources.storage import Storage

LINES_PER_PART = 1_000_000
# Spark's CSV reader skips a blank first line and treats the first data row as the header. To avoid
# losing that row, this placeholder starts each part whose header is blank or missing.
PLACEHOLDER_HEADER = "no header"
_BLANK_LINE_PATTERN = r"^\uFEFF?[\x00-\x20]*+\z"


@dataclass(frozen=True, order=True)
class RestoredFile:
    """A CSV file in a hidden staging folder, ready to be moved to ``target``."""

    arrived_at: datetime
    arrived_millis: int
    target: str
    staged: str


def _encode_file_path(file_path: str) -> str:
    """Percent-encode the file name, including a leading ``_`` or ``.`` that hides it from Spark."""
    folder, file_name = file_path.rsplit("/", 1)
    return f"{folder}/" + re.sub(
        r"^[_.]", lambda match: f"%{ord(match[0]):X}", quote(file_name)
    )


def _resolve_staged_path(storage: Storage, folder: str) -> str:
    """Return the folder of a multi-part file, or the part file's path if there is only one."""
    part_dirs = storage.names(folder)
    if len(part_dirs) > 1:
        return folder
    (file_name,) = storage.names(f"{folder}/{part_dirs[0]}")
    return f"{folder}/{part_dirs[0]}/{file_name}"


def stage_files(
    lines_df: DataFrame, landing_dir: str, lines_per_part: int = LINES_PER_PART
) -> list[RestoredFile]:
    """Write the archived files to a hidden staging folder and return them in arrival order.

    Paths without a valid ingest date are skipped. A file longer than ``lines_per_part`` lines is
    written by multiple tasks as a folder of part files. Returns one entry per original file.
    """
    storage = Storage(lines_df.sparkSession, landing_dir)
    staging_dir = f"{landing_dir}/_restored-{uuid.uuid4().hex}"
    part_index = floor(greatest(col("line_no") - 1, lit(0)) / lines_per_part)
    lines_df = lines_df.filter(col("ingest_date").isNotNull()).withColumns(
        {
            "part": lpad(part_index.cast("string"), 19, "0"),
            "is_data": col("line_no") != 1,
        }
    )
    is_blank_header = ~col("is_data") & col("line_text").rlike(_BLANK_LINE_PATTERN)
    line_text = when(is_blank_header, PLACEHOLDER_HEADER).otherwise(col("line_text"))
    parts_df = materialize(
        lines_df.groupBy("file_path", "part").agg(
            F.max("arrived_at").alias("arrived_at"),
            bool_and("is_data").alias("lacks_header"),
        )
    )
    path_hash = sha2("file_path", 256).alias("folder")
    files_df = parts_df.groupBy("file_path", path_hash).agg(
        F.max("arrived_at").alias("arrived_at"),
        unix_millis(F.max("arrived_at").cast("timestamp")).alias("arrived_millis"),
    )
    files = files_df.collect()
    blank_headers_df = parts_df.filter("lacks_header").withColumns(
        {"is_data": lit(False), "line_text": lit("")}
    )
    (
        lines_df.unionByName(blank_headers_df, allowMissingColumns=True)
        .select(path_hash, "part", "is_data", "line_no", line_text.alias("line_text"))
        .repartition("folder", "part")
        .sortWithinPartitions("folder", "part", "is_data", "line_no")
        .drop("is_data", "line_no")
        .write.partitionBy("folder", "part")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir, compression="none", lineSep="\r\n")
    )
    return sorted(
        RestoredFile(
            file.arrived_at,
            file.arrived_millis,
            f"{landing_dir}/{_encode_file_path(file.file_path)}",
            _resolve_staged_path(storage, f"{staging_dir}/folder={file.folder}"),
        )
        for file in files
    )


def land_files(spark: SparkSession, files: Iterable[RestoredFile]) -> None:
    """Move files to their date folders with mtime set to arrival time. Skip existing targets."""
    for file in files:
        storage = Storage(spark, file.target)
        if not storage.exists(file.target):
            storage.set_modified(file.staged, file.arrived_millis)
            storage.move(file.staged, file.target)


def restore_files(lines_df: DataFrame, landing_dir: str) -> str:
    """Restore all archived lines as CSV files under ``landing_dir`` and return that path."""
    land_files(lines_df.sparkSession, stage_files(lines_df, landing_dir))
    return landing_dir
