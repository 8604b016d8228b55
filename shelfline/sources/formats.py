"""Read and write feeds in self-describing formats under FEED/YYYY/MM/DD folders.

JSON Lines, ORC and Parquet are built into Spark; Avro requires the spark-avro module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from shelfline.feeds import Feed, to_ddl
from shelfline.functions.csv_lines import DATE_FOLDER_PATTERN, parse_path_date
from shelfline.sources.storage import Storage
from shelfline.sources.table import Layout

BUILT_IN_FORMATS = ("json", "orc", "parquet")
# Compress JSON, which repeats column names in every row. The other formats compress by default.
_WRITE_OPTIONS = {"json": {"compression": "gzip"}}


def write_date_folders(
    raw_df: DataFrame, feed: Feed, root: str, file_format: str, regroup: bool = True
) -> None:
    """Export a feed's string columns by ``ingest_date``. The date folders must not exist yet.

    ``regroup`` is unnecessary if the rows are already partitioned by date. JSON output is gzipped.
    """
    storage = Storage(raw_df.sparkSession, root)
    staging_dir = f"{root}/_exported-{uuid.uuid4().hex}"
    export_df = raw_df.select(*feed.columns, "ingest_date")
    options = _WRITE_OPTIONS.get(file_format, {})
    Layout("ingest_date", regroup=regroup).write(
        export_df, staging_dir, file_format, **options
    )
    for partition in storage.names(staging_dir):
        date_folder = partition.removeprefix("ingest_date=").replace("-", "/")
        storage.move(f"{staging_dir}/{partition}", f"{root}/{feed.name}/{date_folder}")
    storage.make_folder(f"{root}/{feed.name}")


def read_date_folders(
    spark: SparkSession, feed: Feed, root: str, file_format: str
) -> DataFrame:
    """Read a feed as strings, with ``ingest_date`` from the path. Skip files outside date folders."""
    raw_df = (
        spark.read.schema(to_ddl(feed.text_types))
        .option("recursiveFileLookup", True)
        .load(f"{root}/{feed.name}", format=file_format)
    )
    relative_path = substring_index("_metadata.file_path", "/", -4)
    ingest_date = parse_path_date(relative_path)
    in_date_folder = (
        relative_path.rlike(f"^{DATE_FOLDER_PATTERN}/") & ingest_date.isNotNull()
    )
    return raw_df.filter(in_date_folder).select(
        *feed.columns, ingest_date.alias("ingest_date")
    )
