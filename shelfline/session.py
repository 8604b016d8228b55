"""SparkSession setup, scoped configuration and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show all partitions fit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# An aggregation or sort task uses roughly 20 times its compressed input size in memory.
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which supplies its own."""
    builder = SparkSession.builder.appName("shelfline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=RECOMMENDED_CONF | dict(settings or {})).getOrCreate()
    # Local mode has a fixed core count, so the ``limit_listing_parallelism`` cap can be session-wide.
    if is_local(spark) and spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily list files with one task per core instead of Spark's one per date folder."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    )


@contextmanager
def shuffle_partitions(spark: SparkSession, needed: int) -> Iterator[None]:
    """Temporarily use at least ``needed`` shuffle partitions to suit the input size.

    The count never drops below the session's configured value or, if unset, its core count.
    """
    configured_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    min_partitions = int(configured_partitions or spark.sparkContext.defaultParallelism)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, max(min_partitions, needed))
    try:
        yield
    finally:
        if configured_partitions:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, configured_partitions)
        else:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder inside the shared folder that ``spark.checkpoint.dir`` gives."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfline-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a join broadcasts the result only if it is actually small.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently so that jobs on small tables use idle cores.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
