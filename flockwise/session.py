"""Spark session setup, shared scratch storage, and helpers for creating and safely collecting small DataFrames."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Row limit for collecting to the driver. Only models, statistics and settings are ever collected.
MAX_COLLECTED_ROWS = 1_000_000
# Sets the scratch directory for a local session with no checkpoint directory. Falls back to the warehouse if unset.
LOCAL_SCRATCH_ENV_VAR = "FLOCKWISE_LOCAL_SCRATCH"


class TooLargeError(ValueError):
    """Raised when data that must stay small, such as a model, exceeds its size limit."""


def build_session(app_name: str) -> SparkSession:
    """Build the session for a command-line job. Master, memory and shuffle settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_scratch_root(spark))
    return frame.checkpoint()


def checkpoint_and_union(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, writing each to scratch storage before consuming the next."""
    folder = None
    for frame in frames:
        folder = folder or scratch_folder(frame.sparkSession, "union")
        frame.write.mode("append").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        os.environ.get(LOCAL_SCRATCH_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/flockwise-scratch"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor memory and disk for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def sql_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set ``spark.sql.<name>`` for the duration of a ``with`` block, unless it is already set in the session."""
    key = f"spark.sql.{name}"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input splits within a ``with`` block, because the data is several times larger cached as doubles."""
    return sql_setting(spark, "files.maxPartitionBytes", "8m")


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a file scan to one partition per core if it has fewer. Larger scans are not shuffled."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if frame.rdd.getNumPartitions() < parallelism
        else frame
    )


def collect_bounded(
    frame: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Raise an error rather than truncate if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"too many {description}: the limit is {max_rows:,}")
    return table


def materialize(frame: DataFrame, description: str) -> DataFrame:
    """Eagerly compute a small DataFrame so that its upstream cache can be released."""
    return frame.sparkSession.createDataFrame(
        collect_bounded(frame, description), frame.schema
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, planned as a local relation of known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
