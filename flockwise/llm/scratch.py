"""Utilities for materializing intermediate DataFrames in the shared checkpoint directory.

A materialized DataFrame is computed once and survives executor loss. It also enables skew join optimization: Spark
only splits a skewed join if neither side comes directly from an aggregation, so per-key aggregates are either
materialized or computed with ``aggregate_by_key`` before being joined back to their source rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flockwise.session import scratch_folder, sql_setting

# The JVM and Python hold several copies of each text batch in memory, so it should not be much larger than a slice.
_ARROW_BATCH_BYTES = "1m"

# Parquet options for multi-megabyte rows that are already compressed. Readers load one row group at a time.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def materialize(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new Parquet path, clean up its shuffle files, and read it back."""
    with (
        sql_setting(
            df.sparkSession, "classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        sql_setting(
            df.sparkSession, "execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
        ),
    ):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame and retain its files, for use when an operator's result reads from them."""
    return materialize(df, scratch_folder(df.sparkSession, label))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by key so that the result can be used in a skewed join without being materialized first.

    Adding a grouping column derived from the keys leaves the groups unchanged, but forces Spark to reshuffle the
    aggregates for the join, which allows it to split skewed partitions.
    """
    return (
        df.groupBy(*keys, (F.hash(*keys) < 0).alias("key_sign"))
        .agg(*agg_exprs)
        .drop("key_sign")
    )


class ScratchDir:
    """A temporary directory for intermediate DataFrames, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._numbers = itertools.count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *error: object) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            self._folder
        )
        hadoop_path.getFileSystem(
            self._spark.sparkContext._jsc.hadoopConfiguration()
        ).delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return an unused path inside the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, df: DataFrame) -> DataFrame:
        """Eagerly write a DataFrame to this directory and return the materialized copy."""
        return materialize(df, self.new_path())

    def store_measuring(self, df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Materialize a DataFrame and compute an aggregate metric in the same pass."""
        observation = Observation()
        materialized_df = self.store(df.observe(observation, metric.alias("measure")))
        return materialized_df, observation.get["measure"]
