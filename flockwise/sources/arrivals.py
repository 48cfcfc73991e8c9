"""File source configuration for Structured Streaming."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that recursively ingests every file arriving in a directory, oldest first.

    By default Spark silently skips files more than a week older than the newest it has seen, which can drop
    late-arriving files moved into the directory. This reader lifts the limit, at the cost of tracking every file name.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
