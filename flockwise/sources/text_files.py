"""Line-based text file readers and helpers for the ``(key,value)`` text format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    instr,
    left,
    length,
    lit,
    replace,
    row_number,
    substr,
    substring_index,
    url_decode,
    when,
)

from flockwise.functions.words import split_lines
from flockwise.session import TooLargeError
from flockwise.sources.arrivals import file_stream_reader
from flockwise.sources.storage import StoragePath

# Size limit for model and config files, which are read whole to preserve line order.
MAX_NUMBERED_BYTES = 128 * 2**20


def read_lines(
    spark: SparkSession, path: str, min_partitions: int | None = None
) -> DataFrame:
    """Read a UTF-8 file, or all files under a directory, as one ``(file_name, split_start, line)`` row per line.

    LF, CR and CRLF are line terminators. ``file_name`` is the path relative to the directory, and ``split_start``
    is the byte offset of the input split that contains the line.
    """
    lines = _with_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)
    if min_partitions and lines.rdd.getNumPartitions() < min_partitions:
        return lines.repartition(min_partitions)
    return lines


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream files arriving in a directory as ``read_lines`` rows. A file never spans micro-batches."""
    return _with_file_metadata(
        file_stream_reader(spark, "value string", files_per_batch).text(folder), folder
    )


def _with_file_metadata(text: DataFrame, path: str) -> DataFrame:
    prefix = StoragePath(text.sparkSession, path).encoded().rstrip("/") + "/"
    uri = col("_metadata.file_path")
    start = instr(uri, prefix)
    relative_path = when(start > 0, substr(uri, start + len(prefix))).otherwise(
        col("_metadata.file_name")
    )
    return text.select(
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def read_numbered_lines(
    spark: SparkSession, path: str, partition: str | None = None
) -> DataFrame:
    """Read a seed, model or config file as ``(line_id, line)`` rows, numbered from 1.

    Files in a directory are concatenated in name order. If ``partition`` is set, the directory must contain
    ``<partition>=<integer>`` subdirectories; each is numbered separately and the partition value becomes a column.
    """
    if StoragePath(spark, path).size() > MAX_NUMBERED_BYTES:
        raise TooLargeError(f"{path} is too large for a model or settings file")
    keys = [partition] if partition else []
    key_exprs = [
        f"bigint(regexp_extract(_metadata.file_path, '/{key}=(-?[0-9]+)/[^/]*$')) AS {key}"
        for key in keys
    ]
    strip_bom_expr = r"regexp_replace(value, r'\A\x{FEFF}', '')"
    lines = spark.read.text(path, wholetext=True, recursiveFileLookup=True).selectExpr(
        *key_exprs,
        "_metadata.file_path",
        f"posexplode({split_lines(strip_bom_expr)}) AS (pos, line)",
    )
    line_number = row_number().over(
        Window.partitionBy(*keys).orderBy("file_path", "pos")
    )
    return lines.select(*keys, line_number.cast("bigint").alias("line_id"), "line")


def format_pair(key: Column, value: Column) -> Column:
    """Format two columns as a ``(key,value)`` string."""
    return concat(
        lit("("), key.cast("string"), lit(","), value.cast("string"), lit(")")
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(key,value)`` lines into two string columns. Splits on the last comma, so keys may contain commas."""
    line = col("value")
    tail = substring_index(line, ",", -1)
    return spark.read.text(path).select(
        substr(line, lit(2), length(line) - length(tail) - 2).alias("key"),
        left(tail, length(tail) - 1).alias("value"),
    )
