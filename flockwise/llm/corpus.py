"""Helpers for normalizing document tables and passing their text to NumPy as Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockwise.llm.arrays import lengths_to_offsets

# Bytes of text a task processes at once. Intermediate arrays are a few dozen times as large.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that a slice of empty texts is bounded too.
_ROW_BYTES = 256

Columns = Sequence[Sequence]


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null as empty) and ``extra_cols``, avoiding clashes with operator columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, dropping rows with a null id.

    Among rows that share an id, keeps the maximum, ordered by text and then by the other columns.
    The check for duplicates reads only the id column.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    max_row = max_by(struct("*"), struct("text", struct("*").cast("string")))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def held_out(folds: int = 5) -> Column:
    """Return the holdout predicate: true if the CRC-32 of ``doc_id``, as a string, is divisible by ``folds``."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % folds == 0, lit(False)
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, so executors do not need the package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def map_slices(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of whole documents with about ``slice_bytes`` of text."""
    return map_batches(
        docs, lambda batches: map(kernel, slice_batches(batches, slice_bytes)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because rows can be large."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, with at most ``slice_bytes`` in ``column``. An oversized row gets its own batch."""
    pending, bytes_left = [], slice_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            end = max(
                int(np.searchsorted(offsets, offsets[start] + bytes_left, "right")) - 1,
                start + (not pending),
            )
            pending.append(batch[start:end])
            bytes_left = bytes_left - (offsets[end] - offsets[start])
            start = end
            if end < batch.num_rows:
                full_batch = pa.concat_batches(pending)
                pending = []
                bytes_left = slice_bytes
                yield full_batch
    if pending:
        yield pa.concat_batches(pending)
