"""Store a corpus as a single stream of token ids in ascending ``doc_id`` order, in range-coded blocks.

``blocks`` is a Parquet table with one row per block of whole documents: its partition id (``part``), its ``offset``
in that partition, the ``doc_ids`` with their ``n_tokens``, and the encoded ``data``. ``parts`` holds each partition's
start offset in the stream. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from flockwise.llm.arrays import binary_column, list_column, lengths_to_offsets
from flockwise.llm.corpus import (
    Columns,
    iter_rows,
    map_batches,
    broadcast_by_value,
    slice_batches,
    select_texts,
)
from flockwise.llm.pretokens import BytePairTokenizer
from flockwise.llm.range_coder import CorruptBlockError, decode_block, encode_block
from flockwise.llm.scratch import LARGE_ROW_WRITE_OPTIONS, materialize
from flockwise.session import collect_bounded, local_table

BLOCK_BYTES = 3 << 20

_BLOCKS = "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, n_tokens array<bigint>, data binary"
_PARTS = "part int, start bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: BytePairTokenizer,
    eos_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the token ids to a new ``path``.

    Documents are range-partitioned by id in a single shuffle. A block holds about ``block_bytes`` of text, or one
    longer document.

    A null or empty text produces only ``eos_id``. Every row is a document, so duplicate rows are preserved. Null ids
    sort first, and rows with the same id are ordered by a hash of their text. Other columns are ignored, and an empty
    input produces files with no blocks.
    """
    spark = docs.sparkSession
    sort_keys = ("doc_id", xxhash64("text"))
    broadcast_tokenizer = broadcast_by_value(spark, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in slice_batches(batches, block_bytes):
            ids, bounds = broadcast_tokenizer.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id)
            list_cols = (
                list_column(values, [0, batch.num_rows])
                for values in (batch["doc_id"], np.diff(bounds) + 1)
            )
            yield [partition_id], [offset], [len(ids)], *list_cols, [encode_block(ids)]
            offset += len(ids)

    sorted_df = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = materialize(
        map_batches(sorted_df, encode, _BLOCKS),
        f"{path}/blocks",
        **LARGE_ROW_WRITE_OPTIONS,
    )
    partitions = collect_bounded(
        blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids")), "parts"
    ).sort_by("part")
    starts = zip(
        partitions["part"].to_pylist(),
        lengths_to_offsets(partitions["n_ids"].to_numpy()),
    )
    local_table(spark, starts, _PARTS).coalesce(1).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``. Blocks are
    decoded independently and without a shuffle. A corrupt block fails the job.
    """
    partitions = collect_bounded(
        spark.read.schema(_PARTS).parquet(f"{path}/parts"), "parts"
    )
    part_starts = broadcast_by_value(
        spark,
        dict(zip(partitions["part"].to_pylist(), partitions["start"].to_pylist())),
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_rows(batches):
            ids = decode_block(block["data"])
            bounds = lengths_to_offsets(block["n_tokens"])
            if len(ids) != bounds[-1]:
                raise CorruptBlockError(
                    "the block's documents do not add up to its ids"
                )
            starts = part_starts.value[block["part"]] + block["offset"] + bounds[:-1]
            yield block["doc_ids"], starts, block["n_tokens"], binary_column(
                ids, 4 * bounds
            )

    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    return map_batches(
        blocks, decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
