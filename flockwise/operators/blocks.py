"""Points stored as distributed blocks of NumPy matrices, for iterative algorithms.

Converting rows to Arrow batches costs more than a k-means iteration. ``cached_blocks`` converts them once
and caches each block as a single binary value, which later passes only have to copy.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flockwise.functions.geometry import as_lists, as_matrix
from flockwise.session import (
    cached,
    collect_bounded,
    cut_lineage,
    small_splits,
    sql_setting,
)

# Above this many points per core, the cost of a pass exceeds its scheduling overhead.
LARGE_POINTS_PER_CORE = 100_000

# Below this many points, task startup takes longer than the computation.
_MIN_POINTS_PER_TASK = 25_000

# Each task adds scheduling overhead and returns its own partial sums, so small partitions are coalesced. This limit
# keeps tasks short and cheap to recompute after an executor is lost.
_MAX_TASK_BYTES = 64 << 20

_POINTS_PER_BLOCK = 5_000

# Small Arrow batches let Python process one block while the JVM sends the next.
_ARROW_BATCH_BYTES = "1m"

_PACKED = "cohort bigint, n bigint, ids binary, points binary"
_REJECTED = "point_id bigint, reason string, cells array<string>"


class Block(NamedTuple):
    """A few thousand points from one cohort. ``ids`` is empty unless ids were requested."""

    cohort: int
    ids: np.ndarray
    points: np.ndarray


@dataclass(frozen=True)
class PointBlocks:
    """A distributed set of points that tasks process block by block.

    A *cohort* is a numbered subset, such as one airport or one quarter, that can be selected or given its own
    model. The ``sizes`` of the cohorts and the number of ``partitions`` are known for cached blocks only.
    """

    frame: DataFrame
    width: int
    decode: Callable[[pa.RecordBatch, int], Iterator[Block]]
    sizes: Mapping[int, int] | None = None
    partitions: int | None = None

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.frame.sparkSession

    @property
    def size(self) -> int:
        """The number of points."""
        return self.frame.count() if self.sizes is None else sum(self.sizes.values())

    @property
    def is_large(self) -> bool:
        """Whether the dataset is known to be large enough that reading fewer points would speed up a pass."""
        return (
            self.sizes is not None
            and self.size
            > LARGE_POINTS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )

    def only(self, cohorts: Iterable[int]) -> PointBlocks:
        """Filter to the given cohorts. The others are pruned using cache statistics and never reach Python."""
        selected = set(cohorts)
        if self.sizes is not None and selected >= self.sizes.keys():
            return self
        sizes = self.sizes and {
            cohort: n for cohort, n in self.sizes.items() if cohort in selected
        }
        in_list = ", ".join(map(str, sorted(selected))) or "NULL"
        return replace(
            self, frame=self.frame.where(f"cohort IN ({in_list})"), sizes=sizes
        )

    def map(
        self,
        func: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to the blocks of each partition."""
        decode, width = self.decode, self.width

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _exempt_imports_from_gc()
            yield from func(
                block for batch in batches for block in decode(batch, width)
            )

        return self.frame.mapInArrow(map_partition, schema)

    def rows(self) -> DataFrame:
        """Convert the blocks back to ``(point_id, features)`` rows. The blocks must include ids."""

        def unpack(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for _, ids, points in blocks:
                yield pa.record_batch(
                    {
                        "point_id": ids,
                        "features": as_lists(points.ravel(), *points.shape),
                    }
                )

        return self.map(unpack, "point_id bigint, features array<double>")

    @contextmanager
    def cached(
        self, keep: Callable[[Block], np.ndarray] | None = None
    ) -> Iterator[PointBlocks]:
        """Cache the points for the duration of a ``with`` block, optionally filtered by the mask ``keep`` returns."""
        is_balanced = (
            self.partitions is not None
            and self.partitions <= self.spark.sparkContext.defaultParallelism
        )
        with (
            cached(
                self.map(lambda blocks: _serialize_blocks(blocks, keep), _PACKED)
            ) as packed,
            _partition_blocks(
                packed, self.width, packed.unpersist, is_balanced
            ) as blocks,
        ):
            yield blocks


def scan_blocks(
    points: DataFrame,
    width: int,
    *,
    id_column: str | None = None,
    cohort: str | None = None,
) -> PointBlocks:
    """Return blocks that are read from the source on every pass, which is cheaper than caching for one or two passes.

    ``cohort`` is an integer SQL expression for the cohort id. Without it, all points are in cohort 0.
    """
    id_exprs = [f"bigint({id_column}) AS id"] if id_column else []
    df = points.selectExpr("features", f"bigint({cohort or 0}) AS cohort", *id_exprs)
    return PointBlocks(
        df if cohort is None else df.sortWithinPartitions("cohort"),
        width,
        _blocks_from_rows,
    )


def cached_blocks(
    points: DataFrame,
    width: int,
    *,
    id_column: str | None = None,
    cohort: str | None = None,
) -> AbstractContextManager[PointBlocks]:
    """Cache the result of ``scan_blocks`` on the executors for the duration of a ``with`` block."""
    return scan_blocks(points, width, id_column=id_column, cohort=cohort).cached()


@contextmanager
def screened_blocks(
    rows: DataFrame, width: int, set_aside: Callable[[DataFrame], object]
) -> Iterator[PointBlocks]:
    """Yield cached blocks, with ids, of the ``(point_id, features, reason, cells)`` rows whose ``reason`` is null.

    Rejected rows are passed to ``set_aside`` first. Both outputs share one pass and one cache, so text is parsed once.
    """
    schema = StructType.fromDDL(f"{_PACKED}, {_REJECTED}")
    arrow_schema = to_arrow_schema(schema)
    with cached(
        rows.mapInArrow(
            lambda batches: _validate_and_pack(batches, width, arrow_schema), schema
        )
    ) as combined_df:
        set_aside(
            combined_df.where("reason IS NOT NULL").select(
                "point_id", "reason", "cells"
            )
        )
        packed = combined_df.where("reason IS NULL").drop("point_id", "reason", "cells")
        with _partition_blocks(packed, width, combined_df.unpersist) as blocks:
            yield blocks


@contextmanager
def _partition_blocks(
    packed: DataFrame,
    width: int,
    release: Callable[[], object],
    was_dealt: bool = False,
) -> Iterator[PointBlocks]:
    """Repartition or coalesce cached blocks as needed. ``release`` unpersists the input if a new cache replaces it.

    The number of tasks grows with the input while their size stays bounded. A large input is shuffled only if a
    partition is skewed or exceeds twice the target task size; otherwise a lost partition is recomputed from its
    source. A small input is rebalanced across no more tasks than its size justifies, and checkpointed to keep each
    pass's query plan short. ``was_dealt`` indicates that the input is already balanced.
    """
    cores = packed.sparkSession.sparkContext.defaultParallelism
    with ExitStack() as stack:
        stack.enter_context(
            sql_setting(
                packed.sparkSession,
                "execution.arrow.maxBytesPerBatch",
                _ARROW_BATCH_BYTES,
            )
        )
        with small_splits(packed.sparkSession):
            cohort_sizes, partitions, max_partition_size = _count_points(packed)
        blocks = PointBlocks(
            packed, width, _blocks_from_bytes, cohort_sizes, partitions
        )
        points_per_task = max(1, _MAX_TASK_BYTES // (8 * max(1, width)))
        min_tasks = math.ceil(blocks.size / max(points_per_task, _POINTS_PER_BLOCK))
        if blocks.is_large:
            needs_rebalance, n_tasks = (
                max_partition_size > 1.5 * blocks.size / cores,
                cores * math.ceil(min_tasks / cores),
            )
        else:
            needs_rebalance = not was_dealt and blocks.size > _POINTS_PER_BLOCK
            n_tasks = max(
                min_tasks,
                min(cores, max(2, math.ceil(blocks.size / _MIN_POINTS_PER_TASK))),
            )
        partitions_per_task = max(1, points_per_task // max(1, max_partition_size))

        if needs_rebalance or max_partition_size > 2 * max(
            points_per_task, _POINTS_PER_BLOCK
        ):
            repartitioned_df = cut_lineage(
                packed.repartition(n_tasks).sortWithinPartitions("cohort")
            )
            release()
            blocks = replace(
                blocks,
                frame=stack.enter_context(cached(repartitioned_df)),
                partitions=n_tasks,
            )
        elif partitions > (
            max_tasks := cores * math.ceil(partitions / partitions_per_task / cores)
        ):
            blocks = replace(
                blocks, frame=packed.coalesce(max_tasks), partitions=max_tasks
            )
        yield blocks


def _validate_and_pack(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack valid rows into blocks and pass rejected rows through, padding both with nulls to match ``schema``."""
    for batch in batches:
        valid = batch.filter(batch["reason"].is_null())
        rejected = batch.filter(batch["reason"].is_valid())
        points = {
            "id": valid["point_id"],
            "features": valid["features"],
            "cohort": np.zeros(len(valid), np.int64),
        }
        for output in (
            *_serialize_blocks(_blocks_from_rows(pa.record_batch(points), width), None),
            rejected,
        ):
            columns = [
                output[name] if name in output.schema.names else pa.nulls(len(output))
                for name in schema.names
            ]
            yield pa.record_batch(columns, schema=schema)


def _blocks_from_rows(batch: pa.RecordBatch, width: int) -> Iterator[Block]:
    points = as_matrix(batch["features"], width)
    cohorts = batch["cohort"].to_numpy()
    if not np.isfinite(points).all():
        raise ValueError("points must be finite; set the others aside first")
    ids = (
        batch["id"].to_numpy() if "id" in batch.schema.names else np.empty(0, np.int64)
    )
    starts = sorted(
        {
            *range(0, len(points), _POINTS_PER_BLOCK),
            *(np.flatnonzero(np.diff(cohorts)) + 1),
        }
    )
    for start, end in zip(starts, [*starts[1:], len(points)], strict=False):
        yield Block(int(cohorts[start]), ids[start:end], points[start:end])


def _serialize_blocks(
    blocks: Iterator[Block], keep: Callable[[Block], np.ndarray] | None
) -> Iterator[pa.RecordBatch]:
    """Serialize blocks, merging adjacent blocks of the same cohort until they reach the target block size."""
    pending: list[Block] = []
    for block in blocks:
        if keep:
            mask = keep(block)
            block = Block(
                block.cohort,
                block.ids[mask] if len(block.ids) else block.ids,
                block.points[mask],
            )
        if pending and (
            block.cohort != pending[0].cohort
            or sum(len(b.points) for b in pending) >= _POINTS_PER_BLOCK
        ):
            yield _as_row(pending)
            pending = []
        if len(block.points):
            pending.append(block)
    if pending:
        yield _as_row(pending)


def _as_row(blocks: list[Block]) -> pa.RecordBatch:
    cohorts, ids, points = zip(*blocks, strict=True)
    matrix = np.concatenate(points)
    row = {
        "cohort": cohorts[0],
        "n": len(matrix),
        "ids": np.concatenate(ids).tobytes(),
        "points": matrix.tobytes("F"),
    }
    return pa.RecordBatch.from_pylist([row])


def _blocks_from_bytes(batch: pa.RecordBatch, width: int) -> Iterator[Block]:
    for cohort, ids, points in zip(
        batch["cohort"], batch["ids"], batch["points"], strict=True
    ):
        matrix = np.frombuffer(points.as_buffer()).reshape((-1, width), order="F")
        yield Block(cohort.as_py(), np.frombuffer(ids.as_buffer(), np.int64), matrix)


def _count_points(packed: DataFrame) -> tuple[dict[int, int], int, int]:
    """Return the cohort sizes, the partition count up to the last non-empty one, and the largest partition's size."""
    blocks = packed.selectExpr("cohort", "spark_partition_id() AS part", "n")
    counts = blocks.groupingSets([["cohort"], ["part"]], "cohort", "part").agg(
        expr("sum(n) AS n")
    )
    # The per-partition rows have a null cohort, so they aggregate into a single row here.
    columns = (
        collect_bounded(
            counts.groupBy("cohort").agg(F.max("part") + 1, F.max("n")), "cohorts"
        )
        .to_pydict()
        .values()
    )
    summary = {
        cohort: (count, max_size)
        for cohort, count, max_size in zip(*columns, strict=True)
    }
    partitions, max_partition_size = summary.pop(None, (0, 0))
    return (
        {cohort: size for cohort, (_, size) in summary.items()},
        partitions,
        max_partition_size,
    )


def _exempt_imports_from_gc() -> None:
    """Freeze existing objects so that garbage collection skips imported modules.

    A Python worker collects garbage after every task, and scanning its imports takes longer than a short pass.
    """
    if not gc.get_freeze_count():
        gc.freeze()
