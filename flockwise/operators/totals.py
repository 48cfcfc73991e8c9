"""The aggregation pass used for all fitting and scoring: label the points, compute measures and sum per cluster.

Any number of models can share one pass. Each task pre-aggregates its own partition, so its output size depends
only on the size of the models, regardless of the number of points or skew across clusters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from flockwise.functions.geometry import sums_by_label
from flockwise.operators.blocks import Block, PointBlocks
from flockwise.operators.centers import Centers
from flockwise.session import local_table

# Up to this many partial sums (400 kB in every pass of a fit) are collected directly, which saves a stage. Above
# that, a shuffle merges them first, so the driver receives one copy of the totals regardless of the task count.
MAX_FETCHED_PARTIALS = 50_000

# Each row holds one task's totals for one model. ``slot`` is their offset in the flattened totals of all models.
_PARTIALS = StructType().add("slot", LongType()).add("totals", ArrayType(DoubleType()))


class ClusterModel(Protocol):
    """Interface for models that assign points to clusters."""

    ids: np.ndarray

    def label(self, points: np.ndarray) -> np.ndarray:
        """Return the index in ``ids`` of each point's cluster."""


# Takes a config id, points and their labels; returns a row of values for each point.
Measure = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def coordinates(config_id: int, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the points unchanged, so this measure aggregates to per-cluster feature sums."""
    return points


def distance_to(targets: Mapping[int, Centers]) -> Measure:
    """Build a measure of each point's distance and squared distance to its cluster's center in ``targets``."""

    def compute_distances(
        config_id: int, points: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        dist = targets[config_id].distances(points, labels)
        return np.array([dist, dist * dist]).T

    return compute_distances


def block_totals(
    points: np.ndarray, config_id: int, model: ClusterModel, measures: Sequence[Measure]
) -> np.ndarray:
    """Return one row per cluster: its point count, followed by the totals of each measure."""
    n_clusters = len(model.ids)
    if n_clusters and len(points):
        labels = model.label(points)
    else:
        points, labels = points[:0], np.empty(0, np.intp)
    sums = [
        sums_by_label(labels, measure(config_id, points, labels), n_clusters)
        for measure in measures
    ]
    return np.column_stack(
        [np.bincount(labels, minlength=n_clusters).astype(np.float64), *sums]
    )


def cluster_totals(
    blocks: PointBlocks,
    models: Mapping[int, ClusterModel],
    *measures: Measure,
    cohorts: Mapping[int, int] | None = None,
) -> dict[int, np.ndarray]:
    """Run one pass and return, per config id, the matrix of ``block_totals`` over all points.

    With ``cohorts``, which maps config ids to cohorts, each model is applied only to the points of its cohort.
    """
    if cohorts:
        blocks = blocks.only(cohorts[key] for key in models)
    empty_points = np.empty((0, blocks.width))
    shapes = {
        key: block_totals(empty_points, key, model, measures).shape
        for key, model in models.items()
    }
    return aggregate_totals(
        blocks,
        lambda partition: _partition_totals(partition, models, measures, cohorts),
        shapes,
    )


def aggregate_totals(
    blocks: PointBlocks,
    partition_fn: Callable[[Iterator[Block]], Mapping[int, np.ndarray]],
    shapes: Mapping[int, tuple[int, int]],
) -> dict[int, np.ndarray]:
    """Apply ``partition_fn`` to each partition and sum its matrices, which must match ``shapes``, per config id."""
    slot_ranges, n_slots = {}, 0
    for key, (n_rows, n_cols) in shapes.items():
        slot_ranges[key] = (n_slots, n_slots + n_rows * n_cols)
        n_slots += n_rows * n_cols

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        if totals_by_slot := {
            slot_ranges[key][0]: totals.ravel()
            for key, totals in partition_fn(partition).items()
        }:
            yield pa.record_batch(
                {"slot": list(totals_by_slot), "totals": list(totals_by_slot.values())}
            )

    partials_df = blocks.map(aggregate_partition, _PARTIALS)
    if blocks.partitions is None or blocks.partitions * n_slots > MAX_FETCHED_PARTIALS:
        long_df = partials_df.selectExpr("slot", "posexplode(totals) AS (place, total)")
        collected = (
            long_df.groupBy(expr("int(slot + place) AS slot"))
            .agg(expr("sum(total) AS total"))
            .toArrow()
        )
        merged = np.bincount(
            collected["slot"].to_numpy(), collected["total"].to_numpy(), n_slots
        ).astype(np.float64)
    else:
        collected, merged = partials_df.toArrow(), np.zeros(n_slots)
        for slot, row in zip(
            collected["slot"].to_numpy(), collected["totals"].to_numpy(), strict=True
        ):
            merged[slot : slot + len(row)] += row
    return {
        key: merged[slice(*slot_ranges[key])].reshape(shape)
        for key, shape in shapes.items()
    }


def cluster_totals_table(
    blocks: PointBlocks,
    models: Mapping[int, ClusterModel],
    measure: Measure,
    names: Sequence[str],
) -> DataFrame:
    """Return the totals as a lazy DataFrame ``(config_id, cluster_id, n, *names)``, with zeros for empty clusters."""
    schema = ", ".join(
        [
            "config_id bigint, cluster_id bigint, n bigint",
            *[f"{name} double" for name in names],
        ]
    )

    def aggregate_partition(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for key, totals in _partition_totals(
            partition, models, [measure], None
        ).items():
            columns = [
                np.full(len(totals), key),
                models[key].ids,
                totals[:, 0].astype(np.int64),
                *totals.T[1:],
            ]
            yield pa.record_batch(
                columns, names=["config_id", "cluster_id", "n", *names]
            )

    zeros = (
        (key, cluster, 0, *[0.0] * len(names))
        for key, model in models.items()
        for cluster in model.ids.tolist()
    )
    return (
        blocks.map(aggregate_partition, schema)
        .union(local_table(blocks.spark, zeros, schema))
        .groupBy("config_id", "cluster_id")
        .agg(*[F.sum(name).alias(name) for name in ["n", *names]])
    )


def _partition_totals(
    blocks: Iterable[Block],
    models: Mapping[int, ClusterModel],
    measures: Sequence[Measure],
    cohorts: Mapping[int, int] | None,
) -> dict[int, np.ndarray]:
    keys_by_cohort = defaultdict(list)
    for key in models:
        keys_by_cohort[cohorts[key] if cohorts else None].append(key)
    totals: dict[int, np.ndarray] = {}
    for block in blocks:
        for key in keys_by_cohort[block.cohort if cohorts else None]:
            totals[key] = totals.get(key, 0.0) + block_totals(
                block.points, key, models[key], measures
            )
    return totals
