"""Clustering quality metrics that are comparable across different numbers of clusters."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from flockwise.functions import geometry
from flockwise.functions.numbers import ZERO_TOLERANCE
from flockwise.operators.blocks import Block, PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import (
    cluster_totals,
    cluster_totals_table,
    coordinates,
    distance_to,
)
from flockwise.session import local_table


class ClusterMoments(NamedTuple):
    """Per-cluster size, mean, variance (mean squared distance to the mean) and sum of distances to the center."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    sum_dist: np.ndarray

    def squares_to_means(self, points: np.ndarray) -> np.ndarray:
        """Return squared distances from each cluster's mean (rows) to each point; infinite for empty clusters."""
        origin = self.means[self.sizes.argmax()]
        points = points - origin
        means = self.means - origin
        sq_distances = np.square(points).sum(axis=1) - 2 * (means @ points.T)
        sq_distances += np.where(self.sizes > 0, np.square(means).sum(axis=1), np.inf)[
            :, None
        ]
        return np.maximum(sq_distances, 0.0)


def cluster_moments(
    blocks: PointBlocks, center_sets: Mapping[int, Centers]
) -> dict[int, ClusterMoments]:
    """Compute the cluster moments for each center set in one pass."""
    moments = {}
    for config_id, totals in cluster_totals(
        blocks, center_sets, coordinates, distance_to(center_sets)
    ).items():
        centers = center_sets[config_id]
        sizes = totals[:, 0]
        means = centers.moved_to_means(sizes, totals[:, 1:-2]).vectors
        variances = totals[:, -1] / np.maximum(sizes, 1) - np.square(
            means - centers.vectors
        ).sum(axis=1)
        moments[config_id] = ClusterMoments(
            sizes, means, np.maximum(variances, 0.0), totals[:, -2]
        )
    return moments


def silhouette_scores(
    mean_distances: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each point's ``(b - a) / max(a, b)`` from its mean distance to each cluster (rows), itself included."""
    own_cluster_idx = (labels, np.arange(len(labels)))
    other_distances = mean_distances.copy()
    other_distances[own_cluster_idx] = np.inf
    n = sizes[labels]
    a = mean_distances[own_cluster_idx] * n / np.maximum(n - 1, 1)
    b = other_distances.min(axis=0)
    denom = np.maximum(a, b)
    return np.divide(
        b - a,
        denom,
        out=np.zeros(len(labels)),
        where=(n > 1) & (denom > 0) & (denom < np.inf),
    )


def silhouettes(blocks: PointBlocks, center_sets: Mapping[int, Centers]) -> DataFrame:
    """Return ``(config_id, k_effective, silhouette)`` with the exact mean silhouette using squared distances.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus the
    cluster's variance, so this takes two passes and needs no pairwise distances.
    """
    moments = cluster_moments(blocks, center_sets)

    def score_points(
        config_id: int, points: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        stats = moments[config_id]
        if not len(points):
            return np.empty((0, 1))
        scores = [
            silhouette_scores(
                stats.squares_to_means(tile) + stats.variances[:, None],
                tile_labels,
                stats.sizes,
            )
            for tile, tile_labels in zip(
                *[
                    geometry.split_into_tiles(rows, len(stats.sizes))
                    for rows in (points, labels)
                ],
                strict=True,
            )
        ]
        return np.concatenate(scores)[:, None]

    k_effective = count_if(col("n") > 0).cast("int")
    return (
        cluster_totals_table(blocks, center_sets, score_points, ["score"])
        .groupBy("config_id")
        .agg(
            k_effective.alias("k_effective"),
            when(k_effective > 1, F.sum("score") / F.sum("n")).alias("silhouette"),
        )
    )


def separation(blocks: PointBlocks, center_sets: Mapping[int, Centers]) -> DataFrame:
    """Compute the within- and between-cluster sums of squares and two separation indices per configuration.

    Higher is better for Calinski-Harabasz, lower for Davies-Bouldin. Each is null where it would divide by zero.
    """
    means = {
        config_id: center_sets[config_id].moved_to_means(totals[:, 0], totals[:, 1:])
        for config_id, totals in cluster_totals(
            blocks, center_sets, coordinates
        ).items()
    }
    rows = (
        (
            config_id,
            *_separation_indices(
                means[config_id].vectors[totals[:, 0] > 0], *totals[totals[:, 0] > 0].T
            ),
        )
        for config_id, totals in cluster_totals(
            blocks, center_sets, distance_to(means)
        ).items()
    )
    metrics_schema = "within_ss double, between_ss double, calinski_harabasz double, davies_bouldin double"
    return local_table(
        blocks.spark, rows, f"config_id bigint, k_effective int, {metrics_schema}"
    )


def _separation_indices(
    means: np.ndarray, sizes: np.ndarray, sum_dist: np.ndarray, sse: np.ndarray
) -> tuple:
    k, n = len(sizes), sizes.sum()
    within_ss = float(sse.sum()) if sse.sum() > n * ZERO_TOLERANCE**2 else 0.0
    if k < 2:
        return k, within_ss, 0.0, None, None
    between_ss = float(sizes @ np.square(means - sizes @ means / n).sum(axis=1))
    calinski_harabasz = (
        (between_ss / (k - 1)) / (within_ss / (n - k)) if within_ss and n > k else None
    )
    dispersions, max_ratios = sum_dist / sizes, []
    for cluster in range(k):
        center_distances = np.delete(geometry.distances(means, means[cluster]), cluster)
        if not center_distances.all():
            return k, within_ss, between_ss, calinski_harabasz, None
        max_ratios.append(
            (
                (dispersions[cluster] + np.delete(dispersions, cluster))
                / center_distances
            ).max()
        )
    return k, within_ss, between_ss, calinski_harabasz, float(np.mean(max_ratios))


def adjusted_rand_index(
    blocks: PointBlocks,
    center_sets: Mapping[int, Centers],
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Return ``(config_a, config_b, ari)`` with the adjusted Rand index for each given pair of center sets.

    The index is 1 for identical clusterings and near 0 for independent ones. One pass builds a contingency table per
    pair, and the counts of co-clustered point pairs are derived from its cells and marginals.
    """
    config_ids = sorted({config_id for pair in pairs for config_id in pair})

    def build_contingency_tables(
        task_blocks: Iterator[Block],
    ) -> Iterator[pa.RecordBatch]:
        tables = {}
        for block in task_blocks:
            labels = {
                config_id: center_sets[config_id].label(block.points)
                for config_id in config_ids
            }
            for pair_id, (a, b) in enumerate(pairs):
                shape = (len(center_sets[a]), len(center_sets[b]))
                counts = np.bincount(
                    labels[a] * shape[1] + labels[b], minlength=shape[0] * shape[1]
                )
                tables[pair_id] = tables.get(pair_id, 0) + counts.reshape(shape)
        for pair_id, table in tables.items():
            a, b = table.nonzero()
            yield pa.record_batch(
                {"pair": np.full(len(a), pair_id), "a": a, "b": b, "n": table[a, b]}
            )

    contingency_df = blocks.map(
        build_contingency_tables, "pair bigint, a bigint, b bigint, n bigint"
    )
    contingency_df = contingency_df.groupBy("pair", "a", "b").agg(F.sum("n").alias("n"))
    groupings = {"both": ["a", "b"], "in_a": ["a"], "in_b": ["b"], "total": []}
    pairs_per_point = [
        (F.sum("n").over(Window.partitionBy("pair", *cols)) - 1).alias(name)
        for name, cols in groupings.items()
    ]
    pair_counts_df = (
        contingency_df.repartition("pair")
        .select("pair", col("n").cast("decimal(18, 0)"), *pairs_per_point)
        .groupBy("pair")
        .agg(*[F.sum(col("n") * col(name)).alias(name) for name in groupings])
    )
    both, in_a, in_b, total = map(col, groupings)
    in_both, only_a, only_b, in_neither = (
        count.cast("double")
        for count in (both, in_a - both, in_b - both, total - in_a - in_b + both)
    )
    denom = (in_both + only_a) * (only_a + in_neither) + (in_both + only_b) * (
        only_b + in_neither
    )
    ari = coalesce(
        try_divide(2 * (in_both * in_neither - only_a * only_b), denom), lit(1.0)
    )
    config_pairs_df = local_table(
        blocks.spark,
        [(pair_id, *ids) for pair_id, ids in enumerate(pairs)],
        "pair bigint, config_a bigint, config_b bigint",
    )
    return config_pairs_df.join(pair_counts_df, "pair", "left").select(
        "config_a", "config_b", ari.alias("ari")
    )
