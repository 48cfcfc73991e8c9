"""Silhouette scores for unsquared distances, estimated from samples whose size does not grow with the data.

Unlike the squared form, this cannot be derived from cluster moments: the exact value needs all pairwise distances.
"""

from __future__ import annotations

import math
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from flockwise.functions import geometry
from flockwise.functions.columns import uniform
from flockwise.operators.assign import assign
from flockwise.operators.blocks import scan_blocks
from flockwise.operators.centers import Centers, max_centers
from flockwise.operators.quality import ClusterMoments, cluster_moments
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.session import collect_bounded, cut_lineage, local_table

# Number of standard errors in the error bound. Scores lie in [-1, 1], so their standard deviation is at most 1.
_STANDARD_ERRORS = 3

# Assumed relative error of a mean distance estimated from one anchor, given the exact mean squared distance.
_ANCHOR_SCATTER = 0.25


class _AnchorSample(NamedTuple):
    """Weighted sample of one cluster: offsets from the cluster mean, and weights that sum to 1."""

    offsets: np.ndarray
    weights: np.ndarray

    def mean_distance(
        self, offsets: np.ndarray, mean_sq_dists: np.ndarray
    ) -> np.ndarray:
        """Estimate each point's mean distance to the cluster with a ratio estimator.

        The mean squared distance is known exactly, and the sampling errors of the two means are correlated.
        Scaling by the ratio of exact to sampled RMS distance removes most of the error in the mean distance.
        """
        ratios = []
        for tile in geometry.split_into_tiles(offsets, len(self.weights)):
            sq_dists = np.square(tile).sum(axis=1) - (2 * self.offsets) @ tile.T
            sq_dists += np.square(self.offsets).sum(axis=1)[:, None]
            np.maximum(sq_dists, 0.0, out=sq_dists)
            root_mean_square = np.sqrt(self.weights @ sq_dists)
            mean = self.weights @ np.sqrt(sq_dists)
            ratios.append(
                np.divide(
                    mean,
                    root_mean_square,
                    out=np.ones(len(tile)),
                    where=root_mean_square > 0,
                )
            )
        return np.concatenate(ratios) * np.sqrt(mean_sq_dists)


def sample_sizes(error: float) -> tuple[int, int]:
    """Return the anchor and probe counts per cluster needed to stay within ``error``, allowing half of it for each."""
    if not error > 0:
        raise ValueError("error must be positive")
    n_probes = (_STANDARD_ERRORS / (error / 2)) ** 2
    return math.ceil(n_probes * _ANCHOR_SCATTER**2), math.ceil(n_probes)


def sampled_silhouettes(
    points_df: DataFrame,
    centers: Centers,
    error: float = 0.03,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(cluster_id, n, silhouette)`` per non-empty cluster; the estimate is null if there is only one.

    Query points (*probes*) from each cluster are scored against reference points (*anchors*) from each cluster, with
    sample sizes set by ``error``. Anchors are importance-sampled toward distant points so long tails are not missed.
    The result is exact where clusters are smaller than the samples. Anchors are sent to tasks in bounded batches.
    """
    n_anchors, n_probes = sample_sizes(error)
    spark = points_df.sparkSession
    moments = cluster_moments(scan_blocks(points_df, centers.width), {0: centers})[0]
    rows = zip(
        centers.ids.tolist(),
        moments.sizes.astype(np.int64).tolist(),
        moments.sum_dist.tolist(),
        strict=True,
    )
    clusters_df = broadcast(
        local_table(spark, rows, "cluster_id bigint, size bigint, sum_dist double")
    )

    size = col("size")
    importance = (1 / size + coalesce(try_divide("dist", "sum_dist"), 1 / size)) / 2
    inclusion_prob = when(size <= n_anchors, 1.0).otherwise(
        least(lit(1.0), n_anchors * importance)
    )
    sampled_df = (
        assign(points_df, centers)
        .join(clusters_df, "cluster_id")
        .select(
            "cluster_id",
            "features",
            when(
                expr(uniform(seed, 0, "point_id")) < inclusion_prob, 1 / inclusion_prob
            ).alias("weight"),
            (expr(uniform(seed, 1, "point_id")) * size < n_probes).alias("is_probe"),
        )
        .filter(col("weight").isNotNull() | col("is_probe"))
    )
    sampled_df = cut_lineage(
        sampled_df.repartition(spark.sparkContext.defaultParallelism)
    )

    # Track each probe's mean distance to its own cluster and to the nearest other one, as running minimums.
    probes_df = sampled_df.filter("is_probe").select(
        "cluster_id", "features", lit([math.inf] * 2).alias("means")
    )
    non_empty_ids = centers.ids[moments.sizes > 0].tolist()
    for batch_idx, batch in enumerate(
        batched(non_empty_ids, max(1, max_centers(centers.width) // (2 * n_anchors)))
    ):
        is_batch_anchor = col("weight").isNotNull() & col("cluster_id").between(
            batch[0], batch[-1]
        )
        samples = _load_anchors(sampled_df.filter(is_batch_anchor), centers, moments)
        probes_df = _add_mean_distances(
            cut_lineage(probes_df) if batch_idx else probes_df,
            centers,
            moments,
            samples,
        )

    intra_dist = try_divide(col("means")[0] * size, size - 1)
    inter_dist = col("means")[1]
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    silhouette = avg(
        score if len(non_empty_ids) > 1 else lit(None).cast("double")
    ).alias("silhouette")
    return (
        probes_df.join(clusters_df, "cluster_id")
        .groupBy("cluster_id", size.alias("n"))
        .agg(silhouette)
    )


def _load_anchors(
    anchors_df: DataFrame, centers: Centers, moments: ClusterMoments
) -> dict[int, _AnchorSample]:
    table = collect_bounded(anchors_df, "anchor points", max_centers(centers.width))
    labels = np.searchsorted(centers.ids, table["cluster_id"].to_numpy())
    offsets = (
        geometry.as_matrix(table["features"], centers.width) - moments.means[labels]
    )
    weights = table["weight"].to_numpy()
    weights = weights / np.bincount(labels, weights)[labels]
    return {
        int(label): _AnchorSample(offsets[labels == label], weights[labels == label])
        for label in np.unique(labels)
    }


def _add_mean_distances(
    probes_df: DataFrame,
    centers: Centers,
    moments: ClusterMoments,
    samples: dict[int, _AnchorSample],
) -> DataFrame:
    @arrow_udf("array<double>")
    def update_means(
        features: pa.Array, cluster_ids: pa.Array, means: pa.Array
    ) -> pa.Array:
        arrays = geometry.as_matrix(features, centers.width), np.searchsorted(
            centers.ids, cluster_ids.to_numpy()
        )
        tiles = zip(
            *(geometry.split_into_tiles(array, len(centers)) for array in arrays),
            strict=True,
        )
        new_means = np.concatenate(
            [
                _mean_distances(points, labels, moments, samples)
                for points, labels in tiles
            ]
        )
        return geometry.as_lists(
            np.minimum(new_means, geometry.as_matrix(means, 2)).ravel(),
            len(new_means),
            2,
        )

    return probes_df.withColumn(
        "means", update_means("features", "cluster_id", "means")
    )


def _mean_distances(
    points: np.ndarray,
    labels: np.ndarray,
    moments: ClusterMoments,
    samples: dict[int, _AnchorSample],
) -> np.ndarray:
    """Return each point's mean distance to its own cluster and to the nearest other one, among the sampled clusters.

    The mean distance to a cluster is bounded below by the distance to its mean and above by the RMS distance.
    These bounds prune most clusters without evaluating their anchors.
    """
    own_idx = (labels, np.arange(len(labels)))
    sq_dists_to_means = moments.squares_to_means(points)
    mean_sq_dists = sq_dists_to_means + moments.variances[:, None]
    other_mean_sq_dists = mean_sq_dists.copy()
    other_mean_sq_dists[own_idx] = np.inf
    is_candidate = sq_dists_to_means <= other_mean_sq_dists.min(axis=0)
    is_candidate[own_idx] = True

    mean_dists = np.full(sq_dists_to_means.shape, np.inf)
    for label, sample in samples.items():
        mask = is_candidate[label]
        mean_dists[label, mask] = sample.mean_distance(
            points[mask] - moments.means[label], mean_sq_dists[label, mask]
        )
    intra_dists, mean_dists[own_idx] = mean_dists[own_idx], np.inf
    return np.column_stack([intra_dists, mean_dists.min(axis=0)])
