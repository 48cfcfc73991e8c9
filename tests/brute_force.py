"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from flockwise.flights import FEATURES
from flockwise.session import local_table

COLUMNS = list(FEATURES)


def points_frame(spark: SparkSession, vectors) -> DataFrame:
    """Build a DataFrame of points, using each vector's index as its ID."""
    rows = enumerate(np.asarray(vectors, dtype=float).tolist())
    return local_table(spark, rows, "point_id bigint, features array<double>")


def read_points(folder: str) -> pd.DataFrame:
    """Read the ``flight_points`` rows with finite features, indexed and sorted by ID."""
    df = (
        pd.read_parquet(f"{folder}/flight_points.parquet")
        .set_index("point_id")
        .sort_index()
    )
    return df[np.isfinite(df[COLUMNS]).all(axis=1)]


def read_matrix(folder: str) -> np.ndarray:
    return read_points(folder)[COLUMNS].to_numpy()


def read_centers(folder: str, table: str = "start_centers") -> pd.DataFrame:
    df = pd.read_parquet(f"{folder}/{table}.parquet").sort_values("cluster_id")
    return df[
        [
            c is not None and len(c) == len(FEATURES) and np.isfinite(c).all()
            for c in df.center
        ]
    ]


def pairwise_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (points[:, None, dim] - centers[None, :, dim]) ** 2
            for dim in range(points.shape[1])
        )
    )


def sse(points: np.ndarray, centers: np.ndarray) -> float:
    return float((pairwise_distances(points, centers).min(axis=1) ** 2).sum())


class FitResult(NamedTuple):
    """Result of a k-means fit. ``kept`` and ``entered`` are indices into the initial centers."""

    kept: np.ndarray
    centers: np.ndarray
    sizes: np.ndarray
    iterations: int
    entered: np.ndarray
    previous: np.ndarray
    sum_dist_to_means: float


def lloyd(
    points: np.ndarray,
    centers: np.ndarray,
    max_iter: int = 200,
    dims: int | None = None,
) -> FitResult:
    indices = np.arange(len(centers))
    for iteration in range(1, max_iter + 1):
        prev_indices, prev_centers = indices, centers
        labels = pairwise_distances(points[:, :dims], centers[:, :dims]).argmin(axis=1)
        nonempty, cluster_idx, sizes = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        indices = indices[nonempty]
        centers = np.array([points[labels == label].mean(axis=0) for label in nonempty])
        if (
            np.linalg.norm((centers - prev_centers[nonempty])[:, :dims], axis=1).sum()
            < 0.001
        ):
            break
    cost = np.linalg.norm((points - centers[cluster_idx])[:, :dims], axis=1).sum()
    return FitResult(
        indices, centers, sizes, iteration, prev_indices, prev_centers, cost
    )


def lloyd_with_refill(
    points: np.ndarray, centers: np.ndarray
) -> tuple[FitResult, np.ndarray]:
    """Fit k-means, reseeding empty clusters from the farthest points. Also return each center's reseed count."""
    indices = np.arange(len(centers))
    reseed_counts = np.zeros(len(centers), int)
    iterations = 0
    shift = np.inf
    while shift >= 0.001 and iterations < 200:
        prev_centers = centers
        distances = pairwise_distances(points, centers)
        labels, farthest = distances.argmin(axis=1), iter(
            np.argsort(-distances.min(axis=1), kind="stable")
        )
        sizes = np.bincount(labels, minlength=len(centers))
        updated = np.array(
            [
                points[labels == j].mean(axis=0) if n else points[next(farthest)]
                for j, n in enumerate(sizes)
            ]
        )
        shift = np.linalg.norm(updated - centers, axis=1).sum()
        centers = updated
        reseed_counts = reseed_counts + (sizes == 0)
        iterations = iterations + 1
    cost = np.linalg.norm(points - centers[labels], axis=1).sum()
    return (
        FitResult(indices, centers, sizes, iterations, indices, prev_centers, cost),
        reseed_counts,
    )


def silhouettes(points: np.ndarray, labels: np.ndarray, power: int = 1) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    clusters, cluster_idx, sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    totals = np.array(
        [
            (pairwise_distances(points, points[labels == label]) ** power).sum(axis=1)
            for label in clusters
        ]
    )
    is_member = np.arange(len(clusters))[:, None] == cluster_idx
    a = (totals * is_member).sum(axis=0) / np.maximum(sizes[cluster_idx] - 1, 1)
    b = np.where(is_member, np.inf, totals / sizes[:, None]).min(axis=0)
    return np.where(sizes[cluster_idx] > 1, (b - a) / np.maximum(a, b), 0.0)
