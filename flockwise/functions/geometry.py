"""Nearest-center kernel that runs on executors, one Arrow batch at a time.

Spark's array functions are interpreted element by element, and an expression unrolled over all centers is
too large to JIT-compile. Matrix multiplication does the same work about ten times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# Point-center pairs scored per tile, sized to fit in the CPU cache regardless of model size.
_TILE_PAIRS = 1 << 17

# Up to this many clusters, summing by matrix multiplication is faster than one pass per column.
_SMALL_K_THRESHOLD = 16

_EPSILON = float(np.finfo(np.float64).eps)
_TINY = float(np.finfo(np.float64).tiny)
_FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
_FLOAT32_TINY = float(np.finfo(np.float32).tiny)

# Dot products of vectors up to this norm cannot overflow float32.
_MAX_FLOAT32_NORM = 1e18

# Up to this many multiplications, BLAS computes a matrix product without first copying the operands.
_SMALL_MATMUL_THRESHOLD = 1_000_000


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of ``width`` doubles to a column-major matrix. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if vectors.null_count or (vectors.value_lengths().to_numpy() != width).any():
        raise ValueError(f"every vector must have {width} values")
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.asfortranarray(values.reshape(len(vectors), width), dtype=np.float64)


def as_lists(values: pa.Array | np.ndarray, n_rows: int, width: int) -> pa.Array:
    """Reshape a flat array into ``n_rows`` Arrow lists of ``width`` elements each."""
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, values
    )


def distances(
    left: np.ndarray, right: np.ndarray, *, skip_missing: bool = False
) -> np.ndarray:
    """Compute Euclidean distances along the last axis of two broadcastable arrays.

    Squares are summed in dimension order, so results match ``vectors.distance`` bit for bit. With
    ``skip_missing``, dimensions where ``left`` is not finite are ignored.
    """
    total = np.zeros(np.broadcast_shapes(left.shape, right.shape)[:-1])
    with np.errstate(over="ignore"):
        for dim in range(left.shape[-1]):
            diff = left[..., dim] - right[..., dim]
            diff *= diff
            total += (
                np.where(np.isfinite(left[..., dim]), diff, 0.0)
                if skip_missing
                else diff
            )
    return np.sqrt(total)


def split_into_tiles(points: np.ndarray, n_vectors: int) -> list[np.ndarray]:
    """Split points into consecutive tiles, each small enough to compare with ``n_vectors`` vectors at once."""
    step = max(1, _TILE_PAIRS // max(1, n_vectors))
    return [
        points[start : start + step] for start in range(0, max(1, len(points)), step)
    ]


def find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center, breaking ties by lowest index."""
    return np.concatenate(
        [
            _nearest_in_tile(tile, centers)
            for tile in split_into_tiles(points, len(centers))
        ]
    )


def _score_centers(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the (centers x points) score matrix ``x.c - |c|^2 / 2`` and its rounding error bound.

    The nearest center has the highest score.
    """
    width = points.shape[1]
    scores = centers @ points.T
    scores -= 0.5 * np.square(centers).sum(axis=1)[:, None]
    max_diff = max(points.max(initial=0.0), -points.min(initial=0.0)) + np.abs(
        centers
    ).max(initial=0.0)
    return scores, 4 * (width + 3) * _EPSILON * (width * max_diff**2) + _TINY


def _nearest_in_tile(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find nearest centers by matrix multiplication, falling back to exact distances for near ties."""
    with np.errstate(over="ignore", invalid="ignore"):
        scores, error_bound = _score_centers(points, centers)
        # Negate the comparison so that a NaN caused by overflow does not eliminate any center.
        candidates = ~(scores < scores.max(axis=0) - error_bound)
    indices = (
        np.arange(len(centers), dtype=np.float32) @ candidates.astype(np.float32)
    ).astype(np.intp)
    if np.count_nonzero(candidates) > len(points):
        ambiguous = np.count_nonzero(candidates, axis=0) > 1
        indices[ambiguous] = distances(points[ambiguous][:, None, :], centers).argmin(
            axis=1
        )
    return indices


def make_multi_model_assigner(
    models: Sequence[np.ndarray],
) -> Callable[[np.ndarray], list[np.ndarray]]:
    """Build a function that assigns points to their nearest center in each model.

    Each model uses as many leading dimensions as its centers have. Points are centered and cast to float32 once
    for all models. Near ties fall back to ``find_nearest_centers``, so the labels match that function exactly.
    """
    width = max(centers.shape[1] for centers in models)
    origin = np.median(
        np.concatenate([centers for centers in models if centers.shape[1] == width]),
        axis=0,
    )
    with np.errstate(over="ignore", invalid="ignore"):
        weights, radii = zip(
            *(_float32_weights(centers, origin) for centers in models), strict=True
        )
    indices = np.arange(min(255, max(map(len, models))), dtype=np.uint8)[:, None]

    @np.errstate(over="ignore", invalid="ignore")
    def assign_labels(points: np.ndarray) -> list[np.ndarray]:
        centered = points.T[:width] - origin[:, None]
        max_point_norm = np.sqrt(
            np.einsum("ij,ij->j", centered, centered).max(initial=0.0)
        )
        points_f32 = np.ones((width + 1, len(points)), np.float32)
        points_f32[:width] = centered
        score_buffer = np.empty((len(indices), len(points)), np.float32)
        labels = []
        for centers, weight, radius in zip(models, weights, radii, strict=True):
            if (
                len(centers) > len(indices)
                or not max_point_norm + radius < _MAX_FLOAT32_NORM
            ):
                labels.append(
                    find_nearest_centers(points[:, : centers.shape[1]], centers)
                )
                continue
            scores = score_buffer[: len(centers)]
            step = max(256, _SMALL_MATMUL_THRESHOLD // weight.size)
            for start in range(0, len(points), step):
                np.matmul(
                    weight,
                    points_f32[:, start : start + step],
                    out=scores[:, start : start + step],
                )
            threshold = np.maximum.reduce(scores) - np.float32(
                _float32_error_bound(width, max_point_norm, radius)
            )
            candidates = scores >= threshold
            labels.append(
                np.maximum.reduce(candidates.view(np.uint8) * indices[: len(centers)])
            )
            if np.count_nonzero(candidates) > len(points):
                ambiguous = np.flatnonzero(
                    candidates.view(np.uint8).sum(axis=0, dtype=np.uint8) > 1
                )
                labels[-1][ambiguous] = find_nearest_centers(
                    points[ambiguous, : centers.shape[1]], centers
                )
        return labels

    return assign_labels


def _float32_weights(
    centers: np.ndarray, origin: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the float32 weight matrix and the radius (the largest distance from ``origin`` to a center).

    Multiplying the matrix by a centered point with a trailing 1 gives the scores defined in ``_score_centers``.
    """
    centered = centers - origin[: centers.shape[1]]
    squared_norms = np.square(centered).sum(axis=1)
    weights = np.zeros((len(centers), len(origin) + 1), np.float32)
    weights[:, : centers.shape[1]], weights[:, -1] = centered, -0.5 * squared_norms
    return weights, np.sqrt(squared_norms.max())


def _float32_error_bound(width: int, max_point_norm: float, radius: float) -> float:
    """Bound the rounding error in a score difference, given the maximum norms of centered points and centers."""
    max_dist = max_point_norm + radius
    rounding_error = (
        _FLOAT32_EPSILON * radius * (max_point_norm + radius / 2)
        + 2 * _EPSILON * max_dist * max_dist
    )
    return (width + 5) * (rounding_error + _FLOAT32_TINY * (1 + max_dist))


def boundary_point_mask(
    points: np.ndarray, centers: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a mask of points whose nearest center could change if each center moved by at most its radius."""
    masks = []
    with np.errstate(over="ignore", invalid="ignore"):
        for tile in split_into_tiles(points, len(centers)):
            scores, error_bound = _score_centers(tile, centers)
            dist = np.sqrt(np.abs(np.square(tile).sum(axis=1) - 2 * scores))
            margin = radii[:, None] + np.sqrt(2 * error_bound)
            masks.append(
                np.count_nonzero(dist - margin > (dist + margin).min(axis=0), axis=0)
                < len(centers) - 1
            )
    return np.concatenate(masks)


def sums_by_label(
    labels: np.ndarray, values: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Sum the rows of ``values`` by label, returning one row for each label in ``range(n_clusters)``."""
    if n_clusters <= _SMALL_K_THRESHOLD and values.shape[1] > 2:
        return (labels == np.arange(n_clusters)[:, None]).astype(np.float64) @ values
    return np.column_stack(
        [np.bincount(labels, column, n_clusters) for column in values.T]
    )
