"""K-means fits that keep all k clusters by relocating empty clusters to the points farthest from their centers."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from flockwise.operators.blocks import PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import SINGLE_FIT, Fit, StopRule, fit_many, stepper
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.spread_seeding import farthest_points, parallel_plus_plus

# Stop when a center update reduces the SSE by 0.02% or less.
NEAR_OPTIMUM_STOP_RULE = StopRule(tolerance=0.0, max_iterations=300, min_gain=0.0002)


@dataclass(frozen=True)
class RefillResult:
    """All ``centers`` after the final update, how often each was empty, and the state of the ``last`` iteration."""

    centers: Centers
    refills: np.ndarray
    last: Fit


def fit_with_refill(
    blocks: PointBlocks, start: Centers, rule: StopRule = SINGLE_FIT
) -> RefillResult:
    """Run Lloyd's algorithm, relocating empty clusters in id order to the points farthest from their centers.

    Those points still contribute to their assigned cluster's mean, and relocation distances count towards the shift.
    Only an iteration that leaves a cluster empty needs a second pass. The blocks must include point ids.
    """
    centers = start
    refill_counts = np.zeros(len(start), np.int64)
    fit = Fit.start(start)
    with stepper(blocks, with_cost=rule.min_gain is not None) as step:
        while not rule.finished(fit):
            fit = step({0: replace(fit, centers=centers)})[0]
            centers, empty_indices = fit.moved, np.flatnonzero(fit.sizes == 0)
            if len(empty_indices):
                farthest = farthest_points(blocks, fit.previous, len(empty_indices))
                relocated_indices = empty_indices[: len(farthest.ids)]
                relocation_distances = centers.distances(
                    farthest.points, relocated_indices
                )
                centers.vectors[relocated_indices] = farthest.points
                refill_counts[empty_indices] += 1
                fit = replace(
                    fit,
                    shift=fit.shift + float(relocation_distances.sum()),
                    gain=np.inf,
                )
    return RefillResult(centers, refill_counts, fit)


def fit_from_scratch(
    blocks: PointBlocks, k: int, restarts: int = 3, seed: int = DEFAULT_SEED
) -> Centers:
    """Fit ``restarts`` parallel k-means++ initializations in shared passes and return the best model's centers.

    The result has no empty clusters. It has fewer than k only if there are fewer than k distinct points.
    """
    starts = parallel_plus_plus(blocks, k, restarts, seed)
    fits = fit_many(blocks, starts, NEAR_OPTIMUM_STOP_RULE)
    min_sse = min(fit.sse for fit in fits.values())
    best_fit = next(fit for fit in fits.values() if fit.sse <= min_sse * (1 + 1e-9))
    if len(best_fit.centers) < len(starts[0]):
        best_fit = fit_with_refill(
            blocks,
            _refill_dropped_centers(blocks, best_fit.centers, k),
            NEAR_OPTIMUM_STOP_RULE,
        ).last
    return Centers.numbered(best_fit.previous.vectors[best_fit.sizes > 0])


def _refill_dropped_centers(blocks: PointBlocks, centers: Centers, k: int) -> Centers:
    """Add the farthest point as a new center until there are k centers or every point coincides with one."""
    while (
        0 < len(centers) < k
        and (farthest := farthest_points(blocks, centers, 1)).scores[0] > 1e-9
    ):
        centers = Centers.numbered(np.concatenate([centers.vectors, farthest.points]))
    return centers
