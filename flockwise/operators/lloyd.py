"""Lloyd's k-means algorithm, for one configuration or for many at once.

An iteration assigns each point to its nearest center, moves each center to the mean of its points and permanently
drops empty clusters. It takes one pass over the points, shared by all unfinished configurations.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from flockwise.operators.blocks import PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.joint_totals import totals_and_sse
from flockwise.operators.settled import ClusterSums
from flockwise.operators.totals import cluster_totals, coordinates, distance_to
from flockwise.session import local_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Fit:
    """State of one configuration after its latest iteration.

    ``previous`` holds the centers used in the assignment step, and ``sizes`` their point counts. ``centers`` holds
    the updated centers of non-empty clusters, and ``shift`` is the sum of the distances they moved. ``gain`` is the
    reduction in the sum of squared errors (SSE) from the update. ``sum_dist`` and ``sse`` are the costs of
    ``previous``; each is NaN unless it was requested for the iteration.
    """

    centers: Centers
    previous: Centers
    sizes: np.ndarray
    iterations: int = 0
    shift: float = math.inf
    gain: float = math.inf
    sum_dist: float = math.nan
    sse: float = math.nan

    @classmethod
    def start(cls, centers: Centers) -> Fit:
        """Create the initial state, before any iteration."""
        return cls(centers, centers, np.zeros(len(centers), np.int64))

    @property
    def moved(self) -> Centers:
        """The updated centers including empty clusters, so labels from the last assignment remain valid."""
        vectors = self.previous.vectors.copy()
        vectors[self.sizes > 0] = self.centers.vectors
        return self.previous.moved_to(vectors)

    def advanced(self, totals: np.ndarray) -> Fit:
        """Return the next iteration's state, given each cluster's size, feature sums and, optionally, cost."""
        width = self.centers.width
        sizes = totals[:, 0].astype(np.int64)
        sums = totals[:, 1 : 1 + width]
        costs = totals[:, 1 + width :]
        means = self.centers.moved_to_means(sizes, sums)
        center_shifts = self.centers.moves_to(means)
        shift = float(center_shifts.sum())
        gain = float(sizes @ center_shifts**2)
        total_costs = costs.sum(axis=0).tolist()
        return Fit(
            means.subset(sizes > 0),
            self.centers,
            sizes,
            self.iterations + 1,
            shift,
            gain,
            *total_costs,
        )

    def clusters(self) -> Iterator[tuple[int, list[float], int]]:
        """Return the id, center and size of each non-empty cluster."""
        sizes = self.sizes[self.sizes > 0]
        return zip(
            self.centers.ids.tolist(),
            self.centers.vectors.tolist(),
            sizes.tolist(),
            strict=True,
        )


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria: a fit stops once its shift is strictly below ``tolerance``, or after ``max_iterations``.

    If ``min_gain`` is set, it also stops once an update reduces the SSE by no more than that fraction. This
    criterion does not depend on the units of the features.
    """

    tolerance: float = 0.001
    max_iterations: int = 200
    min_gain: float | None = None

    def __post_init__(self) -> None:
        if self.max_iterations < 1 or self.tolerance < 0:
            raise ValueError(
                "max_iterations must be positive and tolerance must not be negative"
            )

    def converged(self, fit: Fit) -> bool:
        """Return whether the latest iteration met a convergence criterion."""
        if (
            self.min_gain is not None
            and min(fit.gain, fit.sse) <= self.min_gain * fit.sse
        ):
            return True
        return fit.shift < self.tolerance

    def finished(self, fit: Fit) -> bool:
        """Return whether the fit has converged or reached the iteration limit."""
        return self.converged(fit) or fit.iterations >= self.max_iterations


# Stop rules for a single fit, a sweep and one update step, all with the standard convergence tolerance.
SINGLE_FIT = StopRule(tolerance=0.001, max_iterations=200)
SWEEP = StopRule(tolerance=0.001, max_iterations=100)
ONE_STEP = StopRule(tolerance=0.001, max_iterations=1)


@contextmanager
def stepper(
    blocks: PointBlocks,
    *,
    cohorts: Mapping[int, int] | None = None,
    with_cost: bool = False,
    with_sse: bool = False,
) -> Iterator[Callable[[Mapping[int, Fit]], dict[int, Fit]]]:
    """Yield a function that advances fits by one iteration in a single pass. Fits may be removed between calls.

    Later passes skip points with stable assignments, unless ``with_cost`` requests every point's distance or
    ``with_sse`` requests only the SSE, which is much cheaper to compute.
    """
    with ClusterSums(blocks, cohorts) as cluster_sums:

        def step(fits: Mapping[int, Fit]) -> dict[int, Fit]:
            models = final_centers(fits)
            if with_cost:
                totals = cluster_totals(
                    blocks, models, coordinates, distance_to(models), cohorts=cohorts
                )
            elif with_sse:
                results = totals_and_sse(blocks, models, cohorts)
                return {
                    key: replace(fits[key].advanced(totals), sse=sse)
                    for key, (totals, sse) in results.items()
                }
            else:
                totals = cluster_sums(models)
            return {
                config_id: fit.advanced(totals[config_id])
                for config_id, fit in fits.items()
            }

        yield step


def get_unfinished_fits(fits: Mapping[int, Fit], rule: StopRule) -> dict[int, Fit]:
    """Return the fits that need another iteration."""
    return {config_id: fit for config_id, fit in fits.items() if not rule.finished(fit)}


def iterate(
    blocks: PointBlocks,
    fits: Mapping[int, Fit],
    rule: StopRule,
    *,
    cohorts: Mapping[int, int] | None = None,
) -> Iterator[dict[int, Fit]]:
    """Iterate until every fit has finished, yielding the state of all fits after each pass."""
    fits = dict(fits)
    with stepper(blocks, cohorts=cohorts, with_sse=rule.min_gain is not None) as step:
        while unfinished := get_unfinished_fits(fits, rule):
            fits = fits | step(unfinished)
            yield fits


def fit_many(
    blocks: PointBlocks,
    starts: Mapping[int, Centers],
    rule: StopRule = SWEEP,
    *,
    cohorts: Mapping[int, int] | None = None,
) -> dict[int, Fit]:
    """Fit each configuration independently in shared passes. The slowest one determines the number of passes.

    With ``cohorts``, which maps config ids to cohorts, each is fitted to the points of its own cohort.
    """
    fits = {config_id: Fit.start(centers) for config_id, centers in starts.items()}
    for pass_num, state in enumerate(
        iterate(blocks, fits, rule, cohorts=cohorts), start=1
    ):
        fits = state
        logger.debug(
            "pass %d: %d of %d configurations go on",
            pass_num,
            len(get_unfinished_fits(fits, rule)),
            len(fits),
        )
    return fits


def fit_one(blocks: PointBlocks, start: Centers, rule: StopRule = SINGLE_FIT) -> Fit:
    """Fit a single model."""
    return fit_many(blocks, {0: start}, rule)[0]


def final_centers(fits: Mapping[int, Fit]) -> dict[int, Centers]:
    """Return the centers of each configuration's non-empty clusters after its latest update."""
    return {config_id: fit.centers for config_id, fit in fits.items()}


def fits_table(spark: SparkSession, fits: Mapping[int, Fit]) -> DataFrame:
    """Return ``(config_id, cluster_id, center, n, rounds)`` per non-empty cluster; ``rounds`` counts iterations."""
    rows = (
        (config_id, *cluster, fit.iterations)
        for config_id, fit in fits.items()
        for cluster in fit.clusters()
    )
    return local_table(
        spark,
        rows,
        "config_id bigint, cluster_id bigint, center array<double>, n bigint, rounds int",
    )


def progress_table(
    spark: SparkSession, fits: Mapping[int, Fit], rule: StopRule
) -> DataFrame:
    """Return ``(config_id, k_effective, rounds, shift, converged)`` per configuration."""
    rows = (
        (key, len(fit.centers), fit.iterations, fit.shift, rule.converged(fit))
        for key, fit in fits.items()
    )
    return local_table(
        spark,
        rows,
        "config_id bigint, k_effective int, rounds int, shift double, converged boolean",
    )
