"""Speed up late iterations by skipping points whose cluster assignment cannot change. The sums stay exact.

In most iterations of a large fit the centers barely move. Each center then gets a *drift bound*, a multiple of its
latest shift. A point is *settled* if its nearest center cannot change while all centers stay within their bounds.
The sums of settled points are reused, and unsettled points are cached separately so that passes scan only those
until a center exceeds its bound. This follows Jin, Goswami and Agrawal's exact out-of-core k-means.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np

from flockwise.functions import geometry
from flockwise.operators.blocks import Block, PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import cluster_totals, coordinates

# Approximate cost of pruning the settled points, in full passes over the data.
_SORTING_COST = 3.0

# Pruning is only worthwhile if at most this fraction of the points is expected to remain.
_MAX_UNSETTLED_SHARE = 0.4


class _DriftBounds(NamedTuple):
    """The reference centers used for pruning (``posts``) and the maximum drift allowed for each (``lengths``)."""

    posts: Centers
    lengths: np.ndarray

    def hold(self, centers: Centers) -> bool:
        same_cluster_count = len(centers) == len(self.posts)
        return same_cluster_count and bool(
            (self.posts.moves_to(centers) <= self.lengths).all()
        )

    def unsettled(self, points: np.ndarray) -> np.ndarray:
        dims = self.posts.dims
        return geometry.boundary_point_mask(
            points[:, :dims], self.posts.vectors[:, :dims], self.lengths
        )


class ClusterSums(ExitStack):
    """Computes cluster sizes and feature sums for successive iterations. Exiting the context releases its cache."""

    def __init__(
        self, blocks: PointBlocks, cohorts: Mapping[int, int] | None = None
    ) -> None:
        super().__init__()
        self._all = blocks
        self._unsettled = blocks
        self._cohorts = cohorts
        self._leashes: dict[int, _DriftBounds] = {}
        self._settled: dict[int, np.ndarray] = {}
        self._last_models: Mapping[int, Centers] = {}
        self._last_totals: dict[int, np.ndarray] = {}

    def __call__(self, models: Mapping[int, Centers]) -> dict[int, np.ndarray]:
        """Return the totals of ``coordinates`` over all points. Models may be removed between calls, but not added."""
        if not self._leashes or not all(
            self._leashes[key].hold(centers) for key, centers in models.items()
        ):
            self.close()
            self._unsettled, self._settled = self._all, {}
            self._leashes = (
                self._plan_leashes(models)
                if self._last_models and self._all.is_large
                else {}
            )
            if self._leashes:
                self._sort_out()
        totals = cluster_totals(
            self._unsettled, models, coordinates, cohorts=self._cohorts
        )
        self._last_models = models
        self._last_totals = {
            key: subtotal + self._settled.get(key, 0.0)
            for key, subtotal in totals.items()
        }
        return self._last_totals

    def _cohort_of(self, key: int) -> int | None:
        return self._cohorts[key] if self._cohorts else None

    def _plan_leashes(self, models: Mapping[int, Centers]) -> dict[int, _DriftBounds]:
        """Return drift bounds around the previous centers, or none if they move too fast. Affects performance only.

        Bounds of h times the step size leave a fraction of about h times the crossing rate unsettled and last for
        h iterations. The h chosen below minimizes the cost per iteration.
        """
        prev_models = self._last_models
        step_sizes = {}
        crossing_rates = defaultdict(float)
        for key, centers in models.items():
            if len(centers) != len(prev_models[key]):
                return {}
            shifts = prev_models[key].moves_to(centers)
            step_sizes[key] = shifts + shifts.mean() / 2
            crossing_rates[self._cohort_of(key)] += (
                4 * step_sizes[key].mean() / max(centers.spacing, 1e-300)
            )
        unsettled_share = math.sqrt(
            _SORTING_COST * np.mean(list(crossing_rates.values()))
        )
        if not 0 < unsettled_share <= _MAX_UNSETTLED_SHARE:
            return {}
        return {
            key: _DriftBounds(prev_models[key], step * _SORTING_COST / unsettled_share)
            for key, step in step_sizes.items()
        }

    def _sort_out(self) -> None:
        """Cache the unsettled points and get the settled totals by subtracting theirs from the previous totals."""
        bounds_by_cohort = defaultdict(list)
        for key, bounds in self._leashes.items():
            bounds_by_cohort[self._cohort_of(key)].append(bounds)

        def is_unsettled(block: Block) -> np.ndarray:
            mask = np.zeros(len(block.points), bool)
            for bounds in bounds_by_cohort[None] or bounds_by_cohort[block.cohort]:
                mask |= bounds.unsettled(block.points)
            return mask

        self._unsettled = self.enter_context(self._all.cached(is_unsettled))
        reference_models = {key: bounds.posts for key, bounds in self._leashes.items()}
        unsettled_totals = cluster_totals(
            self._unsettled, reference_models, coordinates, cohorts=self._cohorts
        )
        self._settled = {
            key: self._last_totals[key] - subtotal
            for key, subtotal in unsettled_totals.items()
        }
