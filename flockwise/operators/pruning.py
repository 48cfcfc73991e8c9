"""A sweep that compares the restarts for each k and prunes those unlikely to improve the result."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from flockwise.operators.blocks import PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import (
    SWEEP,
    Fit,
    StopRule,
    final_centers,
    stepper,
    get_unfinished_fits,
)
from flockwise.operators.totals import cluster_totals, distance_to

# Number of iterations between restart comparisons. No costs are computed in between.
_COMPARE_EVERY = 5
# A restart is stable once its shift has decayed to at most this ratio for this many consecutive iterations,
_STABLE_ITERATIONS = 7
_STABLE_DECAY_RATIO = 0.95
# and the mean shift per center is at most this fraction of the spacing between neighboring centers.
_STABLE_SHIFT_THRESHOLD = 0.005
# Two restarts are near-duplicates if their centers match to within this fraction of the same spacing.
_DUPLICATE_DISTANCE_THRESHOLD = 0.03
# A stable restart may be pruned if another is within this relative tolerance of the lowest cost seen for their k.
_COST_TOLERANCE = 0.01


@dataclass(frozen=True)
class PruningResult:
    """The completed fit ``kept`` for each k, its ``sum_dist``, and the iteration at which each other fit was pruned."""

    kept: dict[int, Fit]
    sum_dist: dict[int, float]
    given_up_at: dict[int, int]


def group_restarts_by_k(starts: Mapping[int, Centers]) -> dict[int, list[int]]:
    """Group config ids by their number of initial centers, in ascending order within each group."""
    restarts = defaultdict(list)
    for config_id in sorted(starts):
        restarts[len(starts[config_id])].append(config_id)
    return dict(restarts)


def fit_with_pruning(
    blocks: PointBlocks, starts: Mapping[int, Centers], rule: StopRule = SWEEP
) -> PruningResult:
    """Fit all configurations in shared passes, and keep one per number of initial centers.

    A restart is never stopped for high cost alone, since it may be on a plateau. It is pruned early only if it is a
    near-duplicate of another, or if its shift is small and steadily decaying and another has a similar or lower cost.
    """

    def compute_costs(models: Mapping[int, Centers]) -> dict[int, float]:
        totals = cluster_totals(blocks, models, distance_to(models)) if models else {}
        return {
            config_id: float(model_totals[:, 1].sum())
            for config_id, model_totals in totals.items()
        }

    with stepper(blocks) as step:
        return run_pruning_loop(starts, rule, step, compute_costs)


def run_pruning_loop(
    starts: Mapping[int, Centers],
    rule: StopRule,
    step: Callable[[Mapping[int, Fit]], dict[int, Fit]],
    compute_costs: Callable[[Mapping[int, Centers]], dict[int, float]],
) -> PruningResult:
    """Run the ``fit_with_pruning`` loop: ``step`` advances fits and ``compute_costs`` sums distances to centers."""
    fits = {config_id: Fit.start(centers) for config_id, centers in starts.items()}
    restart_groups = list(group_restarts_by_k(starts).values())
    shifts = defaultdict(list)
    cost_cache = {}
    pruned_at = {}

    def prune(group: list[int], config_id: int) -> None:
        group.remove(config_id)
        pruned_at[config_id] = fits.pop(config_id).iterations

    def get_cost(config_id: int) -> float:
        return cost_cache[config_id, fits[config_id].iterations]

    def update_costs(config_ids: Sequence[int]) -> None:
        uncached = {
            key: fits[key]
            for key in config_ids
            if (key, fits[key].iterations) not in cost_cache
        }
        cost_cache.update(
            {
                (key, fits[key].iterations): cost
                for key, cost in compute_costs(final_centers(uncached)).items()
            }
        )

    min_costs = [math.inf] * len(restart_groups)
    while unfinished := get_unfinished_fits(fits, rule):
        fits |= step(unfinished)
        for config_id in unfinished:
            shifts[config_id].append(fits[config_id].shift)
        if fits[config_id].iterations % _COMPARE_EVERY:
            continue

        for group in restart_groups:
            group.sort(key=lambda key: (not rule.finished(fits[key]), fits[key].shift))
            for preferred, other in combinations(list(group), 2):
                if {preferred, other} <= fits.keys() and _are_near_duplicates(
                    fits[preferred].centers, fits[other].centers
                ):
                    prune(group, other)

        stable_ids = {
            key
            for key, fit in get_unfinished_fits(fits, rule).items()
            if _is_stable(fit.centers, shifts[key])
        }
        candidate_groups = {
            idx: group
            for idx, group in enumerate(restart_groups)
            if len(group) > 1 and stable_ids.intersection(group)
        }
        update_costs([key for group in candidate_groups.values() for key in group])
        for idx, group in candidate_groups.items():
            min_costs[idx] = min(min_costs[idx], *map(get_cost, group))
            for key in [key for key in reversed(group) if key in stable_ids]:
                if any(
                    get_cost(other) <= (1 + _COST_TOLERANCE) * min_costs[idx]
                    for other in group
                    if other != key
                ):
                    prune(group, key)

    update_costs(list(fits))
    for group in restart_groups:
        for key in sorted(group, key=lambda key: (get_cost(key), key))[1:]:
            prune(group, key)
    return PruningResult(fits, {key: get_cost(key) for key in fits}, pruned_at)


def _is_stable(centers: Centers, shifts: Sequence[float]) -> bool:
    recent = shifts[-_STABLE_ITERATIONS - 1 :]
    is_decaying = len(recent) > _STABLE_ITERATIONS and all(
        new <= _STABLE_DECAY_RATIO * old for old, new in pairwise(recent)
    )
    return (
        is_decaying
        and recent[-1] <= _STABLE_SHIFT_THRESHOLD * len(centers) * centers.spacing
    )


def _are_near_duplicates(left: Centers, right: Centers) -> bool:
    if len(left) != len(right) or not len(left):
        return False
    nearest = left.label(right.vectors)
    is_one_to_one = len(np.unique(nearest)) == len(left)
    return is_one_to_one and bool(
        left.distances(right.vectors, nearest).max()
        <= _DUPLICATE_DISTANCE_THRESHOLD * left.spacing
    )
