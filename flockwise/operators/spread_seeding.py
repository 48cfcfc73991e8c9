"""Distance-based center initialization (farthest-first and k-means||), with one pass over cached points per step."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import desc

from flockwise.functions import geometry
from flockwise.operators.blocks import Block, PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.totals import cluster_totals, coordinates


class ScoredPoints(NamedTuple):
    """Points with their ids and selection scores."""

    ids: np.ndarray
    scores: np.ndarray
    points: np.ndarray

    @classmethod
    def none(cls, width: int) -> ScoredPoints:
        """Return an empty set of points."""
        return cls(np.empty(0, np.int64), np.empty(0), np.empty((0, width)))

    def joined(self, other: ScoredPoints) -> ScoredPoints:
        """Concatenate these points with ``other``."""
        return ScoredPoints(*map(np.concatenate, zip(self, other, strict=True)))

    def take(self, indexer: np.ndarray) -> ScoredPoints:
        """Select points by index array or boolean mask."""
        return ScoredPoints(*(column[indexer] for column in self))


def farthest_points(
    blocks: PointBlocks, centers: Centers, count: int, seed: int | None = None
) -> ScoredPoints:
    """Return the ``count`` points farthest from their nearest center, farthest first, breaking ties by lowest id.

    With a ``seed``, each squared distance is first divided by an exponential variate. The top scores are then a
    sample without replacement, with probabilities proportional to squared distance (Efraimidis and Spirakis).
    """
    width = blocks.width

    def select_partition_top(partition: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        best = ScoredPoints.none(width)
        for _, ids, points in partition:
            scores = centers.distances(points, centers.label(points))
            if seed is not None:
                scores = scores**2 / -np.log(_uniform_by_id(ids, seed))
            threshold = best.scores[-1] if len(best.ids) == count else -math.inf
            best = best.joined(
                ScoredPoints(ids, scores, points).take(scores >= threshold)
            )
            best = best.take(np.lexsort((best.ids, -best.scores))[:count])
        vectors = geometry.as_lists(best.points.ravel(), *best.points.shape)
        yield pa.record_batch({"id": best.ids, "score": best.scores, "point": vectors})

    candidates_df = blocks.map(
        select_partition_top, "id bigint, score double, point array<double>"
    )
    top_rows = candidates_df.orderBy(desc("score"), "id").limit(count).collect()
    return (
        ScoredPoints(*map(np.array, zip(*top_rows, strict=True)))
        if top_rows
        else ScoredPoints.none(width)
    )


def _uniform_by_id(ids: np.ndarray, seed: int) -> np.ndarray:
    """Generate uniform values in (0, 1) that depend only on id and seed, using the SplitMix64 mixing function."""
    state = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((state ^ (state >> 31)) >> 12) + 0.5) * 2.0**-52


def overall_mean(blocks: PointBlocks) -> Centers:
    """Return the mean of all points as a single-center model, or the origin if there are no points."""
    origin = Centers.numbered(np.zeros((1, blocks.width)))
    totals = cluster_totals(blocks, {0: origin}, coordinates)[0]
    return origin.moved_to_means(totals[:, 0], totals[:, 1:])


def farthest_first(blocks: PointBlocks, k: int) -> ScoredPoints:
    """Select up to k points by Gonzalez's farthest-first traversal, starting with the point farthest from the mean.

    Stops early if every point coincides with a selected one. Each score is the point's distance at selection time.
    """
    selected = farthest_points(blocks, overall_mean(blocks), 1)
    while 0 < len(selected.ids) < k:
        farthest = farthest_points(blocks, Centers.numbered(selected.points), 1)
        if farthest.scores[0] == 0:
            break
        selected = selected.joined(farthest)
    return selected


def parallel_plus_plus(
    blocks: PointBlocks,
    k: int,
    restarts: int = 1,
    seed: int = DEFAULT_SEED,
    passes: int = 4,
) -> dict[int, Centers]:
    """Return initial centers for each restart, using a variant of k-means|| (Bahmani et al.).

    Each pass samples 4 * k candidates by squared distance to the existing ones, and a final pass weights every
    candidate by the number of points nearest to it. All restarts then select from this small weighted set. An
    initialization has fewer than k centers only if there are fewer than k distinct points.
    """
    rng = np.random.default_rng(seed)
    candidates = farthest_points(
        blocks, overall_mean(blocks), 1, int(rng.integers(2**63))
    ).points
    if not len(candidates):
        return dict.fromkeys(range(restarts), Centers.numbered(candidates))
    completed_passes = 0
    while completed_passes < passes or len(candidates) < k:
        sampled = farthest_points(
            blocks, Centers.numbered(candidates), 4 * k, int(rng.integers(2**63))
        )
        if not sampled.scores.any():
            break
        candidates = np.concatenate(
            [candidates, np.unique(sampled.points[sampled.scores > 0], axis=0)]
        )
        completed_passes += 1
    weights = cluster_totals(blocks, {0: Centers.numbered(candidates)})[0][:, 0]
    return {
        restart: Centers.numbered(_greedy_plus_plus(candidates, weights, k, rng))
        for restart in range(restarts)
    }


def _greedy_plus_plus(
    candidates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ on weighted candidates: each step samples several trials and keeps the lowest-cost one."""
    selected = [rng.choice(len(candidates), p=weights / weights.sum())]
    cost = weights * geometry.distances(candidates, candidates[selected[0]]) ** 2
    while len(selected) < k and cost.any():
        trials = rng.choice(
            len(candidates), size=2 + int(math.log(k)), p=cost / cost.sum()
        )
        trial_costs = np.minimum(
            cost,
            weights
            * geometry.distances(candidates, candidates[trials][:, None, :]) ** 2,
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best_trial])
        cost = trial_costs[best_trial]
    return candidates[selected]
