"""Joint aggregation of cluster totals and SSE across a cohort's models, for fits with a cost-based stop rule.

Each small group of models partitions the points into *cells*, one per combination of cluster labels. A point is
added only to its own cell, and each model's totals are marginal sums of that table. The SSE is derived from those
totals and the points' sum of squares, which avoids computing per-point distances.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from flockwise.functions import geometry
from flockwise.operators.blocks import Block, PointBlocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import (
    cluster_totals,
    coordinates,
    distance_to,
    aggregate_totals,
)

# Maximum number of values per cell table (to fit in the CPU cache) and across all tables in a task (128 MB).
_MAX_TABLE_VALUES = 30_000
_MAX_TASK_VALUES = 16_000_000

# An SSE below this fraction of the points' sum of squares loses too much precision to cancellation.
_MIN_COST_SHARE = 1e-4


def totals_and_sse(
    blocks: PointBlocks,
    models: Mapping[int, Centers],
    cohorts: Mapping[int, int] | None = None,
) -> dict[int, tuple[np.ndarray, float]]:
    """Return the ``coordinates`` totals and the sum of squared distances to the nearest centers per config id.

    Models whose SSE is too small to derive precisely fall back to a second pass that computes per-point distances.
    """
    models_by_cohort = defaultdict(dict)
    for key, centers in models.items():
        if len(centers):
            models_by_cohort[cohorts[key] if cohorts else None][key] = centers
    columns = 1 + blocks.width
    max_cells = (
        min(_MAX_TABLE_VALUES, _MAX_TASK_VALUES // max(1, len(models))) // columns
    )

    def aggregate_partition(task_blocks: Iterator[Block]) -> dict[int, np.ndarray]:
        accumulators = {}
        for block in task_blocks:
            if (cohort := block.cohort if cohorts else None) in models_by_cohort:
                if cohort not in accumulators:
                    accumulators[cohort] = _JointTotalsAccumulator(
                        models_by_cohort[cohort], columns, max_cells
                    )
                accumulators[cohort].add(block.points)
        return {
            key: marginal
            for acc in accumulators.values()
            for key, marginal in acc.margins()
        }

    shapes = {key: (len(centers) + 1, columns) for key, centers in models.items()}
    selected_blocks = blocks.only(cohorts[key] for key in models) if cohorts else blocks
    results, imprecise_models = {}, {}
    for key, marginal in aggregate_totals(
        selected_blocks, aggregate_partition, shapes
    ).items():
        totals, dims = marginal[:-1], models[key].dims
        vectors = models[key].vectors[:, :dims]
        sums = totals[:, 1:][:, :dims]
        sum_sq = marginal[-1, 1:][:dims].sum()
        with np.errstate(over="ignore", invalid="ignore"):
            sse = float(sum_sq + (vectors * (totals[:, :1] * vectors - 2 * sums)).sum())
        results[key] = (totals, sse)
        if not _MIN_COST_SHARE * sum_sq < sse < math.inf:
            imprecise_models[key] = models[key]
    if imprecise_models:
        recomputed = cluster_totals(
            blocks,
            imprecise_models,
            coordinates,
            distance_to(imprecise_models),
            cohorts=cohorts,
        )
        results |= {
            key: (totals[:, :-2], float(totals[:, -1].sum()))
            for key, totals in recomputed.items()
        }
    return results


class _JointTotalsAccumulator:
    """Per-task running totals for the models of one cohort."""

    def __init__(
        self, models: Mapping[int, Centers], columns: int, max_cells: int
    ) -> None:
        self._keys = list(models)
        self._ks = [len(centers) for centers in models.values()]
        self._label = geometry.make_multi_model_assigner(
            [centers.vectors[:, : centers.dims] for centers in models.values()]
        )
        self._squares = np.zeros(columns)
        # Pack column pairs into complex numbers to halve the number of scatter-adds.
        self._pairs = math.ceil(columns / 2)
        self._tables = [
            (
                model_indices,
                np.zeros(
                    (self._pairs, math.prod(self._ks[idx] for idx in model_indices)),
                    np.complex128,
                ),
            )
            for model_indices in _group_models_into_tables(self._ks, max_cells)
        ]

    def add(self, points: np.ndarray) -> None:
        labels = self._label(points)
        packed = np.ones((self._pairs, len(points)), np.complex128)
        packed.real[1:], packed.imag[: len(self._squares) // 2] = (
            points.T[1::2],
            points.T[::2],
        )
        self._squares[1:] += np.einsum("ij,ij->j", points, points)
        for (first_idx, *other_indices), table in self._tables:
            cell_ids = labels[first_idx].astype(np.intp)
            for idx in other_indices:
                cell_ids *= self._ks[idx]
                cell_ids += labels[idx]
            for totals, values in zip(table, packed, strict=True):
                np.add.at(totals, cell_ids, values)

    def margins(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each config id with its cluster sizes and feature sums, plus a final row of sums of squares."""
        for model_indices, table in self._tables:
            for idx in model_indices:
                table = table.reshape(self._pairs, self._ks[idx], -1)
                totals = np.ascontiguousarray(table.sum(axis=2).T).view(np.float64)
                yield self._keys[idx], np.vstack(
                    [totals[:, : len(self._squares)], self._squares]
                )
                table = table.sum(axis=1)


def _group_models_into_tables(ks: Sequence[int], max_cells: int) -> Iterator[list[int]]:
    """Yield the model indices for each table, greedily packing the largest remaining models that fit."""
    pending_by_k = defaultdict(list)
    for idx, k in enumerate(ks):
        pending_by_k[k].append(idx)
    while pending_by_k:
        model_indices, capacity = [], max(max_cells, *pending_by_k)
        while k := max((k for k in pending_by_k if k <= capacity), default=0):
            model_indices.append(pending_by_k[k].pop())
            capacity //= k
            if not pending_by_k[k]:
                del pending_by_k[k]
        yield model_indices
