"""Resumable k-means fits and sweeps that checkpoint their state after every iteration."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flockwise.functions.numbers import snap_to_zero
from flockwise.operators.blocks import PointBlocks, cached_blocks
from flockwise.operators.centers import Centers, centers_table
from flockwise.operators.lloyd import (
    SINGLE_FIT,
    SWEEP,
    Fit,
    StopRule,
    final_centers,
    fits_table,
    iterate,
)
from flockwise.operators.totals import cluster_totals, coordinates, distance_to
from flockwise.session import local_table
from flockwise.sources.journal import Journal
from flockwise.sources.keyed_table import KeyedTable

_LOG = "round_no int, k_effective int, shift double, sum_dist double, sse double"
_SUMMARY = "config_id bigint, k int, k_effective int, rounds int, converged boolean, sum_dist double, sse double"


class ResumableFit:
    """A single k-means fit that checkpoints each iteration's centers to a log and persists the final centers."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        start: Centers,
        rule: StopRule = SINGLE_FIT,
    ) -> None:
        _validate_checkpoint(spark, checkpoint_dir, {0: start}, rule)
        self._spark = spark
        self._start = start
        self._rule = rule
        self._log = Journal(spark, f"{checkpoint_dir}/log")
        self._final = KeyedTable(
            spark,
            f"{checkpoint_dir}/centers",
            "cluster_id bigint, center array<double>",
            ["cluster_id"],
        )

    def run(
        self, points: DataFrame, pause_when: Callable[[Fit], bool] | None = None
    ) -> Fit:
        """Iterate until the fit finishes or ``pause_when`` returns true for the state just checkpointed."""
        checkpoint = self._log.last()
        fit = (
            _from_record(checkpoint["fit"], self._start)
            if checkpoint
            else Fit.start(self._start)
        )
        if not self._rule.finished(fit):
            with cached_blocks(points, self._start.width) as blocks:
                models = {0: fit.centers}
                next_fit = fit.advanced(
                    cluster_totals(blocks, models, coordinates, distance_to(models))[0]
                )
                while not self._rule.finished(fit):
                    fit, next_fit = next_fit, self._log_and_advance(blocks, next_fit)
                    if pause_when and pause_when(fit):
                        break
        if self._rule.finished(fit):
            self._final.upsert(
                centers_table(self._spark, fit.centers), batch_id=fit.iterations
            )
        return fit

    def _log_and_advance(self, blocks: PointBlocks, fit: Fit) -> Fit:
        """Log this iteration and run the next. The cost needs the updated means, so both share one pass."""
        cost_key, update_key = 0, 1
        measures = {
            cost_key: distance_to({cost_key: fit.moved}),
            update_key: coordinates,
        }
        models = {cost_key: fit.previous, update_key: fit.centers}
        totals = cluster_totals(
            blocks,
            models,
            lambda key, points, labels: measures[key](key, points, labels),
        )
        sum_dist, sse = totals[cost_key][:, 1:].sum(axis=0).tolist()
        entry = {
            "round_no": fit.iterations,
            "k_effective": len(fit.centers),
            "shift": fit.shift,
        }
        self._log.save(
            f"{fit.iterations:06d}",
            {**entry, "sum_dist": sum_dist, "sse": sse, "fit": _to_record(fit)},
        )
        return fit.advanced(totals[update_key])

    def log(self) -> DataFrame:
        """Return one row per completed iteration: remaining center count, shift, and cost at the updated means."""
        return self._log.table(_LOG).withColumn("shift", expr(snap_to_zero("shift")))

    def centers(self) -> DataFrame:
        """Return the final ``(cluster_id, center)`` rows. The result is empty until the fit finishes."""
        return self._final.read()


class ResumableSweep:
    """A sweep that checkpoints the progress of all configurations and persists the results of the finished ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        starts: Mapping[int, Centers],
        rule: StopRule = SWEEP,
    ) -> None:
        _validate_checkpoint(spark, path, starts, rule)
        self._spark = spark
        self._starts = starts
        self._rule = rule
        self._progress = Journal(spark, f"{path}/progress")
        self._summaries = KeyedTable(
            spark, f"{path}/summaries", _SUMMARY, ["config_id"]
        )
        centers_schema = (
            "config_id bigint, cluster_id bigint, center array<double>, n bigint"
        )
        self._centers = KeyedTable(
            spark, f"{path}/centers", centers_schema, ["config_id", "cluster_id"]
        )

    def run(
        self,
        points: DataFrame,
        pause_when: Callable[[Mapping[int, Fit]], bool] | None = None,
    ) -> dict[int, Fit]:
        """Fit pending configurations until all finish or ``pause_when`` is true, then publish the finished ones."""
        checkpoint = self._progress.last() or {}
        fits = {
            key: (
                _from_record(checkpoint[str(key)], start)
                if checkpoint
                else Fit.start(start)
            )
            for key, start in self._starts.items()
        }
        if not fits or self._summaries.has_batch(len(fits)):
            return fits
        with cached_blocks(points, next(iter(self._starts.values())).width) as blocks:
            for state in iterate(blocks, fits, self._rule):
                fits = state
                iteration = max(fit.iterations for fit in fits.values())
                self._progress.save(
                    f"{iteration:06d}",
                    {key: _to_record(fit) for key, fit in fits.items()},
                )
                if pause_when and pause_when(fits):
                    break
            self._publish(
                blocks,
                {key: fit for key, fit in fits.items() if self._rule.finished(fit)},
            )
        return fits

    def _publish(self, blocks: PointBlocks, finished: Mapping[int, Fit]) -> None:
        """Upsert the finished configurations. Their count only grows, so it serves as an idempotency key."""
        if not finished or self._summaries.has_batch(len(finished)):
            return
        models = final_centers(finished)
        costs = cluster_totals(blocks, models, distance_to(models))
        rows = (
            (
                key,
                len(self._starts[key]),
                len(fit.centers),
                fit.iterations,
                self._rule.converged(fit),
            )
            + tuple(costs[key][:, 1:].sum(axis=0).tolist())
            for key, fit in finished.items()
        )
        self._centers.upsert(fits_table(self._spark, finished), batch_id=len(finished))
        self._summaries.upsert(
            local_table(self._spark, rows, _SUMMARY), batch_id=len(finished)
        )

    def summaries(self) -> DataFrame:
        """Return one row per finished configuration, with its cost measured to the nearest final centers."""
        return self._summaries.read()

    def centers(self) -> DataFrame:
        """Return ``(config_id, cluster_id, center, n)`` for the finished configurations."""
        return self._centers.read()


def _validate_checkpoint(
    spark: SparkSession, path: str, starts: Mapping[int, Centers], rule: StopRule
) -> None:
    """Reject a checkpoint that was created with different initial centers or a different stop rule."""
    configs = [
        (key, start.ids.tolist(), start.vectors.tolist(), start.dims)
        for key, start in sorted(starts.items())
    ]
    Journal(spark, path).claim(
        {
            "starts": hashlib.sha256(json.dumps(configs).encode()).hexdigest(),
            **asdict(rule),
        }
    )


_SCALARS = ("iterations", "shift", "gain", "sum_dist", "sse")


def _to_record(fit: Fit) -> dict:
    arrays = {
        "ids": fit.previous.ids,
        "previous": fit.previous.vectors,
        "moved": fit.moved.vectors,
        "sizes": fit.sizes,
    }
    return {name: array.tolist() for name, array in arrays.items()} | {
        name: getattr(fit, name) for name in _SCALARS
    }


def _from_record(record: Mapping, start: Centers) -> Fit:
    ids = np.array(record["ids"], np.int64)
    sizes = np.array(record["sizes"], np.int64)
    previous, updated = (
        Centers(
            ids,
            np.array(record[name], np.float64).reshape(len(ids), start.width),
            start.dims,
        )
        for name in ("previous", "moved")
    )
    return Fit(
        updated.subset(sizes > 0),
        previous,
        sizes,
        **{name: record[name] for name in _SCALARS},
    )
