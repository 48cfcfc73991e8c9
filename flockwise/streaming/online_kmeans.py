"""Single-pass online k-means over a stream of points, with monthly center updates."""

from __future__ import annotations

import logging
from datetime import date
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, explode, inline, to_date
from pyspark.sql.streaming import DataStreamWriter

from flockwise.incremental.months import loaded_in, summarize_months
from flockwise.operators.blocks import PointBlocks, scan_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import cluster_totals, coordinates
from flockwise.session import cached
from flockwise.sources.journal import Journal
from flockwise.streaming.base import StreamJob

logger = logging.getLogger(__name__)


class OnlineKMeans(StreamJob):
    """Train on a stream of points in load order, saving one model per ``loaded_at`` month.

    Each month's points are assigned using the centers from before that month; each center is then updated to the
    mean of all points ever assigned to it. A batch may span months and a month may span batches. Points whose
    month was closed by an earlier batch count towards the open month and are reported by ``late_points``.
    """

    def __init__(self, spark: SparkSession, folder: str, start: Centers) -> None:
        super().__init__(spark, folder)
        self._start = start
        self._models = Journal(spark, f"{folder}/models")
        self._late = Journal(spark, f"{folder}/late")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("loaded_at", "features").writeStream.foreachBatch(
            self.update
        )

    def update(self, points: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Each model records the batches it includes, so replays are idempotent."""
        open_month = self._open_month(batch_id)
        with cached(points.select("loaded_at", "features")) as batch_df:
            month_stats = summarize_months(batch_df)
            if late := {
                month.isoformat(): stats.n_rows
                for month, stats in month_stats.items()
                if month < open_month
            }:
                logger.warning(
                    "batch %d has points of closed months, now booked in %s: %s",
                    batch_id,
                    open_month,
                    late,
                )
                self._late.save(
                    f"{batch_id:010d}",
                    {"booked_in": open_month.isoformat(), "late": late},
                )
            for target_month, months in groupby(
                sorted(month_stats), lambda month: max(month, open_month)
            ):
                blocks = scan_blocks(
                    batch_df.filter(loaded_in(*months)), self._start.width
                )
                self._update_month(target_month.isoformat(), blocks, batch_id)

    def late_points(self) -> DataFrame:
        """Return ``(month_start, booked_in, n)``: late-arriving point counts by original and reassigned month."""
        batches = self._late.table("booked_in date, late map<string, bigint>")
        late_counts = batches.select("booked_in", explode("late").alias("month", "n"))
        return late_counts.groupBy(
            to_date("month").alias("month_start"), "booked_in"
        ).agg(F.sum("n").alias("n"))

    def _open_month(self, batch_id: int) -> date:
        """Return the latest month opened by an earlier batch, or ``date.min`` if there is none."""
        months = (
            name
            for name in reversed(self._models.names())
            if self._models.load(name)["first_batch"] < batch_id
        )
        return date.fromisoformat(next(months, date.min.isoformat()))

    def _update_month(self, month: str, blocks: PointBlocks, batch_id: int) -> None:
        previous_model = self._models.last(before=month) or self._untouched()
        model = (
            self._models.load(month)
            if month in self._models
            else {**previous_model, "first_batch": batch_id}
        )
        if month in self._models and model["last_batch"] >= batch_id:
            return
        batch_totals = cluster_totals(
            blocks, {0: self._centers_of(previous_model)}, coordinates
        )[0]
        n_total = np.array(model["n_total"], np.int64) + batch_totals[:, 0].astype(
            np.int64
        )
        sums = (
            np.reshape(model["sums"], self._start.vectors.shape) + batch_totals[:, 1:]
        )
        arrays = {
            "center": self._start.moved_to_means(n_total, sums).vectors,
            "sums": sums,
            "n_total": n_total,
            "n_new": n_total - np.array(previous_model["n_total"], np.int64),
        }
        model |= {name: array.tolist() for name, array in arrays.items()}
        self._models.save(
            month, {**model, "month_start": month, "last_batch": batch_id}
        )

    def _untouched(self) -> dict:
        initial_centers = self._start
        return {
            "cluster_id": initial_centers.ids.tolist(),
            "center": initial_centers.vectors.tolist(),
            "sums": np.zeros_like(initial_centers.vectors).tolist(),
            "n_total": [0] * len(initial_centers),
        }

    def _centers_of(self, model: dict) -> Centers:
        return self._start.moved_to(
            np.reshape(model["center"], self._start.vectors.shape)
        )

    def centers(self) -> Centers:
        """Return the centers after the latest update."""
        return self._centers_of(self._models.last() or self._untouched())

    def read(self) -> DataFrame:
        """Return ``(month_start, cluster_id, center, n_new, n_total)`` for every month and center."""
        column_types = {
            "cluster_id": "bigint",
            "center": "array<double>",
            "n_new": "bigint",
            "n_total": "bigint",
        }
        array_fields = [
            f"{name} array<{element_type}>"
            for name, element_type in column_types.items()
        ]
        models_df = self._models.table(", ".join(["month_start date", *array_fields]))
        return models_df.select("month_start", inline(arrays_zip(*column_types)))
