"""Quarterly model refits, warm-started from the previous version to keep cluster ids stable."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from flockwise.functions.columns import period_start
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import SINGLE_FIT, StopRule, fit_one
from flockwise.sources.journal import Journal

# A point's cohort is its load quarter, encoded as ``date.toordinal`` of the quarter's first day.
_QUARTER = f"unix_date({period_start('loaded_at', 'quarter')}) + {date(1970, 1, 1).toordinal()}"


class ModelHistory:
    """Model store with one version per quarter, each fitted to all points loaded by the end of that quarter."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_centers: Centers,
        rule: StopRule = SINGLE_FIT,
    ) -> None:
        self._given, self._rule = initial_centers, rule
        self._versions = Journal(spark, folder)

    def refit(self, points: DataFrame, quarters: Sequence[date] | None = None) -> None:
        """Fit and save a model for each given quarter (default: all with data), overwriting any existing version.

        Points are read and cached only once, regardless of how many quarters are backfilled.
        """
        with cached_blocks(points, self._given.width, cohort=_QUARTER) as blocks:
            available_quarters = set(map(date.fromordinal, blocks.sizes))
            for quarter in sorted(
                available_quarters
                if quarters is None
                else available_quarters & set(quarters)
            ):
                cumulative_blocks = blocks.only(
                    q.toordinal() for q in available_quarters if q <= quarter
                )
                fit = fit_one(cumulative_blocks, self.start_for(quarter), self._rule)
                clusters = [
                    dict(zip(("cluster_id", "center", "n"), row, strict=True))
                    for row in fit.clusters()
                ]
                version = {
                    "quarter_start": quarter.isoformat(),
                    "rounds": fit.iterations,
                    "clusters": clusters,
                }
                self._versions.save(quarter.isoformat(), version)

    def start_for(self, quarter: date) -> Centers:
        """Return warm-start centers from the latest version before ``quarter``.

        Clusters missing from that version fall back to their initial centers.
        """
        vectors = self._given.vectors.copy()
        for cluster in (
            self._versions.last(before=quarter.isoformat()) or {"clusters": []}
        )["clusters"]:
            vectors[np.searchsorted(self._given.ids, cluster["cluster_id"])] = cluster[
                "center"
            ]
        return self._given.moved_to(vectors)

    def versions(self) -> DataFrame:
        """Return ``(quarter_start, cluster_id, center, n, rounds)`` for the centers retained in each version."""
        clusters_type = (
            "array<struct<cluster_id bigint, center array<double>, n bigint>>"
        )
        versions_df = self._versions.table(
            f"quarter_start date, rounds int, clusters {clusters_type}"
        )
        return versions_df.select("quarter_start", inline("clusters"), "rounds")
