"""Scaler statistics updated incrementally by month, without rescanning closed months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from flockwise.incremental.months import (
    LOAD_MONTH,
    MonthSummary,
    loaded_in,
    months_to_merge,
)
from flockwise.operators.features import filter_valid_rows
from flockwise.operators.scaling import FeatureStats, fit_stats_by
from flockwise.sources.journal import Journal

_STATS = "struct<n bigint, mean_value double, std_value double, min_value double, max_value double>"


class StatsHistory:
    """Cumulative feature statistics, with one version per month covering all valid rows loaded by that month's end."""

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]) -> None:
        self._features = list(features)
        self._versions = Journal(spark, path)

    def merge(self, batch_df: DataFrame) -> list[date]:
        """Merge a batch with all raw rows to date for one or more months. Return the months that are new or grew.

        For unchanged months, only the load timestamps are read. The others are aggregated in one pass, and each is
        merged with the preceding stored version. See ``months_to_merge`` for which batches are rejected.
        """
        stored = map(self._versions.load, self._versions.names())
        merged = {
            date.fromisoformat(version["month_start"]): MonthSummary(
                *version["receipt"]
            )
            for version in stored
        }
        summaries = months_to_merge(batch_df, merged)
        valid_df = filter_valid_rows(
            batch_df.filter(loaded_in(*summaries)), self._features
        )
        by_month = fit_stats_by(valid_df, LOAD_MONTH, self._features)
        for month, summary in summaries.items():
            previous, delta = self._stats_of(
                self._versions.last(before=month.isoformat())
            ), by_month.get(month, {})
            stats = {
                name: asdict(prior.merged(delta.get(name, FeatureStats())))
                for name, prior in previous.items()
            }
            version = {
                "month_start": month.isoformat(),
                "receipt": summary,
                "has_valid_rows": bool(delta),
            }
            self._versions.save(month.isoformat(), version | {"stats": stats})
        return list(summaries)

    def current(self) -> dict[str, FeatureStats]:
        """Return the latest per-feature statistics for use in scaling."""
        return self._stats_of(self._versions.last())

    def _stats_of(self, version: dict | None) -> dict[str, FeatureStats]:
        return {
            name: FeatureStats(**version["stats"][name]) if version else FeatureStats()
            for name in self._features
        }

    def versions(self) -> DataFrame:
        """Return ``n``, mean, std, min and max per ``month_start`` and ``feature``, for months with valid rows."""
        stored = self._versions.table(
            f"month_start date, has_valid_rows boolean, stats map<string, {_STATS}>"
        )
        exploded = stored.filter("has_valid_rows").select(
            "month_start", explode("stats").alias("feature", "known")
        )
        return exploded.select("month_start", "feature", "known.*")
