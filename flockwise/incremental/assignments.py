"""Maintain each flight's current cluster assignment as new flights, duplicates and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.incremental.months import loaded_in, get_load_months
from flockwise.operators.scoring import Scorer
from flockwise.session import cached
from flockwise.sources.keyed_table import KeyedTable

_FLIGHTS = "flight_id bigint, loaded_at timestamp_ntz, is_valid boolean, cluster_id bigint, dist double"
_QUARANTINE = (
    "flight_id bigint, loaded_at timestamp_ntz, first_bad string, cells array<string>"
)


class AssignmentTable:
    """Persisted cluster assignments for the latest version of each flight, with a quarantine for invalid rows.

    Invalid versions are also stored as tombstones, so an older valid version cannot restore the flight. This makes
    merges idempotent and allows batches to arrive out of order.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer) -> None:
        self._scorer = scorer
        self._flights = KeyedTable(
            spark, f"{folder}/flights", _FLIGHTS, ["flight_id"], version="loaded_at"
        )
        self._quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE, ["flight_id", "loaded_at"]
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Score raw flights and upsert them into the table, with one commit per load month.

        The input is read only once, regardless of how many months it spans.
        """
        scored_df = self._scorer.score(batch_df).selectExpr(
            "flight_id",
            "loaded_at",
            "first_bad IS NULL AS is_valid",
            "cluster_id",
            "dist",
            "first_bad",
            "cells",
        )
        with cached(scored_df) as cached_df:
            self._quarantine.upsert(cached_df.filter("NOT is_valid"))
            self._flights.upsert_in_turn(
                cached_df, [loaded_in(month) for month in get_load_months(cached_df)]
            )

    def read(self) -> DataFrame:
        """Return ``(flight_id, loaded_at, cluster_id, dist)`` for each flight whose latest version is valid."""
        return self._flights.read().filter("is_valid").drop("is_valid")

    def quarantined(self) -> DataFrame:
        """Return every invalid version received, with its first invalid feature and raw field values."""
        return self._quarantine.read()
