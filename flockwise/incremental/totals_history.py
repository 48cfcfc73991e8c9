"""Cluster sizes and means updated incrementally by month, including corrections to earlier flights."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lead

from flockwise.functions.columns import quote
from flockwise.functions.numbers import snap_to_zero
from flockwise.functions.vectors import pack
from flockwise.incremental.months import (
    LOAD_MONTH,
    MonthSummary,
    loaded_in,
    months_to_merge,
    summarize_months,
)
from flockwise.operators.scoring import Scorer
from flockwise.session import cached, collect_bounded
from flockwise.sources.journal import Journal
from flockwise.sources.keyed_table import KeyedTable, latest_per_key

_LEDGER = "flight_id bigint, loaded_at timestamp_ntz, cluster_id bigint, features array<double>"
_ARRIVAL_KEY = ["flight_id", "month"]
_CONTRIBUTION = ["cluster_id", "features"]


class TotalsHistory:
    """Cluster totals stored as one version per month, counting only the latest row for each flight.

    A ledger tracks each flight's contribution so that a correction can retract it exactly. A merge first records
    its versions in a write-ahead log and commits by upserting its rows into the ledger. If interrupted before the
    commit, it is recomputed; if interrupted afterwards, its versions are recovered from the log.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer) -> None:
        self._scorer = scorer
        self._merges = Journal(spark, f"{folder}/merges")
        self._versions = Journal(spark, f"{folder}/versions")
        self._ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER, ["flight_id"], version="loaded_at"
        )

    def merge(self, batch_df: DataFrame) -> list[date]:
        """Merge a batch with all raw flights to date for one or more months. Return the months that are new or grew.

        See ``months_to_merge`` for which batches are rejected.
        """
        batch_id = self._store_last_merge() + 1
        stored = map(self._versions.load, self._versions.names())
        merged = {
            date.fromisoformat(version["month_start"]): MonthSummary(
                *version["receipt"]
            )
            for version in stored
        }
        # Scan the load timestamps to find months to skip or reject. The initial load has none.
        if merged:
            if not (summaries := months_to_merge(batch_df, merged)):
                return []
            batch_df = batch_df.filter(loaded_in(*summaries))
        with cached(self._arrivals(batch_df)) as updates:
            if not merged and not (
                summaries := summarize_months(
                    updates, count="n_rows", since="first_loaded_at"
                )
            ):
                return []
            deltas = defaultdict(list)
            for delta in collect_bounded(
                self._changes(updates), "changed clusters"
            ).to_pylist():
                deltas[delta.pop("month")].append(delta)
            versions = [self._versions.last() or {"clusters": []}]
            for month, summary in sorted(summaries.items()):
                clusters = _sum_cluster_totals(
                    [*versions[-1]["clusters"], *deltas[month]]
                )
                versions.append(
                    {
                        "month_start": month.isoformat(),
                        "receipt": summary,
                        "clusters": clusters,
                    }
                )
            self._merges.save(f"{batch_id:08d}", {"versions": versions[1:]})
            self._ledger.upsert(updates, batch_id=batch_id, compact=False)
        self._store_last_merge()
        return sorted(summaries)

    def _store_last_merge(self) -> int:
        """Ensure the versions from the last committed merge are persisted, and return its batch id."""
        batch_id = max(
            filter(self._ledger.has_batch, map(int, self._merges.names())), default=0
        )
        for version in (
            self._merges.load(f"{batch_id:08d}")["versions"] if batch_id else []
        ):
            if (
                name := version["month_start"]
            ) not in self._versions or self._versions.load(name) != version:
                self._versions.save(name, version)
        return batch_id

    def _arrivals(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest scored row per flight and month, with the group's row count and earliest load time."""
        scored = self._scorer.score(batch_df).selectExpr(
            "flight_id", "loaded_at", "cluster_id", "features", f"{LOAD_MONTH} AS month"
        )
        return latest_per_key(
            scored,
            _ARRIVAL_KEY,
            "loaded_at",
            n_rows="count(*)",
            first_loaded_at="min(loaded_at)",
        )

    def _replaced(self, updates: DataFrame) -> DataFrame:
        """Return superseded updates and ledger rows, with the superseding version's month as ``replaced_in``.

        Updates are shuffled without their contribution values, unless a null join key prevents joining them back.
        """
        null_key_exprs = [
            f"if(flight_id IS NULL, {name}, NULL) AS {name}" for name in _CONTRIBUTION
        ]
        keys = updates.selectExpr(*_ARRIVAL_KEY, "loaded_at", *null_key_exprs)
        history = keys.unionByName(
            self._ledger.lookup(updates), allowMissingColumns=True
        )
        replaced_in = lead("month").over(
            Window.partitionBy("flight_id").orderBy("loaded_at", "month")
        )
        return history.withColumn("replaced_in", replaced_in).filter(
            col("replaced_in").isNotNull()
        )

    def _changes(self, updates: DataFrame) -> DataFrame:
        """Compute the net delta per month and cluster: new contributions minus the ones they supersede.

        The input is deduplicated to at most one row per flight and month. When a month is reprocessed,
        each row already in the ledger supersedes itself, for a net delta of zero.
        """
        # The cached updates are already partitioned by the join key, so they are not shuffled again.
        history = updates.alias("added").join(
            self._replaced(updates).alias("replaced"), _ARRIVAL_KEY, "full"
        )
        entries = history.selectExpr(
            *[
                f"coalesce(added.{name}, replaced.{name}) AS {name}"
                for name in _CONTRIBUTION
            ],
            "stack(2, added.month, 1, replaced_in, -1) AS (month, sign)",
        )
        sums = pack(
            f"sum(sign * features[{dim}])" for dim in range(self._scorer.centers.width)
        )
        return (
            entries.filter(col("month").isNotNull())
            .groupBy("month", "cluster_id")
            .agg(F.sum("sign").alias("n"), expr(sums).alias("sums"))
        )

    def versions(self) -> DataFrame:
        """Return ``(month_start, cluster_id, n)`` and the mean of each scaled feature for non-empty clusters."""
        clusters_type = "array<struct<cluster_id bigint, n bigint, sums array<double>>>"
        stored = self._versions.table(f"month_start date, clusters {clusters_type}")
        exploded = stored.select("month_start", inline("clusters"))
        means = [
            f"{snap_to_zero(f'sums[{dim}] / n')} AS {quote(name)}"
            for dim, name in enumerate(self._scorer.stats)
        ]
        return exploded.selectExpr("month_start", "cluster_id", "n", *means)


def _sum_cluster_totals(parts: list[dict]) -> list[dict]:
    """Sum partial counts and feature sums by cluster, dropping null cluster ids and empty clusters."""
    totals = defaultdict(int)
    for part in parts:
        if part["cluster_id"] is not None:
            totals[part["cluster_id"]] += np.array([part["n"], *part["sums"]])
    return [
        {"cluster_id": key, "n": int(row[0]), "sums": row[1:].tolist()}
        for key, row in totals.items()
        if row[0]
    ]
