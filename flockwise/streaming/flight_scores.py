"""Streaming validation, scaling and cluster assignment of raw flights."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from flockwise.functions.columns import timestamp
from flockwise.operators.scoring import Scorer
from flockwise.session import cached, local_table
from flockwise.sources.journal import Journal
from flockwise.streaming.base import StreamJob

_KEY = ["flight_id", "loaded_at"]
_SCHEMAS = {
    "labeled": "flight_id bigint, loaded_at timestamp_ntz, cluster_id bigint, dist double",
    "quarantine": "flight_id bigint, loaded_at timestamp_ntz, first_bad string, cells array<string>",
}


class FlightScores(StreamJob):
    """Score a stream of raw flights, appending each flight version exactly once to the labeled or quarantine table.

    Streaming deduplication would either require unbounded state or drop rows older than the watermark. Instead,
    each batch is anti-joined against the committed batches with overlapping load times. For input in load order
    that is at most the previous batch, and late-arriving rows are still neither dropped nor duplicated.
    """

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer) -> None:
        super().__init__(spark, folder)
        self._scorer = scorer
        self._journal = Journal(spark, f"{folder}/batches")
        self._batches = [self._journal.load(name) for name in self._journal.names()]

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = self._scorer.score(stream).select(
            *_KEY, "cluster_id", "dist", "first_bad", "cells"
        )
        return scored_df.writeStream.foreachBatch(self.append)

    def append(self, scored_df: DataFrame, batch_id: int) -> None:
        """Write a scored batch unless already committed. It becomes visible once its journal entry is saved."""
        name = f"{batch_id:010d}"
        if name in self._journal:
            return
        with cached(scored_df.dropDuplicates(_KEY)) as deduped_df:
            min_ts, max_ts = deduped_df.agg(
                F.min("loaded_at"), F.max("loaded_at")
            ).first()
            if min_ts is None:
                return
            overlapping_batches = [
                batch
                for batch in self._batches
                if datetime.fromisoformat(batch["first"]) <= max_ts
                and min_ts <= datetime.fromisoformat(batch["last"])
            ]
            time_filter = (
                f"loaded_at BETWEEN {timestamp(min_ts)} AND {timestamp(max_ts)}"
            )
            batch = {
                "part": f"{name}-{uuid.uuid4().hex[:8]}",
                "first": min_ts.isoformat(),
                "last": max_ts.isoformat(),
            }
            is_valid = col("first_bad").isNull()
            for table, condition in (("labeled", is_valid), ("quarantine", ~is_valid)):
                existing_df = self._stored(table, overlapping_batches).filter(
                    time_filter
                )
                new_df = (
                    deduped_df.filter(condition)
                    .select(*existing_df.columns)
                    .join(existing_df, _KEY, "left_anti")
                )
                new_df.write.parquet(f"{self.folder}/{table}/{batch['part']}")
        self._journal.save(name, batch)
        self._batches.append(batch)

    def read(self) -> DataFrame:
        """Return ``(flight_id, loaded_at, cluster_id, dist)`` for every valid flight version."""
        return self._stored("labeled", self._batches)

    def quarantined(self) -> DataFrame:
        """Return every invalid flight version with its first invalid feature and raw field values."""
        return self._stored("quarantine", self._batches)

    def _stored(self, table: str, batches: Iterable[dict]) -> DataFrame:
        paths = [f"{self.folder}/{table}/{batch['part']}" for batch in batches]
        if not paths:
            return local_table(self.spark, [], _SCHEMAS[table])
        return self.spark.read.schema(_SCHEMAS[table]).parquet(*paths)
