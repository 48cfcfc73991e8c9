"""Upserts on plain Parquet whose cost scales with the size of the change rather than the size of the table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from flockwise.session import (
    cut_lineage,
    local_table,
    scratch_folder,
    checkpoint_and_union,
)
from flockwise.sources.journal import Journal
from flockwise.sources.storage import StoragePath
from flockwise.sources.tables import write_table

MAX_BROADCAST_KEYS = 2_000_000
# This many keys take up a few megabytes, which is within Spark's default broadcast join threshold.
FEW_KEYS = 100_000

_PART = "part"


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order: str | Sequence[str], **totals: str
) -> DataFrame:
    """Return the latest row per key by ``order``. Partial aggregation deduplicates rows before the shuffle.

    ``order`` lists the ordering columns, with nulls sorted first. A non-null column may be passed as a plain string,
    which reduces shuffle size. ``totals`` defines extra columns, each aggregated over all rows for the key.
    """
    value_columns = [name for name in frame.columns if name not in keys]
    sort_key = order if isinstance(order, str) else f"struct({', '.join(order)})"
    latest_row = expr(
        f"max_by(struct({', '.join(value_columns)}), {sort_key}) AS newest"
    )
    output_columns = [
        name if name in keys else f"newest.{name}" for name in frame.columns
    ]
    extra_aggs = [expr(agg_expr).alias(name) for name, agg_expr in totals.items()]
    return (
        frame.groupBy(*keys)
        .agg(latest_row, *extra_aggs)
        .selectExpr(*output_columns, *totals)
    )


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    An upsert writes its rows to a new Parquet directory (a part) and then records it in a commit log. Readers merge
    the committed parts by key, so a failure at any point leaves the previous snapshot intact.

    Duplicate keys resolve to the row with the greatest ``version`` column, with ties broken by the most recent
    write. With ``additive``, rows with the same key are summed instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        version: str | None = None,
        additive: bool = False,
        fold_every: int = 8,
    ) -> None:
        if fold_every < 2:
            raise ValueError("fold_every must be at least 2")
        self._spark = spark
        self._parts_folder = f"{path}/parts"
        self._ddl = schema
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._order = [version, _PART] if version else [_PART]
        self._additive = additive
        self._fold_every = fold_every
        self._commits = Journal(spark, f"{path}/commits")
        self._state = self._commits.last() or {
            "commit": 0,
            "parts": [],
            "batch_id": None,
        }

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been upserted."""
        return (
            self._state["batch_id"] is not None and batch_id <= self._state["batch_id"]
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that remains valid during later upserts."""
        stored = self._stored(self._state["parts"])
        may_have_duplicates = len(self._state["parts"]) > 1 or not self._state.get(
            "compact", True
        )
        return self._merged(stored) if may_have_duplicates else stored.drop(_PART)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``. For all other rows, at most the key columns are shuffled.

        Keys are broadcast in ranges of about ``MAX_BROADCAST_KEYS``. Parts are sorted by key, so each scan can skip
        data outside its range. If there are more than ``FEW_KEYS`` keys, a semi join on the key columns alone first
        filters them to those that exist in the table.
        """
        stored = self._stored(self._state["parts"])
        leading_key = col(self._keys[0])
        if not self._state["parts"]:
            return stored.drop(_PART)

        def get_count_and_range_filter(lookup_keys: DataFrame) -> tuple[int, Column]:
            count, min_key, max_key = lookup_keys.agg(
                F.count("*"), F.min(leading_key), F.max(leading_key)
            ).first()
            return count, leading_key.between(lit(min_key), lit(max_key))

        def fetch_rows(lookup_keys: DataFrame, range_filter: Column) -> DataFrame:
            return self._merged(
                stored.filter(range_filter).join(
                    broadcast(lookup_keys), self._keys, "left_semi"
                )
            )

        keys = cut_lineage(keys.select(*self._keys))
        n_keys, range_filter = get_count_and_range_filter(keys)
        if n_keys > FEW_KEYS:
            existing_keys = (
                stored.filter(range_filter)
                .select(*self._keys)
                .join(keys, self._keys, "left_semi")
            )
            keys = cut_lineage(existing_keys.distinct())
            n_keys, range_filter = get_count_and_range_filter(keys)
        if (n_ranges := math.ceil(n_keys / MAX_BROADCAST_KEYS)) <= 1:
            return fetch_rows(keys, range_filter)
        partitioned_keys = keys.repartitionByRange(n_ranges, *self._keys).withColumn(
            "_range", spark_partition_id()
        )
        partitioned_keys = write_table(
            partitioned_keys, scratch_folder(self._spark, "key-ranges")
        )
        key_chunks = (
            partitioned_keys.filter(col("_range") == range_id)
            for range_id in range(n_ranges)
        )
        return checkpoint_and_union(
            fetch_rows(chunk, get_count_and_range_filter(chunk)[1])
            for chunk in key_chunks
        )

    def upsert(
        self, changes: DataFrame, batch_id: int | None = None, *, compact: bool = True
    ) -> None:
        """Upsert rows into the table. Replayed batches are skipped, provided that batch ids increase monotonically.

        ``compact=False`` avoids a shuffle when few keys repeat: duplicates are merged on read or during compaction.
        """
        if batch_id is not None and self.has_batch(batch_id):
            return
        parts = self._state["parts"]
        commit = self._state["commit"] + 1
        part = f"{commit:08d}-{uuid.uuid4().hex[:8]}"
        n_retained = len(parts) - self._parts_to_fold(commit)
        rows = self._typed(changes).withColumn(_PART, lit(len(parts) + 1))
        if parts[n_retained:]:
            rows = rows.union(self._stored(parts[n_retained:]))
            compact = True
        rows = self._merged(rows) if compact else rows.drop(_PART)
        rows.sortWithinPartitions(*self._keys).write.parquet(self._folder_of(part))

        last_batch_id = self._state["batch_id"] if batch_id is None else batch_id
        state = {
            "commit": commit,
            "parts": [*parts[:n_retained], part],
            "batch_id": last_batch_id,
            "compact": compact,
        }
        self._commits.save(f"{commit:08d}", state)
        self._state = state

    def upsert_in_turn(self, changes: DataFrame, batch_filters: Sequence[str]) -> None:
        """Upsert several batches in order, committing each separately. ``changes`` should be cached.

        Each batch is selected by one of the mutually exclusive ``batch_filters``. The first is a regular upsert, which
        runs compaction if due. The rest share one shuffle-free write and are later compacted along with the first.
        """
        if batch_filters:
            self.upsert(changes.filter(batch_filters[0]))
        if len(batch_filters) < 2:
            return
        parts = {
            f"{self._state['parts'][-1]}-{i:06d}": predicate
            for i, predicate in enumerate(batch_filters[1:], 1)
        }
        when_clauses = " ".join(
            f"WHEN {predicate} THEN '{part}'" for part, predicate in parts.items()
        )
        rows = self._typed(changes, f"CASE {when_clauses} END AS {_PART}").filter(
            col(_PART).isNotNull()
        )
        rows.sortWithinPartitions(_PART, *self._keys).write.parquet(
            self._parts_folder, "append", partitionBy=_PART
        )

        written_folders = StoragePath(self._spark, self._parts_folder).names()
        for part in parts:
            if f"{_PART}={part}" in written_folders:
                state = self._state | {"parts": [*self._state["parts"], part]}
                self._commits.save(part, state)
                self._state = state

    def unused_folders(self) -> list[str]:
        """List directories superseded by compaction or never committed. Safe to delete if no reader or writer runs."""
        names = StoragePath(self._spark, self._parts_folder).names()
        existing_folders = {
            f"{self._parts_folder}/{name}" for name in names if name != "_SUCCESS"
        }
        return sorted(
            existing_folders - set(map(self._folder_of, self._state["parts"]))
        )

    def _parts_to_fold(self, commit: int) -> int:
        """Return how many of the latest parts to compact: by default 7 on every 8th upsert and 14 on every 64th.

        This tiered compaction keeps both read and write amplification logarithmic in the number of upserts.
        Parts from one ``upsert_in_turn`` call count as one in this schedule, as they share a commit number prefix.
        """
        level = 0
        while commit % self._fold_every ** (level + 1) == 0:
            level += 1
        last_retained_commit = commit - self._fold_every**level
        return sum(
            int(part.partition("-")[0]) > last_retained_commit
            for part in self._state["parts"]
        )

    def _typed(self, changes: DataFrame, *extra_exprs: str) -> DataFrame:
        cast_exprs = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._schema
        ]
        return changes.selectExpr(*cast_exprs, *extra_exprs)

    def _folder_of(self, part: str) -> str:
        return f"{self._parts_folder}/{_PART}={part}"

    def _stored(self, parts: Sequence[str]) -> DataFrame:
        """Read ``parts``, tagging each row with its part's write-order index, which is smaller than the part name."""
        if not parts:
            return local_table(self._spark, [], f"{self._ddl}, {_PART} bigint")
        reader = self._spark.read.schema(f"{self._ddl}, {_PART} string").option(
            "basePath", self._parts_folder
        )
        part_index = array_position(lit(list(parts)), col(_PART))
        return reader.parquet(*map(self._folder_of, parts)).withColumn(
            _PART, part_index
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        if self._additive:
            sums = [
                F.sum(name).alias(name)
                for name in self._schema.names
                if name not in self._keys
            ]
            return rows.groupBy(*self._keys).agg(*sums).select(*self._schema.names)
        return latest_per_key(rows, self._keys, self._order).drop(_PART)
