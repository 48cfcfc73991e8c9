"""Pigeonhole filter for the Jaccard similarity join (Deng, Li, Wen and Feng, 2015).

A set can differ from a matching set by at most t shingles, its *tolerance*. Each set allocates a budget of t + 1
probes across its segments: the first probe on a segment finds sets with an identical segment, and the second also
finds those whose segment differs by one shingle. Any set not found differs by at least t + 1 shingles. Probes are
allocated to minimize the number of candidates.

Most sets have more than t unique segments, so their whole budget can be allocated without producing candidates. A
first pass over just the segment keys prunes these sets, and only the remaining *candidate* sets are indexed with
their one-deletion neighborhoods.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    posexplode,
    struct,
)

from flockwise.llm.arrays import (
    binary_column,
    flat_bytes,
    flat_fields,
    lengths_to_offsets,
    reduce_segments,
    run_offsets,
    mix64,
)
from flockwise.llm.corpus import Columns, map_batches, slice_batches
from flockwise.llm.scratch import ScratchDir, aggregate_by_key
from flockwise.llm.shingle_sets import Partitioning, ShingleSets

# Columns that identify a posting list: the sets that have a key as a full segment, or those with it after a deletion.
LIST = ["key", "deletion"]

# One bucket of keys is held in memory at a time. If buckets outnumber tasks, each task processes several sequentially.
_KEYS_PER_BUCKET = 1 << 20
_MAX_TASKS = 1 << 17
_SLICE_BYTES = 2 << 20
_SHARED = -1
# Cost multiplier for empty segments. Posting lists of non-empty segments keep returning the same similar sets, each
# compared only once. Those of empty segments return unrelated sets, which all need comparing and grow with the corpus.
_STRANGER_PRICE = 1 << 20


def find_candidate_ids(
    docs: DataFrame,
    profiles: DataFrame,
    n_shingles: int,
    shingle_words: int,
    partitioning: Partitioning,
) -> DataFrame:
    """Return a document's id once for each role (home or guest) in which it has too few unique segments to be pruned.

    ``docs`` must have distinct shingle sets, with ``n_shingles`` in total. ``profiles`` provides their ``tolerances``
    by role. Both the segment keys and the resulting per-document counts are shuffled as packed arrays. Duplicate keys
    within a slice of documents are emitted once and flagged as shared.
    """
    n_keys = int(2 * n_shingles * (1 / partitioning.threshold - 1))
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_keys // _KEYS_PER_BUCKET
    )
    n_tasks = min(n_buckets, _MAX_TASKS)

    def repartition_by_bucket(packed_df: DataFrame) -> DataFrame:
        return packed_df.repartitionById(
            n_tasks, col("bucket") % n_tasks
        ).sortWithinPartitions("bucket")

    def emit_segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            sets = ShingleSets.of_texts(batch["text"], shingle_words)
            yield _pack_by_bucket(
                _segment_entries(batch["doc_id"].to_numpy(), sets, partitioning),
                n_buckets,
            )

    def count_unique_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, doc_ids, roles in _merge_buckets(
            batches, (np.int64, np.int64, np.int8), _deduplicate_by_key
        ):
            doc_ids = doc_ids[roles != _SHARED]
            roles = roles[roles != _SHARED]
            runs = run_offsets(doc_ids, roles)
            yield _pack_by_bucket(
                [doc_ids[runs[:-1]], roles[runs[:-1]], np.diff(runs).astype(np.int32)],
                n_buckets,
            )

    def sum_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _merge_buckets(
            batches, (np.int64, np.int8, np.int32), _sum_counts_by_role
        )

    segment_keys = map_batches(
        docs, emit_segment_keys, "bucket int, keys binary, doc_ids binary, roles binary"
    )
    partial_counts = map_batches(
        repartition_by_bucket(segment_keys),
        count_unique_segments,
        "bucket int, doc_ids binary, roles binary, counts binary",
    )
    unique_counts = map_batches(
        repartition_by_bucket(partial_counts),
        sum_partial_counts,
        "doc_id bigint, role int, n_owned bigint",
    )
    tolerances = profiles.select(
        "doc_id", posexplode("tolerances").alias("role", "tolerance")
    )
    role_stats = tolerances.join(unique_counts, ["doc_id", "role"], "left")
    return role_stats.filter(coalesce("n_owned", lit(0)) <= col("tolerance")).select(
        "doc_id"
    )


def _pack_by_bucket(columns: Columns, n_buckets: int) -> Columns:
    """Hash-partition entries on the first column and pack each bucket into one row of binary values."""
    buckets = (mix64(columns[0]) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    runs = run_offsets(buckets[order])
    return buckets[order[runs[:-1]]], *(
        binary_column(column[order], runs * column.itemsize) for column in columns
    )


def _merge_buckets(
    batches: Iterator[pa.RecordBatch],
    dtypes: tuple[type, ...],
    combine: Callable[..., Columns],
) -> Iterator[Columns]:
    """Yield the combined entries of each bucket, combining incrementally to bound memory use for hot keys."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(run_offsets(batch["bucket"].to_numpy()))
    )
    for _, bucket_runs in itertools.groupby(runs, lambda run: run["bucket"][0].as_py()):
        chunks = [[np.empty(0, dtype) for dtype in dtypes]]
        for run in bucket_runs:
            chunks.append(
                [
                    np.frombuffer(flat_bytes(packed)[0], dtype)
                    for packed, dtype in zip(run.columns[1:], dtypes)
                ]
            )
            if sum(len(chunk[0]) for chunk in chunks[1:]) > _KEYS_PER_BUCKET:
                chunks = [combine(*map(np.concatenate, zip(*chunks)))]
        chunks = [combine(*map(np.concatenate, zip(*chunks)))]
        yield chunks.pop()


def _segment_entries(
    doc_ids: np.ndarray, sets: ShingleSets, partitioning: Partitioning
) -> Columns:
    """Return the key, document id and role (0 = home, 1 = guest) of non-empty segments, deduplicated by key."""
    entries = []
    for as_guest in (False, True):
        segments = partitioning.segments(sets, as_guest)
        non_empty = np.flatnonzero(segments.sizes)
        entries.append(
            (
                segments.keys[non_empty],
                doc_ids[segments.rows[non_empty]],
                np.full(len(non_empty), as_guest, np.int8),
            )
        )
    return _deduplicate_by_key(*map(np.concatenate, zip(*entries)))


def _deduplicate_by_key(
    keys: np.ndarray, doc_ids: np.ndarray, roles: np.ndarray
) -> Columns:
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    roles[order[duplicate_indices]] = _SHARED
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[duplicate_indices + 1]] = False
    return keys[keep_mask], doc_ids[keep_mask], roles[keep_mask]


def _sum_counts_by_role(
    doc_ids: np.ndarray, roles: np.ndarray, counts: np.ndarray
) -> Columns:
    order = np.lexsort([roles, doc_ids])
    runs = run_offsets(doc_ids[order], roles[order])
    return (
        doc_ids[order[runs[:-1]]],
        roles[order[runs[:-1]]],
        reduce_segments(np.add, counts[order], runs),
    )


def probe_index(
    sets: DataFrame, partitioning: Partitioning, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Build an inverted index over ``sets`` (``doc_id``, ``n_shingles``, ``shingles``) and select each set's probes.

    Returns the postings and the probes, both with the ``LIST`` columns and ``doc_id``. In any matching pair, each set
    probes a posting list that contains the other. A set with no probes thus has no matches, so its postings are dropped.
    """
    entries = map_batches(
        sets.select("doc_id", "shingles"),
        lambda batches: _entries(batches, partitioning),
        "key bigint, deletion boolean, doc_id bigint, as_guest boolean, segment int",
    )
    is_deletion = col("deletion")
    full_segments = scratch.store(entries.filter(~is_deletion))
    # Deletion keys are only matched against full segments, so those without such a match need not be indexed.
    deletions = entries.filter(is_deletion).join(
        aggregate_by_key(full_segments, ["key"], count("*")), "key", "semi"
    )
    entries = full_segments.unionByName(scratch.store(deletions))
    count_exprs = count_if(~is_deletion).alias("n_whole"), count_if(is_deletion).alias(
        "n_deletions"
    )
    posting_counts = aggregate_by_key(entries, ["key"], *count_exprs)
    postings = scratch.store(
        entries.join(posting_counts.filter("n_whole + n_deletions > 1"), "key")
    )

    option_struct = struct(
        "segment", is_deletion.cast("int").alias("deletion"), *posting_counts.columns
    )
    probe_options = postings.groupBy("doc_id", "as_guest").agg(
        collect_list(option_struct).alias("options")
    )
    probes = map_batches(
        probe_options.join(sets.select("doc_id", "n_shingles"), "doc_id"),
        lambda batches: (_select_probes(batch, partitioning) for batch in batches),
        "key bigint, deletion boolean, doc_id bigint",
    )
    probes = scratch.store(probes)
    return (
        postings.join(probes.select("doc_id").distinct(), "doc_id", "semi").select(
            *LIST, "doc_id"
        ),
        probes,
    )


def _entries(
    batches: Iterator[pa.RecordBatch], partitioning: Partitioning
) -> Iterator[Columns]:
    for batch, as_guest in (
        (batch, role)
        for batch in slice_batches(batches, column="shingles")
        for role in (False, True)
    ):
        segments = partitioning.segments(
            ShingleSets.of_column(batch["shingles"]), as_guest
        )
        segment_columns = (
            batch["doc_id"].to_numpy()[segments.rows],
            np.full(len(segments.rows), as_guest),
            segments.numbers,
        )
        yield segments.keys, np.zeros(len(segments.keys), bool), *segment_columns
        deletion_keys = segments.deletion_keys()
        yield deletion_keys, np.ones(len(deletion_keys), bool), *(
            np.repeat(column, segments.sizes) for column in segment_columns
        )


def allocate_probes(
    first_costs: np.ndarray, second_costs: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate 0, 1 or 2 probes to each segment, given the costs of its first and second probe.

    Probes are selected greedily by cost. If a segment's second probe is cheaper than its first, both use their mean
    cost, which makes the allocation optimal except for the last probe.
    """
    mean_costs = (first_costs + second_costs) / 2
    costs = np.column_stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    )
    return np.bincount(
        np.argsort(costs.ravel(), kind="stable")[:budget] // 2,
        minlength=len(mean_costs),
    )


def _select_probes(batch: pa.RecordBatch, partitioning: Partitioning) -> Columns:
    rows, segments, deletion, keys = flat_fields(
        batch["options"], "segment", "deletion", "key"
    )
    _, n_full, n_deletions = flat_fields(batch["options"], "n_whole", "n_deletions")
    sizes = batch["n_shingles"].to_numpy()
    as_guest = np.asarray(batch["as_guest"])
    is_full = deletion == 0
    offsets = lengths_to_offsets(partitioning.segment_counts(sizes, as_guest))
    cost_weights = np.where(
        keys == partitioning.empty_keys(sizes[rows], segments, as_guest[rows]),
        _STRANGER_PRICE,
        1,
    )
    segments = offsets[rows] + segments
    first_costs = np.bincount(
        segments, cost_weights * np.where(is_full, n_full - 1, 0), offsets[-1]
    )
    second_costs = np.bincount(
        segments, cost_weights * np.where(is_full, n_deletions, n_full), offsets[-1]
    )
    probe_counts = np.concatenate(
        [
            allocate_probes(
                first_costs[start:end], second_costs[start:end], tolerance + 1
            )
            for start, end, tolerance in zip(
                offsets, offsets[1:], partitioning.tolerances(sizes, as_guest)
            )
        ]
    )[segments]

    full_probes = np.flatnonzero(
        np.where(is_full, (probe_counts > 0) & (n_full > 1), probe_counts > 1)
    )
    deletion_probes = np.flatnonzero(is_full & (probe_counts > 1) & (n_deletions > 0))
    selected = np.append(full_probes, deletion_probes)
    return (
        keys[selected],
        np.arange(len(selected)) >= len(full_probes),
        batch["doc_id"].take(rows[selected]),
    )
