"""Substring deduplication with one FM-index per shard.

Querying every shard with every document would take quadratic time, so shards are partitioned by content instead. The
*anchor* of a word window is its minimizer: the n-gram with the smallest hash. Identical windows share an anchor, so
each window only needs to be looked up in its anchor's shard. Adjacent windows usually share an anchor too, and are
shuffled together as one *excerpt*. Excerpts whose anchor occurs only once are filtered out before that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, struct

from flockwise.llm.arrays import (
    flat_fields,
    list_column,
    merge_intervals,
    parent_indices,
    ranges,
    reduce_segments,
    run_offsets,
)
from flockwise.llm.corpus import (
    Columns,
    map_batches,
    map_slices,
    deduplicate_by_id,
    slice_batches,
    select_texts,
)
from flockwise.llm.fm_index import FMIndex
from flockwise.llm.scratch import ScratchDir, stored
from flockwise.llm.words import Words, sequence_hashes

SHARD_BYTES = 1 << 20

_EXCERPT = ["anchor", "fingerprint"]
_PLACES = "anchor bigint, fingerprint bigint, doc_id bigint, start int, n_words int"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_variants: int = 1024
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace. Duplicates are detected on the original input and all occurrences are removed,
    including repeats within a document. Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``,
    ``removed`` (zero-based, half-open word intervals) and ``kept_text`` (the remaining words joined by single spaces).

    Frequent passages do not skew the shards: identical excerpts are indexed once with their count, and an anchor with
    more than ``max_variants`` distinct excerpts is salted per window to spread it across shards.

    Null texts have zero words, and nothing is removed from texts shorter than a window. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = deduplicate_by_id(select_texts(docs))
    candidate_spans = _find_candidate_spans(docs, min_words, max_variants)

    first_occurrence = F.min(struct("doc_id", "start", "n_words")).alias("first")
    distinct_spans = candidate_spans.groupBy(_EXCERPT).agg(
        count("*").alias("copies"), first_occurrence
    )
    excerpts = map_slices(
        _join_spans(docs, distinct_spans.select(*_EXCERPT, "copies", "first.*")),
        _extract_excerpts,
        "anchor bigint, fingerprint bigint, copies bigint, text binary",
    )
    matches = map_batches(
        excerpts.repartition("anchor").sortWithinPartitions("anchor"),
        lambda batches: (
            _search_shard(shard, min_words) for shard in _iter_shards(batches)
        ),
        "anchor bigint, fingerprint bigint, skipped int, n_repeated int",
    )
    duplicate_spans = candidate_spans.join(matches, _EXCERPT).select(
        "doc_id",
        (col("start") + col("skipped")).alias("start"),
        col("n_repeated").alias("n_words"),
    )
    return map_slices(
        _join_spans(docs, duplicate_spans, "left"),
        _remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept_text string",
    )


def _find_candidate_spans(
    docs: DataFrame, min_words: int, max_variants: int
) -> DataFrame:
    """Return the spans of excerpts that may contain a duplicate window, keyed by anchor and fingerprint."""
    with ScratchDir(docs.sparkSession, "anchors") as scratch:
        spans = scratch.store(
            map_slices(docs, lambda batch: _anchor_runs(batch, min_words), _PLACES)
        )
        repeated_anchors = scratch.store(
            spans.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        spans = stored(spans.join(repeated_anchors, "anchor", "semi"), "excerpt-places")
    variant_counts = spans.groupBy("anchor").agg(
        count_distinct("fingerprint").alias("n_variants")
    )
    skewed_anchors = stored(
        variant_counts.filter(col("n_variants") > max_variants).select("anchor"),
        "crowded-anchors",
    )
    salted_windows = map_slices(
        _join_spans(docs, spans.join(skewed_anchors, "anchor", "semi")),
        lambda batch: _expand_windows(batch, min_words),
        _PLACES,
    )
    return spans.join(skewed_anchors, "anchor", "anti").unionByName(salted_windows)


def _join_spans(docs: DataFrame, spans: DataFrame, how: str = "inner") -> DataFrame:
    """Join each document to its list of spans (at most a few per word). All calls reuse one shuffle of the texts."""
    span_struct = struct(*spans.drop("doc_id").columns)
    return docs.join(
        spans.groupBy("doc_id").agg(collect_list(span_struct).alias("places")),
        "doc_id",
        how,
    )


def _anchor_runs(batch: pa.RecordBatch, min_words: int) -> Columns:
    words = Words.of(batch["text"])
    anchor_words = -(-min_words // 3)
    word_hashes = words.hashes()
    n_windows = np.maximum(words.counts - min_words + 1, 0)
    ngram_hashes = sequence_hashes(
        word_hashes, np.arange(len(word_hashes) - anchor_words + 1), anchor_words
    )
    # Pack the position into the low bits so that ties within a window resolve to the leftmost n-gram.
    minimizers = ngram_hashes >> 32 << 32 | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = min_words - anchor_words + 1
    while step := min(covered, ngrams_per_window - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    window_starts = ranges(words.offsets[:-1], n_windows)
    anchor_positions = minimizers[window_starts] & 0xFFFFFFFF
    runs = run_offsets(anchor_positions)
    starts = window_starts[runs[:-1]]
    lengths = np.diff(runs) + min_words - 1
    rows = parent_indices(n_windows)[runs[:-1]]
    excerpt_keys = ngram_hashes[anchor_positions[runs[:-1]]].view(
        np.int64
    ), sequence_hashes(word_hashes, starts, lengths).view(np.int64)
    return (
        *excerpt_keys,
        batch["doc_id"].take(rows),
        starts - words.offsets[rows],
        lengths,
    )


def _expand_windows(batch: pa.RecordBatch, min_words: int) -> Columns:
    """Explode spans into one excerpt per window, salting each anchor with the window's fingerprint."""
    words = Words.of(batch["text"])
    rows, anchors, starts, lengths = flat_fields(
        batch["places"], "anchor", "start", "n_words"
    )
    n_windows = lengths - min_words + 1
    rows = np.repeat(rows, n_windows)
    anchors = np.repeat(anchors, n_windows)
    starts = ranges(starts, n_windows)
    fingerprints = sequence_hashes(
        words.hashes(), words.offsets[rows] + starts, min_words
    ).view(np.int64)
    return (
        anchors + fingerprints,
        fingerprints,
        batch["doc_id"].take(rows),
        starts,
        np.full(len(rows), min_words),
    )


def _extract_excerpts(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    rows, starts, lengths, *passthrough_columns = flat_fields(
        batch["places"], "start", "n_words", *_EXCERPT, "copies"
    )
    start_indices = words.offsets[rows] + starts
    byte_ranges = zip(
        words.starts[start_indices].tolist(),
        words.ends[start_indices + lengths - 1].tolist(),
    )
    return *passthrough_columns, [words.data[start:end] for start, end in byte_ranges]


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group excerpts sorted by anchor into shards of about ``SHARD_BYTES``, keeping each anchor in a single shard."""
    shard = None
    for batch in slice_batches(batches, SHARD_BYTES):
        if shard is not None:
            split_index = int(
                np.searchsorted(
                    batch["anchor"].to_numpy(), shard["anchor"][-1].as_py(), "right"
                )
            )
            shard = pa.concat_batches([shard, batch[:split_index]])
            batch = batch[split_index:]
            if not batch.num_rows:
                continue
            yield shard
        shard = batch
    if shard is not None:
        yield shard


def _search_shard(shard: pa.RecordBatch, min_words: int) -> Columns:
    """Index a shard and query it with its own excerpts. Each matches itself, so duplicates need two occurrences."""
    words = Words.of(shard["text"])
    symbols, _ = words.numbered()
    index = FMIndex(symbols, words.offsets, shard["copies"].to_numpy())
    match_lengths = index.matching_statistics(symbols, words.offsets, min_occurrences=2)
    starts = np.flatnonzero(match_lengths >= min_words)
    rows = parent_indices(words.counts)[starts]
    rows, starts, lengths = _merged(
        rows, starts - words.offsets[rows], match_lengths[starts]
    )
    return shard["anchor"].take(rows), shard["fingerprint"].take(rows), starts, lengths


def _merged(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping intervals per row. Return row indices, starts and lengths, sorted by row and start."""
    starts = rows << 32 | starts
    order = np.argsort(starts)
    starts, ends = merge_intervals(starts[order], (starts + lengths)[order])
    return starts >> 32, starts & 0xFFFFFFFF, ends - starts


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    rows, starts, lengths = _merged(*flat_fields(batch["places"], "start", "n_words"))
    offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
    ends = starts + lengths
    n_words, cleaned_texts = [], []
    for text, lo, hi in zip(
        batch["text"].cast(pa.binary()).tolist(), offsets, offsets[1:]
    ):
        words = text.split()
        retained_spans = zip([0, *ends[lo:hi]], [*starts[lo:hi], len(words)])
        n_words.append(len(words))
        cleaned_texts.append(
            b" ".join(
                b" ".join(words[start:end])
                for start, end in retained_spans
                if start < end
            )
        )
    removed_spans = list_column(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )
    return (
        batch["doc_id"],
        n_words,
        reduce_segments(np.add, lengths, offsets),
        removed_spans,
        cleaned_texts,
    )
