"""Token counting without token ids: BPE runs once per distinct pre-token, and piece counts are summed per document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, length, lit, log2

from flockwise.llm.arrays import parent_indices, reduce_segments, run_offsets
from flockwise.llm.corpus import (
    Columns,
    map_batches,
    map_slices,
    deduplicate_by_id,
    broadcast_by_value,
    slice_batches,
    select_texts,
)
from flockwise.llm.pretokens import BytePairTokenizer
from flockwise.llm.scratch import stored
from flockwise.session import collect_bounded

MAX_COMMON_PRETOKENS = 300_000
MAX_COMMON_BYTES = 48

_SLICE_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    max_common: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document's full text, without adding BOS or EOS tokens.

    The first pass builds a lookup table of piece counts for the distinct pre-tokens in the corpus. The second joins
    it to each document's pre-token frequencies. Up to ``max_common`` of the most frequent short pre-tokens are
    broadcast for a map-side join, so only the rest are shuffled.

    A special token's string counts as one token. Null or empty texts have zero tokens. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    docs = deduplicate_by_id(select_texts(docs))
    piece_lookup = stored(piece_counts(docs, tokenizer), "piece-counts")
    is_short = length("pretoken") <= MAX_COMMON_BYTES
    is_common = is_short & (
        col("tier") > _highest_rare_tier(piece_lookup.filter(is_short), max_common)
    )
    common_lookup = collect_bounded(
        piece_lookup.filter(is_common).drop("tier"), "common pre-tokens", max_common
    ).combine_chunks()
    broadcast_state = broadcast_by_value(docs.sparkSession, (tokenizer, common_lookup))

    partial_counts = map_batches(
        docs,
        lambda batches: (
            rows
            for batch in slice_batches(batches, _SLICE_BYTES)
            for rows in _token_count_rows(batch, *broadcast_state.value)
        ),
        "doc_id bigint, n_bytes bigint, pretoken binary, frequency bigint",
    )
    # Subtotal rows have a null pre-token. Salt the join key with doc_id so they do not all land in one partition.
    pretoken_length = length("pretoken").cast("long")
    partial_counts = partial_counts.withColumn(
        "salt", coalesce(pretoken_length, "doc_id")
    )
    rare_lookup = piece_lookup.filter(~is_common).withColumn("salt", pretoken_length)
    return (
        partial_counts.join(rare_lookup, ["pretoken", "salt"], "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.sum(col("frequency") * coalesce("n_pieces", lit(1))).alias("n_tokens"),
        )
    )


def piece_counts(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return each distinct ``pretoken`` with its BPE piece count (``n_pieces``) and log-frequency bucket (``tier``)."""
    broadcast_tokenizer = broadcast_by_value(docs.sparkSession, tokenizer)

    def count_pretokens(batch: pa.RecordBatch) -> Columns:
        pretokens, pretoken_ids, _ = broadcast_tokenizer.value.split(batch["text"])
        return pretokens, np.bincount(pretoken_ids, minlength=len(pretokens))

    def count_bpe_pieces(batch: pa.RecordBatch) -> Columns:
        return (
            batch["pretoken"],
            list(
                map(broadcast_tokenizer.value.count_pieces, batch["pretoken"].tolist())
            ),
            batch["tier"],
        )

    partial_counts = map_slices(
        select_texts(docs).select("text"),
        count_pretokens,
        "pretoken binary, frequency bigint",
        _SLICE_BYTES,
    )
    pretoken_tiers = partial_counts.groupBy("pretoken").agg(
        floor(4 * log2(F.sum("frequency"))).alias("tier")
    )
    return map_batches(
        pretoken_tiers,
        lambda batches: map(count_bpe_pieces, batches),
        "pretoken binary, n_pieces bigint, tier bigint",
    )


def _highest_rare_tier(piece_lookup: DataFrame, max_common: int) -> int:
    """Return the lowest tier with at most ``max_common`` pre-tokens above it, or -1 if all pre-tokens fit."""
    tier_counts = collect_bounded(
        piece_lookup.groupBy("tier").count(), "frequency tiers"
    ).sort_by([("tier", "descending")])
    return int(
        tier_counts["tier"]
        .to_numpy()[np.cumsum(tier_counts["count"].to_numpy()) > max_common]
        .max(initial=-1)
    )


def _token_count_rows(
    batch: pa.RecordBatch, tokenizer: BytePairTokenizer, common_lookup: pa.Table
) -> Iterator[Columns]:
    """Yield, per document, one token subtotal row for its common pre-tokens and one frequency row per rare pre-token."""
    pretokens, pretoken_ids, offsets = tokenizer.split(batch["text"])
    packed_keys = np.sort(parent_indices(np.diff(offsets)) << 32 | pretoken_ids)
    runs = run_offsets(packed_keys)
    rows = packed_keys[runs[:-1]] >> 32
    pretoken_ids = packed_keys[runs[:-1]] & 0xFFFFFFFF
    frequencies = np.diff(runs)

    n_pieces = common_lookup["n_pieces"].take(
        pc.index_in(pretokens, common_lookup["pretoken"].cast(pretokens.type))
    )
    n_pieces = n_pieces.fill_null(0).to_numpy()[pretoken_ids]
    subtotals = reduce_segments(
        np.add, frequencies * n_pieces, np.searchsorted(runs, offsets)
    )
    yield batch["doc_id"], pc.binary_length(batch["text"]), pa.nulls(
        batch.num_rows
    ), subtotals

    rare_indices = np.flatnonzero(n_pieces == 0)
    yield batch["doc_id"].take(rows[rare_indices]), np.zeros_like(
        rare_indices
    ), pretokens.take(pretoken_ids[rare_indices]), frequencies[rare_indices]
