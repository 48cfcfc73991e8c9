"""Join prefiltering with a fixed-size Bloom filter, which avoids shuffling the text of most non-matching rows.

The filter is a table of 64-bit words, so its broadcast size is bounded regardless of the input. It has no false
negatives and is always followed by an exact join. Beyond a few tens of millions of keys, the false positive rate
rises and fewer rows are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

FILTER_WORDS = 1 << 21
# With this many keys, the false positive rate is about one third.
FILTER_CAPACITY = 22 * FILTER_WORDS


def mark_candidates(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``is_candidate``: true for all rows whose ``keys`` occur in ``lookup_df``, plus a few false positives."""
    key_hash = xxhash64(*keys)
    word_idx = pmod(shiftright(key_hash, 24), lit(FILTER_WORDS))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), _extract_six_bits(key_hash, i))
        for i in range(4)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup_df.groupBy(word_idx.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    joined = df.join(broadcast(bloom_filter), word_idx == col("filter_word"), "left")
    return joined.select(
        *df.columns,
        col("filter_bits").bitwiseAND(mask).eqNullSafe(mask).alias("is_candidate"),
    )


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, unchanged. Shuffles few other rows and reads ``ids`` twice."""
    return (
        _mark_candidate_docs(docs, ids)
        .filter("is_candidate")
        .join(ids.select("doc_id"), "doc_id", "semi")
        .select("row.*")
    )


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, unchanged. Shuffles few of them but reads ``docs`` twice.

    Falls back to a plain anti join when ``ids`` exceeds the filter capacity, as the second scan no longer pays off.
    """
    if ids.count() > FILTER_CAPACITY:
        return (
            _key_by_doc_id(docs)
            .join(ids.select("doc_id"), "doc_id", "anti")
            .select("row.*")
        )
    marked = _mark_candidate_docs(docs, ids)
    false_positives = marked.filter("is_candidate").join(
        ids.select("doc_id"), "doc_id", "anti"
    )
    return (
        marked.filter("NOT is_candidate").unionByName(false_positives).select("row.*")
    )


def _key_by_doc_id(df: DataFrame) -> DataFrame:
    return df.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )


def _mark_candidate_docs(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return mark_candidates(
        _key_by_doc_id(docs), _key_by_doc_id(ids).drop("row"), ["doc_id"]
    )


def _extract_six_bits(key_hash: Column, chunk_idx: int) -> Column:
    return shiftright(key_hash, 6 * chunk_idx).bitwiseAND(63).cast("int")
