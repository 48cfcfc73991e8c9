"""Exact deduplication by most-significant-digit radix partitioning. Compares bytes rather than hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    min_by,
    replace,
    struct,
    substr,
    substring,
    when,
)

from flockwise.llm.corpus import deduplicate_by_id, select_texts
from flockwise.llm.membership import mark_candidates
from flockwise.llm.scratch import ScratchDir, stored

# Most texts differ early, and those that do not are usually duplicates, so the digit width grows quickly per level.
DIGIT_GROWTH = 32
MAX_DIGIT_BYTES = 1 << 22


def without_white_space(text: Column) -> Column:
    """Remove all spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns from the text."""
    return reduce(lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", text)


def group_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    first_digit_bytes: int = 128,
) -> DataFrame:
    """Group exact duplicates and return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Documents with identical normalized text form a group. Each group keeps the document with the most code points
    in its original text, breaking ties by smallest id.

    Documents are first grouped by length. Each level splits the unresolved groups on the next bytes of their texts.
    A group is resolved once it has a single member or no bytes remain, and only the remaining bytes of unresolved
    groups are passed to the next level. Group sizes are pre-aggregated before the shuffle, and very large groups
    are split across tasks as a skew join.

    Null text is treated as empty, and long texts are compared in full. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    members = deduplicate_by_id(select_texts(docs)).select(
        "doc_id",
        length("text").alias("n_chars"),
        normalize(col("text")).cast("binary").alias("unread"),
    )
    members = members.withColumn("group", length("unread").cast("long"))
    with ScratchDir(docs.sparkSession, "radix-levels") as scratch:
        groups = stored(
            reduce(
                DataFrame.union,
                _resolve_groups_by_level(members, first_digit_bytes, scratch),
            ),
            "exact-copies",
        )
    return groups.withColumn("kept", col("doc_id") == col("keep_id"))


def _resolve_groups_by_level(
    members: DataFrame, digit_bytes: int, scratch: ScratchDir
) -> Iterator[DataFrame]:
    is_unresolved = col("unread").isNotNull()
    while True:
        members, n_unresolved = scratch.store_measuring(
            _split_groups(members, digit_bytes, scratch), count_if(is_unresolved)
        )
        yield members.filter(~is_unresolved).select(
            "doc_id", col("group").alias("keep_id"), "group_size"
        )
        if not n_unresolved:
            return
        members = members.filter(is_unresolved)
        digit_bytes = min(digit_bytes * DIGIT_GROWTH, MAX_DIGIT_BYTES)


def _split_groups(
    members: DataFrame, digit_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Split groups on the next digit. New groups are keyed by the id to keep; ``unread`` is null once resolved."""
    members = members.withColumn("digit", substring("unread", 1, digit_bytes))
    keep_id = min_by("doc_id", struct(-col("n_chars"), "doc_id"))
    buckets = members.groupBy("group", "digit").agg(
        count("*").alias("n_members"), keep_id.alias("stays")
    )
    shared_buckets = scratch.store(buckets.filter("n_members > 1"))
    # Documents in singleton buckets need no further comparison, so drop their remaining bytes before the shuffle.
    members = mark_candidates(members, shared_buckets, ["group", "digit"])
    members = members.withColumn("unread", when(col("is_candidate"), col("unread")))
    is_unresolved = col("n_members").isNotNull() & (length("unread") > digit_bytes)
    return members.join(shared_buckets, ["group", "digit"], "left").select(
        "doc_id",
        "n_chars",
        when(is_unresolved, substr("unread", lit(digit_bytes + 1))).alias("unread"),
        coalesce("stays", "doc_id").alias("group"),
        coalesce("n_members", lit(1)).alias("group_size"),
    )
