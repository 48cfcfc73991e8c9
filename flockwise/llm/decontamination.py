"""Detect benchmark contamination in training documents using the positional index."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from flockwise.llm.positional_index import build_index, find_phrases, indexed_documents
from flockwise.llm.scratch import ScratchDir, stored


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **kwargs: float
) -> DataFrame:
    """Build a temporary index of ``docs`` and return its ``contamination_report``, forwarding ``kwargs``.

    Null text is treated as empty. Rows with a null id are dropped, and rows that share an id are deduplicated,
    keeping the maximum text. Other columns are ignored, and empty input produces an empty result.
    """
    with ScratchDir(docs.sparkSession, "positional-index") as scratch:
        return stored(
            contamination_report(
                build_index(docs, scratch.new_path()), benchmark, **kwargs
            ),
            "contamination",
        )


def contamination_report(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for every indexed document.

    A word is a hit if it falls within a match of any ``window_words`` consecutive words of a benchmark item
    (``item_id``, ``text``), or of the whole item if shorter. ``item_ids`` lists the matched items as sorted strings.
    A document is contaminated if it has any hits and they make up at least ``min_share`` of its words.

    Items without words match nothing, as does an empty benchmark. Items that share an id count as one, and a null id
    is reported as the empty string.
    """
    cutoff = Fraction(str(min_share))
    queries = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("query_id"), "text"
    )
    hits = (
        find_phrases(index, queries, slop, window_words)
        .groupBy("doc_id")
        .agg(
            _count_covered_words(sort_array(collect_set(struct("start", "end")))).alias(
                "n_hit"
            ),
            sort_array(collect_set("query_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        indexed_documents(index)
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            (
                (n_hit > 0)
                & (n_hit * cutoff.denominator >= col("n_words") * cutoff.numerator)
            ).alias("contaminated"),
        )
    )


def _count_covered_words(matches: Column) -> Column:
    """Return the size of the union of the match intervals, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), max_end.cast("long").alias("reach")
        )

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["end"])
        return make_state(
            acc["covered"] + max_end - greatest(acc["reach"], match["start"]), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match)["covered"]
