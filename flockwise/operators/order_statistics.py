"""Exact medians and percentiles for groups of any size, without sorting a group or collecting it on one node."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    try_divide,
    when,
)

from flockwise.session import (
    MAX_COLLECTED_ROWS,
    TooLargeError,
    collect_bounded,
    local_table,
)

_BUCKETS = 8192


class RankSearch(NamedTuple):
    """Search state for a group's ``rank``-th smallest value (one-based), known to lie in ``[low, high]``.

    ``below`` counts the group's values less than ``low``, and ``inside`` counts those in the range.
    """

    group: int
    rank: int
    low: float
    high: float
    inside: int
    below: int = 0


def order_statistics(
    values_df: DataFrame, searches: Iterable[RankSearch]
) -> dict[tuple[int, int], float]:
    """Return the value at each requested ``(group, rank)`` of a ``(group, value)`` DataFrame, which should be cached.

    Each pass builds an equal-width histogram of every unresolved range and narrows the range to the bucket that
    contains the rank; a range with few values gets one bucket per value. Only per-bucket aggregates are shuffled,
    and a few passes are enough for a trillion values.
    """
    searches = list(set(searches))
    if len(searches) > MAX_COLLECTED_ROWS:
        raise TooLargeError(
            f"too many ranks to search at once: the limit is {MAX_COLLECTED_ROWS:,}"
        )
    results = {}
    while searches:
        results |= {
            (search.group, search.rank): search.low
            for search in searches
            if search.low == search.high
        }
        unresolved = [search for search in searches if search.low != search.high]
        searches = _narrow_ranges(values_df, unresolved) if unresolved else []
    return results


def _narrow_ranges(
    values_df: DataFrame, searches: list[RankSearch]
) -> list[RankSearch]:
    schema = "group bigint, rank bigint, low double, high double, inside bigint, below bigint"
    searches_df = local_table(values_df.sparkSession, searches, schema)
    # Deduplicate ranges so that ranks in the same range, such as a median's two middle ranks, share a histogram.
    distinct_ranges = {search._replace(rank=0) for search in searches}
    ranges_df = local_table(values_df.sparkSession, distinct_ranges, schema)
    value = col("value")
    low = col("low")
    high = col("high")
    # Halve before subtracting so the range width cannot overflow. The maximum always gets its own bucket.
    fraction = coalesce(try_divide(value / 2 - low / 2, high / 2 - low / 2), lit(0.0))
    bucket = (
        when(col("inside") <= _BUCKETS, value)
        .when(value == high, _BUCKETS + 1.0)
        .otherwise(floor(fraction * _BUCKETS))
    )
    histogram_df = (
        values_df.join(broadcast(ranges_df), "group")
        .filter(value.between(low, high))
        .groupBy("group", "below", bucket.alias("bucket"))
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("inside"),
        )
    )
    cumulative_count = col("below") + F.sum("inside").over(
        Window.partitionBy("group", "below").orderBy("bucket")
    )
    narrowed_df = (
        histogram_df.withColumn("before", cumulative_count - col("inside"))
        .join(
            broadcast(searches_df.select("group", "below", "rank")), ["group", "below"]
        )
        .filter("rank - before BETWEEN 1 AND inside")
        .selectExpr("group", "rank", "low", "high", "inside", "before AS below")
    )
    return [
        RankSearch(**row)
        for row in collect_bounded(narrowed_df, "ranges", len(searches)).to_pylist()
    ]
