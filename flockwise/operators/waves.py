"""Batched processing of center tables that are too large to send to the tasks at once.

A table within the size limit is processed as a single batch with no extra overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from flockwise.operators.assign import label_rows
from flockwise.operators.centers import (
    Centers,
    load_center_sets,
    load_centers,
    max_centers,
    filter_valid_centers,
)
from flockwise.session import TooLargeError, cut_lineage, checkpoint_and_union


def map_configs(
    centers_df: DataFrame, width: int, func: Callable[[dict[int, Centers]], DataFrame]
) -> DataFrame:
    """Apply ``func``, which must process each configuration independently, to all of them and union the results."""
    try:
        center_sets = load_center_sets(centers_df, width)
    except TooLargeError:
        return checkpoint_and_union(
            func(load_center_sets(batch_df, width))
            for batch_df in _split_into_batches(centers_df, "config_id", width)
        )
    return func(center_sets)


def label_by_table(df: DataFrame, centers_df: DataFrame, width: int) -> DataFrame:
    """Run ``label_rows`` for one model of any size, keeping each row's nearest center across batches."""
    try:
        return label_rows(df, load_centers(centers_df, width))
    except TooLargeError:
        labeled_df = df.selectExpr(
            "*", "bigint(NULL) AS cluster_id", "double(NULL) AS dist"
        )
    # Batches are ordered by cluster id, so ties resolve to the lowest id.
    nearest_exprs = [
        f"if(dist <= _new_dist, {name}, _new_{name}) AS {name}"
        for name in ("cluster_id", "dist")
    ]
    for batch_df in _split_into_batches(centers_df, "cluster_id", width):
        scored_df = label_rows(labeled_df, load_centers(batch_df, width), "_new_")
        labeled_df = cut_lineage(
            scored_df.selectExpr(
                "* EXCEPT (cluster_id, dist, _new_cluster_id, _new_dist)",
                *nearest_exprs,
            )
        )
    return labeled_df


def _split_into_batches(
    centers_df: DataFrame, key: str, width: int
) -> Iterator[DataFrame]:
    """Split the table into ranges of ``key`` that each hold as many centers as the size limit allows."""
    first_key, last_key, batch_size = None, None, 0
    for value, count in (
        filter_valid_centers(centers_df, width)
        .groupBy(key)
        .count()
        .orderBy(key)
        .toLocalIterator()
    ):
        if batch_size and batch_size + count > max_centers(width):
            yield centers_df.filter(f"{key} BETWEEN {first_key} AND {last_key}")
            batch_size = 0
        first_key = first_key if batch_size else value
        last_key = value
        batch_size = batch_size + count
    yield centers_df.filter(f"{key} BETWEEN {first_key} AND {last_key}")
