"""Fit a separate k-means model per grouping key, scaling to both a few large groups and many small ones."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from flockwise.functions.geometry import as_lists, as_matrix
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import Centers, max_centers
from flockwise.operators.lloyd import SWEEP, Fit, StopRule, fit_many
from flockwise.operators.totals import block_totals, coordinates
from flockwise.session import cut_lineage, local_table, checkpoint_and_union

# Maximum number of feature values in a group fitted within a single task (8 MB).
MAX_GROUP_VALUES = 1_000_000

_MAX_BROADCAST_KEYS = 100_000


def fit_per_group(
    points: DataFrame,
    key: str,
    start: Centers,
    rule: StopRule = SWEEP,
    *,
    max_group_points: int | None = None,
) -> DataFrame:
    """Fit each group from the same initial centers and return ``(<key>, cluster_id, center, n, rounds)``.

    Group sizes are computed first. A group with at most ``max_group_points`` points is shuffled to a single task and
    fitted there. Larger groups stay distributed and are fitted together in shared passes. Null keys form their own
    group.
    """
    size_limit = max_group_points or MAX_GROUP_VALUES // start.width
    keyed_df = points.select(col(key).alias("key"), "features")
    key_type = keyed_df.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, cluster_id bigint, center array<double>, n bigint, rounds int"
    )

    large_keys_df = cut_lineage(
        keyed_df.groupBy(col("key").alias("large_key"))
        .count()
        .filter(col("count") > size_limit)
    )
    num_large_groups = large_keys_df.count()
    if not num_large_groups:
        return _fit_small_groups(keyed_df, start, rule, schema).withColumnRenamed(
            "key", key
        )

    lookup_df = (
        broadcast(large_keys_df)
        if num_large_groups <= _MAX_BROADCAST_KEYS
        else large_keys_df
    )
    small_groups_df = keyed_df.join(
        lookup_df, col("key").eqNullSafe(col("large_key")), "left_anti"
    )
    key_batches = batched(
        (row.large_key for row in large_keys_df.toLocalIterator()),
        max_centers(start.width) // max(1, len(start)),
    )
    large_models_df = checkpoint_and_union(
        _fit_large_groups(keyed_df, keys, start, rule, schema) for keys in key_batches
    )
    return (
        _fit_small_groups(small_groups_df, start, rule, schema)
        .union(large_models_df)
        .withColumnRenamed("key", key)
    )


def _fit_small_groups(
    keyed_df: DataFrame, start: Centers, rule: StopRule, schema: str
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        points = as_matrix(group["features"], start.width)
        fit = Fit.start(start)
        while not rule.finished(fit):
            fit = fit.advanced(block_totals(points, 0, fit.centers, [coordinates]))
        num_clusters = len(fit.centers)
        return pa.table(
            {
                "key": pa.repeat(group["key"][0], num_clusters),
                "cluster_id": fit.centers.ids,
                "center": as_lists(
                    fit.centers.vectors.ravel(), num_clusters, start.width
                ),
                "n": fit.sizes[fit.sizes > 0],
                "rounds": pa.repeat(
                    pa.scalar(fit.iterations, pa.int32()), num_clusters
                ),
            }
        )

    return keyed_df.groupBy("key").applyInArrow(fit_group, schema)


def _fit_large_groups(
    keyed_df: DataFrame, keys: Sequence, start: Centers, rule: StopRule, schema: str
) -> DataFrame:
    """Fit one batch of large groups, whose combined centers must stay within the limit for sending to tasks."""
    spark = keyed_df.sparkSession
    key_type = keyed_df.schema["key"].dataType.simpleString()
    cohort_lookup_df = local_table(
        spark, enumerate(keys), f"cohort bigint, large_key {key_type}"
    )
    cohort_points_df = keyed_df.join(
        broadcast(cohort_lookup_df), col("key").eqNullSafe(col("large_key"))
    )
    cohorts = {cohort: cohort for cohort in range(len(keys))}
    with cached_blocks(cohort_points_df, start.width, cohort="cohort") as blocks:
        fits = fit_many(blocks, dict.fromkeys(cohorts, start), rule, cohorts=cohorts)
    rows = (
        (keys[cohort], *cluster, fit.iterations)
        for cohort, fit in fits.items()
        for cluster in fit.clusters()
    )
    return local_table(spark, rows, schema)
