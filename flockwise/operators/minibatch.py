"""Mini-batch k-means (Sculley): a nearly converged model with fewer distance computations than one full pass."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence

from flockwise.functions.columns import uniform
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.totals import cluster_totals, coordinates


def fit_minibatch(
    points: DataFrame,
    start: Centers,
    total_points: int,
    *,
    updates: int = 40,
    batch_fraction: float = 0.01,
    min_batch_size: int = 1_000,
    seed: int = DEFAULT_SEED,
) -> Centers:
    """Refine all initial centers with a series of updates, each on a new random batch.

    Each center is a weighted mean of the batch points assigned to it. Early updates decay previous weights heavily,
    so centers move as fast as in a full fit; later updates retain them, so sampling noise averages out.
    """
    fraction = min(1.0, max(batch_fraction, min_batch_size / max(1, total_points)))
    centers, weights = start, np.zeros(len(start))
    with cached_blocks(
        assign_batches(points, updates, fraction, seed), start.width, cohort="batch"
    ) as blocks:
        for batch_id in range(updates):
            totals = cluster_totals(blocks.only([batch_id]), {0: centers}, coordinates)[
                0
            ]
            decayed_weights = weights * (batch_id / updates) ** 2
            weights = decayed_weights + totals[:, 0]
            centers = centers.moved_to_means(
                weights, decayed_weights[:, None] * centers.vectors + totals[:, 1:]
            )
    return centers


def assign_batches(
    points: DataFrame, num_batches: int, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``batch`` column, where each batch is a random ``fraction`` of the points.

    All batches are assigned in one scan. Batches within an epoch are disjoint, and each epoch resamples the points.
    """
    batches_per_epoch = int(1 / fraction)
    epochs_df = points.withColumn(
        "deal",
        explode(sequence(lit(0), lit(math.ceil(num_batches / batches_per_epoch) - 1))),
    )
    offset = floor(expr(uniform(seed, "deal", "point_id")) / fraction)
    batches_df = epochs_df.filter(offset < batches_per_epoch).withColumn(
        "batch", col("deal") * batches_per_epoch + offset
    )
    return batches_df.filter(col("batch") < num_batches).drop("deal")
