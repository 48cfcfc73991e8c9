"""Gap statistic (Tibshirani, Walther and Hastie) for choosing k by comparing the data with uniform noise."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, when

from flockwise.functions.columns import double, uniform
from flockwise.functions.draws import uniform_matrix
from flockwise.functions.numbers import ZERO_TOLERANCE
from flockwise.functions.vectors import pack
from flockwise.operators.blocks import Block, PointBlocks, cached_blocks
from flockwise.operators.centers import Centers, load_center_sets, max_centers
from flockwise.operators.lloyd import Fit, StopRule, fit_many
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.seeding import draw_seeds, k_grid
from flockwise.session import TooLargeError, local_table, materialize

# On uniform noise, centers keep moving long after the cost has converged, so stop on relative cost improvement.
COST_SETTLED = StopRule(tolerance=0.0, max_iterations=100, min_gain=0.0002)

# Minimum relative cost reduction for a model to count as the new best.
_CLEAR_GAIN = 0.005

_DATA = 0
_NOISE_VALUES_PER_TASK = 4_000_000
_NOISE_POINTS_PER_BLOCK = 7_040

# A task holds only one noise block at a time, so tasks are sized by compute rather than memory.
_MIN_NOISE_POINTS_PER_TASK = 10_000
_MAX_NOISE_POINTS_PER_TASK = 5_000_000


def gap_curve(
    points: DataFrame,
    width: int,
    ks: Sequence[int],
    *,
    noise_sets: int = 5,
    restarts: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the gap statistic for each k in ``ks`` that does not exceed the number of points.

    Returns ``(k, log_sse, noise_log_sse, gap, std_error, levels_off, is_chosen)``.

    Each noise dataset has as many points as the input, sampled uniformly from its bounding box. For every k, each
    dataset gets ``restarts`` fits initialized from its own randomly sampled points. All fits share the same passes.

    ``levels_off`` is true where the next gap exceeds the current one by at most one standard error. The smallest
    such k is chosen. If none qualifies, no k is chosen and a wider range is worth trying.
    """
    spark = points.sparkSession
    bound_exprs = [
        pack(f"{agg_func}(features[{dim}])" for dim in range(width))
        for agg_func in ("min", "max")
    ]
    num_points, lows, highs = points.selectExpr("count(*)", *bound_exprs).first()
    ks = sorted({k for k in ks if k <= num_points})

    noise_dfs = [
        _generate_noise(spark, lows, highs, num_points, seed, number)
        for number in range(noise_sets)
    ]
    datasets = dict(
        enumerate([points.select("point_id", "features"), *noise_dfs], start=_DATA)
    )
    runs = [
        (cohort, len(centers), centers)
        for cohort, df in datasets.items()
        for centers in load_center_sets(
            draw_seeds(df, k_grid(spark, ks, restarts), num_points, seed), width
        ).values()
    ]
    if sum(k for _, k, _ in runs) > max_centers(width):
        raise TooLargeError(
            f"too many centers in all fits together: the limit is {max_centers(width):,}"
        )

    with cached_blocks(points, width) as data:
        blocks = _with_noise(data, lows, highs, seed, noise_sets)
        min_sse = _min_costs(
            blocks, runs, np.random.default_rng(seed).normal(size=width)
        )
    costs = (
        (k, cohort, math.log(max(sse, num_points * ZERO_TOLERANCE**2)))
        for (cohort, k), sse in min_sse.items()
    )
    return materialize(
        _compute_gap_statistic(
            local_table(spark, costs, "k int, cohort int, cost double")
        ),
        "values of k",
    )


def _min_costs(
    blocks: PointBlocks, runs: list[tuple[int, int, Centers]], direction: np.ndarray
) -> dict[tuple[int, int], float]:
    """Return the minimum SSE per ``(cohort, k)`` for runs given as ``(cohort, k, initial centers)``.

    If all restarts for one k reach poor local optima, the gap appears to level off too early. To guard against this,
    each new best model warm-starts a run for k + 1, with its largest cluster split along ``direction``.
    """
    min_sse = {(cohort, k): math.inf for cohort, k, _ in runs}
    while runs:
        cohorts, ks, starts = (
            dict(enumerate(column)) for column in zip(*runs, strict=True)
        )
        improved = {}
        for run_id, fit in fit_many(
            blocks, starts, COST_SETTLED, cohorts=cohorts
        ).items():
            key = (cohorts[run_id], ks[run_id])
            sse = max(fit.sse - fit.gain, 0.0)
            if sse < (1 - _CLEAR_GAIN) * min_sse[key]:
                improved[key] = fit
            min_sse[key] = min(min_sse[key], sse)
        warm_starts = (
            (cohort, k + 1, fit)
            for (cohort, k), fit in improved.items()
            if (cohort, k + 1) in min_sse
        )
        runs = [
            (cohort, k, _split_largest(fit, direction))
            for cohort, k, fit in warm_starts
        ]
    return min_sse


def _split_largest(fit: Fit, direction: np.ndarray) -> Centers:
    vectors = fit.centers.vectors
    radius = math.sqrt(fit.sse / fit.sizes.sum())
    largest_center = vectors[fit.sizes[fit.sizes > 0].argmax()]
    return Centers.numbered(
        np.vstack([vectors, largest_center + radius / 100 * direction])
    )


def _generate_noise(
    spark: SparkSession,
    lows: list[float],
    highs: list[float],
    size: int,
    seed: int,
    number: int,
) -> DataFrame:
    """Generate one noise dataset of ``size`` uniformly distributed points."""
    features = pack(
        f"{low} + ({high} - {low}) * {uniform(seed, number, dim, 'id')}"
        for dim, (low, high) in enumerate(
            zip(map(double, lows), map(double, highs), strict=True)
        )
    )
    ids_df = spark.range(
        size, numPartitions=1 + size * len(lows) // _NOISE_VALUES_PER_TASK
    )
    return ids_df.selectExpr("id AS point_id", f"{features} AS features")


def _with_noise(
    data: PointBlocks, lows: list[float], highs: list[float], seed: int, noise_sets: int
) -> PointBlocks:
    """Add each ``_generate_noise`` dataset as an extra cohort, regenerated on every pass rather than stored."""
    size = data.size
    decode_data = data.decode
    cores = data.spark.sparkContext.defaultParallelism
    tasks_per_core = 1 + size * noise_sets // (cores * _MAX_NOISE_POINTS_PER_TASK)
    num_tasks = min(
        tasks_per_core * cores, 1 + size * noise_sets // _MIN_NOISE_POINTS_PER_TASK
    )
    # Spread each dataset across all tasks to keep the load balanced when only one dataset has unfinished fits.
    ranges_df = data.spark.range(
        noise_sets * math.ceil(size / _NOISE_POINTS_PER_BLOCK), numPartitions=num_tasks
    ).selectExpr(
        f"{_DATA + 1} + id % {noise_sets} AS cohort",
        f"id div {noise_sets} * {_NOISE_POINTS_PER_BLOCK} AS first_id",
    )

    def decode(batch: pa.RecordBatch, width: int) -> Iterator[Block]:
        yield from decode_data(batch.filter(batch["first_id"].is_null()), width)
        for cohort, first_id in zip(
            *batch.select(["cohort", "first_id"]).drop_null().to_pydict().values(),
            strict=True,
        ):
            ids = np.arange(first_id, min(first_id + _NOISE_POINTS_PER_BLOCK, size))
            points = uniform_matrix(
                [(seed, cohort - _DATA - 1, dim) for dim in range(width)], ids
            )
            points *= np.subtract(highs, lows)
            points += lows
            yield Block(cohort, ids[:0], points)

    if (
        size
        and noise_sets
        and not all(
            math.isfinite(high - low) for low, high in zip(lows, highs, strict=True)
        )
    ):
        raise ValueError("the range of every feature must be finite")
    cohort_sizes = dict.fromkeys(range(_DATA, _DATA + 1 + noise_sets), size)
    combined_df = ranges_df.unionByName(data.frame, allowMissingColumns=True)
    return PointBlocks(
        combined_df, data.width, decode, cohort_sizes, num_tasks + data.partitions
    )


def _compute_gap_statistic(costs_df: DataFrame) -> DataFrame:
    """Build the gap curve from each cohort's minimum log SSE. The unpartitioned windows see only one row per k."""
    curve_df = (
        costs_df.withColumn("is_noise", col("cohort") != _DATA)
        .groupBy("k")
        .agg(
            expr("min(cost) FILTER (WHERE NOT is_noise) AS log_sse"),
            expr("avg(cost) FILTER (WHERE is_noise) AS noise_log_sse"),
            expr(
                "stddev_pop(cost) FILTER (WHERE is_noise) * sqrt(1 + 1 / count_if(is_noise)) AS std_error"
            ),
        )
    )
    k_window, gap = Window.orderBy("k"), col("gap")
    unbounded_window = k_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    levels_off = coalesce(
        gap >= lead(gap - col("std_error")).over(k_window), lit(False)
    )
    chosen_k = F.min(when(col("levels_off"), col("k"))).over(unbounded_window)
    return (
        curve_df.selectExpr(
            "k",
            "log_sse",
            "noise_log_sse",
            "noise_log_sse - log_sse AS gap",
            "std_error",
        )
        .withColumn("levels_off", levels_off)
        .withColumn("is_chosen", col("k").eqNullSafe(chosen_k))
    )
