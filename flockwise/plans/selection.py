"""Model selection: choosing the best restart and the number of clusters."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, try_divide

from flockwise.flights import WIDTH
from flockwise.operators import quality
from flockwise.operators.assign import assign_per_config
from flockwise.operators.blocks import PointBlocks, cached_blocks, scan_blocks
from flockwise.operators.centers import (
    MAX_MODEL_VALUES,
    Centers,
    center_sets_table,
    configs_table,
    load_center_sets,
)
from flockwise.operators.costs import (
    cluster_costs,
    config_costs,
    elbow_curve,
    flag_best_restarts,
)
from flockwise.operators.gap import gap_curve
from flockwise.operators.lloyd import final_centers, fit_many, fits_table
from flockwise.operators.pruning import fit_with_pruning, group_restarts_by_k
from flockwise.operators.sampled_silhouette import sampled_silhouettes
from flockwise.operators.sampling import DEFAULT_SEED, sample
from flockwise.plans import inputs
from flockwise.session import TooLargeError, local_table, materialize, scratch_folder
from flockwise.sources.tables import write_table


def _initial_config_costs(
    spark: SparkSession, folder: str, points: DataFrame
) -> DataFrame:
    """Return ``(config_id, k, n, sum_dist, sse)`` for each configuration's initial centers, evaluated on ``points``."""

    def compute_costs(center_sets: dict[int, Centers]) -> DataFrame:
        return config_costs(
            cluster_costs(scan_blocks(points, WIDTH), center_sets),
            configs_table(spark, center_sets),
        )

    return inputs.map_sweep_configs(spark, folder, compute_costs)


def cost_by_k(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each configuration's initial cost in a single scan and flag the best restart for each k."""
    return flag_best_restarts(
        _initial_config_costs(spark, folder, inputs.points(spark, folder))
    )


def approx_cost_by_k(
    spark: SparkSession,
    folder: str,
    *,
    fraction: float = 0.1,
    min_sample: int = 5_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the cost curve by extrapolating each configuration's cost on a sample to all points."""
    points = inputs.points(spark, folder)
    n_points = points.count()
    return _initial_config_costs(
        spark,
        folder,
        sample(points, max(fraction, min_sample / max(1, n_points)), seed),
    ).select(
        "config_id",
        "k",
        lit(n_points).cast("bigint").alias("n"),
        col("n").alias("n_sampled"),
        coalesce(try_divide("sum_dist", "n") * n_points, lit(0.0)).alias(
            "sum_dist_estimate"
        ),
    )


def _fit_sweep(
    spark: SparkSession, folder: str
) -> tuple[dict[int, Centers], DataFrame]:
    """Fit every configuration in the sweep and return the final centers and a cost row for each."""
    initial_centers = inputs.sweep_centers(spark, folder)
    with cached_blocks(inputs.points(spark, folder), WIDTH) as blocks:
        models = final_centers(fit_many(blocks, initial_centers))
        costs = config_costs(
            cluster_costs(blocks, models), configs_table(spark, initial_centers)
        )
        return models, materialize(costs, "configurations")


def elbow_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the sweep and return the cost curve over k, with the elbow flagged."""
    _, costs = _fit_sweep(spark, folder)
    return elbow_curve(costs)


def best_restart_labels(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Label every point using the best fitted restart for each k, and write both those models and the labels."""
    store = store or scratch_folder(spark, "best-restarts")
    models, costs = _fit_sweep(spark, folder)
    best_configs = materialize(
        flag_best_restarts(costs).filter("is_best").select("config_id", "k"),
        "configurations",
    )
    best_models = write_table(
        center_sets_table(spark, models).join(best_configs, "config_id"),
        f"{store}/models",
    )
    labels = assign_per_config(
        inputs.points(spark, folder), load_center_sets(best_models, WIDTH), WIDTH
    )
    labels_with_k = labels.join(broadcast(best_configs), "config_id")
    return write_table(
        labels_with_k.select("k", "point_id", "config_id", "cluster_id", "dist"),
        f"{store}/labels",
    )


def holdout_cost_by_k(
    spark: SparkSession, folder: str, *, first_held_out_day: int = 25
) -> DataFrame:
    """Fit each configuration, holding out the last days of every month, and report mean train and test distances."""
    initial_centers = inputs.sweep_centers(spark, folder)
    report = configs_table(spark, initial_centers)
    train = 0
    test = 1
    split_expr = f"if(day(loaded_at) >= {first_held_out_day:d}, {test}, {train})"
    with cached_blocks(
        inputs.points(spark, folder), WIDTH, cohort=split_expr
    ) as blocks:
        models = final_centers(fit_many(blocks.only([train]), initial_centers))
        for split_name, cohort in (("train", train), ("test", test)):
            split_blocks = blocks.only([cohort])
            report = config_costs(cluster_costs(split_blocks, models), report).select(
                *report.columns,
                lit(split_blocks.size).cast("bigint").alias(f"n_{split_name}"),
                try_divide("sum_dist", "n").alias(f"{split_name}_mean_dist"),
            )
        columns = [
            "config_id",
            "k",
            "n_train",
            "n_test",
            "train_mean_dist",
            "test_mean_dist",
        ]
        return materialize(report.select(*columns), "configurations")


def _evaluate_configs(
    spark: SparkSession,
    folder: str,
    rate: Callable[[PointBlocks, dict[int, Centers]], DataFrame],
) -> DataFrame:
    """Return each configuration's k, followed by the quality metrics that ``rate`` computes over all points."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)
    return inputs.map_sweep_configs(
        spark,
        folder,
        lambda centers: configs_table(spark, centers).join(
            rate(blocks, centers), "config_id"
        ),
    )


def silhouette_by_config(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each initial configuration's silhouette over all points. Unlike cost, it does not favor a large k."""
    return _evaluate_configs(spark, folder, quality.silhouettes)


def approx_silhouette(
    spark: SparkSession, folder: str, *, error: float = 0.03, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each cluster's silhouette using unsquared distances, to identify poorly separated clusters."""
    return sampled_silhouettes(
        inputs.points(spark, folder), inputs.start_centers(spark, folder), error, seed
    )


def separation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cluster compactness and separation metrics for each configuration."""
    return _evaluate_configs(spark, folder, quality.separation)


def restart_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the adjusted Rand index for every pair of restarts of each k. Agreement suggests that k fits the data."""
    initial_centers = inputs.sweep_centers(spark, folder)
    restarts_by_k = group_restarts_by_k(initial_centers)
    if (
        sum(
            math.comb(len(restarts), 2) * k * k for k, restarts in restarts_by_k.items()
        )
        > MAX_MODEL_VALUES
    ):
        raise TooLargeError(
            f"too many pairs of clusters between restarts: the limit is {MAX_MODEL_VALUES:,}"
        )
    pairs = [
        pair
        for restarts in restarts_by_k.values()
        for pair in combinations(restarts, 2)
    ]
    with cached_blocks(inputs.points(spark, folder), WIDTH) as blocks:
        center_sets = {
            config_id: fit.previous
            for config_id, fit in fit_many(blocks, initial_centers).items()
        }
        scores = materialize(
            quality.adjusted_rand_index(blocks, center_sets, pairs), "pairs of restarts"
        )
    configs = configs_table(spark, initial_centers).withColumnRenamed(
        "config_id", "config_a"
    )
    return scores.join(configs, "config_a").select("config_a", "config_b", "k", "ari")


def gap_statistic(
    spark: SparkSession, folder: str, *, max_k: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the gap statistic for each k against uniform reference data and flag the recommended k, if any."""
    return gap_curve(
        inputs.points(spark, folder), WIDTH, range(1, max_k + 1), seed=seed
    )


def pruned_sweep(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Find a near-best restart for each k, pruning others early, and write the models and a log of pruned restarts."""
    store = store or scratch_folder(spark, "pruned-sweep")
    initial_centers = inputs.sweep_centers(spark, folder)
    with cached_blocks(inputs.points(spark, folder), WIDTH) as blocks:
        result = fit_with_pruning(blocks, initial_centers)
    fits_table(spark, result.kept).write.parquet(f"{store}/models")
    local_table(
        spark, result.given_up_at.items(), "config_id bigint, round_no int"
    ).write.parquet(f"{store}/given_up")
    rows = [
        (
            k,
            len(restarts),
            config_id,
            result.kept[config_id].iterations,
            result.sum_dist[config_id],
        )
        for k, restarts in group_restarts_by_k(initial_centers).items()
        for config_id in restarts
        if config_id in result.kept
    ]
    return local_table(
        spark,
        rows,
        "k int, restarts int, config_id bigint, rounds int, sum_dist double",
    )
