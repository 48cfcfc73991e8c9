"""Distances, cluster assignments and a single Lloyd iteration for the provided centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, row_number

from flockwise.flights import FEATURES, WIDTH
from flockwise.functions.numbers import snap_to_zero
from flockwise.operators import assign
from flockwise.operators.blocks import scan_blocks
from flockwise.operators.centers import Centers, configs_table
from flockwise.operators.costs import config_costs, last_assignment_costs
from flockwise.operators.features import all_finite, assemble
from flockwise.operators.lloyd import ONE_STEP, fit_many, fit_one, progress_table
from flockwise.operators.totals import cluster_totals_table, coordinates
from flockwise.operators.waves import label_by_table
from flockwise.plans import inputs
from flockwise.session import scratch_folder
from flockwise.sources.tables import read_table, write_table


def point_distances(
    spark: SparkSession, folder: str, *, dims: int | None = None
) -> DataFrame:
    """Compute the distance from every point to every center."""
    centers = inputs.start_centers(spark, folder).measured_over(dims)
    return assign.distances_to_all(inputs.points(spark, folder), centers).select(
        "point_id", "cluster_id", "dist"
    )


def subspace_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all point-to-center distances excluding the last feature, as the sweep job does."""
    return point_distances(spark, folder, dims=WIDTH - 1)


def assign_nearest(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Label each scaled row with its nearest center and write the result. Invalid rows get a null label."""
    store = store or scratch_folder(spark, "labeled-points")
    points = assemble(read_table(spark, folder, "flight_points"), FEATURES)
    labeled = label_by_table(points, read_table(spark, folder, "start_centers"), WIDTH)
    columns = ["point_id", "carrier", "origin", "cluster_id", "dist"]
    return write_table(labeled.select(*columns), store)


def subspace_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each point's cluster assignment with and without the last feature."""
    centers = inputs.start_centers(spark, folder)
    subspace_labels = assign.assign(
        inputs.points(spark, folder), centers.measured_over(WIDTH - 1)
    )
    return assign.assign(subspace_labels, centers, "full_").selectExpr(
        "point_id",
        "cluster_id",
        "dist",
        "full_cluster_id",
        "full_dist",
        "cluster_id != full_cluster_id AS changed",
    )


def assign_incomplete_points(spark: SparkSession, folder: str) -> DataFrame:
    """Assign rows with missing features, such as cancelled flights, using only their available features."""
    incomplete = assemble(
        read_table(spark, folder, "flight_points").filter(
            f"NOT {all_finite(FEATURES)}"
        ),
        FEATURES,
    )
    assignments = assign.assign_by_known_features(
        incomplete, inputs.start_centers(spark, folder)
    )
    return assignments.select("point_id", "n_known", "cluster_id", "dist")


def assign_per_config(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every point to a cluster for each sweep configuration."""

    def assign_batch(center_sets: dict[int, Centers]) -> DataFrame:
        assignments = assign.assign_per_config(
            inputs.points(spark, folder), center_sets, WIDTH
        )
        with_k = assignments.join(
            broadcast(configs_table(spark, center_sets)), "config_id"
        )
        return with_k.select("config_id", "point_id", "k", "cluster_id", "dist")

    return inputs.map_sweep_configs(spark, folder, assign_batch)


def assignment_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's margin: the distance to its second-nearest center minus the distance to its nearest."""
    margins = assign.assign_with_margin(
        inputs.points(spark, folder), inputs.start_centers(spark, folder)
    )
    return margins.select(
        "point_id", "cluster_id", "dist", "second_cluster_id", "second_dist", "margin"
    )


def cluster_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each non-empty cluster's size and feature sums, with a zero-based ``pos`` ordered by cluster ID."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)
    centers = inputs.start_centers(spark, folder)
    sums = cluster_totals_table(blocks, {0: centers}, coordinates, FEATURES).filter(
        "n > 0"
    )
    pos = row_number().over(Window.partitionBy("config_id").orderBy("cluster_id")) - 1
    return sums.select("cluster_id", pos.alias("pos"), "n", *FEATURES)


def cluster_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, sum and mean after one iteration, with one row per non-empty cluster and feature."""
    unpivoted = cluster_sums(spark, folder).unpivot(
        ["cluster_id", "pos", "n"], list(FEATURES), "feature", "sum_value"
    )
    return unpivoted.selectExpr(
        "cluster_id", "feature", "pos", "n", "sum_value", "sum_value / n AS mean_value"
    )


def order_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the centers after one iteration, numbered consecutively as in a text export."""
    mean_exprs = [f"{name} / n AS {name}" for name in FEATURES]
    return (
        cluster_sums(spark, folder)
        .selectExpr("pos", "cluster_id", *mean_exprs)
        .orderBy("pos")
    )


def join_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each point's cost after one iteration: the distance to its cluster's updated mean."""
    points = inputs.points(spark, folder)
    fit = fit_one(
        scan_blocks(points, WIDTH), inputs.start_centers(spark, folder), ONE_STEP
    )
    return assign.join_new_means(points, fit).select(
        "point_id", "cluster_id", "cluster_n", "dist"
    )


def clustering_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the total distance and sum of squared errors (SSE) after one iteration."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)
    costs = last_assignment_costs(
        blocks, {0: fit_one(blocks, inputs.start_centers(spark, folder), ONE_STEP)}
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "sum_dist", "sse")]
    return costs.agg(
        count_if(col("n") > 0).cast("int").alias("k_effective"), *sum_exprs
    )


def center_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sweep configuration's center shift, convergence status and cost after one iteration."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)

    def run_iteration(initial_centers: dict[int, Centers]) -> DataFrame:
        fits = fit_many(blocks, initial_centers, ONE_STEP)
        configs = configs_table(spark, initial_centers).join(
            progress_table(spark, fits, ONE_STEP), "config_id"
        )
        return config_costs(last_assignment_costs(blocks, fits), configs)

    return inputs.map_sweep_configs(spark, folder, run_iteration).selectExpr(
        "config_id",
        "k",
        "k_effective",
        f"{snap_to_zero('shift')} AS shift",
        "converged",
        "sum_dist",
        "sse",
    )
