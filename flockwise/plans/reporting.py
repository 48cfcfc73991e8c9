"""Cluster reports: profiles, representative flights, outliers, distribution by airport and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flockwise.flights import FEATURES, WIDTH
from flockwise.functions.vectors import pack, unpack
from flockwise.operators import reports
from flockwise.operators.assign import assign
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import centers_table, load_centers
from flockwise.operators.lloyd import SINGLE_FIT, fit_many, fit_one
from flockwise.operators.scaling import fit_stats, invert_min_max, scaled_vector_expr
from flockwise.plans import inputs
from flockwise.session import cached, materialize, small_splits, ensure_parallelism


def _assign_points(spark: SparkSession, folder: str) -> DataFrame:
    return assign(inputs.points(spark, folder), inputs.start_centers(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each cluster in raw units (minutes, miles and clock times) so it is easy to interpret and name."""
    flights = inputs.valid_flights(spark, folder)
    points = ensure_parallelism(flights).withColumn(
        "features", F.expr(scaled_vector_expr(fit_stats(flights, FEATURES)))
    )
    return reports.profile_clusters(
        assign(points, inputs.start_centers(spark, folder)), FEATURES
    )


def airport_cluster_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of flights across clusters for each origin airport."""
    return reports.cluster_mix(_assign_points(spark, folder), "origin")


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights at or above their cluster's 99th percentile of distance to the center."""
    return reports.find_outliers(_assign_points(spark, folder), pct=99).select(
        "point_id", "cluster_id", "dist", "radius"
    )


def cluster_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five flights in each cluster that are nearest to its center."""
    nearest = reports.find_representatives(_assign_points(spark, folder), count=5)
    return nearest.select("cluster_id", "place", "point_id", "origin", "dist")


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of distance to the center for each cluster."""
    return reports.distance_quantiles(_assign_points(spark, folder), [50, 90, 99])


def feature_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature importance as the fraction of each feature's variance explained by the clusters."""
    labeled = _assign_points(spark, folder).selectExpr(
        "cluster_id", *unpack("features", FEATURES)
    )
    return reports.explained_variance(labeled, FEATURES)


def monthly_cluster_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report each cluster's share of scheduled flights and mean distance to the center by month."""
    centers = inputs.start_centers(spark, folder)
    return reports.monthly_drift(
        assign(inputs.points(spark, folder), centers),
        "scheduled_at",
        centers.ids.tolist(),
    )


def refit_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Report how each cluster's points would be reassigned if the current centers were refitted."""
    points = inputs.points(spark, folder)
    current_centers = inputs.start_centers(spark, folder)
    with cached_blocks(points, WIDTH) as blocks:
        refitted_centers = fit_one(blocks, current_centers).centers
    return reports.cluster_migration(points, current_centers, refitted_centers)


def scaler_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare scalers by counting the flights in each pair of min-max and z-score clusters.

    Both fits use the same initial centers in raw units and run as two cohorts in shared passes. A constant
    feature scales to the same value in points and initial centers, so it does not affect distances.
    """
    centers_df = centers_table(spark, inputs.start_centers(spark, folder))
    methods = ("minmax", "zscore")
    with small_splits(spark), cached(
        ensure_parallelism(inputs.valid_flights(spark, folder))
    ) as flights:
        stats = fit_stats(flights, FEATURES)
        raw_centers = centers_df.selectExpr(
            "cluster_id", *invert_min_max("center", stats)
        )
        scaled_exprs = [scaled_vector_expr(stats, method) for method in methods]
        initial_centers = dict(
            enumerate(
                load_centers(raw_centers.withColumn("center", F.expr(expr)), WIDTH)
                for expr in scaled_exprs
            )
        )
        points = flights.selectExpr(
            f"posexplode({pack(scaled_exprs)}) AS (cohort, features)"
        )
        with cached_blocks(points, WIDTH, cohort="cohort") as blocks:
            fits = fit_many(
                blocks,
                initial_centers,
                SINGLE_FIT,
                cohorts={cohort: cohort for cohort in initial_centers},
            )
        labeled = flights
        for cohort, method in enumerate(methods):
            labeled = assign(
                labeled.withColumn("features", F.expr(scaled_exprs[cohort])),
                fits[cohort].previous,
                f"{method}_",
            )
        pair_counts = labeled.groupBy(
            *[f"{method}_cluster_id" for method in methods]
        ).agg(count("*").alias("n"))
        return materialize(pair_counts, "pairs of clusters")
