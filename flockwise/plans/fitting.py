"""Fit k-means models: single fits, sweeps, per-airport models, and faster or more robust variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flockwise.flights import WIDTH
from flockwise.operators.assign import join_new_means
from flockwise.operators.bisecting import assign_leaves, fit_tree, tree_table
from flockwise.operators.blocks import PointBlocks, cached_blocks, scan_blocks
from flockwise.operators.centers import (
    Centers,
    centers_table,
    configs_table,
    load_centers,
)
from flockwise.operators.costs import cluster_costs, last_assignment_costs
from flockwise.operators.lloyd import SINGLE_FIT, fit_many, fit_one, fits_table
from flockwise.operators.minibatch import fit_minibatch
from flockwise.operators.per_group import fit_per_group
from flockwise.operators.refill import fit_from_scratch, fit_with_refill
from flockwise.operators.sampling import DEFAULT_SEED, sample
from flockwise.operators.seeding import label_means
from flockwise.plans import inputs
from flockwise.session import local_table, materialize, scratch_folder
from flockwise.sources.tables import write_table


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one model from the initial centers and return each non-empty cluster's center, size and cost."""
    with cached_blocks(inputs.points(spark, folder), WIDTH) as blocks:
        fit = fit_one(blocks, inputs.start_centers(spark, folder))
        costs = materialize(last_assignment_costs(blocks, {0: fit}), "clusters")
    clusters = fits_table(spark, {0: fit}).join(
        costs.select("cluster_id", "sum_dist", "sse"), "cluster_id"
    )
    converged_expr = f"{SINGLE_FIT.converged(fit)} AS converged"
    return clusters.selectExpr(
        "cluster_id",
        *inputs.CENTER_FEATURES,
        "n",
        "sum_dist",
        "sse",
        "rounds",
        converged_expr,
    )


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all sweep configurations in shared passes over the points and return their final centers."""
    with cached_blocks(inputs.points(spark, folder), WIDTH) as blocks:

        def fit_batch(center_sets: dict[int, Centers]) -> DataFrame:
            return fits_table(spark, fit_many(blocks, center_sets)).join(
                configs_table(spark, center_sets), "config_id"
            )

        clusters = inputs.map_sweep_configs(spark, folder, fit_batch)
    return clusters.selectExpr(
        "config_id", "cluster_id", "k", *inputs.CENTER_FEATURES, "n", "rounds"
    )


def kmeans_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate model for each origin airport from the same initial centers."""
    models = fit_per_group(
        inputs.points(spark, folder), "origin", inputs.start_centers(spark, folder)
    )
    return models.selectExpr(
        "origin", "cluster_id", *inputs.CENTER_FEATURES, "n", "rounds"
    )


def kmeans_refill_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model that reseeds empty clusters instead of dropping them, and report each cluster's reseed count."""
    with cached_blocks(
        inputs.points(spark, folder), WIDTH, id_column="point_id"
    ) as blocks:
        fit = fit_with_refill(blocks, inputs.start_centers(spark, folder))
    columns = (fit.centers.ids, fit.centers.vectors, fit.last.sizes, fit.refills)
    rows = (
        (*cluster, fit.last.iterations)
        for cluster in zip(*[column.tolist() for column in columns], strict=True)
    )
    clusters = local_table(
        spark,
        rows,
        "cluster_id bigint, center array<double>, n bigint, refills int, rounds int",
    )
    return clusters.selectExpr(
        "cluster_id", *inputs.CENTER_FEATURES, "n", "refills", "rounds"
    )


def kmeans_wide_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings using per-label means as initial centers, and return the assignments."""
    vectors = inputs.labeled_vectors(spark, folder)
    width = inputs.EMBEDDING_WIDTH
    with cached_blocks(vectors, width) as blocks:
        fit = fit_one(blocks, load_centers(label_means(vectors, "label"), width))
    assignments = join_new_means(vectors, fit)
    return assignments.select(
        "vec_id", "label", "cluster_id", "dist", lit(fit.iterations).alias("rounds")
    )


def _evaluate_centers(
    blocks: PointBlocks, centers: Centers, **counts: int
) -> DataFrame:
    """Return each center with its cluster size and SSE, appending ``counts`` as literal columns."""
    clusters = centers_table(blocks.spark, centers).join(
        cluster_costs(blocks, {0: centers}), "cluster_id"
    )
    count_exprs = [f"bigint({count}) AS {name}" for name, count in counts.items()]
    return clusters.selectExpr(
        "cluster_id", *inputs.CENTER_FEATURES, "n", "sse", *count_exprs
    )


def kmeans_auto_start(
    spark: SparkSession,
    folder: str,
    *,
    k: int = 25,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Fit and save a model with k non-empty clusters, using robust automatic initialization."""
    store = store or scratch_folder(spark, "model")
    with cached_blocks(
        inputs.points(spark, folder), WIDTH, id_column="point_id"
    ) as blocks:
        model = _evaluate_centers(
            blocks, fit_from_scratch(blocks, k, seed=seed), total_points=blocks.size
        )
        return write_table(model, store)


def bisecting_clusters(
    spark: SparkSession, folder: str, *, leaves: int = 25, store: str | None = None
) -> DataFrame:
    """Fit and save a bisecting k-means tree and return each point's path. Path prefixes give coarser clusters."""
    store = store or scratch_folder(spark, "cluster-tree")
    points = inputs.points(spark, folder)
    with cached_blocks(points, WIDTH) as blocks:
        tree = fit_tree(blocks, leaves)
    tree_table(spark, tree).write.parquet(store)
    return assign_leaves(points, tree).select("point_id", "path", "dist")


def sample_fit_full_assign(
    spark: SparkSession, folder: str, *, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a model on a random sample to reduce training time, then evaluate it on all points."""
    points = inputs.points(spark, folder)
    with cached_blocks(sample(points, fraction, seed), WIDTH) as sampled:
        fit = fit_one(sampled, inputs.start_centers(spark, folder))
    clusters = materialize(
        _evaluate_centers(
            scan_blocks(points, WIDTH), fit.centers, n_sampled=sampled.size
        ),
        "clusters",
    )
    return clusters.selectExpr("*", "sum(n) OVER () AS total_points")


def minibatch_kmeans(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refine the initial centers with mini-batch k-means, then evaluate them on all points."""
    points = inputs.points(spark, folder)
    total_points = points.count()
    centers = fit_minibatch(
        points, inputs.start_centers(spark, folder), total_points, seed=seed
    )
    return _evaluate_centers(
        scan_blocks(points, WIDTH), centers, total_points=total_points
    )
