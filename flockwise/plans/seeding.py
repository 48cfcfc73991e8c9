"""Point sampling and initialization of cluster centers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.flights import WIDTH
from flockwise.operators import seeding
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.sampling import DEFAULT_SEED, samples
from flockwise.operators.spread_seeding import farthest_first
from flockwise.plans import inputs
from flockwise.session import local_table, scratch_folder
from flockwise.sources.model_text import rejected_lines
from flockwise.sources.tables import read_table, write_table


def bernoulli_sample(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw reproducible 50% and 10% random samples of the scaled rows."""
    return samples(read_table(spark, folder, "flight_points"), [50, 10], seed).select(
        "pct", "point_id", "origin"
    )


def seed_centers(
    spark: SparkSession, folder: str, *, k: int = 25, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample k points uniformly as the initial centers for a single fit."""
    points = inputs.points(spark, folder)
    seeds = seeding.draw_seeds(points, seeding.k_grid(spark, [k]), points.count(), seed)
    return seeds.selectExpr("cluster_id", "point_id", *inputs.CENTER_FEATURES)


def k_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the configurations in ``k_lines`` that are valid for the point count, with their mean cluster sizes."""
    n_points = inputs.points(spark, folder).count()
    configs = seeding.accepted_configs(
        seeding.parse_k_lines(read_table(spark, folder, "k_lines"), n_points)
    )
    return configs.selectExpr("*", f"{n_points} / k AS points_per_cluster")


def seed_grid(
    spark: SparkSession,
    folder: str,
    *,
    seed: int = DEFAULT_SEED,
    store: str | None = None,
) -> DataFrame:
    """Write independent initial centers for each valid line of ``k_lines``, plus a report of the rejected lines."""
    store = store or scratch_folder(spark, "seed-grid")
    points = inputs.points(spark, folder)
    n_points = points.count()
    parsed_lines = seeding.parse_k_lines(read_table(spark, folder, "k_lines"), n_points)
    rejected_lines(parsed_lines).write.parquet(f"{store}/rejected")
    seeds = seeding.draw_seeds(
        points, seeding.accepted_configs(parsed_lines), n_points, seed
    )
    return write_table(
        seeds.selectExpr("*", *inputs.CENTER_FEATURES).drop("center"),
        f"{store}/centers",
    )


def farthest_first_seeds(spark: SparkSession, folder: str, *, k: int = 25) -> DataFrame:
    """Select initial centers deterministically, each being the point farthest from those already selected."""
    with cached_blocks(
        inputs.points(spark, folder), WIDTH, id_column="point_id"
    ) as blocks:
        seeds = farthest_first(blocks, k)
    rows = zip(
        range(len(seeds.ids)), seeds.ids.tolist(), seeds.scores.tolist(), strict=True
    )
    return local_table(spark, rows, "cluster_id bigint, point_id bigint, dist double")
