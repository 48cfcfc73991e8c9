"""The sweep job: fits every configuration in a seed file to the same points and computes the cost of each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.jobs.output import OutputFolder
from flockwise.jobs.point_files import (
    read_headerless_points,
    read_points,
    read_seed_lines,
    refuse_other_point_width,
    refuse_other_seed_width,
)
from flockwise.operators.blocks import screened_blocks
from flockwise.operators.centers import load_center_sets
from flockwise.operators.costs import cluster_costs, config_costs
from flockwise.operators.lloyd import (
    SWEEP,
    StopRule,
    final_centers,
    fit_many,
    fits_table,
)
from flockwise.session import materialize
from flockwise.sources.model_text import accepted_centers, format_models
from flockwise.sources.text_files import format_pair


class SweepResult(NamedTuple):
    """``centers`` has ``(config_id, cluster_id, center, n, rounds, k)``; ``costs`` has one row per configuration.

    ``config_id`` is the one-based line number in the seed file, and ``k`` is that line's label.
    """

    centers: DataFrame
    costs: DataFrame


def sweep_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    seeds_name: str = "seeds",
    points_name: str = "points",
    features: Sequence[str] | None = None,
    headerless_width: int | None = None,
    all_features: bool = False,
    tolerance: float = SWEEP.tolerance,
    max_iterations: int = SWEEP.max_iterations,
    strict: bool = False,
) -> SweepResult:
    """Fit one model per seed file line, reading both the seed file and the CSV points from the input directory.

    ``features`` defaults to all non-id columns. With ``headerless_width``, the points are read as headerless CSV
    with that many columns. The last feature is averaged into the centers but excluded from distances, shifts
    and costs, unless ``all_features`` is set.

    Writes one text line per configuration to ``centers`` and to ``costs``, invalid points to ``quarantine``,
    and malformed or wrong-width seed lines to ``rejected_seeds``. Fails if width mismatches leave no valid
    seeds or no valid points. With ``strict``, also fails on any invalid point or seed line.
    """
    seeds_path = f"{input_path}/{seeds_name}"
    points_path = f"{input_path}/{points_name}"
    output = OutputFolder(spark, output_path, seeds_path, points_path, strict=strict)
    if headerless_width is None:
        points, width = read_points(spark, points_path, features)
    else:
        points = read_headerless_points(spark, points_path, headerless_width)
        width = headerless_width

    lines = read_seed_lines(spark, seeds_path, width, output)
    distance_dims = None if all_features else width - 1
    seed_sets = load_center_sets(accepted_centers(lines), width)
    initial_centers = {
        config_id: centers.measured_over(distance_dims)
        for config_id, centers in seed_sets.items()
    }
    labels = lines.filter(col("reason").isNull()).select(
        col("line_id").alias("config_id"), "k"
    )

    with screened_blocks(
        points, width, partial(output.set_aside, "quarantine")
    ) as blocks:
        if not blocks.size:
            refuse_other_point_width(
                spark.read.parquet(output.path("quarantine")), width
            )
        if not initial_centers:
            refuse_other_seed_width(lines, width)
        fits = fit_many(blocks, initial_centers, StopRule(tolerance, max_iterations))
        costs = materialize(
            config_costs(cluster_costs(blocks, final_centers(fits)), labels),
            "configurations",
        )

    centers = fits_table(spark, fits).join(labels, "config_id")
    output.write_per_config("centers", format_models(centers, "sweep"))
    output.write_per_config(
        "costs", costs.withColumn("text", format_pair(col("k"), col("sum_dist")))
    )
    return SweepResult(centers, costs)
