"""The fit job: fits a single k-means model, initialized randomly or from a seed file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from flockwise.flights import FEATURES
from flockwise.jobs.output import OutputFolder
from flockwise.jobs.point_files import (
    read_points,
    read_seed_lines,
    refuse_other_seed_width,
)
from flockwise.operators.blocks import screened_blocks
from flockwise.operators.centers import center_sets_table, load_centers
from flockwise.operators.lloyd import SINGLE_FIT, StopRule, fit_one
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.seeding import draw_seeds, k_grid
from flockwise.operators.totals import cluster_totals, distance_to
from flockwise.session import local_table
from flockwise.sources.model_text import accepted_centers, format_models, read_models

logger = logging.getLogger(__name__)


def fit_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    k: int = 25,
    tolerance: float = SINGLE_FIT.tolerance,
    max_iterations: int = SINGLE_FIT.max_iterations,
    features: Sequence[str] = FEATURES,
    seed: int = DEFAULT_SEED,
    seeds_path: str | None = None,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Fit k clusters to scaled CSV files, initialized from k random points. Fails with fewer than k points.

    With ``seeds_path``, the initial centers come from that file's first valid line instead; the job then fails if
    there is no such line or no valid point. With ``strict``, it fails on any invalid row or seed line.

    Writes ``centers`` (one text line per center used in the last assignment step), ``quarantine`` and ``report``.
    Returns the report, with one row per initial center: ``seed_point_id``, cluster size ``n``, the saved ``center``
    (null if dropped earlier), and the fit-level ``total_points``, ``rounds`` and ``sum_dist``.
    """
    output = OutputFolder(
        spark, output_path, *filter(None, [input_path, seeds_path]), strict=strict
    )
    points, width = read_points(spark, input_path, features, multiline)
    seeds = (
        _read_first_seed_line(spark, seeds_path, width, output) if seeds_path else None
    )
    with screened_blocks(
        points, width, partial(output.set_aside, "quarantine")
    ) as blocks:
        if seeds is None:
            seeds = draw_seeds(blocks.rows(), k_grid(spark, [k]), blocks.size, seed)
        elif not blocks.size:
            raise ValueError(f"{input_path} holds no usable point")
        fit = fit_one(
            blocks, load_centers(seeds, width), StopRule(tolerance, max_iterations)
        )
        sum_dist = float(
            cluster_totals(blocks, {0: fit.previous}, distance_to({0: fit.moved}))[0][
                :, 1
            ].sum()
        )
    logger.info(
        "stopped after %d iterations at a total distance of %s",
        fit.iterations,
        sum_dist,
    )

    path = output.write_per_config(
        "centers", format_models(center_sets_table(spark, {0: fit.previous}), "centers")
    )
    saved_centers = read_models(spark, path, "centers").select(
        col("cluster_id").alias("pos"), "center"
    )
    cluster_rows = zip(
        range(len(fit.previous)),
        fit.previous.ids.tolist(),
        fit.sizes.tolist(),
        strict=True,
    )
    clusters = saved_centers.join(
        local_table(spark, cluster_rows, "pos bigint, cluster_id bigint, n bigint"),
        "pos",
    )
    report = (
        seeds.drop("center")
        .join(clusters, "cluster_id", "left")
        .select(
            "cluster_id",
            col("point_id").alias("seed_point_id"),
            coalesce("n", lit(0)).alias("n"),
            "center",
            lit(blocks.size).cast("bigint").alias("total_points"),
            lit(fit.iterations).alias("rounds"),
            lit(sum_dist).alias("sum_dist"),
        )
    )
    return output.write_table("report", report)


def _read_first_seed_line(
    spark: SparkSession, path: str, width: int, output: OutputFolder
) -> DataFrame:
    lines = read_seed_lines(spark, path, width, output)
    first_valid = lines.filter(col("reason").isNull()).orderBy("line_id").limit(1)
    if first_valid.isEmpty():
        refuse_other_seed_width(lines, width)
        raise ValueError(f"{path} holds no usable line of centers")
    return accepted_centers(first_valid).withColumn(
        "point_id", lit(None).cast("bigint")
    )
