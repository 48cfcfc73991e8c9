"""The labeling job: assigns new raw CSV rows to clusters using the saved outputs of the scaling and fit jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from flockwise.functions.numbers import snap_to_zero
from flockwise.jobs.output import OutputFolder
from flockwise.jobs.scale import read_raw_cells
from flockwise.operators.centers import Centers, load_centers
from flockwise.operators.scaling import load_stats
from flockwise.operators.scoring import Scorer
from flockwise.session import cached, materialize
from flockwise.sources.model_text import read_models


def label_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    scaled: str,
    fitted: str,
    keep: Sequence[str] = (),
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Label raw CSV files using the model saved in the output directories of a scaling job and a fit job.

    Uses the scaling job's features and scaling method; values outside its fitted ranges are not clipped. Writes
    ``quarantine`` and ``labeled``, and returns the latter: the id columns, the ``keep`` columns, ``cluster_id``
    (the center's zero-based line number in the saved file) and ``dist`` (the distance to that center).
    """
    output = OutputFolder(spark, output_path, input_path, scaled, fitted, strict=strict)
    model = load_saved_model(spark, scaled, fitted)
    scored = model.score(
        read_raw_cells(spark, input_path, list(model.stats), keep, multiline)
    )
    is_valid = col("first_bad").isNull()
    with cached(scored.drop("features")) as df:
        output.set_aside("quarantine", df.filter(~is_valid).drop("cluster_id", "dist"))
        labeled = (
            df.filter(is_valid)
            .drop("first_bad", "cells")
            .withColumn("dist", expr(snap_to_zero("dist")))
        )
        return output.write_table("labeled", labeled)


def load_saved_model(spark: SparkSession, scaled: str, fitted: str) -> Scorer:
    """Build a scorer for raw rows from saved scaler statistics and centers. Fails if they are incompatible."""
    stats_df = materialize(spark.read.parquet(f"{scaled}/stats"), "rows of statistics")
    feature_rows = sorted(stats_df.collect(), key=lambda row: row.position)
    if not feature_rows[0].n:
        raise ValueError(f"the scaling job in {scaled} had no valid row to learn from")
    stats = load_stats(stats_df, [row.feature for row in feature_rows])
    return Scorer(
        stats, load_saved_centers(spark, fitted, len(stats)), feature_rows[0].method
    )


def load_saved_centers(spark: SparkSession, fitted: str, width: int) -> Centers:
    """Load a fit job's centers, numbered from 0. Fails if there are none or their dimension is not ``width``."""
    centers_df = materialize(
        read_models(spark, f"{fitted}/centers", "centers"), "centers"
    )
    if mismatch := centers_df.filter(size("center") != width).first():
        raise ValueError(
            f"the centers in {fitted} are {len(mismatch.center)} wide, but there are {width} features"
        )
    if not len(centers := load_centers(centers_df, width)):
        raise ValueError(f"{fitted} holds no centers")
    return centers
