"""Export results in text formats used by other tools. Each plan reads its output back and returns it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.flights import WIDTH
from flockwise.operators.blocks import scan_blocks
from flockwise.operators.centers import center_sets_table, filter_valid_centers
from flockwise.operators.lloyd import ONE_STEP, final_centers, fit_many
from flockwise.operators.sampling import DEFAULT_SEED
from flockwise.operators.seeding import draw_seeds, k_grid
from flockwise.plans import inputs, words
from flockwise.session import scratch_folder
from flockwise.sources.model_text import LAYOUTS, export_models, import_models
from flockwise.sources.tables import read_table
from flockwise.sources.text_files import format_pair, read_pairs


def _roundtrip_text(centers: DataFrame, layout: str) -> DataFrame:
    path = scratch_folder(centers.sparkSession, f"{layout}-export")
    export_models(centers, path, layout)
    loaded = import_models(centers.sparkSession, path, layout)
    return loaded.selectExpr(
        "config_id", "int(cluster_id) AS pos", "k", *inputs.CENTER_FEATURES
    )


def model_text_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the sweep configurations through all three text layouts without loss of precision."""
    centers = filter_valid_centers(read_table(spark, folder, "sweep_centers"), WIDTH)
    loaded = [
        _roundtrip_text(centers, layout).selectExpr(f"'{layout}' AS layout", "*")
        for layout in LAYOUTS
    ]
    return reduce(DataFrame.union, loaded)


def seed_sets_write(
    spark: SparkSession, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample initial centers for k from 2 to 7, with four restarts each, and export them in the ``seeds`` layout."""
    points = inputs.points(spark, folder)
    return _roundtrip_text(
        draw_seeds(
            points, k_grid(spark, range(2, 8), restarts=4), points.count(), seed
        ),
        "seeds",
    )


def centers_write(spark: SparkSession, folder: str) -> DataFrame:
    """Run one iteration from the initial centers and export one line per updated center."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)
    updated_centers = final_centers(
        fit_many(blocks, {0: inputs.start_centers(spark, folder)}, ONE_STEP)
    )
    return _roundtrip_text(center_sets_table(spark, updated_centers), "centers").drop(
        "config_id", "k"
    )


def sweep_write(spark: SparkSession, folder: str) -> DataFrame:
    """Run one iteration for each sweep configuration and export one line per configuration."""
    blocks = scan_blocks(inputs.points(spark, folder), WIDTH)
    updated_centers = final_centers(
        fit_many(blocks, inputs.sweep_centers(spark, folder), ONE_STEP)
    )
    return _roundtrip_text(center_sets_table(spark, updated_centers), "sweep")


def pairs_write(spark: SparkSession, folder: str) -> DataFrame:
    """Export the document word counts as ``(word,n)`` lines."""
    path = scratch_folder(spark, "pairs-export")
    words.document_word_count(spark, folder).select(
        format_pair(col("word"), col("n"))
    ).write.text(path)
    return read_pairs(spark, path).selectExpr("key AS word", "bigint(value) AS n")
