"""Prepare raw rows and seed files: column selection, parsing and data profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from flockwise.flights import FEATURE_HEADERS, FEATURES
from flockwise.operators import features
from flockwise.session import scratch_folder
from flockwise.sources import model_text
from flockwise.sources.tables import read_table


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select each raw flight's ID and its 13 features as unparsed strings, using the CSV header names."""
    return features.select_features(
        read_table(spark, folder, "flights"), FEATURE_HEADERS, keep=["flight_id"]
    )


def cast_features(
    spark: SparkSession, folder: str, *, strict: bool = False
) -> DataFrame:
    """Cast each raw flight's features to doubles and report validation errors for invalid rows."""
    flights = features.select_features(
        read_table(spark, folder, "flights"), FEATURES, keep=["flight_id"]
    )
    return features.cast_features(flights, FEATURES, strict=strict)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the fully numeric lines of a headerless file into variable-length vectors."""
    vectors = features.assemble_lines(read_table(spark, folder, "vector_lines")).filter(
        col("features").isNotNull()
    )
    return vectors.select("line_id", size("features").alias("width"), "features")


def feature_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality metrics and the value range of each raw feature, for review before scaling."""
    return features.quality_report(read_table(spark, folder, "flights"), FEATURES)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count all scaled rows and those that are valid for clustering."""
    df = read_table(spark, folder, "flight_points")
    return df.selectExpr(
        "count(*) AS n_rows", f"count_if({features.all_finite(FEATURES)}) AS n_points"
    )


def seed_sets_load(
    spark: SparkSession, folder: str, *, strict: bool = False, store: str | None = None
) -> DataFrame:
    """Load centers from a seed file. Malformed lines are quarantined, and fail the load in strict mode."""
    store = store or scratch_folder(spark, "rejected-seed-lines")
    parsed = model_text.parse_model_lines(read_table(spark, folder, "center_lines"))
    model_text.rejected_lines(parsed).write.parquet(store)
    return model_text.accepted_centers(parsed, strict=strict)
