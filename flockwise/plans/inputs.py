"""Load the input tables from a data folder, filtering out invalid rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flockwise.flights import FEATURES, WIDTH
from flockwise.functions.vectors import is_vector, unpack
from flockwise.operators.centers import Centers, load_center_sets, load_centers
from flockwise.operators.features import finite_points, filter_valid_rows
from flockwise.operators.scaling import Stats, load_stats
from flockwise.operators.scoring import Scorer
from flockwise.operators.waves import map_configs
from flockwise.sources.tables import read_table

EMBEDDING_WIDTH = 64

# Expressions that unpack the "center" vector into the 13 named feature columns.
CENTER_FEATURES = unpack("center", FEATURES)


def valid_flights(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Load raw flights whose 13 features are all numeric, returning ``extra_cols`` and the features as doubles."""
    return filter_valid_rows(
        read_table(spark, folder, "flights").selectExpr(*extra_cols, *FEATURES),
        FEATURES,
    )


def points(spark: SparkSession, folder: str) -> DataFrame:
    """Load scaled flights whose 13 features are all finite, assembled into a ``features`` vector."""
    return finite_points(read_table(spark, folder, "flight_points"), FEATURES)


def labeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``(vec_id, label, features)`` for embeddings with 64 finite values."""
    embeddings = read_table(spark, folder, "embeddings").filter(
        is_vector("embedding", EMBEDDING_WIDTH)
    )
    return embeddings.selectExpr(
        "vec_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS features"
    )


def start_centers(spark: SparkSession, folder: str) -> Centers:
    """Load the initial centers for a single model."""
    return load_centers(read_table(spark, folder, "start_centers"), WIDTH)


def sweep_centers(spark: SparkSession, folder: str) -> dict[int, Centers]:
    """Load the initial centers for each sweep configuration (several values of k, with restarts)."""
    return load_center_sets(read_table(spark, folder, "sweep_centers"), WIDTH)


def map_sweep_configs(
    spark: SparkSession, folder: str, func: Callable[[dict[int, Centers]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to any number of sweep configurations in batches and combine the results."""
    return map_configs(read_table(spark, folder, "sweep_centers"), WIDTH, func)


def load_saved_stats(spark: SparkSession, folder: str) -> Stats:
    """Load the scaler statistics saved from an earlier period."""
    return load_stats(read_table(spark, folder, "scaler_stats"), FEATURES)


def saved_model(spark: SparkSession, folder: str) -> Scorer:
    """Build a ``Scorer`` for raw flights from the saved scaler statistics and the initial centers."""
    return Scorer(load_saved_stats(spark, folder), start_centers(spark, folder))
