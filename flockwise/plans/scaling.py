"""Feature scaling and maintenance of the scaler statistics."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flockwise.flights import FEATURES
from flockwise.incremental.months import loaded_in, get_load_months
from flockwise.incremental.stats_history import StatsHistory
from flockwise.operators.scaling import (
    fit_stats,
    range_drift,
    scale,
    standardize_vectors,
)
from flockwise.operators.stages import feature_chain
from flockwise.plans import inputs
from flockwise.session import scratch_folder
from flockwise.sources.tables import read_table


def _fit_and_scale(spark: SparkSession, folder: str, method: str) -> DataFrame:
    flights = inputs.valid_flights(spark, folder, "flight_id")
    return scale(flights, fit_stats(flights, FEATURES), method)


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale the features of valid flights to [0, 1], the range that model fitting expects."""
    return _fit_and_scale(spark, folder, "minmax")


def scale_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the features of valid flights to mean 0 and standard deviation 1."""
    return _fit_and_scale(spark, folder, "zscore")


def scale_unit_std(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the features of valid flights to unit standard deviation, preserving zeros and signs."""
    return _fit_and_scale(spark, folder, "unit_std")


def scale_with_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize valid flights using the saved statistics, keeping the carrier as the label."""
    flights = inputs.valid_flights(spark, folder, "flight_id", "carrier")
    return scale(flights, inputs.load_saved_stats(spark, folder), "zscore")


def scaler_fit_apply(
    spark: SparkSession,
    folder: str,
    *,
    cutoff: str = "2023-07-01",
    store: str | None = None,
) -> DataFrame:
    """Fit and save a feature pipeline on flights loaded before ``cutoff``, then apply it to those loaded since."""
    store = store or scratch_folder(spark, "feature-chain")
    flights = read_table(spark, folder, "flights")
    is_before_cutoff = col("loaded_at") < lit(cutoff).cast("timestamp_ntz")
    feature_chain(FEATURES, keep=["flight_id"]).fit(
        flights.filter(is_before_cutoff)
    ).save(store)
    return PipelineModel.load(store).transform(flights.filter(~is_before_cutoff))


def scale_labeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the embeddings, returning one labeled row per vector and dimension."""
    return standardize_vectors(
        inputs.labeled_vectors(spark, folder), inputs.EMBEDDING_WIDTH
    )


def scaler_range_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure monthly feature drift from the saved statistics, which indicates when the scaler needs refitting."""
    flights = inputs.valid_flights(spark, folder, "loaded_at")
    return range_drift(flights, inputs.load_saved_stats(spark, folder), "loaded_at")


def scaler_stats_merge(
    spark: SparkSession, folder: str, *, store: str | None = None
) -> DataFrame:
    """Backfill past months, merge the latest month, and return the scaler statistics as of each month end."""
    store = store or scratch_folder(spark, "stats-history")
    flights = read_table(spark, folder, "flights")
    history = StatsHistory(spark, store, FEATURES)
    months = get_load_months(flights)
    for batch_months in (months[:-1], months[-1:]):
        history.merge(flights.filter(loaded_in(*batch_months)))
    return history.versions()
