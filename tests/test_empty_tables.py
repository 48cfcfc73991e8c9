"""Tests for plans run against empty data tables or empty model tables."""

import pytest

from flockwise.cli import plans
from tests import awkward_tables

MODEL_TABLES = {
    "start_centers",
    "sweep_centers",
    "scaler_stats",
    "center_lines",
    "k_lines",
}


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory) -> str:
    tables = {
        name: rows if name in MODEL_TABLES else []
        for name, rows in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("no-rows"), tables)


@pytest.fixture(scope="module")
def no_models(tmp_path_factory) -> str:
    tables = {
        name: [] if name in MODEL_TABLES else rows
        for name, rows in awkward_tables.build_tables().items()
    }
    return awkward_tables.write(tmp_path_factory.mktemp("no-models"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "scale_zscore",
        "seed_grid",
        "farthest_first_seeds",
        "kmeans_fit",
        "kmeans_auto_start",
        "bisecting_clusters",
        "gap_statistic",
        "approx_silhouette",
        "cluster_profiles",
        "sweep_write",
        "approx_frequent_words",
    ],
)
def test_empty_input_returns_no_rows(spark, no_rows, name):
    assert plans()[name](spark, no_rows).collect() == []


@pytest.mark.parametrize(
    "name",
    ["assignment_margins", "assign_per_config", "kmeans_per_airport", "elbow_choice"],
)
def test_empty_model_returns_no_clusters(spark, no_models, name):
    assert plans()[name](spark, no_models).collect() == []


@pytest.mark.parametrize("name", ["assign_nearest", "assign_incomplete_points"])
def test_empty_model_preserves_rows_with_null_labels(spark, no_models, name):
    assert plans()[name](spark, no_models).select(
        "cluster_id", "dist"
    ).distinct().collect() == [(None, None)]
