"""Tests for the large-input fit optimizations: shared passes for per-group fits and pruning of stable points."""

import numpy as np
import pytest

from flockwise.operators import blocks, per_group, settled
from flockwise.plans import fitting, upkeep
from tests import brute_force
from tests.brute_force import COLUMNS


@pytest.fixture(autouse=True)
def treated_as_large(monkeypatch):
    """Lower the large-input thresholds and assert that the test triggered point pruning."""
    original_method = settled.ClusterSums._sort_out
    calls = []
    monkeypatch.setattr(
        settled.ClusterSums,
        "_sort_out",
        lambda sums: calls.append(original_method(sums)),
    )
    monkeypatch.setattr(settled, "_MAX_UNSETTLED_SHARE", 0.6)
    monkeypatch.setattr(blocks, "LARGE_POINTS_PER_CORE", 0)
    monkeypatch.setattr(per_group, "MAX_GROUP_VALUES", 200 * len(COLUMNS))
    yield
    assert calls


@pytest.fixture(scope="module")
def rows(medium_data):
    return brute_force.read_points(medium_data)


@pytest.fixture(scope="module")
def start(medium_data):
    return np.stack(brute_force.read_centers(medium_data).center)


@pytest.fixture(scope="module")
def swept(medium_data, rows):
    configs = brute_force.read_centers(medium_data, "sweep_centers").groupby(
        "config_id"
    )
    return {
        key: brute_force.lloyd(rows[COLUMNS].to_numpy(), np.stack(seeds.center), 100)
        for key, seeds in configs
    }


def assert_fit_matches(clusters, expected):
    clusters = clusters.sort_values("cluster_id")
    assert (clusters.n.tolist(), set(clusters.rounds)) == (
        expected.sizes.tolist(),
        {expected.iterations},
    )
    np.testing.assert_allclose(clusters[COLUMNS], expected.centers, atol=1e-12)


def test_single_fit_matches_reference(spark, medium_data, rows, start):
    clusters = fitting.kmeans_fit(spark, medium_data).toPandas()
    assert_fit_matches(clusters, brute_force.lloyd(rows[COLUMNS].to_numpy(), start))


def test_sweep_matches_reference(spark, medium_data, swept):
    clusters = fitting.kmeans_sweep(spark, medium_data).toPandas()
    for config_id, expected in swept.items():
        assert_fit_matches(clusters[clusters.config_id == config_id], expected)


def test_resumed_sweep_matches_reference(spark, medium_data, rows, swept):
    summaries = (
        upkeep.kmeans_sweep_resume(spark, medium_data)
        .select("config_id", "rounds", "sse")
        .collect()
    )
    points = rows[COLUMNS].to_numpy()
    expected = [
        (key, fit.iterations, brute_force.sse(points, fit.centers))
        for key, fit in swept.items()
    ]
    np.testing.assert_allclose(sorted(summaries), expected)


def test_per_airport_fit_matches_reference(spark, medium_data, rows, start):
    clusters = (
        fitting.kmeans_per_airport(spark, medium_data)
        .toPandas()
        .fillna({"origin": "(none)"})
    )
    for origin, group in rows.groupby(rows.origin.fillna("(none)")):
        assert_fit_matches(
            clusters[clusters.origin == origin],
            brute_force.lloyd(group[COLUMNS].to_numpy(), start, 100),
        )


def test_empty_cluster_reseeding_matches_reference(spark, medium_data, rows, start):
    expected, refills = brute_force.lloyd_with_refill(rows[COLUMNS].to_numpy(), start)
    clusters = (
        fitting.kmeans_refill_empty(spark, medium_data).orderBy("cluster_id").toPandas()
    )
    assert_fit_matches(clusters, expected)
    assert clusters.refills.tolist() == refills.tolist()


def test_warm_start_refits_match_reference(spark, medium_data, rows, start):
    quarters = rows.loaded_at.dt.to_period("Q").dt.start_time.dt.date
    centers = start
    versions = upkeep.kmeans_warm_refit(spark, medium_data).toPandas()
    for quarter in sorted(set(quarters)):
        expected = brute_force.lloyd(
            rows.loc[quarters <= quarter, COLUMNS].to_numpy(), centers
        )
        assert_fit_matches(versions[versions.quarter_start == quarter], expected)
        centers = start.copy()
        centers[expected.kept] = expected.centers
