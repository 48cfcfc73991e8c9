"""Tests for fits with no SQL equivalent: exact fits against a reference implementation, approximate fits by cost."""

import numpy as np
import pytest

from flockwise.operators.bisecting import assign_leaves, fit_tree, load_tree, tree_table
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.minibatch import assign_batches
from flockwise.operators.refill import fit_from_scratch, fit_with_refill
from flockwise.plans import fitting
from tests import brute_force
from tests.brute_force import COLUMNS, points_frame

DUPLICATED_POINTS = [(0.1, 0.7)] * 50 + [(0.3, 0.7)] * 7 + [(5, 5)]


@pytest.fixture(scope="module")
def points(medium_data):
    return brute_force.read_matrix(medium_data)


@pytest.fixture(scope="module")
def typical_sse(points):
    """Return the median SSE of converged k=25 fits initialized from uniformly sampled points."""
    initializations = [
        np.random.default_rng(seed).choice(points, 25, replace=False)
        for seed in range(5)
    ]
    return np.median(
        [
            brute_force.sse(points, brute_force.lloyd(points, init).centers)
            for init in initializations
        ]
    )


@pytest.fixture(scope="module")
def full_fit_sse(points, medium_data):
    initial_centers = np.stack(brute_force.read_centers(medium_data).center)
    return brute_force.sse(points, brute_force.lloyd(points, initial_centers).centers)


def assert_metrics_match_centers(model, points):
    distances = brute_force.pairwise_distances(points, model[COLUMNS].to_numpy())
    labels = distances.argmin(axis=1)
    assert model.n.tolist() == np.bincount(labels, minlength=len(model)).tolist()
    np.testing.assert_allclose(
        model.sse, np.bincount(labels, distances.min(axis=1) ** 2, len(model))
    )
    assert set(model.total_points) == {len(points)}


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_empty_cluster_reseeding_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points = brute_force.read_matrix(data_dir)
    centers = np.stack(brute_force.read_centers(data_dir).center)
    expected, refills = brute_force.lloyd_with_refill(points, centers)
    model = (
        fitting.kmeans_refill_empty(spark, data_dir).orderBy("cluster_id").toPandas()
    )
    assert refills.any()
    assert (model.n.tolist(), model.refills.tolist()) == (
        expected.sizes.tolist(),
        refills.tolist(),
    )
    assert set(model.rounds) == {expected.iterations}
    np.testing.assert_allclose(model[COLUMNS], expected.centers)


def test_empty_cluster_keeps_center_when_no_reseed_candidates_remain(spark):
    with cached_blocks(points_frame(spark, [[1]]), 1, id_column="point_id") as blocks:
        fit = fit_with_refill(blocks, Centers.numbered([[0], [7], [9]]))
    assert (fit.centers.vectors.tolist(), fit.refills.tolist()) == (
        [[1], [1], [9]],
        [0, 2, 2],
    )


def test_auto_init_fit_converges_to_low_sse_reproducibly(
    spark, medium_data, points, typical_sse
):
    model, rerun = (
        fitting.kmeans_auto_start(spark, medium_data).orderBy("cluster_id").toPandas()
        for _ in range(2)
    )
    assert_metrics_match_centers(model, points)
    assert model.cluster_id.tolist() == list(range(25))
    assert model.n.min() > 0
    assert model.sse.sum() <= 1.05 * typical_sse
    means = brute_force.lloyd(points, model[COLUMNS].to_numpy(), 1).centers
    assert (
        model.n @ np.square(means - model[COLUMNS]).sum(axis=1)
        <= 0.001 * model.sse.sum()
    )
    np.testing.assert_allclose(rerun, model)


def test_auto_init_fit_has_at_most_one_center_per_distinct_point(spark):
    with cached_blocks(
        points_frame(spark, DUPLICATED_POINTS), 2, id_column="point_id"
    ) as blocks:
        assert sorted(map(tuple, fit_from_scratch(blocks, 25).vectors)) == sorted(
            set(DUPLICATED_POINTS)
        )


def test_sample_fit_sse_is_close_to_full_fit(spark, medium_data, points, full_fit_sse):
    model = (
        fitting.sample_fit_full_assign(spark, medium_data)
        .orderBy("cluster_id")
        .toPandas()
    )
    assert_metrics_match_centers(model, points)
    assert model.n_sampled[0] == pytest.approx(len(points) / 10, rel=0.15)
    assert model.sse.sum() <= 1.3 * full_fit_sse


def test_minibatch_sse_is_close_to_full_fit(spark, medium_data, points, full_fit_sse):
    model = (
        fitting.minibatch_kmeans(spark, medium_data).orderBy("cluster_id").toPandas()
    )
    assert_metrics_match_centers(model, points)
    assert (
        model.cluster_id.tolist()
        == brute_force.read_centers(medium_data).cluster_id.tolist()
    )
    assert model.sse.sum() <= 1.1 * full_fit_sse


def test_batches_are_distinct_and_have_requested_size(spark):
    batches = (
        assign_batches(spark.range(5_000).toDF("point_id"), 7, 0.3)
        .toPandas()
        .groupby("batch")
        .point_id
    )
    assert batches.size().index.tolist() == list(range(7))
    assert batches.size().between(1_350, 1_650).all()
    assert batches.agg(frozenset).nunique() == 7


def test_bisecting_builds_full_binary_tree_with_low_sse(
    spark, medium_data, typical_sse
):
    rows = brute_force.read_points(medium_data)
    assignments = (
        fitting.bisecting_clusters(spark, medium_data)
        .toPandas()
        .set_index("point_id")
        .sort_index()
    )
    paths = set(assignments.path)
    assert assignments.index.equals(rows.index)
    assert len(paths) == 25
    assert not any(a != b and b.startswith(a) for a in paths for b in paths)
    assert (
        sum(0.5 ** len(path) for path in paths) == 1
    ), "both sides of every split have points"
    means = rows[COLUMNS].groupby(assignments.path).transform("mean")
    np.testing.assert_allclose(
        assignments.dist, np.linalg.norm(rows[COLUMNS] - means, axis=1)
    )
    assert np.square(assignments.dist).sum() <= 1.4 * typical_sse


def test_bisecting_split_runs_to_convergence(spark):
    points = np.random.default_rng(3).lognormal(size=(3_000, 1))
    expected = brute_force.lloyd(
        points, points.mean() + points.std() * np.array([[-1], [1]])
    )
    with cached_blocks(points_frame(spark, points), 1) as blocks:
        nodes = fit_tree(blocks, 2).nodes
    assert expected.iterations > 8
    np.testing.assert_allclose([nodes["0"].center, nodes["1"].center], expected.centers)


def test_tree_round_trips_and_does_not_split_duplicate_points(spark):
    points_df = points_frame(spark, DUPLICATED_POINTS)
    with cached_blocks(points_df, 2) as blocks:
        tree = load_tree(tree_table(spark, fit_tree(blocks, 25)))
    assert {path: node.n for path, node in tree.nodes.items()} == {
        "": 58,
        "0": 57,
        "00": 50,
        "01": 7,
        "1": 1,
    }
    assignments = assign_leaves(points_df, tree).orderBy("point_id").collect()
    assert [row.path for row in assignments] == ["00"] * 50 + ["01"] * 7 + ["1"]
    assert max(row.dist for row in assignments) < 1e-12
