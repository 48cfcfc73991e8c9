"""Tests for model selection, comparing optimized and approximate methods with exact reference results."""

import numpy as np
import pandas as pd
import pytest

from flockwise.operators import centers as centers_module
from flockwise.operators import gap, quality
from flockwise.operators.blocks import cached_blocks, scan_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.gap import gap_curve
from flockwise.operators.lloyd import SWEEP, fit_many
from flockwise.operators.pruning import fit_with_pruning, run_pruning_loop
from flockwise.operators.sampled_silhouette import sample_sizes, sampled_silhouettes
from flockwise.operators.totals import block_totals, coordinates
from flockwise.plans import selection
from flockwise.session import TooLargeError, local_table
from tests import brute_force
from tests.brute_force import points_frame

CORNERS = np.array([(0, 0), (0, 10), (10, 0), (10, 10)], dtype=float)


def make_blobs(num_points, centers=CORNERS, spread=0.5):
    rng = np.random.default_rng(2)
    return rng.choice(centers, num_points) + rng.normal(0, spread, (num_points, 2))


def costs_table(spark, rows):
    return local_table(spark, rows, "config_id bigint, k int, sum_dist double")


def test_moment_based_silhouette_matches_pairwise_silhouette(spark):
    points = np.vstack([make_blobs(300, spread=3), [(50, 50)]]) + 1e6
    centers = np.vstack([CORNERS, [(50, 51), (-90, 0)]]) + 1e6
    expected = brute_force.silhouettes(
        points, brute_force.pairwise_distances(points, centers).argmin(axis=1), power=2
    )
    score = quality.silhouettes(
        scan_blocks(points_frame(spark, points), 2), {0: Centers.numbered(centers)}
    ).first()
    assert (score.k_effective, score.silhouette) == (5, pytest.approx(expected.mean()))


def exact_silhouettes(points, centers):
    labels = brute_force.pairwise_distances(points, centers).argmin(axis=1)
    scores = brute_force.silhouettes(points, labels)
    return [
        ((labels == label).sum(), scores[labels == label].mean())
        for label in np.unique(labels)
    ]


@pytest.mark.parametrize(
    ("data", "error"), [("awkward_data", 1e-6), ("medium_data", 0.01)]
)
def test_sampled_silhouettes_are_within_tolerance_and_exact_for_small_clusters(
    spark, request, data, error
):
    data_dir = request.getfixturevalue(data)
    expected = exact_silhouettes(
        brute_force.read_matrix(data_dir),
        np.stack(brute_force.read_centers(data_dir).center),
    )
    estimates_df = (
        selection.approx_silhouette(spark, data_dir)
        .orderBy("cluster_id")
        .select("n", "silhouette")
    )
    np.testing.assert_allclose(estimates_df.collect(), expected, atol=error)


def test_small_sample_silhouettes_are_robust_to_heavy_tails(spark):
    points = make_blobs(6_000) + np.random.default_rng(4).standard_t(1.5, (6_000, 2))
    estimates_df = sampled_silhouettes(
        points_frame(spark, points), Centers.numbered(CORNERS), error=0.19
    )
    actual = estimates_df.orderBy("cluster_id").select("n", "silhouette").collect()
    np.testing.assert_allclose(actual, exact_silhouettes(points, CORNERS), atol=0.03)


def test_halving_error_quadruples_sample_sizes():
    assert sample_sizes(0.125) == tuple(4 * size for size in sample_sizes(0.25))


def test_batching_anchor_points_does_not_change_silhouettes(spark, monkeypatch):
    monkeypatch.setattr(centers_module, "MAX_MODEL_VALUES", 400)
    points = make_blobs(500, spread=3)
    actual = sorted(
        sampled_silhouettes(
            points_frame(spark, points), Centers.numbered(CORNERS)
        ).collect()
    )
    np.testing.assert_allclose(
        [row[1:] for row in actual], exact_silhouettes(points, CORNERS), atol=1e-6
    )


def test_silhouette_is_null_for_single_cluster(spark):
    assert sampled_silhouettes(
        points_frame(spark, CORNERS), Centers.numbered([(0, 0), (99, 99)])
    ).collect() == [(0, 4, None)]


def test_separation_indices_are_null_on_division_by_zero(spark):
    blocks = scan_blocks(points_frame(spark, [[0.1]] * 3 + [[0.7]] * 3), 1)
    scores = quality.separation(blocks, {0: Centers.numbered([[0], [1]])}).first()
    assert (scores.within_ss, scores.calinski_harabasz) == (0, None)
    assert (scores.between_ss, scores.davies_bouldin) == pytest.approx((0.54, 0))


def test_adjusted_rand_index_ignores_label_permutation_and_is_negative_for_orthogonal_clusterings(
    spark,
):
    models = [[(0, 5), (10, 5)], [(10, 5), (0, 5)], [(5, 0), (5, 10)]]
    center_sets = dict(enumerate(map(Centers.numbered, models)))
    scores_df = quality.adjusted_rand_index(
        scan_blocks(points_frame(spark, CORNERS), 2), center_sets, [(0, 1), (0, 2)]
    )
    assert sorted(scores_df.collect()) == [(0, 1, 1.0), (0, 2, -0.5)]


@pytest.mark.parametrize(
    ("points", "k"),
    [
        (make_blobs(900, [(0, 0), (8, 1), (20, 3)]), 3),
        (np.random.default_rng(1).normal(size=(900, 2)), 1),
    ],
)
def test_gap_statistic_recovers_true_cluster_count(spark, points, k):
    curve = gap_curve(points_frame(spark, points), 2, range(1, 7)).collect()
    assert [row.k for row in curve] == [1, 2, 3, 4, 5, 6]
    assert [row.k for row in curve if row.is_chosen] == [k]
    assert curve[0].log_sse == pytest.approx(
        np.log(points.var(axis=0).sum() * len(points))
    )
    uniform_variance = np.square(np.ptp(points, axis=0)).sum() / 12
    assert curve[0].noise_log_sse == pytest.approx(
        np.log(uniform_variance * len(points)), abs=0.08
    )


def test_gap_reference_datasets_match_input_size_and_restart_count(spark, monkeypatch):
    captured_inputs = []

    def spy_fit_many(blocks, starts, rule, cohorts):
        captured_inputs.extend(
            [
                blocks.sizes,
                sorted((cohorts[run], len(centers)) for run, centers in starts.items()),
            ]
        )
        return fit_many(blocks, starts, rule, cohorts=cohorts)

    monkeypatch.setattr(gap, "fit_many", spy_fit_many)
    gap_curve(
        points_frame(spark, make_blobs(25_000)), 2, [1, 2], noise_sets=2, restarts=2
    )
    assert captured_inputs[:2] == [
        dict.fromkeys(range(3), 25_000),
        [(cohort, k) for cohort in range(3) for k in (1, 1, 2, 2)],
    ]


def test_no_k_is_selected_while_gap_keeps_increasing(spark):
    curve = gap_curve(
        points_frame(spark, make_blobs(900, [(0, 0), (8, 1), (20, 3)])), 2, [1, 2, 3]
    ).collect()
    assert [(row.levels_off, row.is_chosen) for row in curve] == [(False, False)] * 3


def test_sse_decreases_with_k_despite_poor_initialization(spark):
    points = make_blobs(900, [(0, 0), (8, 1), (200, 3), (900, 9)])
    curve = gap_curve(points_frame(spark, points), 2, range(1, 7), restarts=1).collect()
    assert (np.diff([row.log_sse for row in curve]) < 0).all()


def test_restart_agreement_rejects_too_many_pairs_before_fitting(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(selection, "MAX_MODEL_VALUES", 100)
    with pytest.raises(TooLargeError, match="between restarts"):
        selection.restart_agreement(spark, small_data)


def test_gap_statistic_selects_first_k_that_levels_off_on_edge_case_data(
    spark, awkward_data
):
    curve_pdf = selection.gap_statistic(spark, awkward_data, max_k=6).toPandas()
    assert (
        curve_pdf.k[curve_pdf.is_chosen].tolist()
        == sorted(curve_pdf.k[curve_pdf.levels_off])[:1]
    )
    np.testing.assert_allclose(
        curve_pdf.gap, curve_pdf.noise_log_sse - curve_pdf.log_sse, equal_nan=False
    )


def test_sampled_costs_are_within_five_percent_of_exact(spark, medium_data):
    exact_pdf = selection.cost_by_k(spark, medium_data).orderBy("config_id").toPandas()
    approx_pdf = (
        selection.approx_cost_by_k(spark, medium_data).orderBy("config_id").toPandas()
    )
    assert approx_pdf[["config_id", "k", "n"]].equals(
        exact_pdf[["config_id", "k", "n"]]
    )
    assert approx_pdf.n_sampled.between(4_700, 5_300).all()
    np.testing.assert_allclose(
        approx_pdf.sum_dist_estimate, exact_pdf.sum_dist, rtol=0.05
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_pruned_sweep_selects_full_fit_with_near_best_cost(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    points = brute_force.read_matrix(data_dir)
    expected_by_k = {}
    for config_id, centers_pdf in brute_force.read_centers(
        data_dir, "sweep_centers"
    ).groupby("config_id"):
        fit = brute_force.lloyd(points, np.stack(centers_pdf.center), 100)
        cost = brute_force.pairwise_distances(points, fit.centers).min(axis=1).sum()
        expected_by_k.setdefault(len(centers_pdf), {})[config_id] = (
            cost,
            fit.iterations,
        )
    selected_rows = selection.pruned_sweep(
        spark, data_dir, store=str(tmp_path)
    ).collect()
    stored_ids, pruned_ids = (
        set(pd.read_parquet(tmp_path / table).config_id)
        for table in ("models", "given_up")
    )
    assert (
        stored_ids
        == {row.config_id for row in selected_rows}
        == set().union(*expected_by_k.values()) - pruned_ids
    )
    assert sorted(row.k for row in selected_rows) == sorted(expected_by_k)
    for row in selected_rows:
        assert row.restarts == len(expected_by_k[row.k])
        assert (row.sum_dist, row.rounds) == pytest.approx(
            expected_by_k[row.k][row.config_id]
        )
        assert row.sum_dist <= 1.03 * min(expected_by_k[row.k].values())[0]


def test_high_cost_restart_with_shrinking_center_shifts_is_pruned_early(spark):
    points = make_blobs(4_000, spread=1.0)
    poor_centers = np.array([(-3, 0), (-2, 0), (0, 10), (10, 5)], dtype=float)
    with cached_blocks(points_frame(spark, points), 2) as blocks:
        result = fit_with_pruning(
            blocks, {1: Centers.numbered(poor_centers), 2: Centers.numbered(CORNERS)}
        )
    assert list(result.kept) == [2]
    full_fit = brute_force.lloyd(points, poor_centers)
    assert brute_force.sse(points, full_fit.centers) > 2 * brute_force.sse(
        points, CORNERS
    )
    assert result.given_up_at[1] < full_fit.iterations


def random_pruning_case(seed):
    """Return points from overlapping blobs, three random initializations, and the lowest cost without pruning."""
    rng = np.random.default_rng(seed)
    blob_centers = rng.random((k := int(rng.integers(3, 9)), 2))
    points = blob_centers[rng.integers(k, size=600)] + rng.normal(0, 0.06, (600, 2))
    initial_centers = {
        restart: Centers.numbered(points[rng.choice(600, k, replace=False)])
        for restart in range(3)
    }
    fitted_centers = (
        brute_force.lloyd(points, init.vectors, 100).centers
        for init in initial_centers.values()
    )
    return (
        points,
        initial_centers,
        min(
            brute_force.pairwise_distances(points, centers).min(axis=1).sum()
            for centers in fitted_centers
        ),
    )


def test_restart_on_temporary_plateau_is_not_pruned(spark):
    points, initial_centers, best_cost = random_pruning_case(56)
    with cached_blocks(points_frame(spark, points), 2) as blocks:
        result = fit_with_pruning(blocks, initial_centers)
    assert (
        result.sum_dist == {1: pytest.approx(best_cost)}
        and result.kept[1].iterations == 36
    )


def test_pruning_stays_within_three_percent_of_best_cost_across_random_cases():
    def compute_relative_excess_cost(points, initial_centers, best_cost):
        def step(fits):
            return {
                key: fit.advanced(block_totals(points, 0, fit.centers, [coordinates]))
                for key, fit in fits.items()
            }

        def compute_costs(models):
            return {
                key: centers.distances(points, centers.label(points)).sum()
                for key, centers in models.items()
            }

        (selected_cost,) = run_pruning_loop(
            initial_centers, SWEEP, step, compute_costs
        ).sum_dist.values()
        return selected_cost / best_cost - 1

    assert (
        max(
            compute_relative_excess_cost(*random_pruning_case(seed))
            for seed in range(500)
        )
        <= 0.03
    )
