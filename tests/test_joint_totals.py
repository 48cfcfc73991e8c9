"""Tests for computing totals and final SSE of several models in one pass, checked against per-point distances."""

import numpy as np
import pytest

from flockwise.functions import geometry
from flockwise.operators import gap, joint_totals, lloyd
from flockwise.operators.blocks import cached_blocks, scan_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import block_totals, coordinates, distance_to
from tests.brute_force import points_frame

RANDOM_POINTS = np.random.default_rng(8).random((6_000, 3))


@pytest.mark.parametrize(
    ("scale", "offset"),
    [(1, 0), (1, 1e9), (1e-22, 0), (1e-50, 0), (1e17, 0), (1e200, 0)],
)
def test_single_precision_does_not_change_labels(scale, offset):
    grid = np.round(RANDOM_POINTS * 4)
    points = (
        np.concatenate([grid, grid + 1e-9 * RANDOM_POINTS, 4 * RANDOM_POINTS]) * scale
        + offset
    )
    models = [
        points[:1],
        points[:7],
        points[[3, 3, 4]],
        points[-20:],
        points[:9, :2],
        points[-255:],
        points[-300:],
    ]
    for centers, labels in zip(
        models, geometry.make_multi_model_assigner(models)(points), strict=True
    ):
        expected = geometry.distances(
            points[:, None, : centers.shape[1]], centers
        ).argmin(axis=1)
        np.testing.assert_array_equal(labels, expected)


@pytest.mark.parametrize(("width", "offset"), [(3, 0), (2, 0), (1, 0), (3, 1e7)])
def test_joint_aggregation_matches_per_model_totals_and_sse(spark, width, offset):
    points = RANDOM_POINTS[:, :width] + offset
    models = {
        k: Centers.numbered(points[:k]).measured_over(1 if k == 5 else None)
        for k in range(13)
    }
    blocks = scan_blocks(
        points_frame(spark, points).coalesce(2), width, cohort="point_id % 2"
    )
    results = joint_totals.totals_and_sse(blocks, models, {k: k % 2 for k in models})
    for k, centers in models.items():
        expected = block_totals(
            points[k % 2 :: 2], k, centers, [coordinates, distance_to(models)]
        )
        np.testing.assert_allclose(results[k][0], expected[:, :-2], rtol=1e-12)
        assert results[k][1] == pytest.approx(expected[:, -1].sum(), rel=1e-10)


def test_gap_statistic_does_not_cache_noise_or_compute_per_point_distances(
    spark, monkeypatch
):
    cached_row_counts = []

    def cached_blocks_spy(points, *args, **kwargs):
        cached_row_counts.append(points.count())
        return cached_blocks(points, *args, **kwargs)

    monkeypatch.setattr(gap, "cached_blocks", cached_blocks_spy)
    for module in (lloyd, joint_totals):
        monkeypatch.setattr(
            module,
            "distance_to",
            lambda models: pytest.fail("distances were measured one by one"),
        )
    assert (
        gap.gap_curve(
            points_frame(spark, RANDOM_POINTS), 3, [1], noise_sets=1, restarts=1
        ).count()
        == 1
    )
    assert cached_row_counts == [len(RANDOM_POINTS)]


def test_fit_passes_and_initialization_use_identical_noise(spark, monkeypatch):
    monkeypatch.setattr(gap, "_NOISE_POINTS_PER_BLOCK", 2_500)
    mins = [-3.0, 0.1, 2.0]
    maxs = [7.5, 0.3, 2.0]
    seed = -11
    with cached_blocks(points_frame(spark, RANDOM_POINTS), 3) as data_blocks:
        blocks = gap._with_noise(data_blocks, mins, maxs, seed, 2)
        decoded_blocks = [
            block
            for batch in blocks.frame.toArrow().to_batches()
            for block in blocks.decode(batch, 3)
        ]
    noise = [
        gap._generate_noise(
            spark, mins, maxs, len(RANDOM_POINTS), seed, set_id
        ).collect()
        for set_id in range(2)
    ]
    for cohort, expected in enumerate(
        [RANDOM_POINTS.tolist(), *([row.features for row in rows] for rows in noise)]
    ):
        points = np.concatenate(
            [block.points for block in decoded_blocks if block.cohort == cohort]
        )
        assert sorted(points.tolist()) == sorted(expected)
