"""Tests for cluster assignment and Lloyd's algorithm: hand-computed cases and invariants of every fit."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from flockwise.operators import blocks as blocks_module
from flockwise.operators import centers as centers_module
from flockwise.operators import per_group, settled, totals
from flockwise.operators.assign import assign, assign_with_margin, label_rows
from flockwise.operators.blocks import cached_blocks, scan_blocks
from flockwise.operators.centers import Centers, centers_table, load_centers
from flockwise.operators.lloyd import StopRule, fit_many, fit_one
from flockwise.session import TooLargeError
from tests import brute_force
from tests.brute_force import points_frame

BOX = [(0, 0), (0, 4), (10, 0), (10, 4)]
RANDOM_POINTS = np.random.default_rng(5).random((12_000, 3))
SHORT_STOP_RULE = StopRule(max_iterations=6)


def test_drops_empty_cluster_and_preserves_other_ids(spark):
    fit = fit_one(
        scan_blocks(points_frame(spark, BOX), 2),
        Centers.numbered([(0, 0), (100, 100), (10, 0)]),
    )
    assert list(fit.clusters()) == [(0, [0, 2], 2), (2, [10, 2], 2)]


def test_assignment_breaks_ties_by_lowest_cluster_id(spark):
    centers_df = centers_table(
        spark, Centers(np.array([7, -3]), np.array([[0.0, 0.0], [10.0, 0.0]]))
    )
    assignment = assign_with_margin(
        points_frame(spark, [(5, 0)]), load_centers(centers_df, 2)
    ).first()
    assert (assignment.cluster_id, assignment.second_cluster_id, assignment.margin) == (
        -3,
        7,
        0,
    )


def test_excluding_a_dimension_can_change_assignment(spark):
    point_df = points_frame(spark, [(1, 9)])
    centers = Centers.numbered([(0, 0), (3, 9)])
    assert assign(point_df, centers).first()[-2:] == (1, 2)
    assert assign(point_df, centers.measured_over(1)).first()[-2:] == (0, 1)
    with pytest.raises(ValueError, match="dims"):
        centers.measured_over(3)


def test_single_center_has_null_margin_and_invalid_row_has_null_cluster(spark):
    points_df = points_frame(spark, [(3, 4), (math.nan, 0)])
    center = Centers.numbered([(0, 0)])
    assert [
        row[2:] for row in assign_with_margin(points_df.limit(1), center).collect()
    ] == [(0, 5, None, None, None)]
    assert [row[2:] for row in label_rows(points_df, center).collect()] == [
        (0, 5),
        (None, None),
    ]


def test_fit_rejects_non_finite_points(spark):
    with pytest.raises(PythonException, match="must be finite"):
        fit_one(
            scan_blocks(points_frame(spark, [(math.inf, 0)]), 2),
            Centers.numbered([(0, 0)]),
        )


def test_load_centers_rejects_model_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(centers_module, "MAX_MODEL_VALUES", 6)
    with pytest.raises(TooLargeError):
        load_centers(centers_table(spark, Centers.numbered(BOX)), 2)


@pytest.mark.parametrize("dims", [None, 2])
def test_each_sweep_config_matches_independent_fit(spark, dims):
    initial_centers = {
        k: Centers.numbered(RANDOM_POINTS[:k]).measured_over(dims) for k in (1, 2, 20)
    }
    with cached_blocks(points_frame(spark, RANDOM_POINTS), 3) as blocks:
        fits = fit_many(blocks, initial_centers, StopRule(max_iterations=15))
    for k, fit in fits.items():
        expected = brute_force.lloyd(RANDOM_POINTS, RANDOM_POINTS[:k], 15, dims)
        assert (fit.iterations, fit.sizes.tolist()) == (
            expected.iterations,
            expected.sizes.tolist(),
        )
        np.testing.assert_allclose(fit.centers.vectors, expected.centers)


@pytest.mark.parametrize(("partitions", "fetched"), [(1, 10**6), (48, 10**6), (5, 0)])
def test_fit_is_independent_of_partitioning_and_merge_strategy(
    spark, monkeypatch, partitions, fetched
):
    monkeypatch.setattr(totals, "MAX_FETCHED_PARTIALS", fetched)
    with cached_blocks(
        points_frame(spark, RANDOM_POINTS).repartition(partitions), 3
    ) as blocks:
        assert blocks.size == len(RANDOM_POINTS)
        fit = fit_one(blocks, Centers.numbered(RANDOM_POINTS[:5]), SHORT_STOP_RULE)
    np.testing.assert_allclose(
        fit.centers.vectors,
        brute_force.lloyd(RANDOM_POINTS, RANDOM_POINTS[:5], 6).centers,
    )


@pytest.mark.parametrize(("dims", "cohorts"), [(None, None), (2, {9: 0, 14: 1})])
def test_skipping_stable_points_reduces_reads_without_changing_fit(
    spark, monkeypatch, dims, cohorts
):
    points_read = []

    def spy_cluster_totals(blocks, *args, **kwargs):
        points_read.append(blocks.size)
        return totals.cluster_totals(blocks, *args, **kwargs)

    monkeypatch.setattr(blocks_module, "LARGE_POINTS_PER_CORE", 0)
    monkeypatch.setattr(settled, "cluster_totals", spy_cluster_totals)
    initial_centers = {
        k: Centers.numbered(RANDOM_POINTS[:k]).measured_over(dims) for k in (9, 14)
    }
    with cached_blocks(
        points_frame(spark, RANDOM_POINTS), 3, cohort="point_id div 6000"
    ) as blocks:
        fits = fit_many(blocks, initial_centers, cohorts=cohorts)
    assert sum(size < len(RANDOM_POINTS) / 2 for size in points_read) > 5
    for k, fit in fits.items():
        cohort_points = (
            np.split(RANDOM_POINTS, 2)[cohorts[k]] if cohorts else RANDOM_POINTS
        )
        expected = brute_force.lloyd(cohort_points, RANDOM_POINTS[:k], 100, dims)
        assert (fit.iterations, fit.sizes.tolist()) == (
            expected.iterations,
            expected.sizes.tolist(),
        )
        np.testing.assert_allclose(fit.centers.vectors, expected.centers, rtol=1e-12)


def test_coalesces_large_input_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "LARGE_POINTS_PER_CORE", 0)
    partitions = 10 * spark.sparkContext.defaultParallelism
    with cached_blocks(
        spark.range(0, 1_000, 1, partitions).selectExpr(
            "array(double(id)) AS features"
        ),
        1,
    ) as blocks:
        assert blocks.frame.rdd.getNumPartitions() == blocks.partitions < partitions
        assert list(fit_one(blocks, Centers.numbered([[0]])).clusters()) == [
            (0, [499.5], 1_000)
        ]
    monkeypatch.setattr(blocks_module, "_MAX_TASK_BYTES", 8)
    with cached_blocks(
        spark.range(0, 1_000, 1, partitions).selectExpr(
            "array(double(id)) AS features"
        ),
        1,
    ) as blocks:
        assert (
            blocks.partitions == partitions
        ), "no partitions are joined into a task that would be too large"


def test_fit_tolerates_cache_eviction_and_blocks_are_unpersisted_on_exit(spark):
    with cached_blocks(points_frame(spark, RANDOM_POINTS), 3) as blocks:
        before = fit_one(blocks, Centers.numbered(RANDOM_POINTS[:5]), SHORT_STOP_RULE)
        spark.catalog.clearCache()
        after = fit_one(blocks, Centers.numbered(RANDOM_POINTS[:5]), SHORT_STOP_RULE)
    assert after.centers.vectors.tolist() == before.centers.vectors.tolist()
    with cached_blocks(points_frame(spark, RANDOM_POINTS), 3) as blocks:
        assert blocks.frame.storageLevel.useMemory
    assert not blocks.frame.storageLevel.useMemory


@pytest.mark.parametrize(
    ("max_group_points", "model_values"), [(None, 10**6), (100, 10**6), (100, 12)]
)
def test_per_group_models_match_for_single_task_and_distributed_fits(
    spark, monkeypatch, max_group_points, model_values
):
    monkeypatch.setattr(centers_module, "MAX_MODEL_VALUES", model_values)
    points_by_site = {
        "hub": RANDOM_POINTS[:500],
        None: RANDOM_POINTS[500:800],
        "small": RANDOM_POINTS[800:899],
        "lone": RANDOM_POINTS[899:900],
    }
    site_expr = "CASE WHEN point_id < 500 THEN 'hub' WHEN point_id = 899 THEN 'lone' WHEN point_id >= 800 THEN 'small' END"
    points_df = points_frame(spark, RANDOM_POINTS[:900]).selectExpr(
        "*", f"{site_expr} AS site"
    )
    models = per_group.fit_per_group(
        points_df,
        "site",
        Centers.numbered(RANDOM_POINTS[:4]),
        SHORT_STOP_RULE,
        max_group_points=max_group_points,
    )
    models = models.orderBy("cluster_id").collect()
    for site, site_points in points_by_site.items():
        expected, model = brute_force.lloyd(site_points, RANDOM_POINTS[:4], 6), [
            row for row in models if row.site == site
        ]
        assert [(row.cluster_id, row.n) for row in model] == list(
            zip(expected.kept, expected.sizes, strict=True)
        )
        assert {row.rounds for row in model} == {expected.iterations}
        np.testing.assert_allclose([row.center for row in model], expected.centers)
