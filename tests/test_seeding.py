"""Tests for sampling and cluster center initialization."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from flockwise.operators.blocks import cached_blocks
from flockwise.operators.spread_seeding import farthest_first
from flockwise.plans import exports, seeding
from tests import brute_force
from tests.brute_force import COLUMNS, points_frame


def test_bernoulli_sample_has_expected_size_overall_and_per_origin(spark, medium_data):
    points_pdf = pd.read_parquet(f"{medium_data}/flight_points.parquet")
    sample_pdf = seeding.bernoulli_sample(spark, medium_data).toPandas()
    assert not sample_pdf.duplicated(["pct", "point_id"]).any()
    for pct in (50, 10):
        p, is_sampled = pct / 100, points_pdf.point_id.isin(
            sample_pdf.point_id[sample_pdf.pct == pct]
        )
        for mask in [
            is_sampled,
            *[
                group
                for _, group in is_sampled.groupby(points_pdf.origin, dropna=False)
            ],
        ]:
            assert (
                abs(mask.sum() - len(mask) * p)
                <= 5 * math.sqrt(len(mask) * p * (1 - p)) + 3
            )


def test_seed_grid_expands_k_values_into_restarts_seeded_from_input_points(
    spark, awkward_data, tmp_path
):
    seeds_pdf = (
        seeding.seed_grid(spark, awkward_data, store=str(tmp_path))
        .orderBy("config_id", "cluster_id")
        .toPandas()
    )
    rejection_counts = Counter(pd.read_parquet(tmp_path / "rejected").reason)
    assert rejection_counts == {
        "not a positive integer": 9,
        "more clusters than points": 1,
    }
    assert seeds_pdf[
        ["config_id", "k", "restart"]
    ].drop_duplicates().values.tolist() == [[-4, 2, 0], [-1, 3, 0], [5, 2, 1]]
    assert seeds_pdf.cluster_id.tolist() == [0, 1, 0, 1, 2, 0, 1]
    assert not seeds_pdf.duplicated(["config_id", "point_id"]).any()
    assert (
        seeds_pdf[COLUMNS].values
        == brute_force.read_points(awkward_data).loc[seeds_pdf.point_id, COLUMNS].values
    ).all()


def test_seed_centers_returns_k_distinct_points(spark, awkward_data):
    seeds_pdf = seeding.seed_centers(spark, awkward_data).toPandas()
    assert sorted(seeds_pdf.cluster_id) == list(range(25))
    assert (
        len(set(seeds_pdf.point_id) & set(brute_force.read_points(awkward_data).index))
        == 25
    )


def test_exported_seed_sets_contain_only_input_points(spark, awkward_data):
    seeds_pdf = exports.seed_sets_write(spark, awkward_data).toPandas()
    assert seeds_pdf.groupby("config_id").size().tolist() == [
        k for k in range(2, 8) for _ in range(4)
    ]
    assert set(map(tuple, seeds_pdf[COLUMNS].values)) <= set(
        map(tuple, brute_force.read_matrix(awkward_data))
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_farthest_first_matches_brute_force_traversal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    point_ids = brute_force.read_points(data_dir).index
    points = brute_force.read_matrix(data_dir)
    seed_indices, seed_distances = [], []
    for _ in range(25):
        min_distances = brute_force.pairwise_distances(
            points, points[seed_indices] if seed_indices else points.mean(axis=0)[None]
        ).min(axis=1)
        seed_indices.append(min_distances.argmax())
        seed_distances.append(min_distances.max())
    seeds_pdf = (
        seeding.farthest_first_seeds(spark, data_dir).orderBy("cluster_id").toPandas()
    )
    assert seeds_pdf.point_id.tolist() == point_ids[seed_indices].tolist()
    np.testing.assert_allclose(seeds_pdf.dist, seed_distances)


def test_farthest_first_breaks_ties_by_id_and_stops_when_only_duplicates_remain(spark):
    with cached_blocks(
        points_frame(spark, [[0], [2], [-2], [2], [0], [-2]]), 1, id_column="point_id"
    ) as blocks:
        seeds = farthest_first(blocks, 25)
    assert (seeds.ids.tolist(), seeds.scores.tolist()) == ([1, 2, 0], [2, 4, 2])
