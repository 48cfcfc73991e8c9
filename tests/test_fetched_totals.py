"""Test that the data collected to the driver per pass scales with model size, regardless of task count."""

import numpy as np

from flockwise.operators import blocks as blocks_module
from flockwise.operators.blocks import cached_blocks
from flockwise.operators.centers import Centers
from flockwise.operators.totals import block_totals, cluster_totals, coordinates
from tests.brute_force import points_frame


def test_group_totals_are_merged_across_tasks_before_collect(spark, monkeypatch):
    monkeypatch.setattr(blocks_module, "LARGE_POINTS_PER_CORE", 0)
    points = np.random.default_rng(3).random((3_000, 13))
    num_groups = 30
    initial_centers = Centers.numbered(points[:25])
    cohorts = {group: group for group in range(num_groups)}
    points_df = points_frame(spark, points).repartition(8)
    collected = []
    to_arrow = type(points_df).toArrow

    def to_arrow_spy(df):
        collected.append(to_arrow(df))
        return collected[-1]

    with cached_blocks(points_df, 13, cohort=f"point_id % {num_groups}") as blocks:
        monkeypatch.setattr(type(points_df), "toArrow", to_arrow_spy)
        totals = cluster_totals(
            blocks,
            dict.fromkeys(cohorts, initial_centers),
            coordinates,
            cohorts=cohorts,
        )
    assert (
        0
        < sum(table.nbytes for table in collected)
        < 2 * sum(array.nbytes for array in totals.values())
    )
    for group, actual in totals.items():
        np.testing.assert_allclose(
            actual,
            block_totals(
                points[group::num_groups], group, initial_centers, [coordinates]
            ),
        )
