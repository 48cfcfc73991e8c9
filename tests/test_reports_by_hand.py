"""Tests for reports against hand-computed results, using five points that vary in a single feature."""

from datetime import date, datetime

import pytest

from flockwise.flights import FEATURES, WIDTH
from flockwise.plans import reporting, scaling, selection
from tests import awkward_tables

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
# Each row is (month, day, airport, value). Initial centers 0 and 5 give {0, 2} and {3, 10, 11}; fitting reassigns 3.
POINTS = [
    (1, 5, "A", 0),
    (1, 6, "A", 2),
    (1, 28, "A", 3),
    (2, 5, "B", 10),
    (2, 27, "B", 11),
]


def pad_vector(*values):
    return [*map(float, values), *[0.0] * (WIDTH - len(values))]


def make_tables(flights, centers):
    timestamps = [datetime(2023, month, day) for month, day, _, _ in POINTS]
    return {
        "flight_points": [
            (i, ts, ts, "Q", POINTS[i][2], *pad_vector(POINTS[i][3]))
            for i, ts in enumerate(timestamps)
        ],
        "flights": [
            (i, timestamps[i % 5], *[None] * 5, *map(str, pad_vector(*values)))
            for i, values in enumerate(flights)
        ],
        "start_centers": [(i, pad_vector(*center)) for i, center in enumerate(centers)],
        "sweep_centers": [
            (7, i, pad_vector(*center)) for i, center in enumerate(centers)
        ],
        "scaler_stats": [(FEATURES[0], 1.0, 2.0, 1.0, 10.0)],
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(
        plan, centers=((0,), (5,)), flights=tuple((value,) for *_, value in POINTS)
    ):
        return plan(
            spark, awkward_tables.write(tmp_path, make_tables(flights, centers))
        )

    return run_plan


def assert_rows(df, *expected):
    assert sorted(map(tuple, df.collect())) == [pytest.approx(row) for row in expected]


def test_cluster_profiles(run):
    # Values are scaled by 1/11, so centers 0 and 1 put the cluster boundary at a raw value of 5.5.
    profiles_df = (
        run(reporting.cluster_profiles, centers=[(0,), (1,)])
        .filter(f"feature = '{FEATURES[0]}'")
        .drop("feature")
    )
    assert_rows(
        profiles_df,
        (0, 3, 5 / 3, (7 / 3) ** 0.5, 0, 2, 3),
        (1, 2, 10.5, 0.5**0.5, 10, 10.5, 11),
    )


def test_airport_mix(run):
    mix_df = run(reporting.airport_cluster_mix)
    assert_rows(
        mix_df,
        ("A", 0, 2, 2 / 3, 5 / 3, True),
        ("A", 1, 1, 1 / 3, 5 / 9, False),
        ("B", 1, 2, 1, 5 / 3, True),
    )


def test_monthly_drift(run):
    assert_rows(
        run(reporting.monthly_cluster_drift),
        (JANUARY, 0, 2, 2 / 3, 1, None),
        (JANUARY, 1, 1, 1 / 3, 2, None),
        (FEBRUARY, 0, 0, 0, None, -2 / 3),
        (FEBRUARY, 1, 2, 1, 5.5, 2 / 3),
    )


def test_feature_separation(run):
    # The total sum of squares is 98.8 (mean 5.2); the within-cluster sums are 2 and 38 (means 1 and 8).
    separation_df = run(reporting.feature_separation).filter(
        f"feature IN {FEATURES[:2]}"
    )
    assert_rows(
        separation_df, (FEATURES[1], 0, 0, None), (FEATURES[0], 98.8, 40, 58.8 / 98.8)
    )


def test_refit_migration(run):
    assert_rows(
        run(reporting.refit_migration), (0, 0, 2, 1), (1, 0, 1, 1 / 3), (1, 1, 2, 2 / 3)
    )


def test_holdout_cost(run):
    # With 3 and 11 held out, the centers converge to 1 and 10.
    assert_rows(run(selection.holdout_cost_by_k), (7, 2, 3, 2, 2 / 3, 1.5))


def test_range_drift(run):
    drift_df = (
        run(scaling.scaler_range_drift)
        .filter(f"feature = '{FEATURES[0]}'")
        .drop("feature")
    )
    assert_rows(drift_df, (JANUARY, 3, 1, 0, 1 / 3), (FEBRUARY, 2, 0, 1, 4.75))


def test_scaler_comparison(run):
    # Under min-max scaling, (0, 1) is equidistant from both initial centers and is assigned to the first. The second
    # feature has lower variance (4/25 vs. 6/25), so z-scoring weights it more and assigns (0, 1) to the second center.
    flights = [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1)]
    assert_rows(
        run(reporting.scaler_comparison, [(0, 0), (1, 1)], flights),
        (0, 0, 1),
        (0, 1, 1),
        (1, 1, 3),
    )
