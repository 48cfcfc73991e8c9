"""Tests for resuming, replaying and reordering stateful jobs. The malformed lines are synthetic test data."""

from datetime import date

import numpy as np
import pytest

from flockwise.flights import FEATURES
from flockwise.incremental.assignments import AssignmentTable
from flockwise.incremental.csv_loads import CsvLoads
from flockwise.incremental.model_history import ModelHistory
from flockwise.incremental.months import loaded_in, get_load_months
from flockwise.incremental.resumable import ResumableFit, ResumableSweep
from flockwise.incremental.stats_history import StatsHistory
from flockwise.incremental.totals_history import TotalsHistory
from flockwise.operators import settled
from flockwise.operators.centers import Centers
from flockwise.operators.lloyd import SWEEP, StopRule
from flockwise.operators.totals import cluster_totals
from flockwise.plans import inputs, scaling_sql, upkeep, upkeep_sql
from flockwise.sources.tables import read_table
from tests import brute_force
from tests.brute_force import COLUMNS, points_frame
from tests.comparing import assert_matches_sql

RANDOM_POINTS = np.random.default_rng(11).random((300, 2))


def file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


@pytest.fixture
def flights(spark, awkward_data):
    return read_table(spark, awkward_data, "flights")


def test_resumed_fit_matches_uninterrupted_fit_and_rerun_is_noop(spark, tmp_path):
    points_df = points_frame(spark, RANDOM_POINTS)
    initial_centers = Centers.numbered(RANDOM_POINTS[[0, 1, 2, 2, 3]])
    checkpoint_dir = tmp_path / "paused"
    uninterrupted = ResumableFit(spark, str(tmp_path / "unbroken"), initial_centers)
    uninterrupted.run(points_df)

    paused = ResumableFit(spark, str(checkpoint_dir), initial_centers)
    paused.run(points_df, pause_when=lambda fit: fit.iterations == 3)
    assert (paused.log().count(), paused.centers().count()) == (3, 0)
    (checkpoint_dir / "log/_draft-0").write_text('{"round_no": 4, "k_eff')
    resumed = ResumableFit(spark, str(checkpoint_dir), initial_centers)
    resumed.run(points_df)

    log = sorted(resumed.log().collect())
    assert log == sorted(uninterrupted.log().collect())
    assert (np.diff([row.sse for row in log]) <= 0).all()
    final_centers = [row.center for row in sorted(resumed.centers().collect())]
    np.testing.assert_allclose(
        final_centers, brute_force.lloyd(RANDOM_POINTS, initial_centers.vectors).centers
    )
    mtimes_before = file_mtimes(checkpoint_dir)
    ResumableFit(spark, str(checkpoint_dir), initial_centers).run(points_df)
    assert file_mtimes(checkpoint_dir) == mtimes_before
    with pytest.raises(ValueError, match="other settings: tolerance"):
        ResumableFit(
            spark, str(checkpoint_dir), initial_centers, StopRule(tolerance=0.5)
        )


def test_resumed_sweep_fits_only_unfinished_configs(spark, tmp_path, monkeypatch):
    points_df = points_frame(spark, RANDOM_POINTS)
    initial_centers = {k: Centers.numbered(RANDOM_POINTS[:k]) for k in (1, 4)}
    paused = ResumableSweep(spark, str(tmp_path), initial_centers)
    paused.run(
        points_df, pause_when=lambda fits: any(map(SWEEP.finished, fits.values()))
    )
    assert [row.config_id for row in paused.summaries().collect()] == [1]

    fitted_config_ids = []

    def cluster_totals_spy(blocks, models, *measures, **kwargs):
        fitted_config_ids.extend(models)
        return cluster_totals(blocks, models, *measures, **kwargs)

    monkeypatch.setattr(settled, "cluster_totals", cluster_totals_spy)
    resumed = ResumableSweep(spark, str(tmp_path), initial_centers)
    expected = brute_force.lloyd(RANDOM_POINTS, RANDOM_POINTS[:4])
    resumed.run(points_df)
    assert fitted_config_ids == [4] * (expected.iterations - 2)
    assert sorted(resumed.summaries().select("config_id", "rounds").collect()) == [
        (1, 2),
        (4, expected.iterations),
    ]
    np.testing.assert_allclose(
        [row.center for row in sorted(resumed.centers().collect())][1:],
        expected.centers,
    )
    mtimes_before = file_mtimes(tmp_path)
    ResumableSweep(spark, str(tmp_path), initial_centers).run(points_df)
    assert file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_quarterly_refit_warm_starts_from_previous_version(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = brute_force.read_points(data_dir)
    seeds = brute_force.read_centers(data_dir)
    quarters = rows.loaded_at.dt.to_period("Q").dt.start_time.dt.date
    versions = (
        upkeep.kmeans_warm_refit(spark, data_dir).orderBy("cluster_id").toPandas()
    )
    assert set(versions.quarter_start) == set(quarters)
    initial_centers = np.stack(seeds.center)
    for quarter, version in versions.groupby("quarter_start"):
        fit = brute_force.lloyd(
            rows.loc[quarters <= quarter, COLUMNS].to_numpy(), initial_centers
        )
        assert version.cluster_id.tolist() == seeds.cluster_id.iloc[fit.kept].tolist()
        assert (version.n.tolist(), set(version.rounds)) == (
            fit.sizes.tolist(),
            {fit.iterations},
        )
        np.testing.assert_allclose(version[COLUMNS], fit.centers)
        initial_centers = np.stack(seeds.center)
        initial_centers[fit.kept] = fit.centers


def test_refitting_a_quarter_overwrites_its_version(spark, tmp_path, awkward_data):
    points_df = inputs.points(spark, awkward_data)
    last_quarter = date(2023, 10, 1)
    history = ModelHistory(
        spark, str(tmp_path), inputs.start_centers(spark, awkward_data)
    )
    history.refit(points_df.where("point_id > 0"))
    history.refit(points_df, [last_quarter])
    sizes = dict(history.versions().groupBy("quarter_start").sum("n").collect())
    assert (len(sizes), sizes[last_quarter]) == (3, points_df.count())


def test_monthly_stats_merge_is_idempotent(spark, tmp_path, awkward_data, flights):
    months = get_load_months(flights)
    for month in [*months, months[1]]:
        history = StatsHistory(spark, str(tmp_path), FEATURES)
        history.merge(flights.where(loaded_in(month)))
    assert_matches_sql(history.versions(), scaling_sql.SCALER_STATS_MERGE, awkward_data)


def test_stats_merge_rejects_backfill_of_skipped_month(spark, tmp_path, flights):
    history = StatsHistory(spark, str(tmp_path), FEATURES)
    assert history.merge(flights.where(loaded_in(date(2023, 3, 1)))) == [
        date(2023, 3, 1)
    ]
    with pytest.raises(ValueError, match="2023-01 arrives after 2023-03"):
        history.merge(flights)


@pytest.mark.parametrize("kind", ["statistics", "totals"])
def test_partial_then_full_month_merge_matches_single_merge(
    spark, tmp_path, small_data, kind
):
    def open_history():
        if kind == "totals":
            return TotalsHistory(
                spark, str(tmp_path), inputs.saved_model(spark, small_data)
            )
        return StatsHistory(spark, str(tmp_path), FEATURES)

    flights_df = read_table(spark, small_data, "flights")
    february = date(2023, 2, 1)
    partial_df = flights_df.where("loaded_at < '2023-02-15'")
    assert open_history().merge(partial_df) == [date(2023, 1, 1), february]
    assert open_history().merge(partial_df) == []
    with pytest.raises(
        ValueError, match="2023-02 comes without rows that were merged before"
    ):
        open_history().merge(flights_df.where("loaded_at >= '2023-02-05'"))
    assert open_history().merge(flights_df)[0] == february
    with pytest.raises(ValueError, match="2023-02 arrives after"):
        open_history().merge(partial_df)
    sql = (
        upkeep_sql.CLUSTER_TOTALS_MERGE
        if kind == "totals"
        else scaling_sql.SCALER_STATS_MERGE
    )
    assert_matches_sql(open_history().versions(), sql, small_data)


def test_assignment_upsert_handles_replayed_and_out_of_order_batches(
    spark, tmp_path, awkward_data, flights
):
    months = get_load_months(flights)
    model = inputs.saved_model(spark, awkward_data)
    for month in [*reversed(months), months[1]]:
        table = AssignmentTable(spark, str(tmp_path), model)
        table.merge(flights.where(loaded_in(month)))
    assert_matches_sql(table.read(), upkeep_sql.ASSIGNMENTS_UPSERT, awkward_data)
    valid_df = inputs.valid_flights(spark, awkward_data, "flight_id", "loaded_at")
    assert (
        table.quarantined().count()
        == flights.distinct().count() - valid_df.distinct().count()
        > 0
    )


def test_csv_load_audits_every_line_and_reload_overwrites_file_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text('ref,x\nr1,1\nr1,1\n\nref,x\nr2\n"r,3",2,extra\n')
    (input_dir / "b.csv").write_text("ref,x\nr4,NA\nr5,5\n")
    (input_dir / "c.csv").write_text("ref,x\n")
    loads = CsvLoads(spark, str(tmp_path / "table"), ["ref", "x"], ["x"])
    assert loads.loaded().count() == 0
    loads.load(str(input_dir))
    assert sorted(loads.audit().collect()) == [
        ("a.csv", 5, 2, 1, 2),
        ("b.csv", 2, 0, 1, 1),
        ("c.csv", 0, 0, 0, 0),
    ]

    (input_dir / "b.csv").write_text("ref,x\nr4,4\n")
    loads.load(str(input_dir / "b.csv"))
    assert sorted(loads.loaded().collect()) == [
        ("a.csv", "r1", 1),
        ("a.csv", "r1", 1),
        ("b.csv", "r4", 4),
    ]
    assert sorted(loads.quarantined().collect()) == [
        ("a.csv", '"r,3",2,extra', "wrong number of cells"),
        ("a.csv", "r2", "wrong number of cells"),
        ("a.csv", "ref,x", "x is not a number"),
    ]
