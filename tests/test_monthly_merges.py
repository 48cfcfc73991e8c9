"""Tests for monthly batch merges: scans, shuffles and edge-case rows. The flight data is synthetic."""

import re
import uuid
from datetime import date, datetime

import numpy as np
import pytest

from flockwise.incremental import totals_history
from flockwise.incremental.assignments import AssignmentTable
from flockwise.incremental.totals_history import TotalsHistory
from flockwise.operators.centers import Centers
from flockwise.operators.scaling import FeatureStats
from flockwise.operators.scoring import Scorer
from flockwise.session import collect_bounded, cut_lineage, local_table
from flockwise.sources import keyed_table
from flockwise.sources.keyed_table import KeyedTable

# Scaling is a no-op. Values up to 50 are assigned to cluster 0, larger values to cluster 1.
MODEL = Scorer(
    {"x": FeatureStats(min_value=0.0, max_value=1.0)},
    Centers.numbered(np.array([[0.0], [100.0]])),
)

# Each row is (flight ID, month, day, raw feature value).
EDGE_CASE_FLIGHTS = [
    *[(None, 1, 2, "1"), (None, 1, 3, "2"), (None, 2, 1, "90"), (None, 3, 1, "6")],
    *[(1, 1, 1, "70"), (1, 1, 9, "4"), (1, 1, 9, "4"), (1, 2, 5, None), (1, 3, 5, "8")],
    *[(2, 1, 4, "80"), (2, 2, 4, "10"), (2, 4, 4, "NA")],
]


def make_flights(spark, rows):
    timestamped_rows = [
        (flight_id, datetime(2023, month, day), value)
        for flight_id, month, day, value in rows
    ]
    return local_table(
        spark, timestamped_rows, "flight_id bigint, loaded_at timestamp_ntz, x string"
    )


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_aggregates_cached_features_without_extra_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def collect_and_explain(df, description):
        rows = collect_bounded(df, description)
        df.explain()
        return rows

    monkeypatch.setattr(totals_history, "collect_bounded", collect_and_explain)
    TotalsHistory(spark, str(tmp_path), MODEL).merge(
        make_flights(spark, EDGE_CASE_FLIGHTS)
    )
    plan = capsys.readouterr().out
    aggregate_subplan = re.search(
        r"partial_sum.*?InMemoryTableScan[^\n]*", plan, re.DOTALL
    )[0]
    assert "Exchange" not in aggregate_subplan
    assert re.search(
        r"partial_max_by\(struct\([^)]*\), loaded_at#", plan
    ), "ranked without a second struct per row"


def test_totals_merge_handles_duplicates_invalid_values_and_null_ids(spark, tmp_path):
    flights_df = make_flights(spark, EDGE_CASE_FLIGHTS)
    history = TotalsHistory(spark, str(tmp_path), MODEL)
    assert history.merge(flights_df.filter("FALSE")) == []
    assert not list(tmp_path.iterdir())
    assert history.merge(flights_df.filter("month(loaded_at) <= 2")) == [
        date(2023, 1, 1),
        date(2023, 2, 1),
    ]
    assert history.merge(flights_df) == [date(2023, 3, 1), date(2023, 4, 1)]
    assert history.merge(flights_df) == []
    # Rows with a null ID count as one flight within a merge, and later merges cannot update that flight.
    assert sorted(
        history.versions()
        .selectExpr("month(month_start)", "cluster_id", "n", "x")
        .collect()
    ) == [
        *[(1, 0, 2, 3), (1, 1, 1, 80)],
        *[(2, 0, 1, 10), (2, 1, 1, 90)],
        *[(3, 0, 3, 8), (3, 1, 1, 90)],
        *[(4, 0, 2, 7), (4, 1, 1, 90)],
    ]


def test_totals_merge_fails_on_null_load_timestamp(spark, tmp_path):
    flights_df = make_flights(spark, EDGE_CASE_FLIGHTS)
    null_timestamp_df = flights_df.selectExpr(
        "flight_id", "if(x = '80', NULL, loaded_at) AS loaded_at", "x"
    )
    with pytest.raises(AttributeError):
        TotalsHistory(spark, str(tmp_path), MODEL).merge(null_timestamp_df)
    assert not list(tmp_path.iterdir())


def test_rows_written_without_shuffle_are_deduplicated_on_read_and_compaction(
    spark, tmp_path
):
    schema = "id int, version int"

    def open_table():
        return KeyedTable(
            spark, str(tmp_path), schema, ["id"], version="version", fold_every=2
        )

    updates_df = local_table(spark, [(1, 5), (1, 4), (None, 1), (None, 2)], schema)
    assert (
        count_jobs(spark, lambda: open_table().upsert(updates_df, compact=False)) == 1
    )
    assert open_table().read().orderBy("id").collect() == [(None, 2), (1, 5)]
    open_table().upsert(
        local_table(spark, [(1, 3), (2, 1), (2, 1)], schema), compact=False
    )
    assert open_table().read().orderBy("id").collect() == [(None, 2), (1, 5), (2, 1)]


def test_lookup_prescans_stored_keys_only_for_large_key_sets(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    file_scan_flags = []
    keys_df = local_table(spark, [(3,), (3,), (None,), (7,), (99,)], "id bigint")
    assert count_jobs(spark, lambda: table.lookup(keys_df)) == 0
    table.upsert(spark.range(10).selectExpr("id", "-id AS value"))

    def spy_cut_lineage(df):
        file_scan_flags.append(bool(df.inputFiles()))
        return cut_lineage(df)

    monkeypatch.setattr(keyed_table, "cut_lineage", spy_cut_lineage)
    for key_threshold in (5, 4):
        monkeypatch.setattr(keyed_table, "FEW_KEYS", key_threshold)
        assert sorted(table.lookup(keys_df).collect()) == [(3, -3), (7, -7)]
    assert file_scan_flags == [False, False, True]
    assert (
        table.lookup(keys_df.filter("id IS NULL")).collect()
        == table.lookup(keys_df.filter("FALSE")).collect()
        == []
    )


def test_assignment_merge_handles_duplicates_invalid_values_and_null_ids(
    spark, tmp_path
):
    flights_df = make_flights(spark, EDGE_CASE_FLIGHTS)
    table = AssignmentTable(spark, str(tmp_path), MODEL)
    table.merge(flights_df.filter("FALSE"))
    assert table.read().collect() == table.quarantined().collect() == []
    for batch_df in (flights_df, flights_df.filter("month(loaded_at) <= 2")):
        table.merge(batch_df)
        assignments = table.read().orderBy("flight_id").collect()
        assert assignments == [
            (None, datetime(2023, 3, 1), 0, 6),
            (1, datetime(2023, 3, 5), 0, 8),
        ]
        assert sorted(table.quarantined().select("flight_id", "cells").collect()) == [
            (1, [None]),
            (2, ["NA"]),
        ]


def test_sequential_upserts_preserve_batch_order_and_are_compacted_together(
    spark, tmp_path
):
    def upsert(rows):
        table = KeyedTable(
            spark, str(tmp_path), "id int, value string", ["id"], fold_every=2
        )
        updates_df = local_table(spark, rows, "turn int, id int, value string")
        table.upsert_in_turn(
            updates_df, [f"turn = {batch_index}" for batch_index in range(4)]
        )
        return dict(table.read().collect()), len(table.unused_folders())

    rows = [
        (3, 1, "last"),
        (0, 1, "first"),
        (1, 1, "second"),
        (1, 2, "old"),
        (4, 3, "in no delivery"),
    ]
    assert upsert(rows) == ({1: "last", 2: "old"}, 0)
    assert upsert([(0, 2, "new"), (0, 3, "old"), (2, 3, "new")]) == (
        {1: "last", 2: "new", 3: "new"},
        3,
    )
