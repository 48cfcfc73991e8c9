"""Tests for streaming jobs under restarts and replayed batches. The malformed lines are synthetic."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from flockwise.operators.centers import Centers
from flockwise.session import local_table
from flockwise.sources.tables import read_table
from flockwise.sources.text_files import stream_lines
from flockwise.streaming.csv_ingest import CsvIngest
from flockwise.streaming.online_kmeans import OnlineKMeans


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def split_into_batches(data_dir: str, table_name: str, num_batches: int = 3) -> list:
    """Sort a table by load time and split it into batches. Months and duplicate rows may span batches."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("loaded_at")
    return [
        table.take(row_indices)
        for row_indices in np.array_split(np.arange(len(table)), num_batches)
    ]


def test_csv_files_are_ingested_exactly_once_across_restarts_regardless_of_age(
    spark, inbox, out
):
    def create_job():
        return CsvIngest(spark, out, ["ref", "x"], ["x"])

    stream_df = stream_lines(spark, str(inbox), files_per_batch=2)
    assert create_job().catch_up(stream_df).count() == 0
    for file_name, text in {
        "a.csv": 'h\n" r",1\n" r",1\n',
        "b.csv": "h\n",
        "c.csv": "h\nr,NA\n\nr,1,2\n",
    }.items():
        (inbox / file_name).write_text(text)
    create_job().catch_up(stream_df)
    (inbox / "d.csv").write_text("r,0\n,4\n")
    old_mtime = pd.Timestamp("2001-01-01").timestamp()
    os.utime(inbox / "d.csv", (old_mtime, old_mtime))
    assert sorted(create_job().catch_up(stream_df).collect()) == [
        ("a.csv", " r", 1),
        ("a.csv", " r", 1),
        ("d.csv", None, 4),
    ]
    expected_quarantined = [
        ("c.csv", "r,1,2", "wrong number of cells"),
        ("c.csv", "r,NA", "x is not a number"),
    ]
    assert sorted(create_job().quarantined().collect()) == expected_quarantined


def test_late_point_is_added_to_open_month_and_reported_once(spark, out):
    def make_batch(load_date, value):
        return local_table(
            spark,
            [(pd.Timestamp(load_date), [value])],
            "loaded_at timestamp_ntz, features array<double>",
        )

    job = OnlineKMeans(spark, out, Centers.numbered([[0.0]]))
    job.update(make_batch("2023-02-10", 2.0), 0)
    job.update(make_batch("2023-01-10", 4.0), 1)
    job.update(make_batch("2023-01-10", 4.0), 1)
    assert [tuple(map(str, row)) for row in job.late_points().collect()] == [
        ("2023-01-01", "2023-02-01", "1")
    ]
    assert [
        (str(row.month_start), row.center, row.n_new) for row in job.read().collect()
    ] == [("2023-02-01", [3.0], 2)]
