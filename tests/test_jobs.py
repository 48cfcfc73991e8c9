"""Tests for the file-based jobs and their CLI. The malformed values and lines are synthetic test data."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from flockwise.cli import main
from flockwise.jobs.fit import fit_csv
from flockwise.jobs.sweep import sweep_csv
from flockwise.jobs.word_count import count_file_words
from flockwise.session import TooLargeError
from tests import brute_force

RANDOM_POINTS = np.random.default_rng(9).random((120, 3))
FEATURE_NAMES = ["x", "y", "z"]


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def format_vectors(vectors) -> list[str]:
    return [",".join(map(repr, vector)) for vector in np.asarray(vectors).tolist()]


@pytest.fixture
def cloud_csv(tmp_path) -> str:
    rows = [
        f"{point_id},{values}"
        for point_id, values in enumerate(format_vectors(RANDOM_POINTS))
    ]
    write(tmp_path / "in/points/1.csv", "point_id,X,y,z", *rows[:50], "900,1,NA,1")
    write(tmp_path / "in/points/2.csv", "point_id,X,y,z", *rows[50:], "901,1,1")
    return str(tmp_path / "in/points")


@pytest.mark.parametrize("max_iterations", [2, 200])
def test_fit_job_saves_centers_from_start_of_last_iteration(
    spark, tmp_path, cloud_csv, max_iterations
):
    output_dir = tmp_path / "out"
    report = fit_csv(
        spark,
        cloud_csv,
        str(output_dir),
        k=6,
        features=FEATURE_NAMES,
        max_iterations=max_iterations,
    )
    report = report.orderBy("cluster_id").toPandas()
    expected = brute_force.lloyd(
        RANDOM_POINTS, RANDOM_POINTS[report.seed_point_id], max_iterations
    )
    assert report.n.tolist() == expected.sizes.tolist()
    assert (report.total_points[0], report.rounds[0]) == (
        len(RANDOM_POINTS),
        expected.iterations,
    )
    assert report.sum_dist[0] == pytest.approx(expected.sum_dist_to_means)
    saved_centers = [
        json.loads(line) for line in read_output_lines(output_dir / "centers")
    ]
    assert saved_centers == np.stack(report.center).tolist()
    np.testing.assert_allclose(saved_centers, expected.previous)
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "point_id", "reason"
    )
    assert sorted(quarantine_df.collect()) == [
        (900, "y is not a number"),
        (901, "z is not a number"),
    ]


def test_fit_job_reports_dropped_center(spark, tmp_path):
    points_path = write(tmp_path / "points.csv", "point_id,x", "1,0", "2,0", "3,8")
    report = fit_csv(
        spark,
        points_path,
        str(tmp_path / "out"),
        k=3,
        features=["x"],
        tolerance=0,
        max_iterations=2,
    )
    assert sorted(report.select("n", "center").collect()) == [
        (0, None),
        (1, [8]),
        (2, [0]),
    ]


def test_sweep_job_excludes_last_feature_from_distances_but_not_means(spark, tmp_path):
    write(
        tmp_path / "in/points", "a,b,c", "0,0,100", "0,4,0", "10,0,0", "10,4,0", "1,x,1"
    )
    write(
        tmp_path / "in/seeds",
        "2@0,0,0~10,0,100",
        "2@1,2",
        "",
        "2@0,0,0~10,0,100",
        "7@0,0,0~0,0,0",
    )
    result = sweep_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    k2_line = "(2,List(List(0.0, 2.0, 50.0), List(10.0, 2.0, 0.0)))"
    assert read_output_lines(tmp_path / "out/centers") == [
        k2_line,
        k2_line,
        "(7,List(List(5.0, 2.0, 25.0)))",
    ]
    assert read_output_lines(tmp_path / "out/costs") == [
        "(2,8.0)",
        "(2,8.0)",
        f"(7,{4 * 29**0.5})",
    ]
    assert sorted(result.costs.select("config_id", "k").collect()) == [
        (1, 2),
        (4, 2),
        (5, 7),
    ]
    assert pd.read_parquet(
        tmp_path / "out/rejected_seeds"
    ).line_id.sort_values().tolist() == [2, 3]
    assert pd.read_parquet(tmp_path / "out/quarantine").reason.tolist() == [
        "b is not a number"
    ]


def test_headerless_sweep_keeps_first_line_and_quarantines_wrong_dimension_rows(
    spark, tmp_path
):
    write(
        tmp_path / "in/points",
        *format_vectors(RANDOM_POINTS),
        "",
        "1,2",
        "1,2,3,4",
        "1;2;3",
    )
    write(tmp_path / "in/seeds", "4@" + "~".join(format_vectors(RANDOM_POINTS[:4])))
    result = sweep_csv(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        headerless_width=3,
        all_features=True,
    )
    centers = result.centers.orderBy("cluster_id").toPandas()
    expected = brute_force.lloyd(RANDOM_POINTS, RANDOM_POINTS[:4], 100)
    assert centers.n.tolist() == expected.sizes.tolist()
    np.testing.assert_allclose(np.stack(centers.center), expected.centers)
    assert len(pd.read_parquet(tmp_path / "out/quarantine")) == 4


@pytest.mark.parametrize(
    ("width", "complaint"),
    [(2, "points are 3 wide.* 2 wide"), (3, "seeds are 2 wide.* 3 wide")],
)
def test_sweep_fails_on_seed_and_point_dimension_mismatch(
    spark, tmp_path, width, complaint
):
    write(tmp_path / "in/points", *format_vectors(RANDOM_POINTS), "junk")
    write(tmp_path / "in/seeds", "2@0,0~1,1", "junk")
    with pytest.raises(ValueError, match=complaint):
        sweep_csv(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), headerless_width=width
        )
    assert len(pd.read_parquet(tmp_path / "out/quarantine")) == (
        1 if width == 3 else len(RANDOM_POINTS) + 1
    )
    assert not (tmp_path / "out/costs").exists()


@pytest.fixture
def mixed_csv(tmp_path) -> str:
    """Split RANDOM_POINTS across two CSV files with different column orders and different extra columns."""
    rows = pd.DataFrame(RANDOM_POINTS, columns=FEATURE_NAMES).assign(
        point_id=range(len(RANDOM_POINTS)), carrier=" Q,A", gate=7
    )
    (tmp_path / "mixed").mkdir()
    rows[:50][["point_id", "x", "y", "z", "carrier"]].to_csv(
        tmp_path / "mixed/1.csv", index=False
    )
    reordered_rows = rows[50:][["z", "gate", "carrier", "x", "point_id", "y"]]
    reordered_rows.rename(columns=str.upper).to_csv(
        tmp_path / "mixed/2.csv", index=False
    )
    return str(tmp_path / "mixed")


def test_fit_job_resolves_feature_columns_by_name(spark, tmp_path, mixed_csv):
    report = (
        fit_csv(spark, mixed_csv, str(tmp_path / "out"), k=3, features=FEATURE_NAMES)
        .orderBy("cluster_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        np.stack(report.center),
        brute_force.lloyd(RANDOM_POINTS, RANDOM_POINTS[report.seed_point_id]).previous,
    )


def test_word_count_writes_pairs_for_tokens_with_special_characters(spark, tmp_path):
    write(tmp_path / "in/a.txt", "(a,1) ,) a", "", "   ")
    write(tmp_path / "in/b.txt", " a  ", "é\r\nA")
    counts = count_file_words(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert dict(counts.collect()) == {
        "(a,1)": 1,
        ",)": 1,
        "a": 2,
        "": 2,
        "é": 1,
        "A": 1,
    }
    assert sorted(read_output_lines(tmp_path / "out/counts")) == [
        "((a,1),1)",
        "(,),1)",
        "(,2)",
        "(A,1)",
        "(a,2)",
        "(é,1)",
    ]


@pytest.mark.usefixtures("spark")
def test_cli_pipeline_runs_end_to_end(tmp_path, capsys):
    raw_path = write(
        tmp_path / "raw.csv",
        "flight_id,x,y,z",
        *[f"1,{values}" for values in format_vectors(RANDOM_POINTS * 50)],
    )
    main(["scale", raw_path, f"{tmp_path}/scaled", "--features", *FEATURE_NAMES])
    main(
        [
            "seed",
            f"{tmp_path}/scaled/points",
            f"{tmp_path}/drawn",
            "--ks",
            "2",
            "3",
            "--restarts",
            "2",
        ]
    )
    main(
        [
            "sweep",
            str(tmp_path),
            f"{tmp_path}/swept",
            "--seeds-name",
            "drawn/seeds",
            "--points-name",
            "scaled/points",
        ]
    )
    main(
        [
            "fit",
            f"{tmp_path}/scaled/points",
            f"{tmp_path}/fitted",
            "--k",
            "4",
            "--features",
            *FEATURE_NAMES,
        ]
    )
    assert [line[:3] for line in read_output_lines(tmp_path / "swept/costs")] == [
        "(2,",
        "(2,",
        "(3,",
        "(3,",
    ]
    assert len(read_output_lines(tmp_path / "fitted/centers")) == 4
    assert "sum_dist" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_runs_plans_and_streams(tmp_path, awkward_data):
    main(["plan", "row_count", awkward_data, f"{tmp_path}/counted"])
    assert pd.read_parquet(tmp_path / "counted").values.tolist() == [[302, 289]]
    write(tmp_path / "inbox/a.txt", "a b a")
    main(["watch", "words", f"{tmp_path}/inbox", f"{tmp_path}/words"])
    assert sorted(pd.read_parquet(tmp_path / "words/counts/parts").n) == [1, 2]


@pytest.mark.usefixtures("spark")
def test_batch_and_streaming_scores_match_for_saved_model(tmp_path, small_data):
    flights = pd.read_parquet(f"{small_data}/flights.parquet").drop_duplicates(
        "flight_id"
    )
    flights.to_csv(raw_path := f"{tmp_path}/raw.csv", index=False)
    (tmp_path / "inbox").mkdir()
    flights.to_parquet(tmp_path / "inbox/flights.parquet", index=False)
    model_args = ["--scaled", f"{tmp_path}/scaled", "--fitted", f"{tmp_path}/fitted"]
    main(["scale", raw_path, f"{tmp_path}/scaled"])
    main(
        [
            "fit",
            f"{tmp_path}/scaled/points",
            f"{tmp_path}/fitted",
            "--k",
            "3",
            "--max-iterations",
            "3",
        ]
    )
    main(["label", raw_path, f"{tmp_path}/out", *model_args])
    main(["watch", "scores", f"{tmp_path}/inbox", f"{tmp_path}/watched", *model_args])
    batch, streamed = (
        pd.read_parquet(tmp_path / subdir / "labeled") for subdir in ("out", "watched")
    )
    assert set(batch.cluster_id) == {0, 1, 2}
    assert dict(zip(batch.flight_id.astype(int), batch.dist)) == dict(
        zip(streamed.flight_id, streamed.dist)
    )
