"""Tests for file formats and persisted state. The malformed lines and files are synthetic."""

import gzip
import re

import pytest
from pyspark.errors import PySparkException

from flockwise.session import TooLargeError, local_table, sql_setting
from flockwise.sources import keyed_table, text_files
from flockwise.sources.keyed_table import KeyedTable
from flockwise.sources.text_files import read_lines, read_numbered_lines

CENTERS_SCHEMA = "config_id bigint, cluster_id bigint, center array<double>"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    for setting in (
        "files.maxPartitionBytes",
        "files.openCostInBytes",
        "execution.arrow.maxRecordsPerBatch",
    ):
        spark.conf.unset(f"spark.sql.{setting}")


def test_read_lines_uses_relative_path_as_file_name(spark, tmp_path):
    input_dir = tmp_path / "in box%é"
    (input_dir / "day=1").mkdir(parents=True)
    (input_dir / "a+b c.txt").write_bytes(b"one\r\ntwo\rthree\n\nfive")
    (input_dir / "day=1" / "a.txt.gz").write_bytes(gzip.compress(b"six\n"))
    expected = [("a+b c.txt", line) for line in ["", "five", "one", "three", "two"]] + [
        ("day=1/a.txt.gz", "six")
    ]
    lines_df = read_lines(spark, str(input_dir), min_partitions=10)
    assert sorted(lines_df.select("file_name", "line").collect()) == expected
    assert lines_df.rdd.getNumPartitions() >= 10
    assert (
        read_lines(spark, str(input_dir / "a+b c.txt")).first().file_name == "a+b c.txt"
    )


def test_read_numbered_lines_preserves_blank_lines_and_enforces_size_limit(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "b").write_text("z")
    (tmp_path / "a").write_text("\ufeffx\n\ny\n")
    assert sorted(read_numbered_lines(spark, str(tmp_path)).collect()) == [
        (1, "x"),
        (2, ""),
        (3, "y"),
        (4, "z"),
    ]
    monkeypatch.setattr(text_files, "MAX_NUMBERED_BYTES", 5)
    with pytest.raises(TooLargeError):
        read_numbered_lines(spark, str(tmp_path))


def test_upserts_keep_latest_version_across_compactions(spark, tmp_path):
    schema = "id int, version int, value string"
    batches = [[(1, 5, "new"), (1, 4, "old")], [(2, 1, "first")], []]
    batches += [[(1, 3, "older"), (2, 1, "again")], [(3, 1, None)]]
    for batch in batches:
        table = KeyedTable(
            spark, str(tmp_path), schema, ["id"], version="version", fold_every=2
        )
        table.upsert(local_table(spark, batch, schema))
    assert sorted(table.read().collect()) == [
        (1, 5, "new"),
        (2, 1, "again"),
        (3, 1, None),
    ]
    assert table.lookup(local_table(spark, [(2,), (2,), (9,)], "id int")).collect() == [
        (2, 1, "again")
    ]
    assert len(table.unused_folders()) == 3, "the fourth upsert folded all before it"


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "id bigint, n bigint", ["id"], additive=True
        )

    increments_df = spark.range(2).selectExpr("id", "1 AS n")
    open_table().upsert(increments_df, batch_id=0)
    with pytest.raises(PySparkException):
        open_table().upsert(
            spark.range(2).selectExpr("id", "1 div id AS n"), batch_id=1
        )
    assert sorted(open_table().read().collect()) == [(0, 1), (1, 1)]
    for batch_id in (0, 1, 1):
        open_table().upsert(increments_df, batch_id)
    assert sorted(open_table().read().collect()) == [(0, 2), (1, 2)]


def test_lookup_filters_before_shuffle_and_splits_keys_into_ranges(
    spark, tmp_path, monkeypatch, capsys
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, features array<double>", ["id"]
    )
    table.upsert(spark.range(5_000).selectExpr("id", "array(id) AS features"))
    keys_df = spark.range(4_000, 9_000, 100)
    expected = [(key, [key]) for key in range(4_000, 5_000, 100)]
    with sql_setting(spark, "autoBroadcastJoinThreshold", "-1"):
        table.lookup(keys_df).explain()
        assert sorted(table.lookup(keys_df).collect()) == expected
    join_subplan = re.search(
        r"BroadcastHashJoin.*?FileScan[^\n]*", capsys.readouterr().out, re.DOTALL
    )[0]
    assert (
        "Exchange" not in join_subplan
        and ">= 4000" in join_subplan
        and "features" in join_subplan
    )

    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 4)
    assert sorted(table.lookup(keys_df).collect()) == expected
