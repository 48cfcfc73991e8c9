"""Tests for scratch directories, size limits and cache cleanup."""

from types import SimpleNamespace

import pytest

from flockwise import session


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        session.scratch_folder(spark, "purpose") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.scratch_folder(cluster_spark, "purpose")


def test_local_scratch_folder_falls_back_to_env_var_then_warehouse_dir(monkeypatch):
    sc = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    local_spark = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "/warehouse"}, sparkContext=sc
    )
    monkeypatch.setenv(session.LOCAL_SCRATCH_ENV_VAR, "/named")
    assert session.scratch_folder(local_spark, "purpose").startswith("/named/")
    monkeypatch.delenv(session.LOCAL_SCRATCH_ENV_VAR)
    assert session.scratch_folder(local_spark, "purpose").startswith("/warehouse/")


def test_collect_bounded_raises_over_limit_instead_of_truncating(spark):
    assert session.collect_bounded(spark.range(5), "rows", 5).num_rows == 5
    with pytest.raises(session.TooLargeError, match="too many rows"):
        session.collect_bounded(spark.range(6), "rows", 5)


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(ZeroDivisionError), session.cached(spark.range(3)) as df:
        df.count() / 0
    assert not df.storageLevel.useMemory
