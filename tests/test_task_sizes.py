"""Tests that task size stays bounded as the number of points grows."""

import pytest

from flockwise.operators import blocks as blocks_module
from flockwise.operators.blocks import cached_blocks
from flockwise.session import cached, small_splits

POINTS_PER_TASK = 10_000


@pytest.mark.parametrize("partitions_per_core", [1, 12])
def test_task_size_is_bounded_regardless_of_input_partitioning(
    spark, monkeypatch, partitions_per_core
):
    monkeypatch.setattr(blocks_module, "LARGE_POINTS_PER_CORE", 0)
    monkeypatch.setattr(blocks_module, "_POINTS_PER_BLOCK", 100)
    monkeypatch.setattr(blocks_module, "_MAX_TASK_BYTES", 8 * POINTS_PER_TASK)
    cores = spark.sparkContext.defaultParallelism
    num_points = 24_000 * cores
    points = spark.range(0, num_points, 1, partitions_per_core * cores).selectExpr(
        "array(double(id)) AS features"
    )
    with cached_blocks(points, 1) as blocks:
        task_sizes = (
            blocks.frame.selectExpr("spark_partition_id() AS task", "n")
            .groupBy("task")
            .sum("n")
            .collect()
        )
    assert sum(n for _, n in task_sizes) == num_points
    assert max(n for _, n in task_sizes) <= POINTS_PER_TASK


def test_small_file_splits_apply_only_while_caching_points(spark, tmp_path):
    num_files = 4 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "points")
    spark.range(0, 1_000, 1, num_files).selectExpr(
        "array(double(id)) AS features"
    ).write.parquet(path)
    default_num_partitions = spark.read.parquet(path).rdd.getNumPartitions()
    with cached_blocks(
        spark.read.parquet(path), 1, cohort="spark_partition_id()"
    ) as blocks:
        assert (
            len(blocks.sizes)
            > default_num_partitions
            == spark.read.parquet(path).rdd.getNumPartitions()
        )
    with small_splits(spark), cached(spark.read.parquet(path)) as cached_df:
        assert cached_df.rdd.getNumPartitions() > default_num_partitions
