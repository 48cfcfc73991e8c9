"""Tests for the physical plan properties that determine how the operators scale."""

import re

import pytest
from pyspark.sql.functions import col, count, when

from flockwise.llm.languages import identify_languages, train_language_model
from flockwise.llm.personal_data import find_personal_data
from flockwise.llm.positional_index import build_index, find_phrases, indexed_documents
from flockwise.llm.quality import classify_quality
from flockwise.llm.repeated_passages import remove_repeated_passages
from flockwise.llm.scratch import aggregate_by_key
from flockwise.session import sql_setting


@pytest.fixture
def docs(spark, small_data):
    return spark.read.parquet(f"{small_data}/documents.parquet")


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_per_document_operators_prune_columns_and_avoid_shuffles(docs, executed_plan):
    for result in (
        find_personal_data(docs),
        identify_languages(docs, train_language_model(docs)),
    ):
        plan = executed_plan(result)
        assert "Exchange" not in plan and "struct<doc_id:bigint,text:string>" in plan


def test_rule_scoring_avoids_python_udfs_and_shuffles(
    spark, small_data, docs, executed_plan
):
    plan = executed_plan(
        classify_quality(docs, spark.read.parquet(f"{small_data}/labels.parquet"))
    )
    assert "CASE WHEN" in plan and not re.search("Exchange|Python|Arrow", plan)


def test_postings_are_not_shuffled_and_only_read_for_search(
    docs, tmp_path, executed_plan
):
    index = build_index(docs, str(tmp_path / "index"))
    assert "Exchange" not in executed_plan(
        find_phrases(index, docs.withColumnRenamed("doc_id", "query_id"))
    )
    assert "gaps" not in executed_plan(indexed_documents(index))


def test_passage_removal_shuffles_text_once(spark, docs, executed_plan):
    with sql_setting(spark, "autoBroadcastJoinThreshold", "-1"):
        plan = executed_plan(remove_repeated_passages(docs, 35, max_variants=1))
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_joining_aggregates_on_hot_key_uses_skew_join(spark, executed_plan):
    skewed_df = spark.range(0, 30_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    with (
        sql_setting(spark, "autoBroadcastJoinThreshold", "-1"),
        sql_setting(spark, "adaptive.advisoryPartitionSizeInBytes", "4k"),
        sql_setting(spark, "adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"),
        sql_setting(spark, "adaptive.skewJoin.skewedPartitionFactor", "2"),
    ):
        joined_df = skewed_df.join(
            aggregate_by_key(skewed_df, ["key"], count("*").alias("n")), "key"
        )
        assert "skew=true" in executed_plan(joined_df)
    assert dict(joined_df.groupBy("n").count().collect()) == {10_000: 10_000, 1: 20_000}
