"""Tests for feature parsing and scaling against hand-computed values and Spark ML."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler

from flockwise.operators.features import cast_features, parse_features, select_features
from flockwise.operators.scaling import (
    FeatureStats,
    fit_stats,
    load_stats,
    scale,
    stats_table,
)
from flockwise.operators.stages import feature_chain
from flockwise.session import local_table


@pytest.mark.parametrize(
    ("method", "varying", "constant"),
    [
        ("zscore", [-1, 0, 1], 0),
        ("unit_std", [1, 2, 3], 0),
        ("minmax", [0, 0.5, 1], 0.5),
    ],
)
def test_scalers_match_hand_computed_values(spark, method, varying, constant):
    df = local_table(spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double")
    scaled_df = scale(df, fit_stats(df, ["a", "b"]), method)
    assert scaled_df.columns == ["a_scaled", "b_scaled"]
    assert scaled_df.collect() == [(value, constant) for value in varying]
    single_row_df = df.limit(1)
    assert scale(
        single_row_df, fit_stats(single_row_df, ["a", "b"]), method
    ).collect() == [(constant, constant)]


@pytest.mark.parametrize("method", ["minmax", "zscore", "unit_std"])
def test_scalers_match_spark_ml(spark, method):
    values = np.random.default_rng(3).normal([0, 1e6, 5], [1, 30, 0], (200, 3))
    df = local_table(spark, values.tolist(), "a double, b double, c double")
    assembled_df = VectorAssembler(inputCols=df.columns, outputCol="v").transform(df)
    scaler = (
        MinMaxScaler()
        if method == "minmax"
        else StandardScaler(withMean=method == "zscore")
    )
    expected_df = (
        scaler.setInputCol("v")
        .setOutputCol("scaled")
        .fit(assembled_df)
        .transform(assembled_df)
    )
    actual_df = scale(df, fit_stats(df, df.columns), method)
    np.testing.assert_allclose(
        actual_df.collect(),
        [row.scaled.toArray() for row in expected_df.collect()],
        atol=1e-9,
    )


def test_stats_round_trip_and_missing_features_get_empty_stats(spark):
    stats = {"a": FeatureStats(0.1, 0.2, -0.3, 0.4)}
    assert load_stats(stats_table(spark, stats), ["b", "a"]) == {
        "b": FeatureStats(),
        **stats,
    }


def test_merged_stats_are_numerically_stable_for_large_means():
    def compute_stats(values):
        return FeatureStats(
            values.mean(), values.std(ddof=1), values.min(), values.max(), len(values)
        )

    values = np.random.default_rng(0).normal(1e9, 1, 100)
    merged = (
        FeatureStats()
        .merged(compute_stats(values[:7]))
        .merged(compute_stats(values[7:]))
    )
    assert vars(merged) == pytest.approx(vars(compute_stats(values)), rel=1e-6)


def test_select_features_is_case_insensitive(spark):
    df = local_table(
        spark, [("1", "2", "3")], "`Taxi.In` string, other string, DISTANCE string"
    )
    assert select_features(df, ["distance", "taxi.in"]).first().asDict() == {
        "distance": "3",
        "taxi.in": "1",
    }
    with pytest.raises(ValueError, match="no column airtime"):
        select_features(df, ["distance", "airtime"])


def test_parsing_stays_strict_for_values_that_bypass_regex(spark):
    def parse_float_or_none(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("1.e+- \v", repeat=length)
    ]
    df = local_table(spark, [(text, text) for text in texts], "text string, a string")
    assert dict(parse_features(df, ["a"]).collect()) == {
        text: parse_float_or_none(text) for text in texts
    }


def test_strict_cast_error_reports_invalid_column(spark):
    df = local_table(spark, [("1", "2"), ("3", "NA")], "a string, b string")
    assert cast_features(df, ["a"], strict=True).count() == 2
    with pytest.raises(ValueError, match="column b"):
        cast_features(df, ["a", "b"], strict=True)


def test_saved_pipeline_scales_new_rows_using_training_range(spark, tmp_path):
    train_df = local_table(
        spark,
        [(1, "10", "x"), (2, "20", "y"), (3, "inf", "z")],
        "id int, a string, note string",
    )
    test_df = local_table(
        spark,
        [(4, "15", "x"), (5, "30", "y"), (6, "NA", "z")],
        "id int, a string, note string",
    )
    pipeline = feature_chain(["a"], keep=["id"])
    pipeline.fit(train_df).save(str(tmp_path / "chain"))
    assert PipelineModel.load(str(tmp_path / "chain")).transform(test_df).collect() == [
        (4, 0.5, 0),
        (5, 2.0, 1),
    ]
    assert pipeline.fit(train_df.limit(0)).transform(test_df).collect() == [
        (4, None, 0),
        (5, None, 0),
    ]
