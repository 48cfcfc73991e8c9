import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from flockwise.llm import queries
from flockwise.llm.corpus import held_out
from flockwise.llm.quality import classify_quality, train_quality_model, score_quality
from flockwise.llm.rule_ensemble import fit_rules
from flockwise.llm.text_statistics import text_statistics
from flockwise.session import local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    read_rows,
)


def labels(spark, rows):
    return local_table(spark, rows, "doc_id bigint, quality int")


def test_text_statistics_match_hand_computed_values(spark):
    rows = sorted(
        text_statistics(
            documents(spark, ["Go go 42.\n\nGo go 42.\n$$ enormous", None], 1)
        ).collect()
    )
    expected = {
        "upper_case_share": 2 / 32,
        "digit_share": 4 / 32,
        "symbol_share": 2 / 32,
        "n_words": 8,
        "mean_word_bytes": 3,
        "longest_word_bytes": 8,
        "distinct_word_share": 5 / 8,
        "top_word_share": 2 / 8,
        "distinct_trigram_share": 5 / 6,
        "words_per_line": 8 / 3,
        "finished_line_share": 2 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: rows[0][name] for name in expected} == pytest.approx(expected)
    assert set(rows[1][1:]) == {0}


def test_learns_conjunction_with_few_rules_and_scores_in_spark(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcdef"} for _ in range(2)
    )
    model = fit_rules(
        train_features,
        ((train_features["a"] > 0.4) & (train_features["b"] <= 0.7)).astype(float),
    )
    assert 0 < len(model.weights) < 20 and " if " in str(model)

    scores = score_quality(
        spark.createDataFrame(pa.table(test_features | {"doc_id": np.arange(3000)})),
        model,
    )
    scores = scores.orderBy("doc_id").toArrow()["score"].to_numpy()
    assert (
        np.mean(
            (scores > 0.5) == ((test_features["a"] > 0.4) & (test_features["b"] <= 0.7))
        )
        > 0.98
    )
    rule_masks = {
        rule: np.all(
            [condition.holds(test_features[condition.feature]) for condition in rule],
            axis=0,
        )
        for rule in model.weights
    }
    log_odds = model.intercept + sum(
        weight * rule_masks[rule] for rule, weight in model.weights.items()
    )
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_training_sample_is_independent_of_partitioning(spark):
    texts = [random_text(n, n) for n in range(400)]
    labels_df = labels(spark, [(n, int(n > 150)) for n in range(400)])
    models = [
        train_quality_model(
            text_statistics(documents(spark, texts, n)), labels_df, max_training_rows=50
        )
        for n in (1, 4)
    ]
    assert models[0] == models[1] and models[0].weights


def test_edge_cases_and_empty_inputs(spark, odd_docs, no_docs):
    labels_df = labels(
        spark,
        [
            (0, 0),
            (2, 0),
            (3, 1),
            (3, 0),
            (4, None),
            (None, 1),
            *((n, 1) for n in range(6, 12)),
        ],
    )
    predictions = classify_quality(odd_docs, labels_df).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert (
        all(0 <= row.score <= 1 for row in predictions)
        and dict(predictions)[0] == dict(predictions)[1]
    )
    assert {
        row.score for row in classify_quality(odd_docs, labels(spark, [])).collect()
    } == {0.5}
    assert classify_quality(no_docs, labels_df).isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, medium_data, tmp_path):
    predictions = collect_by_id(
        queries.quality_scores(spark, medium_data), "held_out", "score", "predicted"
    )
    for doc_id, (is_held_out, score, predicted) in predictions.items():
        assert (is_held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    is_correct = [
        predictions[row[0]][2] == row[1]
        for row in read_rows(medium_data, "labels")
        if predictions[row[0]][0]
    ]
    assert np.mean(is_correct) > 0.95

    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert (
        collect_by_id(
            queries.quality_scores(spark, str(tmp_path)),
            "held_out",
            "score",
            "predicted",
        )
        == predictions
    )
