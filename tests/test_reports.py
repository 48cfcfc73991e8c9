"""Tests for order statistics and sketch-based reports."""

from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from flockwise.operators.order_statistics import RankSearch, order_statistics
from flockwise.operators.words import frequent_words
from flockwise.plans import reporting, words
from flockwise.session import cached
from tests import brute_force


def test_order_statistics_are_exact_for_ties_long_tails_and_extreme_values(spark):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=60_000),
        np.concatenate([np.full(40_000, 2.5), rng.uniform(0, 5, 20_000)]),
        np.concatenate([rng.random(30_000), [-1.7e308, 1.7e308, 1e12]]),
        rng.integers(3, size=20_000) * 5e-324,
        np.array([4.0]),
    ]
    values_pdf = pd.concat(
        pd.DataFrame({"group": group, "value": values})
        for group, values in enumerate(groups)
    )
    searches = [
        RankSearch(group, rank, values.min(), values.max(), len(values))
        for group, values in enumerate(groups)
        for rank in (1, (len(values) + 1) // 2, len(values))
    ]
    with cached(spark.createDataFrame(values_pdf).repartition(4)) as values:
        actual = order_statistics(values, searches)
    assert actual == {
        (group, rank): np.sort(groups[group])[rank - 1] for group, rank, *_ in searches
    }


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_approx_distance_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    centers_pdf = brute_force.read_centers(data_dir)
    distances = brute_force.pairwise_distances(
        brute_force.read_matrix(data_dir), np.stack(centers_pdf.center)
    )
    cluster_ids = centers_pdf.cluster_id.to_numpy()[distances.argmin(axis=1)]
    rows = reporting.approx_distance_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        product(np.unique(cluster_ids), (50, 90, 99))
    )
    for row in rows:
        cluster_distances = np.sort(
            distances.min(axis=1)[cluster_ids == row.cluster_id]
        )
        ranks = np.flatnonzero(cluster_distances == row.radius) + 1
        assert row.n == len(cluster_distances)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= row.n / 200 + 1


def assert_within_error_bounds(report_df, lines, min_share):
    counts = Counter(word for line in lines for word in line.split(" ") if word)
    total, rows = counts.total(), report_df.collect()
    assert {row.word for row in rows} >= {
        word for word, n in counts.items() if n >= min_share * total
    }
    for word, estimate, total_words in rows:
        assert total_words == total
        assert counts[word] >= min_share / 2 * total
        assert abs(estimate - counts[word]) <= min_share / 2 * total


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_frequent_words_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = pd.read_parquet(f"{data_dir}/text_lines.parquet").line.dropna()
    assert_within_error_bounds(
        words.approx_frequent_words(spark, data_dir), lines, 0.001
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_words_are_within_error_bounds_when_rare_words_exceed_sketch_capacity(
    spark, partitions
):
    tokens = [f"rare{n}" for n in range(80_000)] + [
        f"w{n}" for n in range(100, 2_000, 100) for _ in range(n)
    ]
    lines = [
        " ".join(line)
        for line in np.random.default_rng(0).permutation(tokens).reshape(-1, 100)
    ]
    lines_df = spark.createDataFrame(pd.DataFrame({"line": lines})).repartition(
        partitions
    )
    assert_within_error_bounds(frequent_words(lines_df, min_share=0.01), lines, 0.01)
