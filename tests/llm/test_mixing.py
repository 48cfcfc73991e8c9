from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flockwise.llm import queries
from flockwise.llm.mixing import (
    mix_sources,
    repeat_documents,
    cyclic_weights,
    allocate_budget,
)
from flockwise.session import local_table
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id

WEIGHTS = cyclic_weights(5, 2, 1)


def make_sized_documents(spark, sizes_and_sources):
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (size, source) in enumerate(sizes_and_sources)
    ]
    return local_table(spark, rows, "doc_id bigint, text string, source string")


def test_excess_budget_is_redistributed_within_source_limits():
    assert allocate_budget(
        160, np.array([5.0, 2, 1]), np.array([20.0, 80, 500])
    ).tolist() == [20, 80, 60]
    assert allocate_budget(
        900, np.array([5.0, 2, 1]), np.array([20.0, 80, 500])
    ).tolist() == [20, 80, 500]


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    docs = make_sized_documents(
        spark, [(15, None), (15, "😀"), (15, "￮"), (15, "a"), (15, "Z")]
    )
    targets = collect_by_id(mix_sources(docs, WEIGHTS, volume=0.2), "target")
    assert [targets[doc_id][0] for doc_id in (4, 3, 2, 1, 0)] == pytest.approx(
        [5, 2, 1, 5, 2]
    )


def test_exponentially_tilted_sampling_meets_targets_regardless_of_partitioning(spark):
    sizes = np.random.default_rng(0).lognormal(3, 1, 3000).astype(int) + 1
    docs = make_sized_documents(
        spark, [(size, "aabc"[i % 4]) for i, size in enumerate(sizes)]
    )
    mix, repartitioned_mix = (
        mix_sources(docs.repartition(n), WEIGHTS, 1.2, cell_docs=200) for n in (1, 5)
    )
    assert collect_by_id(mix, "copies") == collect_by_id(repartitioned_mix, "copies")

    for target, source_rows in mix.toPandas().groupby("target"):
        assert (source_rows["rate"] * source_rows["size"]).sum() == pytest.approx(
            target, rel=1e-5
        )
        uncapped_rows = source_rows[source_rows["rate"] < 2]
        assert np.ptp(np.log(uncapped_rows["rate"]) / uncapped_rows["size"]) < 1e-12
        assert (source_rows["copies"] - source_rows["rate"]).abs().max() < 1
        assert (source_rows["copies"] * source_rows["size"]).sum() == pytest.approx(
            target, rel=1e-3
        )

    copy_counts = Counter(row.doc_id for row in repeat_documents(docs, mix).collect())
    assert copy_counts == Counter(
        {doc_id: n for doc_id, (n,) in collect_by_id(mix, "copies").items()}
    )


def test_excludes_zero_weight_source(spark):
    mix = mix_sources(
        make_sized_documents(spark, [(5, "a"), (0, "b"), (5, "b"), (0, "c")]),
        lambda sources: [1, 0, 1],
    )
    assert collect_by_id(mix, "copies") == {0: (2,), 1: (0,), 2: (0,), 3: (1,)}


def test_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    actual = collect_by_id(mix_sources(odd_docs, WEIGHTS, 1.5), "size", "copies")
    assert {doc_id: size for doc_id, (size, _) in actual.items()} == {
        doc_id: len(brute_force.words(text)) for doc_id, text in odd_texts.items()
    }
    assert all(
        copies in (0, 1, 2) if size else copies == 1 for size, copies in actual.values()
    )
    assert mix_sources(no_docs, WEIGHTS).isEmpty()


def test_query_meets_source_targets(spark, medium_data):
    sources = queries.source_mix(spark, medium_data).groupBy("source_size", "target")
    sources = sources.agg(
        F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.max("copies")
    ).toPandas()
    assert sources["size"].tolist() == sources["source_size"].tolist()
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.01
    )
    assert sources["max(copies)"].max() == 2
