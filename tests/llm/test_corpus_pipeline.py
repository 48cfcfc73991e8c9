from collections import Counter

import pytest

import corpus_pipeline
from flockwise.llm.scratch import stored
from tests.llm import brute_force
from tests.llm.corpora import read_rows, texts_by_id


def results_by_stage(spark, docs, data_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, data_dir), name)
        assert name == "token_files" or docs.dtypes == input_docs.dtypes
        results.append(docs)
    return [result.drop("meta.tags").collect() for result in results]


@pytest.mark.parametrize("corpus", ["stored", "odd"])
def test_each_stage_processes_previous_stage_output(
    spark, small_data, odd_docs, library_ids, corpus
):
    docs = (
        odd_docs
        if corpus == "odd"
        else spark.read.parquet(f"{small_data}/documents.parquet")
    )
    raw, language_filtered, deduplicated, decontaminated, mixed, written = (
        results_by_stage(spark, docs, small_data)
    )

    rows_with_letters = Counter(
        row for row in raw if any(map(str.isalpha, row.text or ""))
    )
    assert Counter(language_filtered) <= rows_with_letters
    assert all(
        len(set(brute_force.words(row.text))) < 10
        for row in rows_with_letters - Counter(language_filtered)
    )

    groups = brute_force.near_duplicate_groups(texts_by_id(language_filtered), 5, 0.8)
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {root for _, root in groups.values()}
    )
    report = brute_force.contamination(
        texts_by_id(deduplicated), read_rows(small_data, "benchmark")
    )
    assert Counter(decontaminated) == Counter(
        row for row in deduplicated if not report[row.doc_id][-1]
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    expected = Counter((row.doc_id, len(library_ids(row.text)) + 1) for row in mixed)
    assert Counter((row.doc_id, row.n_tokens) for row in written) == expected

    if corpus == "stored":
        assert len(language_filtered) > len(deduplicated) > len(decontaminated)
        assert sorted(corpus_pipeline.run(spark, small_data).collect()) == sorted(
            written
        )


def test_empty_input_produces_empty_output(spark, small_data, no_docs):
    assert not any(results_by_stage(spark, no_docs, small_data))
