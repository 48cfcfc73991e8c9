from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import membership
from flockwise.llm.__main__ import main
from flockwise.llm.corpus import deduplicate_by_id, slice_batches, select_texts
from flockwise.llm.scratch import ScratchDir, stored
from flockwise.llm.words import ALPHANUMERIC, Words, sequence_hashes
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_rows

TEXTS = st.lists(
    st.lists(st.sampled_from([*"aB \n\v\x00\x1c_é ", "x" * 8, "y" * 15])).map("".join),
    min_size=1,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_and_hashing(batch):
    sliced = pa.array(["before", *batch])[1:]
    words_by_splitter = {
        brute_force.words: Words.of(sliced),
        brute_force.terms: Words.of(sliced, ALPHANUMERIC, fold_case=True),
    }
    for split, words in words_by_splitter.items():
        word_ids, vocabulary = words.numbered()
        assert vocabulary.take(word_ids).cast(pa.string()).tolist() == [
            word for text in batch for word in split(text)
        ]
        assert words.counts.tolist() == [len(split(text)) for text in batch]
        hashes = words.hashes()
        assert len(set(hashes)) == len(set(zip(hashes, word_ids))) == len(vocabulary)
        bigram_hashes = sequence_hashes(hashes, np.arange(len(hashes) - 1), 2)
        assert len(set(bigram_hashes)) == len(set(zip(word_ids, word_ids[1:])))
        assert np.array_equal(
            bigram_hashes[1:],
            sequence_hashes(hashes[1:], np.arange(len(hashes) - 2), 2),
        )


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_slice_batches_preserves_rows_and_order(batches):
    slices = list(
        slice_batches([pa.record_batch({"text": batch}) for batch in batches], 800)
    )
    assert [
        text for batch_slice in slices for text in batch_slice["text"].tolist()
    ] == sum(batches, [])
    assert all(1 <= batch_slice.num_rows <= 3 for batch_slice in slices)


def test_deduplicate_by_id_keeps_max_row(odd_docs, odd_texts):
    assert collect_by_id(deduplicate_by_id(select_texts(odd_docs)), "text") == {
        doc_id: (text,) for doc_id, text in odd_texts.items()
    }


def test_scratch_removes_only_its_own_tables(spark):
    with ScratchDir(spark, "test") as scratch:
        stored_df = stored(scratch.store(spark.range(5)), "test")
        scratch_path = Path(scratch.new_path()).parent
        assert scratch_path.exists()
    assert not scratch_path.exists() and stored_df.count() == 5


@pytest.mark.parametrize(
    ("filter_words", "candidates"), [(1, 3000), (membership.FILTER_WORDS, 1000)]
)
def test_semi_and_anti_joins_are_exact_even_with_saturated_filter(
    spark, monkeypatch, filter_words, candidates
):
    monkeypatch.setattr(membership, "FILTER_WORDS", filter_words)
    docs = spark.range(3000).selectExpr("int(id) AS doc_id", "id AS row")
    ids = spark.range(0, 6000, 3).toDF("doc_id")
    flagged_df = membership.mark_candidates(
        docs.selectExpr("row AS doc_id"), ids, ["doc_id"]
    )
    assert flagged_df.filter("is_candidate").count() == candidates
    assert sorted(membership.semi_join_ids(docs, ids).collect()) == [
        (n, n) for n in range(3000) if not n % 3
    ]
    assert sorted(membership.anti_join_ids(docs, ids).collect()) == [
        (n, n) for n in range(3000) if n % 3
    ]


@pytest.mark.usefixtures("spark")
def test_cli_writes_report(tmp_path, small_data):
    main(["personal_data", small_data, str(tmp_path / "report.parquet")])
    assert len(read_rows(str(tmp_path), "report")) == len(read_rows(small_data))
