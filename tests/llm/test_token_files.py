import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import queries
from flockwise.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from flockwise.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import collect_by_id, documents, edge_case_rows, random_text


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def read_in_order(spark, path):
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), min_size=1, max_size=40),
    st.integers(1, 40),
)
def test_arbitrary_ids_round_trip(pattern, repeats):
    bits_per_id(np.tile(pattern, repeats))


def test_order_0_compression_approaches_entropy():
    ids = np.random.default_rng(0).geometric(0.01, 600_000)
    probs = np.unique(ids, return_counts=True)[1] / len(ids)
    assert bits_per_id(ids) < 1.05 * -(probs * np.log2(probs)).sum()
    assert bits_per_id(np.random.default_rng(1).integers(0, MAX_ID + 1, 600_000)) < 20


def test_order_1_and_2_contexts_compress_below_order_0_entropy():
    rng = np.random.default_rng(0)
    # Order-0 coding needs ten and six bits per id. Predicting the first cycle takes one id of context, the second two.
    assert bits_per_id(np.tile(rng.permutation(1024), 300)) < 1
    assert (
        bits_per_id(np.tile(np.cumsum(np.repeat(np.arange(1, 67), 67)) % 67, 100)) < 1.5
    )


def test_rejects_corrupt_blocks_and_invalid_ids():
    block = encode_block(np.arange(2000) % 77)
    for offset in (0, 9, 25, len(block) // 2, len(block) - 1):
        # Simulate corruption by flipping one bit.
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
    for ids in ([], [-1], [MAX_ID + 1]):
        with pytest.raises(ValueError):
            encode_block(np.array(ids, int))


def test_preserves_token_order_across_blocks(spark, tmp_path, tokenizer, library_ids):
    texts = [random_text(seed, seed % 40) for seed in range(150)]
    write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer, 7, block_bytes=4000
    )
    assert spark.read.parquet(str(tmp_path / "blocks")).count() > 10
    assert read_in_order(spark, str(tmp_path)) == [
        (n, (*library_ids(text), 7)) for n, text in enumerate(texts)
    ]


def test_edge_case_rows_and_empty_table_round_trip(
    spark, tmp_path, odd_docs, no_docs, tokenizer, library_ids
):
    write_token_files(odd_docs, str(tmp_path / "odd"), tokenizer, 2)
    actual = read_in_order(spark, str(tmp_path / "odd"))
    assert Counter(actual) == Counter(
        (row[0], (*library_ids(row[1]), 2)) for row in edge_case_rows()
    )
    doc_ids = [doc_id for doc_id, _ in actual]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    write_token_files(no_docs, str(tmp_path / "empty"), tokenizer, 2)
    assert read_in_order(spark, str(tmp_path / "empty")) == []


def test_query_returns_offsets_counts_and_checksums(
    spark, medium_data, stored_texts, library_ids
):
    expected, start = {}, 0
    for doc_id, text in stored_texts.items():
        ids = np.array([*library_ids(text), 2], "<u4")
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    assert (
        collect_by_id(
            queries.token_files(spark, medium_data), "start", "n_tokens", "ids_crc32"
        )
        == expected
    )
