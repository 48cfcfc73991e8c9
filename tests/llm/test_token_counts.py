import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import queries
from flockwise.llm.pretokens import BytePairTokenizer
from flockwise.llm.token_counts import count_tokens
from tests.llm.corpora import collect_by_id, documents, random_text

TEXT_FRAGMENTS = [
    *"' \n\tstmdSé東1٣!😀 \u0085 　\x1c\x00́",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@settings(max_examples=1000, deadline=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(max_size=12), min_size=1, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library_ids, texts):
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize("max_common", [0, 20, 100_000])
def test_token_counts_are_independent_of_broadcast_size(
    spark, tokenizer, library_ids, max_common
):
    texts = [
        f"{random_text(seed, seed, 300)} {'-' * 80} it's<|endoftext|>"
        for seed in range(60)
    ]
    actual = collect_by_id(
        count_tokens(documents(spark, texts), tokenizer, max_common), "n_tokens"
    )
    assert actual == {
        doc_id: (len(library_ids(text)),) for doc_id, text in enumerate(texts)
    }


def test_edge_cases_and_empty_input(
    odd_docs, odd_texts, no_docs, tokenizer, library_ids
):
    actual = collect_by_id(count_tokens(odd_docs, tokenizer), "n_bytes", "n_tokens")
    assert actual == {
        doc_id: (len(text.encode()), len(library_ids(text)))
        for doc_id, text in odd_texts.items()
    }
    assert count_tokens(no_docs, tokenizer).isEmpty()


def test_query_matches_reference_tokenizer(
    spark, medium_data, stored_texts, library_ids
):
    expected_counts = {
        doc_id: (len(text.encode()), len(library_ids(text)))
        for doc_id, text in stored_texts.items()
    }
    actual = collect_by_id(
        queries.token_counts(spark, medium_data), "n_bytes", "n_tokens", "over_limit"
    )
    assert actual == {
        doc_id: (*row, row[1] > 512) for doc_id, row in expected_counts.items()
    }
