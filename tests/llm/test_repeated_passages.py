import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import queries, repeated_passages
from flockwise.llm.arrays import lengths_to_offsets
from flockwise.llm.fm_index import FMIndex, WaveletTree
from flockwise.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, random_text

COLUMNS = "n_words", "n_removed", "kept_text"


def test_wavelet_tree_rank_queries_and_entropy_size_bound():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.3, 20_000),
        return_inverse=True,
        return_counts=True,
    )
    tree = WaveletTree(symbols)
    query_symbols = np.arange(len(counts))
    for position in (0, 1, 63, 64, 12_345, len(symbols)):
        ranks = tree.rank(query_symbols, np.full((1, len(query_symbols)), position))[0]
        assert np.array_equal(
            ranks, np.bincount(symbols[:position], minlength=len(query_symbols))
        )
    assert tree.n_bits < (counts * (np.log2(len(symbols) / counts) + 1)).sum()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=20), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    ),
    st.lists(st.text("abcd", max_size=20), max_size=4),
    st.integers(1, 3),
)
def test_matching_statistics(index_entries, query_texts, min_occurrences):
    sequences, copy_counts = zip(*index_entries)
    alphabet = "".join(sorted(set("".join(sequences))))

    def encode_texts(texts):
        return np.array(
            [alphabet.find(letter) for letter in "".join(texts)], int
        ), lengths_to_offsets(list(map(len, texts)))

    def get_longest_match_length(suffix):
        def count_occurrences(pattern):
            return sum(
                n * text.startswith(pattern, start)
                for text, n in index_entries
                for start in range(len(text))
            )

        return sum(
            count_occurrences(suffix[: end + 1]) >= min_occurrences
            for end in range(len(suffix))
        )

    actual = FMIndex(
        *encode_texts(sequences), np.array(copy_counts)
    ).matching_statistics(*encode_texts(query_texts), min_occurrences)
    assert actual.tolist() == [
        get_longest_match_length(text[start:])
        for text in query_texts
        for start in range(len(text))
    ]


def test_removes_only_passages_meeting_min_length(spark):
    long_passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    texts = [
        f"a {long_passage} b {short_passage} c",
        f"d {short_passage}\n\te   {long_passage.replace(' ', '\n')}",
        long_passage.upper(),
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), 35), "removed", "kept_text"
    )
    assert actual == {
        0: ([(1, 36)], f"a b {short_passage} c"),
        1: ([(36, 71)], f"d {short_passage} e"),
        2: ([], texts[2]),
    }


@pytest.mark.parametrize(
    ("min_words", "max_variants"), [(1, 1024), (9, 1024), (9, 2), (35, 3)]
)
def test_many_shards_and_skewed_anchors(spark, monkeypatch, min_words, max_variants):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    texts = [
        f"{random_text(seed, seed % 50, 3)} {random_text(0, 20 + seed % 30)} {random_text(-seed - 500, 30)}"
        for seed in range(200)
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, texts), min_words, max_variants),
        *COLUMNS,
    )
    assert actual == brute_force.without_repeats(dict(enumerate(texts)), min_words)


def test_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    assert collect_by_id(
        remove_repeated_passages(odd_docs, 35), *COLUMNS
    ) == brute_force.without_repeats(odd_texts, 35)
    assert remove_repeated_passages(no_docs).isEmpty()


def test_query_matches_brute_force(spark, medium_data, stored_texts):
    expected = brute_force.without_repeats(stored_texts, 35)
    actual = collect_by_id(
        queries.repeated_passages(spark, medium_data),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (*row[:2], brute_force.sha256(row[2]))
        for doc_id, row in expected.items()
    }
