import pytest

from flockwise.llm import queries
from flockwise.llm.decontamination import find_contamination
from flockwise.llm.positional_index import build_index, find_phrases, open_index
from flockwise.session import local_table
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, random_text, read_rows

COLUMNS = "n_words", "n_hit", "item_ids", "contaminated"


def benchmark(spark, items):
    return local_table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_matches_over_many_segments_and_blocks(
    spark, tmp_path, slop
):
    texts = [random_text(seed, seed % 25, 4) for seed in range(60)]
    phrases = [random_text(seed + 100, seed % 6, 5) for seed in range(18)]
    build_index(documents(spark, texts, 2), str(tmp_path / "index"), segment_bytes=3000)
    queries_df = local_table(spark, enumerate(phrases), "query_id int, text string")
    actual = find_phrases(
        open_index(spark, str(tmp_path / "index")), queries_df, slop, block_bytes=400
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, str(query_id), *match)
        for doc_id, text in enumerate(texts)
        for query_id, phrase in enumerate(phrases)
        for match in brute_force.proximity_matches(text, phrase, slop)
    )


def test_contamination_threshold_and_ngram_length_boundaries(spark):
    item_words = random_text(1, 20).split()
    ngram = " ".join(item_words[3:16])
    short_ngram = " ".join(item_words[:12])
    texts = [
        f"{ngram.upper().replace(' ', '-, ')} {random_text(2, 247)}",
        f"{random_text(3, 248)} {ngram}",
        short_ngram,
        item_words[12],
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts, 1), benchmark(spark, [(10, " ".join(item_words))])
        ),
        *COLUMNS,
    )
    assert (actual[0], actual[1]) == ((260, 13, ["10"], True), (261, 13, ["10"], False))
    assert (actual[2], actual[3]) == ((12, 0, [], False), (1, 0, [], False))


def test_edge_cases_and_empty_inputs(spark, odd_docs, odd_texts, no_docs):
    items = [
        (10, random_text(1, 20)),
        (9, random_text(1, 5)),
        (9, "A"),
        (9, "A"),
        (None, "東京"),
    ]
    items += [(3, None), (4, "?!"), (5, "again " * 40)]
    actual = collect_by_id(
        find_contamination(odd_docs, benchmark(spark, items)), *COLUMNS
    )
    assert actual == brute_force.contamination(odd_texts, items)
    actual = collect_by_id(find_contamination(odd_docs, benchmark(spark, [])), *COLUMNS)
    assert actual == brute_force.contamination(odd_texts, [])
    assert find_contamination(no_docs, benchmark(spark, items)).isEmpty()


def test_query_matches_brute_force(spark, medium_data, stored_texts):
    expected = brute_force.contamination(
        stored_texts, read_rows(medium_data, "benchmark")
    )
    assert any(row[-1] for row in expected.values())
    result = queries.contamination(spark, medium_data)
    actual = collect_by_id(
        result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )
    assert actual == {
        doc_id: (
            n_words,
            n_hit,
            len(items),
            brute_force.sha256(",".join(items)),
            contaminated,
        )
        for doc_id, (n_words, n_hit, items, contaminated) in expected.items()
    }
