from flockwise.llm import queries
from flockwise.llm.exact_copies import group_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents

COLUMNS = "keep_id", "group_size", "kept"


def test_distinguishes_single_byte_differences_at_any_offset(spark):
    texts = [
        "é" * position + "è" + "é" * (599 - position)
        for position in (0, 1, 15, 16, 17, 527, 528, 529, 599)
    ] * 2
    texts += ["é" * length for length in (0, 1, 16, 17, 600, 600, 601)] + [
        "a b",
        "ab",
        "a\tb",
        "a b",
    ]
    texts += ["x" * 33] * 2 + ["x" * 32 + "y", "a" + "z" * 40, "b" + "z" * 40] * 2
    actual = collect_by_id(
        group_exact_duplicates(documents(spark, texts), first_digit_bytes=1), *COLUMNS
    )
    assert actual == brute_force.exact_duplicate_groups(dict(enumerate(texts)))


def test_edge_cases_and_empty_input(odd_docs, odd_texts, no_docs):
    assert collect_by_id(
        group_exact_duplicates(odd_docs), *COLUMNS
    ) == brute_force.exact_duplicate_groups(odd_texts)
    assert group_exact_duplicates(no_docs).isEmpty()


def test_query_matches_brute_force(spark, medium_data, stored_texts):
    digests = {
        doc_id: brute_force.sha256("".join(brute_force.words(text)))
        for doc_id, text in stored_texts.items()
    }
    expected = {
        doc_id: (*row, digests[doc_id])
        for doc_id, row in brute_force.exact_duplicate_groups(stored_texts).items()
    }
    assert (
        collect_by_id(queries.exact_copies(spark, medium_data), *COLUMNS, "text_sha256")
        == expected
    )
