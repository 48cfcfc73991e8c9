"""Tests for PII detection. All addresses and numbers in this file are synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flockwise.llm import queries
from flockwise.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    passes_luhn,
    passes_mod97,
)
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, documents, edge_case_rows

TEXT_FRAGMENTS = [
    *"aZ._%+-@ ()é😀019",
    "a@b.c",
    "255",
    "256",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod97("GB82 WEST 1234 5698 7654 32") and not passes_mod97(
        "GB83 WEST 1234 5698 7654 32"
    )


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    actual = [
        span[:3] for recognizer in RECOGNIZERS[:4] for span in recognizer.spans(text)
    ]
    assert actual == brute_force.find_pii_spans(text)


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        "😀 4111-1111-1111-1111": [("card", 2, 21, 0.8)],
        "visa 4111-1111-1111-1111": [("card", 5, 24, 1.0)],
        "order 4111-1111-1111-1111": [("card", 6, 25, 0.6)],
        "visa 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "amex 378282246310005": [("short_card", 5, 20, 0.7)],
        "just 378282246310005": [],
        "to GB82 WEST 1234 5698 7654 32 SOON": [("iban", 3, 30, 0.9)],
        "to GB83WEST12345698765432": [],
        "call (555) 010-0199": [("national_phone", 5, 19, 0.7)],
        "sum 555 010 0199": [],
        "ssn 123-45-6789": [("ssn", 4, 15, 0.8)],
        "serial 123-45-6789 or 666-45-6789": [],
        "routing 123456780": [("routing_number", 8, 17, 0.6)],
        "at 2001:db8::1 or 1230:15:00": [("ipv6", 3, 14, 0.6)],
    }
    actual = collect_by_id(find_personal_data(documents(spark, list(cases))), "spans")
    assert [
        [tuple(span) for span in actual[doc_id][0]] for doc_id in range(len(cases))
    ] == list(cases.values())


@pytest.mark.parametrize("filler", ["a", "7", "1.", "+1 ", "a@"])
def test_detects_pii_after_long_repetitive_prefix(spark, filler):
    text = f"{filler * 400_000}1.1.1.1 and me@example.org"
    (spans,) = collect_by_id(find_personal_data(documents(spark, [text], 1)), "spans")[
        0
    ]
    assert ("email", len(text) - 14, len(text)) in [tuple(span)[:3] for span in spans]


def test_edge_cases_and_empty_input(odd_docs, no_docs):
    rows = find_personal_data(odd_docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert all(row.spans == [] for row in rows)
    assert find_personal_data(no_docs).isEmpty()


def test_query_matches_brute_force(spark, medium_data, stored_texts):
    result = queries.personal_data(spark, medium_data)
    actual = collect_by_id(
        result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for doc_id, text in stored_texts.items():
        spans = brute_force.find_pii_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        kinds = [span[0] for span in spans]
        assert actual[doc_id][:5] == (
            *map(kinds.count, queries.BASE_KINDS),
            brute_force.sha256(serialized_spans),
        )
        assert actual[doc_id][5].startswith(serialized_spans)
