import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flockwise.llm import languages, queries
from flockwise.llm.languages import (
    Encoder,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from flockwise.session import local_table
from tests.llm.corpora import collect_by_id, documents, edge_case_rows, read_rows

SENTENCES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund und die Kinder schauen ihm dabei nicht zu",
    "en": "The quick brown fox jumps over the lazy dog and the children are watching it with their mother",
    "ru": "Быстрая бурая лиса прыгает через ленивую собаку а дети смотрят на неё вместе с мамой",
}


@pytest.mark.parametrize("gram_letters", [2, 3, 4])
def test_bundle_equals_sum_of_ngram_hypervectors(monkeypatch, gram_letters):
    monkeypatch.setattr(languages, "_COUNTED_AT_ONCE", 12)
    encoder = Encoder(64, gram_letters)
    padding = " " * (gram_letters // 2)
    actual = encoder.bundle(pa.array(["Ab, 12 abé", "42", "x"]), np.arange(3), 3)
    for bundle, normalized in zip(
        actual, [f"{padding}ab abé{padding}", "", f"{padding}x{padding}"]
    ):
        ngrams = (
            normalized[start : start + gram_letters]
            for start in range(len(normalized) - gram_letters + 1)
        )
        rotated_vectors = (
            [
                np.roll(encoder.letter_vector(letter), n)
                for n, letter in enumerate(ngram[::-1])
            ]
            for ngram in ngrams
        )
        assert np.array_equal(
            bundle,
            sum(
                (np.prod(vectors, axis=0) for vectors in rotated_vectors), np.zeros(64)
            ),
        )


def test_long_text_is_encoded_without_truncation(monkeypatch):
    monkeypatch.setattr(languages, "_STRETCH_CHARS", 4)
    full_text = pa.array(["éabcdefghi"])
    chunks = pa.array(["éabc", "defg", "hi"])
    assert np.array_equal(
        *(
            Encoder(64).bundle(batch, np.zeros(len(batch), int), 1)
            for batch in (full_text, chunks)
        )
    )


def test_predicts_nearest_language_for_unseen_texts(spark):
    rows = [
        (None, text, lang)
        for lang, text in [*SENTENCES.items(), (None, "ignored"), ("xx", "123")]
    ]
    model = train_language_model(
        local_table(spark, rows, "doc_id bigint, text string, lang string")
    )
    assert model.languages == ("de", "en", "ru")
    docs = documents(
        spark,
        [
            "DIE HUNDE SPRINGEN",
            "watch the other dogs",
            "дети и собака",
            "3 + 4 😀",
            None,
        ],
    )
    predictions = collect_by_id(identify_languages(docs, model), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in range(5)] == [
        "de",
        "en",
        "ru",
        "und",
        "und",
    ]
    assert all(
        0.2 < score <= 1 if lang != "und" else score == 0
        for lang, score in predictions.values()
    )
    assert set(collect_by_id(filter_known_languages(docs, model, 0))) == {0, 1, 2}


def test_edge_cases_and_empty_input(odd_docs, no_docs):
    predictions = identify_languages(odd_docs, train_language_model(odd_docs)).collect()
    expected = (
        (row[0], "en" if any(map(str.isalpha, row[1] or "")) else "und")
        for row in edge_case_rows()
    )
    assert Counter((row.doc_id, row.lang_pred) for row in predictions) == Counter(
        expected
    )
    empty_model = train_language_model(no_docs)
    assert {
        tuple(row[1:]) for row in identify_languages(odd_docs, empty_model).collect()
    } == {("und", 0)}
    assert filter_known_languages(odd_docs, empty_model, 0.5).count() == sum(
        row.lang_pred == "en" for row in predictions
    )
    assert identify_languages(no_docs, empty_model).isEmpty()


def test_held_out_accuracy(spark, medium_data):
    predictions = collect_by_id(
        queries.languages(spark, medium_data), "held_out", "lang_pred"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _) in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[row[0]][1] == row[2]
                for row in read_rows(medium_data)
                if predictions[row[0]][0]
            ]
        )
        > 0.98
    )
