"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. An n-gram is encoded by *binding* its letters: multiplying
their vectors, each rotated according to its position. A text is encoded by *bundling* (summing) its n-gram vectors,
and a language's prototype is the bundle of all its texts. Unrelated n-grams are nearly orthogonal, so the cosine
similarity of two bundles measures their n-gram overlap. Model size is small and independent of corpus and script.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from flockwise.llm.arrays import parent_indices
from flockwise.llm.corpus import (
    Columns,
    map_batches,
    map_slices,
    slice_batches,
    select_texts,
)
from flockwise.session import collect_bounded

UNDETERMINED = "und"
MAX_MODEL_VALUES = 4_000_000

_STRETCH_CHARS = 1 << 20
_BOUND_AT_ONCE = 512
_COUNTED_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, ignoring case and collapsing the characters between words to a single space."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 1 or not 2 <= self.gram_letters <= 5:
            raise ValueError(
                "dimensions must be positive, and gram_letters from 2 to 5"
            )

    def bundle(
        self, texts: pa.Array, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of the texts in each group. Texts with no letters contribute nothing.

        Very long texts are processed in chunks to bound memory, and each chunk boundary is treated as a space.
        """
        starts = range(0, pc.max(pc.utf8_length(texts)).as_py() or 1, _STRETCH_CHARS)
        chunks = (
            pc.utf8_slice_codeunits(texts, start, start + _STRETCH_CHARS)
            for start in starts
        )
        return sum(self._bundle_at_once(chunk, group_ids, n_groups) for chunk in chunks)

    def _bundle_at_once(
        self, texts: pa.Array, group_ids: np.ndarray, n_groups: int
    ) -> np.ndarray:
        alphabet, letter_ids, text_indices = self._letters(texts)
        ngrams, ngram_ids, positions = self._grams(
            letter_ids, text_indices, len(alphabet)
        )
        vectors = np.stack([self.letter_vector(letter) for letter in alphabet])
        rotated = [
            np.roll(vectors, self.gram_letters - 1 - offset, axis=1)
            for offset in range(self.gram_letters)
        ]

        bundles = np.zeros((n_groups, self.dimensions), np.float32)
        for start, counts in _count_blocks(
            ngram_ids, group_ids[text_indices[positions]], ngrams.shape[1], n_groups
        ):
            block_ngrams = ngrams[:, start : start + len(counts)]
            ngram_vectors = rotated[0][block_ngrams[0]]
            for offset in range(1, self.gram_letters):
                ngram_vectors *= rotated[offset][block_ngrams[offset]]
            active_groups = np.flatnonzero(counts.any(axis=0))
            bundles[active_groups] += counts[:, active_groups].T @ ngram_vectors.astype(
                np.float32
            )
        return bundles

    def letter_vector(self, letter: str) -> np.ndarray:
        """Derive a letter's vector from its hash, so no lookup table has to be stored or sent to executors."""
        random_bytes = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions
        )
        return (np.frombuffer(random_bytes, np.int8) & 2) - 1

    def _letters(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the alphabet (space first), the concatenated texts as letter ids, and each letter's text index."""
        padding = " " * (self.gram_letters // 2)
        padded = [
            f"{padding}{text.lower()}{padding}" if any(map(str.isalpha, text)) else ""
            for text in texts.tolist()
        ]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        counts = np.bincount(code_points)
        letter_code_points = [
            cp
            for cp in np.flatnonzero(counts)
            if unicodedata.category(chr(cp))[0] in "LM"
        ]
        code_point_to_id = np.zeros(len(counts), np.int32)
        code_point_to_id[letter_code_points] = np.arange(1, len(letter_code_points) + 1)
        letter_ids = code_point_to_id[code_points]

        keep_mask = letter_ids > 0
        keep_mask[1:] |= letter_ids[:-1] > 0
        ends = np.cumsum(lengths)[lengths > 0]
        for offset in range(len(padding)):
            keep_mask[ends - lengths[lengths > 0] + offset] = keep_mask[
                ends - 1 - offset
            ] = True
        return (
            [" ", *map(chr, letter_code_points)],
            letter_ids[keep_mask],
            parent_indices(lengths)[keep_mask],
        )

    def _grams(
        self, letter_ids: np.ndarray, text_indices: np.ndarray, alphabet_size: int
    ) -> tuple[np.ndarray, ...]:
        """Return the letter ids of the distinct n-grams, plus the n-gram id and start position of each occurrence."""
        last_offset = self.gram_letters - 1
        positions = np.flatnonzero(
            text_indices[last_offset:] == text_indices[:-last_offset]
        )
        keys = np.zeros(max(0, len(letter_ids) - last_offset), np.int64)
        for offset in range(self.gram_letters):
            keys *= alphabet_size | 1
            keys += letter_ids[offset : offset + len(keys)]
        encoded = pa.array(keys[positions]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        example_positions = np.zeros(len(encoded.dictionary), np.intp)
        example_positions[ngram_ids] = positions
        return (
            letter_ids[example_positions + np.arange(self.gram_letters)[:, None]],
            ngram_ids,
            positions,
        )


def _count_blocks(
    ngram_ids: np.ndarray, group_ids: np.ndarray, n_ngrams: int, n_groups: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the n-gram-by-group count matrix in row blocks, as ``(start_row, counts)`` pairs."""
    cells = ngram_ids * n_groups + group_ids
    step = max(1, _COUNTED_AT_ONCE // n_groups)
    for start in range(0, n_ngrams, step):
        n_rows = min(step, n_ngrams - start)
        block_cells = (
            cells
            if n_rows == n_ngrams
            else cells[(ngram_ids >= start) & (ngram_ids < start + step)]
            - start * n_groups
        )
        counts = np.bincount(block_cells, minlength=n_rows * n_groups).reshape(
            n_rows, n_groups
        )
        for row in range(0, n_rows, _BOUND_AT_ONCE):
            yield start + row, counts[row : row + _BOUND_AT_ONCE].astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Holds one prototype vector per language, sorted by language name."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Standard deviation of the cosine similarity between a prototype and a text with no n-grams in common."""
        return self.encoder.dimensions**-0.5


def train_language_model(
    docs: DataFrame, encoder: Encoder = Encoder()
) -> LanguageModel:
    """Train one prototype per ``lang`` value from the full texts. Each task emits one partial sum per language seen.

    Rows with a null ``lang`` or no letters are skipped, and duplicate rows are counted each time. Other columns are
    ignored. Empty input returns a model with no languages.
    """

    def bundle_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(int)
        for batch in slice_batches(batches):
            languages = batch["lang"].dictionary_encode()
            bundles = encoder.bundle(
                batch["text"], languages.indices.to_numpy(), len(languages.dictionary)
            )
            for language, bundle in zip(languages.dictionary.tolist(), bundles):
                sums[language] += bundle.astype(np.int64)
        for language, bundle in sums.items():
            if bundle.any():
                yield [language] * len(bundle), np.arange(len(bundle)), bundle

    labeled = (
        select_texts(docs, col("lang").cast("string").alias("lang"))
        .filter("lang IS NOT NULL")
        .drop("doc_id")
    )
    partial_sums = map_batches(
        labeled, bundle_by_language, "lang string, dimension bigint, value bigint"
    )
    sums = partial_sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    model = collect_bounded(sums, "prototype values", MAX_MODEL_VALUES)
    model = model.sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = model["value"].to_numpy().reshape(-1, encoder.dimensions)
    return LanguageModel(encoder, tuple(model["lang"].unique().tolist()), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language and return ``doc_id``, ``lang_pred`` and ``score``.

    The prediction is the prototype nearest to the full text, with ties broken by name order. The score is its cosine
    similarity, clipped at 0. Texts that are null or have no letters get ``und`` and a score of 0, as do all texts if
    the model has no languages.

    Returns one row per input row, including null and duplicate ids, without a shuffle. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    return map_slices(
        select_texts(docs),
        lambda batch: (batch["doc_id"], *_predict_languages(model, batch["text"])),
        "doc_id bigint, lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Filter to rows for which ``identify_languages`` predicts a language with a score of at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot score texts, so it only drops those with no letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))

    @arrow_udf("boolean")
    def is_known(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict_languages(model, batch["text"])
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(
            np.concatenate(
                [
                    (labels != UNDETERMINED) & (scores >= min_score)
                    for labels, scores in predictions
                ]
            )
        )

    return docs.filter(is_known(coalesce(col("text").cast("string"), lit(""))))


def _predict_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        bundles = model.encoder.bundle(texts, np.arange(len(texts)), len(texts))
        has_letters = bundles.any(axis=1)
        similarities = (
            _l2_normalize(bundles[has_letters]) @ _l2_normalize(model.prototypes).T
        ).round(12)
        labels[has_letters] = np.array(model.languages, object)[
            similarities.argmax(axis=1)
        ]
        scores[has_letters] = similarities.max(axis=1).clip(0, 1)
    return labels, scores


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
