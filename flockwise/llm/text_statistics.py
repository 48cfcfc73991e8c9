"""Language-agnostic, document-level text quality statistics covering structure, character classes and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flockwise.llm.arrays import (
    byte_mask,
    lengths_to_offsets,
    parent_indices,
    ranges,
    reduce_segments,
    run_offsets,
)
from flockwise.llm.corpus import Columns, map_slices, select_texts
from flockwise.llm.words import Words, sequence_hashes

_PUNCTUATION = b".,;:'\"()-"
# Each of these statistics is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION,
    "symbol_share": string.punctuation.encode().translate(None, _PUNCTUATION),
    "white_space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(0x80, 0x100)),
}

STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "finished_line_share",
    "distinct_line_share",
    "top_line_share",
)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and one double column per name in ``STATISTICS``, all 0 for null or empty text."""
    return map_slices(
        select_texts(docs),
        _compute_statistics,
        ", ".join(["doc_id bigint", *(f"{name} double" for name in STATISTICS)]),
    )


def _compute_statistics(batch: pa.RecordBatch) -> Columns:
    words = Words.of(batch["text"])
    byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
    data = np.frombuffer(words.data, np.uint8)
    word_lengths = words.ends - words.starts
    word_hashes = words.hashes()
    ends_sentence = np.isin(data[words.ends - 1], list(b".!?"))

    stats = {}
    for name, byte_class in _BYTE_CLASSES.items():
        positions = np.flatnonzero(byte_mask(words.data, byte_class))
        stats[name] = _safe_ratio(
            np.diff(np.searchsorted(positions, byte_offsets)), np.diff(byte_offsets)
        )

    stats["n_words"] = words.counts
    stats["mean_word_bytes"] = _mean(word_lengths, words.offsets)
    stats["longest_word_bytes"] = reduce_segments(
        np.maximum, word_lengths, words.offsets
    )
    stats["short_word_share"] = _mean(word_lengths <= 3, words.offsets)
    stats["sentence_end_share"] = _mean(ends_sentence, words.offsets)
    stats["distinct_word_share"], stats["top_word_share"] = _diversity_ratios(
        word_hashes, words.counts
    )
    n_trigrams = np.maximum(words.counts - 2, 0)
    trigram_hashes = sequence_hashes(
        word_hashes, ranges(words.offsets[:-1], n_trigrams), 3
    )
    stats["distinct_trigram_share"], _ = _diversity_ratios(trigram_hashes, n_trigrams)

    line_word_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))), words.offsets
    )
    doc_line_offsets = np.searchsorted(line_word_offsets, words.offsets)
    line_hashes = sequence_hashes(
        word_hashes, line_word_offsets[:-1], np.diff(line_word_offsets)
    )
    stats["words_per_line"] = _safe_ratio(words.counts, np.diff(doc_line_offsets))
    stats["finished_line_share"] = _mean(
        ends_sentence[line_word_offsets[1:] - 1], doc_line_offsets
    )
    stats["distinct_line_share"], stats["top_line_share"] = _diversity_ratios(
        line_hashes, np.diff(doc_line_offsets)
    )
    return batch["doc_id"], *(stats[name].astype(float) for name in STATISTICS)


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _mean(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(reduce_segments(np.add, values, offsets), np.diff(offsets))


def _diversity_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct item count and highest item frequency, both divided by its total item count."""
    runs = run_offsets(
        np.sort(parent_indices(counts) << 44 | (hashes >> 20).view(np.int64))
    )
    doc_run_offsets = np.searchsorted(runs, lengths_to_offsets(counts))
    return _safe_ratio(np.diff(doc_run_offsets), counts), _safe_ratio(
        reduce_segments(np.maximum, np.diff(runs), doc_run_offsets), counts
    )
