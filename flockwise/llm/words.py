"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from flockwise.llm.arrays import (
    binary_column,
    byte_mask,
    flat_bytes,
    lengths_to_offsets,
    mix64,
)

# Bytes that count as word characters. Both sets include every byte of a non-ASCII character.
NOT_WHITE_SPACE = bytes(value for value in range(256) if value not in b" \t\n\v\f\r")
ALPHANUMERIC = bytes(
    value for value in range(256) if value > 0x7F or chr(value).isalnum()
)

_VECTORIZED_WORD_BYTES = 32
_SEQUENCE_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: bytes
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NOT_WHITE_SPACE, fold_case: bool = False
    ) -> Words:
        """Split each text into maximal runs of ``alphabet`` bytes, lowercasing A-Z if ``fold_case`` is set."""
        data, bounds = flat_bytes(texts)
        in_word = byte_mask(data, alphabet)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[bounds] = False
        starts = np.flatnonzero(in_word > is_continuation[:-1])
        ends = np.flatnonzero(in_word > is_continuation[1:]) + 1
        return cls(
            data.lower() if fold_case else data,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the dictionary of distinct words."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self.in_word]
        encoded = binary_column(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        byte_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )

        def read_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return byte_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(
            read_chunks(self.starts, lengths) + lengths.view(np.uint64) * _SEQUENCE_BASE
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORIZED_WORD_BYTES, 8):
            chunks = read_chunks(
                self.starts[pending_indices] + offset, lengths[pending_indices] - offset
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] + chunks)
            pending_indices = pending_indices[lengths[pending_indices] > offset + 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def sequence_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of the ``lengths`` words from each of ``starts``, in O(1) per sequence."""
    powers = np.cumprod(np.full(len(word_hashes), _SEQUENCE_BASE, np.uint64))
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=prefix_sums[1:])
    # Multiplying by the modular inverse shifts a sequence to offset 0, making its hash position-independent.
    inverse_powers = powers[::-1] * np.uint64(
        pow(_SEQUENCE_BASE, -len(powers), 1 << 64)
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )
