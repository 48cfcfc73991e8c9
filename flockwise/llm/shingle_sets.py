"""Word shingle sets and their partitioning into segments for the pigeonhole filter of the Jaccard similarity join."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from flockwise.llm.arrays import (
    binary_column,
    flat_bytes,
    lengths_to_offsets,
    ranges,
    reduce_segments,
    run_offsets,
    mix64,
)
from flockwise.llm.words import Words, sequence_hashes

# Wider bands assign fewer sets to two bands, but give the small sets in each band sparser segments.
_BAND_GROWTH = Fraction(3, 2)
# Fraction of extra segments beyond the pigeonhole minimum, so that a set can avoid probing high-frequency segments.
_SPARE_SEGMENTS = 0.2


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` is ``shingles[offsets[i]:offsets[i + 1]]``: sorted, distinct 64-bit hashes."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build one set per text. Texts shorter than ``shingle_words`` get one shingle, or none if they have no words."""
        words = Words.of(texts, fold_case=True)
        lengths = words.counts.clip(max=shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        shingles = sequence_hashes(
            words.hashes(),
            ranges(words.offsets[:-1], counts),
            np.repeat(lengths, counts),
        )
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return cls(
            shingles[is_first[:-1]],
            lengths_to_offsets(reduce_segments(np.add, is_first[:-1], offsets)),
        )

    @classmethod
    def of_column(cls, column: pa.Array) -> ShingleSets:
        """Deserialize sets from a binary column produced by ``to_column``."""
        data, offsets = flat_bytes(column)
        return cls(np.frombuffer(data, np.uint64), offsets // 8)

    def to_column(self) -> pa.Array:
        """Serialize each set as one binary value."""
        return binary_column(self.shingles, 8 * self.offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def select(self, rows: np.ndarray) -> ShingleSets:
        """Return the sets at the given row indices."""
        return ShingleSets(
            self.shingles[ranges(self.offsets[rows], self.sizes[rows])],
            lengths_to_offsets(self.sizes[rows]),
        )


@dataclass(frozen=True)
class Segments:
    """All segments of a batch of sets, including empty segments.

    Segment ``i`` has index ``numbers[i]`` within the set in row ``rows[i]``. Its key is a hash of its band and index
    plus the sum of its ``sizes[i]`` shingles, so subtracting a shingle gives the key of the segment without it.
    """

    rows: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    shingles: np.ndarray

    def deletion_keys(self) -> np.ndarray:
        """Return, for each shingle, the key of its segment with that shingle deleted."""
        return np.repeat(self.keys, self.sizes) - self.shingles.view(np.int64)


class Partitioning:
    """Groups sets into size bands, each of which partitions the shingle hash space into its own number of segments.

    A matching pair is compared in the band of the smaller set. Each set therefore has a *home* role in its own size
    band, and a *guest* role in the band below if it could match sets in that band.
    """

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(_BAND_GROWTH, 1 / self.threshold))
            )
        self._tops = np.array(upper_bounds)

    def are_linked(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold exactly, given each pair's intersection size and the sum of its set sizes."""
        return (
            intersection_sizes * self.threshold.denominator
            >= (total_sizes - intersection_sizes) * self.threshold.numerator
        )

    def tolerances(self, sizes: np.ndarray, as_guest: bool | np.ndarray) -> np.ndarray:
        """Return each set's maximum symmetric difference from a match in the given role, or -1 if none is possible."""
        bands = np.searchsorted(self._tops, sizes) - as_guest
        smaller_sizes = np.minimum(sizes, self._tops[bands])
        is_eligible = (
            (sizes > 0)
            & (bands >= 0)
            & self.are_linked(smaller_sizes, smaller_sizes + sizes)
        )
        return np.where(is_eligible, self._max_difference(smaller_sizes), -1)

    def segments(self, sets: ShingleSets, as_guest: bool) -> Segments:
        """Return the segments of the sets that are eligible for the given role."""
        rows = np.flatnonzero(self.tolerances(sets.sizes, as_guest) >= 0)
        sets = sets.select(rows) if len(rows) < len(sets.sizes) else sets
        counts = self.segment_counts(sets.sizes, as_guest)
        flat_indices = (sets.shingles >> 34).view(np.int64) * np.repeat(
            counts, sets.sizes
        ) >> 30
        flat_indices += np.repeat(lengths_to_offsets(counts)[:-1], sets.sizes)

        segment_indices = ranges(0, counts)
        runs = run_offsets(flat_indices)
        keys = self.empty_keys(np.repeat(sets.sizes, counts), segment_indices, as_guest)
        sizes = np.zeros_like(segment_indices)
        keys[flat_indices[runs[:-1]]] += np.diff(
            lengths_to_offsets(sets.shingles.view(np.int64))[runs]
        )
        sizes[flat_indices[runs[:-1]]] = np.diff(runs)
        return Segments(
            np.repeat(rows, counts), segment_indices, sizes, keys, sets.shingles
        )

    def empty_keys(
        self,
        sizes: np.ndarray,
        segment_indices: np.ndarray,
        as_guest: bool | np.ndarray,
    ) -> np.ndarray:
        """Return the empty-segment keys for the given set sizes and segment indices."""
        return mix64(
            (np.searchsorted(self._tops, sizes) - as_guest + 1 << 40) + segment_indices
        ).view(np.int64)

    def segment_counts(
        self, sizes: np.ndarray, as_guest: bool | np.ndarray
    ) -> np.ndarray:
        """Return the number of segments for each set in the given role."""
        min_segments = (
            self._max_difference(
                self._tops[np.searchsorted(self._tops, sizes) - as_guest]
            )
            + 1
        )
        return min_segments + np.ceil(_SPARE_SEGMENTS * min_segments).astype(np.int64)

    def _max_difference(self, smaller_sizes: np.ndarray) -> np.ndarray:
        return (
            smaller_sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )
