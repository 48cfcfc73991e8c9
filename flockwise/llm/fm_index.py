"""FM-index over one shard of word sequences, with search vectorized across thousands of queries.

The FM-index (Ferragina and Manzini, 2000) stores its Burrows-Wheeler transform in a frequency-shaped wavelet tree.
Matching statistics are computed by backward search with parent intervals (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from flockwise.llm.arrays import lengths_to_offsets


class WaveletTree:
    """Answers rank queries (occurrences of a symbol before a position) without storing the original sequence.

    A symbol with relative frequency p has its leaf at depth ``ceil(-log2(p))``, so the tree uses less than one bit
    per symbol above the entropy, plus 50% overhead for the rank directory. All nodes of a level share one bit
    vector: left children come first, and codes are assigned so that leaves come last.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        counts = np.bincount(symbols)
        self._depths = np.ceil(np.log2(len(symbols) / counts)).clip(1).astype(np.int8)
        self._codes = np.zeros(len(counts), np.int32)
        nodes = np.zeros(1, np.int32)
        for level in range(self._depths.max()):
            leaves = np.flatnonzero(self._depths == level + 1)
            nodes, self._codes[leaves] = np.split(
                np.append(nodes, nodes | 1 << level), [2 * len(nodes) - len(leaves)]
            )

        self._levels, codes = [], self._codes[symbols]
        for level in range(self._depths.max()):
            codes = codes[: counts[self._depths > level].sum()]
            bits = (codes & 1 << level) > 0
            words = np.packbits(
                np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
            ).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.uint32)
            self._levels.append((words, ones_before, len(bits) - int(ones_before[-1])))
            codes = np.append(codes.compress(~bits), codes.compress(bits))
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def n_bits(self) -> int:
        """Total size of the bit vectors, in bits."""
        return sum(64 * len(words) for words, _, _ in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each of ``positions[:, i]``."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depth_order = np.argsort(-self._depths[symbols], kind="stable")
        symbols = symbols[depth_order]
        positions = positions.take(depth_order, axis=1)
        depths = self._depths[symbols]
        codes = self._codes[symbols]
        for level, (words, ones_before, n_zeros) in enumerate(
            self._levels[: depths[0]]
        ):
            active = positions[:, : np.count_nonzero(depths > level)]
            word_idx = active >> 6
            prefix_mask = (1 << (active & 63)) - 1
            ones = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & prefix_mask.view(np.uint64)
            )
            active -= ones
            active += (codes[: active.shape[1]] >> level & 1) * (
                n_zeros + ones - active
            )
        leaf_positions = np.empty_like(positions)
        leaf_positions[:, depth_order] = positions
        return leaf_positions


class FMIndex:
    """Indexes sequences of symbols 0 to n - 1, all of which must occur. Sequence ``i`` counts ``copies[i]`` times."""

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, copies: np.ndarray
    ) -> None:
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array, self._shared = _build_suffix_array(text)
        self._first_rows = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffix_array - 1])
        self._occurrences = lengths_to_offsets(
            np.repeat(copies, np.diff(offsets) + 1)[suffix_array]
        )
        # For each boundary between adjacent rows, store the interval of the deepest suffix tree node that spans it.
        next_smaller = len(text) - _previous_smaller_indices(self._shared[::-1])[::-1]
        self._spanning = np.stack(
            [_previous_smaller_indices(self._shared), next_smaller]
        )
        self._spanning[:, 0] = 0, len(text)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position.

        A match must occur at least ``min_occurrences`` times in the index. Queries are scanned backward. While a
        match cannot be extended by the next symbol, it is truncated to its longest prefix with more occurrences.
        In ``symbols``, -1 denotes an out-of-vocabulary symbol.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = self._spanning[:, np.zeros(len(positions), int)]
        lengths = np.zeros(len(positions), np.int32)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            intervals = intervals.compress(active, axis=1)
            lengths = lengths[active]
            symbol = symbols[positions] + 1
            extended = self._first_rows[symbol] + self._transform.rank(
                symbol, intervals.astype(np.int64)
            )
            is_match = (
                np.diff(self._occurrences[extended], axis=0)[0] >= min_occurrences
            ) & (symbol > 0)
            should_advance = is_match | (lengths == 0)

            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                is_match, extended, self._spanning.take(boundary, axis=1)
            )
            statistics[positions] = lengths = np.where(
                is_match, lengths + 1, self._shared[boundary].clip(0)
            )
            positions -= should_advance
        return statistics


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the longest common prefix (LCP) array by prefix doubling.

    The LCP array is padded with -1 at both ends. Each 0 terminates a sequence and is treated as distinct from all
    other symbols, including other zeros.
    """
    is_end = text == 0
    ranks = [
        np.where(is_end, np.cumsum(is_end) - 1, text + is_end.sum() - 1).astype(
            np.int32
        )
    ]
    suffix_array, n_distinct = None, 0
    while n_distinct < len(text):
        prefix_length = 1 << len(ranks) - 1
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        sorted_pairs = rank_pairs[suffix_array]
        ranks.append(np.empty(len(text), np.int32))
        ranks[-1][suffix_array] = lengths_to_offsets(
            sorted_pairs[1:] != sorted_pairs[:-1]
        )
        n_distinct = ranks[-1][suffix_array[-1]] + 1

    lcp = np.zeros(len(text) - 1, np.int32)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (
            ranks[level][suffix_array[:-1] + lcp]
            == ranks[level][suffix_array[1:] + lcp]
        ) << np.int32(level)
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position. ``values[0]`` must be the minimum."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.arange(1, len(values) - 1)
    while len(
        pending := pending.compress(values.take(previous[pending]) >= values[pending])
    ):
        previous[pending] = previous.take(previous[pending])
    return previous
