"""Lossless compression of token IDs with an adaptive context-mixing range coder.

The probability of the next ID is a weighted sum of three predictions: the ID frequencies seen so far (order 0), the
ID that usually follows the previous one (order 1), and the ID that usually follows the previous two (order 2). All
predictions and weights are reset for each block and learned during coding, so a block stores no model and can be
decoded independently.

A block is split into up to ``_MAX_LANES`` contiguous lanes that are coded in lockstep, one ID per lane per step. Each
lane has its own range coder, and all lanes share the model.

Layout, little-endian: header; the block's distinct IDs; the number of 32-bit words in each lane; the words
themselves; and a CRC-32 of all preceding bytes. The header contains a CRC-32 of the uncompressed IDs.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from flockwise.llm.arrays import lengths_to_offsets, ranges

MAX_ID = (1 << 18) - 1

_MAGIC = b"FWR1"
_HEADER = "<4sQII"
_HEADER_BYTES = struct.calcsize(_HEADER)

_MAX_LANES = 4096
_MIN_LANE_IDS = 512
_FREQUENCY_BITS = 19
_WEIGHT_BITS = 9
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOT_BITS = 18
_FULL_RANGE = 1 << 62
_MIN_RANGE = 1 << 30
_WORD = (1 << 32) - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token IDs between 0 and ``MAX_ID``, inclusive."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"a block needs one or more ids from 0 to {MAX_ID}")
    is_used = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    id_to_symbol = (np.cumsum(is_used) - 1).astype(np.int32)
    steps = (
        np.pad(id_to_symbol[ids], (0, n_lanes * n_steps - len(ids)), "edge")
        .reshape(n_lanes, n_steps)
        .T.copy()
    )

    model = _MixedModel(int(is_used.sum()), n_lanes)
    lows = np.zeros(n_lanes, np.int64)
    widths = np.full(n_lanes, _FULL_RANGE)
    # Renormalize when a range drops below _MIN_RANGE: buffer the delta of its lower bound and scale up by one word.
    low_deltas = np.zeros(n_lanes * (n_steps + 2), np.int64)
    lane_starts = np.arange(n_lanes) * (n_steps + 2)
    cursors = lane_starts.copy()
    for symbols in steps:
        starts, sizes = model.code(symbols.astype(np.int64))
        widths >>= _PROBABILITY_BITS
        lows += widths * starts
        widths *= sizes
        renorm_lanes = np.flatnonzero(widths < _MIN_RANGE)
        low_deltas[cursors[renorm_lanes]] = lows[renorm_lanes]
        lows[renorm_lanes] = 0
        widths[renorm_lanes] <<= 32
        cursors[renorm_lanes] += 1
    low_deltas[cursors] = lows

    word_counts = cursors - lane_starts + 2
    words = _add_with_carry(low_deltas[ranges(lane_starts, word_counts)])
    alphabet = zlib.compress(np.packbits(is_used).tobytes())
    header = struct.pack(
        _HEADER, _MAGIC, len(ids), zlib.crc32(ids.astype("<u4")), len(alphabet)
    )
    body = b"".join([header, alphabet, word_counts.astype("<u4"), words.astype("<u4")])
    return body + struct.pack("<I", zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 token IDs. Raises ``CorruptBlockError`` if the block is corrupt."""
    if not block.startswith(_MAGIC) or block[-4:] != struct.pack(
        "<I", zlib.crc32(block[:-4])
    ):
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_ids, checksum, alphabet_bytes = struct.unpack_from(_HEADER, block)
    id_bitmap = np.frombuffer(
        zlib.decompress(block[_HEADER_BYTES : _HEADER_BYTES + alphabet_bytes]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(id_bitmap)).astype("<u4")
    n_lanes, n_steps = _lane_shape(n_ids)
    word_counts, words = np.split(
        np.frombuffer(block[_HEADER_BYTES + alphabet_bytes : -4], "<u4"), [n_lanes]
    )

    model = _MixedModel(len(alphabet), n_lanes)
    cursors = lengths_to_offsets(word_counts)[:-1] + 2
    values = words[cursors - 2].astype(np.int64) << 32 | words[cursors - 1]
    widths = np.full(n_lanes, _FULL_RANGE)
    steps = np.empty((n_steps, n_lanes), "<u4")
    for step in steps:
        widths >>= _PROBABILITY_BITS
        symbols = model.locate(values // widths)
        starts, sizes = model.code(symbols)
        values -= widths * starts
        widths *= sizes
        renorm_lanes = np.flatnonzero(widths < _MIN_RANGE)
        values[renorm_lanes] = values[renorm_lanes] << 32 | words[cursors[renorm_lanes]]
        widths[renorm_lanes] <<= 32
        cursors[renorm_lanes] += 1
        step[:] = alphabet.take(symbols)

    ids = steps.T.ravel()[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the lane count and lane length. The length is odd to avoid cache set conflicts on strided access."""
    n_steps = max(min(n_ids, _MIN_LANE_IDS), -(-n_ids // _MAX_LANES)) | 1
    return -(-n_ids // n_steps), n_steps


def _add_with_carry(low_deltas: np.ndarray) -> np.ndarray:
    """Sum two-word values, each shifted one word to the right of the previous one, and propagate the carries."""
    words = low_deltas >> 32
    words[1:] += low_deltas[:-1] & _WORD
    overflow_idx = np.flatnonzero(words > _WORD)
    while len(overflow_idx):
        words[overflow_idx] &= _WORD
        words[overflow_idx - 1] += 1
        overflow_idx = overflow_idx[words[overflow_idx - 1] > _WORD] - 1
    return words


class _MixedModel:
    """Adaptive model of each lane's next-symbol distribution, as integers that sum to ``2 ** _PROBABILITY_BITS``.

    Each order-1 and order-2 context stores a predicted symbol and a confidence counter from 0 to 3, updated by
    majority vote. Mixing weights are selected by a lane's mixer context (``_situations``): both confidence counters
    and whether the two predictions agree.
    """

    _SITUATIONS = 32

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._n_symbols, self._n_steps = n_symbols, 0
        self._counts = np.ones(n_symbols, np.int64)
        self._uncounted = []
        self._votes = np.zeros(n_symbols + (1 << _PAIR_SLOT_BITS), np.int32)
        self._credit = np.tile([[14], [1], [1]], self._SITUATIONS) << _WEIGHT_BITS
        self._slots = np.zeros((2, n_lanes), np.int64)
        self._refresh_frequencies()
        self._refresh_weights()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each target.

        A prediction's weight is added at the start of the predicted symbol's interval.
        """
        pred_starts = self._base_weight * self._below.take(self._guesses)
        order2_precedes = self._guesses[1] < self._guesses[0]
        pred_starts[0] += self._guess_weights[1] * order2_precedes
        pred_starts[1] += self._guess_weights[0] * ~order2_precedes
        targets = targets.astype(np.int32)
        mass_below = np.minimum(
            np.maximum(targets, pred_starts) - pred_starts, self._guess_weights
        )
        return self._symbol_at.take(
            ((targets - mass_below[0] - mass_below[1]) / self._base_weight).astype(int)
        ).astype(int)

    def code(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, updating the model and advancing it one step."""
        symbols_i32 = symbols.astype(np.int32)
        is_hit = self._guesses == symbols_i32
        mass_below = self._guess_weights * (self._guesses < symbols_i32)
        hit_mass = self._guess_weights * is_hit
        base_sizes = self._base_weight * self._frequencies.take(symbols)
        starts = (
            self._base_weight * self._below.take(symbols)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = base_sizes + hit_mass[0] + hit_mass[1]

        self._n_steps += 1
        self._uncounted.append(symbols)
        if self._n_steps in (1, 4, 16, 64) or self._n_steps % 256 == 0:
            self._counts += 8 * np.bincount(
                np.concatenate(self._uncounted), minlength=self._n_symbols
            )
            self._uncounted.clear()
            self._refresh_frequencies()
        if self._n_steps < 16 or self._n_steps % 16 == 0:
            self._give_credit(np.vstack([base_sizes, hit_mass]), sizes)
        self._vote(symbols_i32, is_hit)
        pair_hashes = (self._slots[0] * 0x2545F491 + symbols) * 0x9E3779B1
        self._slots[0], self._slots[1] = symbols, self._n_symbols + (
            pair_hashes >> 14 & (1 << _PAIR_SLOT_BITS) - 1
        )
        self._predict()
        return starts, sizes

    def _predict(self) -> None:
        self._entries = self._votes.take(self._slots)
        self._guesses, self._confidence = self._entries >> 2, self._entries & 3
        mixer_contexts = (
            self._confidence[0] << 3
            | self._confidence[1] << 1
            | (self._guesses[0] == self._guesses[1])
        )
        self._situations = mixer_contexts.astype(int)
        weights = self._weights.take(self._situations)
        self._base_weight = weights & (1 << _WEIGHT_BITS) - 1
        self._guess_weights = np.stack(
            [weights >> _WEIGHT_BITS, (1 << _WEIGHT_BITS) - self._base_weight]
        )
        self._guess_weights[1] -= self._guess_weights[0]
        self._guess_weights <<= _FREQUENCY_BITS

    def _vote(self, symbols: np.ndarray, is_hit: np.ndarray) -> None:
        """Increment confidence on a hit. On a miss, decrement it, or replace the prediction if it is already zero.

        When several lanes share a context, the last write wins.
        """
        entries = self._entries + (is_hit & (self._confidence < 3)) - ~is_hit
        entries += (~is_hit & (self._confidence == 0)) * ((symbols << 2) - entries)
        self._votes[self._slots.ravel()] = entries.ravel()

    def _give_credit(self, component_sizes: np.ndarray, sizes: np.ndarray) -> None:
        """Update the mixing weights with one step of online expectation-maximization.

        Each component accumulates its share of the probability assigned to the observed symbol.
        """
        self._credit -= self._credit >> 2
        for soft_counts, shares in zip(
            self._credit, (component_sizes.astype(np.int64) << _WEIGHT_BITS) // sizes
        ):
            np.add.at(soft_counts, self._situations, shares)
        self._refresh_weights()

    def _refresh_weights(self) -> None:
        """Recompute the order-0 and order-1 weights and pack them into one integer per mixer context.

        Order 2 gets the remainder, and all three weights are nonzero.
        """
        weights = 1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        base_weight = (1 << _WEIGHT_BITS) - weights[1] - weights[2]
        self._weights = (weights[1] << _WEIGHT_BITS | base_weight).astype(np.int32)

    def _refresh_frequencies(self) -> None:
        free_mass = (1 << _FREQUENCY_BITS) - self._n_symbols
        cum_freqs = lengths_to_offsets(
            self._counts
        ) * free_mass // self._counts.sum() + np.arange(self._n_symbols + 1)
        self._below, self._frequencies = cum_freqs.astype(np.int32), np.diff(
            cum_freqs
        ).astype(np.int32)
        self._symbol_at = np.repeat(
            np.arange(self._n_symbols, dtype=np.int32), self._frequencies
        )
