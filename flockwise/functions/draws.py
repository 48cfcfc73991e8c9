"""The repeatable draws of ``columns.uniform`` inside a task, for values that are cheaper to draw than to store."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The primes of XXH64, and the seed that ``xxhash64`` starts from.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_SEED = 42


def uniform_matrix(prefixes: Sequence[Sequence[int]], ids: np.ndarray) -> np.ndarray:
    """A column-major matrix with ``uniform(*prefix, id)`` for each id (rows) and each prefix, bit for bit."""
    digests = np.full((len(prefixes), 1), _SEED, np.uint64)
    for keys in np.array(prefixes, np.int64).T:
        digests = _hash(keys[:, None], digests)
    return ((_hash(ids, digests) >> 11).view(np.int64) * 2.0**-53).T


def _hash(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    state = _rotate_left(
        (seeds + (_P5 + 8)) ^ (_rotate_left(keys.astype(np.uint64) * _P2, 31) * _P1), 27
    )
    state *= _P1
    state += _P4
    for shift, prime in ((33, _P2), (29, _P3)):
        state ^= state >> shift
        state *= prime
    state ^= state >> 32
    return state


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate to the left, in place."""
    carried = values >> (64 - bits)
    values <<= bits
    values |= carried
    return values
