"""Byte-level BPE tokenization with a separate pre-tokenization step, so merges run once per distinct pre-token.

A byte-level BPE tokenizer splits text on special tokens, then into pre-tokens using the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and merges bytes only within a pre-token. This module vectorizes the splitting over a whole batch. Character
classification and all merging are delegated to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Token, Tokenizer

from flockwise.llm.arrays import binary_column, flat_bytes

MAX_CACHED_PRETOKENS = 340_000
MAX_CACHED_PRETOKEN_BYTES = 15

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at 256.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value
    for value in range(256)
]


class _PretokenCache(dict):
    """Bounded cache of results for short pre-tokens. There is no eviction, since frequent pre-tokens appear early."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, pretoken: bytes) -> bytes:
        result = self._compute(pretoken)
        if (
            len(self) < MAX_CACHED_PRETOKENS
            and len(pretoken) <= MAX_CACHED_PRETOKEN_BYTES
        ):
            self[pretoken] = result
        return result


class BytePairTokenizer:
    """Byte-level BPE tokenizer loaded from a ``tokenizers`` file.

    The definition is serialized to the executors, so the file only needs to exist on the driver.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the standard pattern and no normalizer"
            )
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

    def __getstate__(self) -> dict:
        return {"_definition": self._definition, "_special_ids": self._special_ids}

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merge(self) -> Callable[[bytes], list[Token]]:
        tokenize = self._library.model.tokenize
        return lambda pretoken: tokenize(
            pretoken.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )

    @cached_property
    def _remembered_ids(self) -> _PretokenCache:
        return _PretokenCache(self._packed_ids)

    def _packed_ids(self, pretoken: bytes) -> bytes:
        special_id = self._special_ids.get(pretoken)
        return array(
            "i",
            (
                [tok.id for tok in self._merge(pretoken)]
                if special_id is None
                else [special_id]
            ),
        ).tobytes()

    def count_pieces(self, pretoken: bytes) -> int:
        """Return the number of tokens in a pre-token."""
        return 1 if pretoken in self._special_ids else len(self._merge(pretoken))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offset into it."""
        pretokens, indices, offsets = self.split(texts)
        packed = pa.array(
            list(map(self._remembered_ids.__getitem__, pretokens.to_numpy(False))),
            pa.large_binary(),
        )
        ids, byte_offsets = flat_bytes(packed.take(indices))
        return np.frombuffer(ids, np.int32), byte_offsets[offsets] // 4

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return a batch's distinct pre-tokens, the dictionary index of each occurrence, and each text's offset."""
        data, text_offsets = flat_bytes(texts)
        special_spans = self._special_spans(data, text_offsets)
        # Matches never cross a hard boundary: the end of a text or either end of a special token.
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, np.intp).ravel()
        ] = True

        split_mask = self._cuts_between_classes(data, hard_boundaries)
        for match in _CONTRACTION.finditer(data):
            start, end = match.span()
            if split_mask[start] and not (
                hard_boundaries[start + 1] or hard_boundaries[end - 1]
            ):
                split_mask[start + 1], split_mask[end] = False, True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        offsets = np.flatnonzero(split_mask)
        encoded = binary_column(data, offsets).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self._special_ids if token in data),
            key=len,
            reverse=True,
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(data, *bounds)
        ]

    def _cuts_between_classes(
        self, data: bytes, hard_boundaries: np.ndarray
    ) -> np.ndarray:
        values = np.frombuffer(data, np.uint8)
        classes = self._classes(data)
        is_whitespace = classes == _SPACE
        is_ascii_space = values == 0x20
        split_mask = hard_boundaries.copy()
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) > is_ascii_space[:-1]
        # Split off the last character of a whitespace run if text follows. An ASCII space joins the next pre-token.
        is_run_end = is_whitespace[:-1] > (is_whitespace[1:] | hard_boundaries[1:-1])
        split_mask[:-2] |= is_run_end & (values[:-1] < 0x80)
        last_bytes = np.flatnonzero(is_run_end & (values[:-1] >= 0x80))
        split_mask[last_bytes - np.where(values[last_bytes - 1] >= 0xC0, 1, 2)] = True
        return split_mask

    def _classes(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        values = np.frombuffer(data, np.uint8)
        ascii_classes = bytes(
            self._class_of(chr(value)) for value in range(0x80)
        ).ljust(256)
        classes = np.frombuffer(bytearray(data.translate(ascii_classes)), np.uint8)
        non_ascii = np.flatnonzero(values >= 0x80)
        code_points = np.frombuffer(
            values[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        encoded = pa.array(code_points).dictionary_encode()
        lookup = np.array(
            [
                self._class_of(chr(code_point))
                for code_point in encoded.dictionary.tolist()
            ],
            np.uint8,
        )
        classes[non_ascii] = np.repeat(
            lookup[encoded.indices.to_numpy()],
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def _class_of(self, character: str) -> int:
        """Classify a character by checking which example character the pre-tokenizer groups it with."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        examples = ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!"))
        return next(
            (
                kind
                for kind, example in examples
                if len(pre_tokenize(example + character)) == 1
            ),
            _SPACE,
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type", "BPE") == "BPE"
        and not model.get("dropout")
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
