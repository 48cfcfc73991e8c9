"""PII detection using regex matching, checksum validation and context-based confidence scoring."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from flockwise.llm.corpus import Columns, map_slices, select_texts

CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words that suggest a nearby number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku tracking version".split()
)

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_CONTEXT_WORD = regex.compile(r"\p{L}+")


def passes_luhn(digits: str) -> bool:
    """Validate a payment card number with the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Validate the length and check digits of an IBAN (ISO 7064, MOD 97-10)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _make_card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda text: min_digits <= len(
        digits := _extract_digits(text)
    ) <= max_digits and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_reserved
    except ValueError:
        return False


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(digits: str) -> bool:
    return (
        sum(weight * int(digit) for weight, digit in zip((3, 7, 1) * 3, digits)) % 10
        == 0
    )


@dataclass(frozen=True)
class Recognizer:
    """Regex-based recognizer for one PII entity type.

    ``pattern`` finds leftmost, non-overlapping candidate spans, and ``confirms`` validates each one. ``trigger`` is
    a cheap prefilter regex that must match within every span; texts without a match are skipped. ``score`` is the
    base confidence of a validated span, before context adjustments.
    """

    kind: str
    pattern: str
    trigger: str
    confirms: Callable[[str], bool]
    score: float
    supporting_words: str

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield ``(kind, start, end, score)`` for each validated match."""
        for match in regex.finditer(self.pattern, text):
            if self.confirms(match[0]):
                yield self.kind, *match.span(), self._score_in_context(
                    text, *match.span()
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_CONTEXT_WORD.findall(context.lower()))
        has_positive = bool(words.intersection(self.supporting_words.split()))
        has_negative = bool(words & NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                1.0,
                self.score
                + CONTEXT_BOOST * has_positive
                - CONTEXT_PENALTY * has_negative,
            ),
            6,
        )


_CARD_WORDS = "amex card carte credit debit karte mastercard payment tarjeta visa"
_PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_HOST_WORDS = "address client host ip login server"
_BANK_WORDS = "aba account bank compte cuenta iban konto routing transfer wire"

# Lookbehinds and possessive quantifiers keep matching linear on long runs of letters or digits. At the default
# threshold, a base score of 0.7 is reported even with negative context, and one below 0.5 needs positive context.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        bool,
        0.8,
        "contact email mail reply write",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        _is_ipv4,
        0.7,
        _HOST_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9][0-9 -]{15}",
        _make_card_validator(16, 19),
        0.8,
        _CARD_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, 0.7, _PHONE_WORDS
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        "[A-Z]{2}[0-9]{2}",
        passes_mod97,
        0.9,
        _BANK_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9][0-9 -]{12}",
        _make_card_validator(13, 15),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+-]|[0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        "[0-9]{3}[ .-][0-9]{4}",
        _is_phone,
        0.4,
        _PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "[0-9]-[0-9]{2}-[0-9]",
        _is_social_security_number,
        0.5,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w+-])[0-9]{9}(?![\w-])",
        "[0-9]{9}",
        _is_routing_number,
        0.3,
        _BANK_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        ":[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``: the kind, start, end and score of each match scoring at least ``min_score``.

    Offsets are zero-based code points, and the end is exclusive. Spans follow the order of ``recognizers``, then
    start offset; spans of different kinds may overlap. Each text is scanned in full, in one pass without a shuffle.

    Returns one row per input row, including rows with null or duplicate IDs. Null or empty text has no spans. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """

    def detect_spans(batch: pa.RecordBatch) -> Columns:
        spans = [[] for _ in range(batch.num_rows)]
        for recognizer in recognizers:
            for row in np.flatnonzero(
                pc.match_substring_regex(batch["text"], recognizer.trigger)
            ):
                spans[row] += (
                    span
                    for span in recognizer.spans(batch["text"][row].as_py())
                    if span[-1] >= min_score
                )
        return batch["doc_id"], spans

    return map_slices(
        select_texts(docs), detect_spans, f"doc_id bigint, spans {_SPANS}"
    )
