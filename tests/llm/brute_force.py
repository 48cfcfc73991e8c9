"""The plainest possible version of each operator, for texts by id."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def lower(text: str) -> str:
    return text.encode().lower().decode()


def terms(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(items: list[str], length: int) -> set[tuple[str, ...]]:
    return set(windows(items, min(length, len(items)))) if items else set()


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    def digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def luhn(match: str) -> bool:
        weighted = (
            digit * (1 + place % 2)
            for place, digit in enumerate(reversed(digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    kinds = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(digits(match)) <= 19 and luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in kinds.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def without_repeats(
    texts: dict[int, str], length: int
) -> dict[int, tuple[int, int, str]]:
    counts = Counter(
        window for text in texts.values() for window in windows(words(text), length)
    )
    results = {}
    for doc_id, text in texts.items():
        own = words(text)
        kept = list(own)
        for start, window in enumerate(windows(own, length)):
            if counts[window] > 1:
                kept[start : start + length] = [None] * length
        results[doc_id] = (
            len(own),
            kept.count(None),
            " ".join(word for word in kept if word is not None),
        )
    return results


def exact_groups(texts: dict[int, str]) -> dict[int, tuple[int, int, bool]]:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (-len(texts[doc_id]), doc_id)):
        groups["".join(words(texts[doc_id]))].append(doc_id)
    return {
        doc_id: (group[0], len(group), doc_id == group[0])
        for group in groups.values()
        for doc_id in group
    }


def contamination(
    texts: dict[int, str], items: list[tuple], length: int = 13
) -> dict[int, tuple]:
    owners = defaultdict(set)
    for item_id, text in items:
        for window in shingles(terms(text or ""), length):
            owners[window].add("" if item_id is None else str(item_id))
    results = {}
    for doc_id, text in texts.items():
        own, hit, found = terms(text), set(), set()
        for size in set(map(len, owners)):
            for start, window in enumerate(windows(own, size)):
                if window in owners:
                    hit.update(range(start, start + size))
                    found |= owners[window]
        results[doc_id] = (
            len(own),
            len(hit),
            sorted(found),
            bool(hit) and 20 * len(hit) >= len(own),
        )
    return results


def near_matches(text: str, phrase: str, slop: int) -> list[tuple[int, int]]:
    own = terms(text)
    wanted = terms(phrase)
    found = []
    for start in (place for place, word in enumerate(own) if [word] == wanted[:1]):
        later = range(start + 1, min(len(own), start + len(wanted) + slop))
        choices = (
            (start, *rest) for rest in itertools.combinations(later, len(wanted) - 1)
        )
        if ends := [
            places[-1] + 1
            for places in choices
            if [own[place] for place in places] == wanted
        ]:
            found.append((start, min(ends)))
    return found


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    groups = {doc_id: {doc_id} for doc_id in ids}
    for one, other in links:
        if groups[one] is not groups[other]:
            merged = groups[one] | groups[other]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def shingle_sets(texts: dict[int, str], length: int) -> dict[int, set[str]]:
    return {
        doc_id: set(map(" ".join, shingles(words(lower(text)), length)))
        for doc_id, text in texts.items()
    }


def near_links(sets: dict[int, set[str]], threshold: float) -> list[tuple[int, int]]:
    return [
        (one, other)
        for one, other in itertools.combinations(sets, 2)
        if (shared := len(sets[one] & sets[other]))
        and Fraction(shared, len(sets[one]) + len(sets[other]) - shared)
        >= Fraction(str(threshold))
    ]


def near_groups(
    texts: dict[int, str], length: int, threshold: float
) -> dict[int, tuple[int, int]]:
    sets = shingle_sets(texts, length)
    roots = components(list(sets), near_links(sets, threshold))
    return {doc_id: (len(sets[doc_id]), root) for doc_id, root in roots.items()}


def link_counts(
    texts: dict[int, str], length: int, threshold: float
) -> dict[int, tuple[int]]:
    ends = Counter(
        itertools.chain.from_iterable(
            near_links(shingle_sets(texts, length), threshold)
        )
    )
    return {doc_id: (ends[doc_id],) for doc_id in texts}
