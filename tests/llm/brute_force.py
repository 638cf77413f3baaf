"""Brute-force reference implementations used to verify the operators' results."""

import hashlib
import re

import numpy as np
from xxhash import xxh64_intdigest

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def contamination(
    docs: list[tuple], items: list[tuple], window_words: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word count and matching benchmark item ids."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window_words], set()).add(
                item_id
            )
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in docs:
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(str(item_id) for item_id in item_ids if item_id is not None),
        )
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [
            int(character) for character in reversed(value) if character in "0123456789"
        ]
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) < 4 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    """Map each id to the lowest id in its component, linking fingerprints within Hamming distance ``max_distance``."""
    ids = np.array(sorted(fingerprints))
    values = np.array([fingerprints[node_id] % 2**64 for node_id in ids], np.uint64)
    component_ids = {}
    for start in range(len(ids)):
        stack = [start]
        while stack:
            if ids[index := stack.pop()] not in component_ids:
                component_ids[int(ids[index])] = int(ids[start])
                stack += np.flatnonzero(
                    np.bitwise_count(values ^ values[index]) <= max_distance
                ).tolist()
    return component_ids


def deduplicate_passages(
    docs: list[tuple], window_words: int = 20
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(docs):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window_words + 1):
            ngram = " ".join(words[start : start + window_words])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_words))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return deduplicated
