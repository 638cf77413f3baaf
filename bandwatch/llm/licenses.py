"""Licence detection: find exact or modified notices and licence texts anywhere in a document.

Templates are bucketed by length. For each bucket, the text is scanned using sliding windows with 50% overlap, sized so
that any passage of that length fits entirely in one window. MinHash LSH retrieves candidate templates for each window,
and candidates are verified by exact shingle containment. The index is small and is shipped to every task, so the
corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.documents import apply_text_udf
from bandwatch.llm.license_templates import LICENSES, LICENSE_CATEGORIES, License
from bandwatch.llm.words import (
    ASCII_ONLY,
    rolling_hashes,
    split_words,
    word_hashes,
    word_offsets,
)

# The shortest notices have three words.
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
# False negative rate averaged over random hash functions. Set very low because every text uses the same hash functions.
MISS_PROBABILITY = 1e-9

# The index is shipped to every task, so cap the number of shingles and band keys (about 150 bytes each).
MAX_INDEX_ENTRIES = 2_000_000

_ROWS_PER_BAND = 2
# Maximum ratio of passage length to template length, allowing for inserted words.
_MAX_LENGTH_RATIO = 1.25
_MIN_STRIDE = 4
_SHINGLE_BASE = 0x9E3779B97F4A7C15
_MATCHES_SCHEMA = "array<struct<license: string, terms: string, containment: double, start: int, end: int>>"


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = LICENSES,
    *,
    text_col: str = "text",
    output_col: str = "licenses",
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Add an array of matches ordered by position: ``license``, ``terms``, ``containment``, ``start`` and ``end``.

    Case, punctuation, whitespace and comment markers are ignored. A passage matches if it contains at least
    ``min_containment`` of a template's shingles. For passages up to 25% longer than the template, the LSH false
    negative rate is at most ``miss_probability``. Overlaps are resolved by highest score (matched minus missing
    shingles), with ties broken by licence name. Offsets are in code points.

    Null or empty texts have no matches. Rows, including duplicates, are scanned independently, and other columns pass
    through.
    """
    index = TemplateIndex(licenses, min_containment, miss_probability)
    return docs.withColumn(
        output_col, apply_text_udf(lambda: index.scan, _MATCHES_SCHEMA, F.col(text_col))
    )


def strictest_terms(matches: Column) -> Column:
    """Return the most restrictive licence category in ``matches``, or null if there are none.

    ``proprietary`` (all rights reserved) applies only when no other category matched.
    """
    precedence = [*reversed(LICENSE_CATEGORIES[:-1]), LICENSE_CATEGORIES[-1]]
    return F.get(F.array_intersect(F.lit(precedence), matches["terms"]), 0)


def required_lsh_bands(similarity: float, miss_probability: float) -> int:
    """Return the fewest bands that keep the false negative rate within ``miss_probability`` at a Jaccard similarity."""
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


def _hash_shingles(text: bytes) -> np.ndarray:
    return rolling_hashes(
        word_hashes(split_words(text, ASCII_ONLY)), SHINGLE_WORDS, _SHINGLE_BASE
    )


class _Template(NamedTuple):
    license: str
    terms: str
    shingles: frozenset[int]
    least_shared: int


class _Match(NamedTuple):
    """A template match. The best match sorts first; ``first`` and ``end`` are word offsets."""

    minus_score: int
    license: str
    length: int
    first: int
    end: int
    terms: str
    containment: float


class _LengthClass:
    """LSH index for templates whose passages span at most ``stride`` shingles. Windows are two strides wide."""

    def __init__(
        self, stride: int, templates: list[_Template], miss_probability: float
    ):
        self.stride, self.templates = stride, templates
        self.least_shared = min(template.least_shared for template in templates)
        min_similarity = min(
            t.least_shared / (2 * stride + len(t.shingles) - t.least_shared)
            for t in templates
        )
        shape = (required_lsh_bands(min_similarity, miss_probability), _ROWS_PER_BAND)
        self.multipliers = (
            np.random.default_rng(stride).integers(2**64, size=shape, dtype=np.uint64)
            | 1
        )
        self.bands = defaultdict(list)
        for template_id, template in enumerate(templates):
            for key in self._band_keys(np.fromiter(template.shingles, np.uint64)):
                self.bands[key].append(template_id)

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        return (
            np.multiply.outer(shingles, self.multipliers)
            .min(axis=0)
            .sum(axis=1)
            .tolist()
        )

    def matches(self, shingles: np.ndarray, hits: np.ndarray) -> Iterator[_Match]:
        """Yield the template matches in each window.

        ``hits`` holds the positions of shingles found in any template. Windows with too few hits are skipped without
        computing a MinHash signature.
        """
        starts = np.arange(0, max(len(shingles) - self.stride, 1), self.stride)
        hits_per_window = np.searchsorted(
            hits, starts + 2 * self.stride
        ) - np.searchsorted(hits, starts)
        for start in starts[hits_per_window >= self.least_shared].tolist():
            window = shingles[start : start + 2 * self.stride]
            candidate_ids = {
                i
                for key in self.bands.keys() & self._band_keys(window)
                for i in self.bands[key]
            }
            window_hashes = window.tolist()
            for template in map(self.templates.__getitem__, candidate_ids):
                overlap = len(template.shingles.intersection(window_hashes))
                size = len(template.shingles)
                if overlap >= template.least_shared:
                    positions = [
                        i
                        for i, shingle in enumerate(window_hashes, start)
                        if shingle in template.shingles
                    ]
                    first = positions[0]
                    end = positions[-1] + SHINGLE_WORDS
                    score = overlap - (size - overlap)
                    yield _Match(
                        -score,
                        template.license,
                        end - first,
                        first,
                        end,
                        template.terms,
                        overlap / size,
                    )


class TemplateIndex:
    """A reusable index of licence templates for scanning texts."""

    def __init__(
        self,
        licenses: Sequence[License],
        min_containment: float,
        miss_probability: float,
    ):
        by_stride, vocabulary = defaultdict(list), set()
        for name, category, templates in licenses:
            for text in templates:
                shingles = _hash_shingles(text.encode()).tolist()
                if not shingles:
                    raise ValueError(
                        f"a template of {name} has fewer than {SHINGLE_WORDS} words"
                    )
                unique_shingles = frozenset(shingles)
                min_overlap = max(
                    math.ceil(round(min_containment * len(unique_shingles), 9)), 1
                )
                stride = max(
                    2 ** math.ceil(math.log2(_MAX_LENGTH_RATIO * len(shingles))),
                    _MIN_STRIDE,
                )
                by_stride[stride].append(
                    _Template(name, category, unique_shingles, min_overlap)
                )
                vocabulary |= unique_shingles
        self.classes = [
            _LengthClass(stride, templates, miss_probability)
            for stride, templates in by_stride.items()
        ]
        self.vocabulary = frozenset(vocabulary)
        if (
            len(vocabulary) + sum(len(bucket.bands) for bucket in self.classes)
            > MAX_INDEX_ENTRIES
        ):
            raise ValueError(
                "the templates are too many for one index; scan for them in groups"
            )

    def scan(self, text: bytes) -> list[tuple]:
        shingles = _hash_shingles(text)
        hits = np.flatnonzero(
            np.fromiter(
                map(self.vocabulary.__contains__, shingles.tolist()),
                bool,
                len(shingles),
            )
        )
        matches = (
            [
                match
                for bucket in self.classes
                for match in bucket.matches(shingles, hits)
            ]
            if len(hits)
            else []
        )
        if not matches:
            return []
        offsets = word_offsets(text, ASCII_ONLY)
        is_covered = np.zeros(len(offsets), bool)
        selected = []
        for match in sorted(matches):
            if 2 * is_covered[match.first : match.end].sum() < match.length:
                is_covered[match.first : match.end] = True
                selected.append(match)
        return [
            (
                match.license,
                match.terms,
                match.containment,
                offsets[match.first, 0],
                offsets[match.end - 1, 1],
            )
            for match in sorted(selected, key=lambda match: match.first)
        ]
