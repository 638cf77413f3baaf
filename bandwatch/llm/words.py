"""Split UTF-8 text into words, compute rolling hashes over them, and find their offsets in the original text.

Text is normalised with a ``bytes.translate`` table that maps every separator to a space. Translation preserves byte
positions, so a word has the same offset in the normalised and the original text.
"""

from string import ascii_letters, digits, whitespace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_SPACE = ord(" ")
_ALPHANUMERIC = (ascii_letters + digits).encode()

# Split on ASCII whitespace only, leaving words unchanged.
WHITESPACE_NORMALISED = bytes(
    _SPACE if byte in whitespace.encode() else byte for byte in range(256)
)
# Lowercase A to Z and split on non-alphanumeric ASCII. Non-ASCII characters count as word characters.
WITHOUT_PUNCTUATION = bytes(
    byte if byte in _ALPHANUMERIC or byte > 127 else _SPACE for byte in range(256)
).lower()
# Keep only ASCII letters and digits, lowercased, so that typographic quotes and dashes also separate words.
ASCII_ONLY = bytes(
    byte if byte in _ALPHANUMERIC else _SPACE for byte in range(256)
).lower()

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_on_whitespace(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def split_words(text: bytes, translation_table: bytes) -> list[bytes]:
    return text.translate(translation_table).split()


def word_offsets(text: bytes, translation_table: bytes) -> np.ndarray:
    """Return one row per word with its start and exclusive end offsets, in code points of the original text."""
    in_word = np.frombuffer(text.translate(translation_table), np.uint8) != _SPACE
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return (boundaries - np.searchsorted(continuation_bytes, boundaries)).reshape(-1, 2)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return the Rabin-Karp hash of each window of ``width`` values: a polynomial in an odd ``base``, modulo 2**64.

    Each hash is the difference of two prefix sums, rescaled using the modular inverse of the base, so the cost is
    independent of the width.
    """
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    return (prefix_sums[width:] - prefix_sums[:count]) * np.full(
        count, pow(base, -1, 2**64), np.uint64
    ).cumprod()
