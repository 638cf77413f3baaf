"""Column expressions for parsing URLs and HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.text import ascii_lower

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HTML_TAG_PATTERN = r"(?i)<html\b[^>]*+"
_LANG_ATTRIBUTE_PATTERN = r"""(?i)[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])"""


def extract_host(url: Column) -> Column:
    """Return the lowercased host: the text after the first ``://``, up to ``/``, ``?`` or ``#``.

    If the URL has no ``://``, all of its components are empty.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_query(url: Column) -> Column:
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def extract_declared_language(html: Column) -> Column:
    """Return the ``html`` element's language code without its region (``de`` for ``de-CH``), or null if undeclared."""
    codes = F.regexp_extract_all(
        F.regexp_extract(html, _HTML_TAG_PATTERN, 0), F.lit(_LANG_ATTRIBUTE_PATTERN), 1
    )
    return ascii_lower(F.get(codes, 0))
