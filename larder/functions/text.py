"""Text expressions: Unicode normalization, searchable words and full names.

Words of a text are what the full-text search indexes: after NFC normalization
and lower-casing, the maximal runs of letters and digits; every other character
separates words. Letters keep their identity (``ё`` stays distinct from ``е``).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _nfc_value(x):
    if not isinstance(x, str) or x.isascii():
        return x
    return unicodedata.normalize("NFC", x)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(_nfc_value)


def nfc(col: Column | str) -> Column:
    """Unicode NFC normalization (composes ``и`` + U+0306 into ``й``), batched through Arrow."""
    return _nfc(F.col(col) if isinstance(col, str) else col)


def normalize_term(term: str) -> str:
    """A search term in the same form as stored words: NFC and lower case."""
    return unicodedata.normalize("NFC", term).lower()


def words(col: Column | str) -> Column:
    """The distinct words of a text, sorted by code point; null text gives null."""
    c = F.lower(nfc(col))
    return F.array_sort(F.array_distinct(F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)))


def word_list(col: Column | str) -> Column:
    """The words of a text in order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(nfc(col)), F.lit(WORD_PATTERN), 0)


def full_name(first: Column | str, last: Column | str) -> Column:
    """``first || ' ' || last``: null when either part is null; no trimming or case change."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def trailing_space_trimmed_length(col: Column | str) -> Column:
    """Length in code points after dropping trailing U+0020 spaces only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(F.rtrim(c, F.lit(" ")))
