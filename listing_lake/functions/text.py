"""Text keys for brands, titles and search terms.

Spark has no Unicode normalization function, so NFC/NFD run in small
Arrow-batched pandas UDFs.  The brand and title keys (NFC, white space
collapsed, lower case) are one Python pass per value in the same UDF, which
is cheaper than three Unicode-aware regular expressions; callers apply them
to distinct values where a table repeats them.  Token extraction stays in
JVM regular expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Leading or trailing Unicode white space.
_EDGE_WS = r"(?U)^\s+|\s+$"
# A token is a maximal run of letters, marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _normalize(form: str, s: pd.Series) -> pd.Series:
    def one(x):
        if isinstance(x, str) and not x.isascii():
            return unicodedata.normalize(form, x)
        return x

    return s.map(one)


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition of each value."""
    return _normalize("NFC", s)


@F.pandas_udf(StringType())
def nfd(s: pd.Series) -> pd.Series:
    """Unicode NFD decomposition of each value."""
    return _normalize("NFD", s)


def _key(x):
    if not isinstance(x, str):
        return None
    if not x.isascii():
        x = unicodedata.normalize("NFC", x)
    return " ".join(x.split()).lower()


@F.pandas_udf(StringType())
def _text_key(s: pd.Series) -> pd.Series:
    return s.map(_key)


@F.pandas_udf(StringType())
def _brand_key(s: pd.Series) -> pd.Series:
    keys: dict = {}  # brands repeat within a batch of rows

    def key(x):
        if x not in keys:
            keys[x] = _key(x) or "unknown"
        return keys[x]

    return s.map(key)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, _EDGE_WS, "")


def text_key(c: Column) -> Column:
    """NFC, trimmed, single-spaced and lower-cased form of a text.  One
    Python pass per value, in Arrow batches."""
    return _text_key(c)


def brand_key(c: Column) -> Column:
    """Brand key: the text key of the raw brand, 'unknown' when the brand is
    null or empty."""
    return _brand_key(c)


def display_form(c: Column) -> Column:
    """Trimmed NFC form of a raw value, used to show a brand."""
    return strip_ws(nfc(c))


def name_tokens(c: Column) -> Column:
    """Words of a title: NFC, lower case, runs of letters, marks and digits.
    Diacritics are kept."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(TOKEN_PATTERN), 0)


def folded_tokens(c: Column) -> Column:
    """Search words: NFD, combining marks removed, d-stroke made 'd', lower
    case, runs of letters and digits.  Case and diacritics do not matter."""
    bare = F.regexp_replace(nfd(c), r"\p{M}", "")
    bare = F.translate(bare, "đĐ", "dd")
    return F.regexp_extract_all(F.lower(bare), F.lit(TOKEN_PATTERN), 0)
