"""Extract model features from free-text addresses such as ``Street 12, 54300 Town``.

Parsing is intentionally lenient. These functions are never used to compare cache keys for equality.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def simplify_address(address: Column | str) -> Column:
    """Lowercase, strip umlaut marks, and normalize whitespace and spellings of "Straße"."""
    folded = F.regexp_replace(F.translate(F.lower(address), "äöü", "aou"), r"\p{M}", "")
    trimmed = F.trim(F.regexp_replace(folded, r"[\s\p{Z}]+", " "))
    return F.regexp_replace(trimmed, r"str(aße|asse|\.)", "str")


def extract_street(simplified_col: str) -> Column:
    """Return the letters before the first digit or comma, or null if there are none."""
    prefix = F.regexp_extract(simplified_col, r"^[^0-9,]*", 0)
    return F.nullif(F.regexp_replace(prefix, r"\P{L}", ""), F.lit(""))


def extract_postcode(simplified_col: str) -> Column:
    """Return the first five-digit number, or null if there is none."""
    return F.regexp_substr(simplified_col, F.lit(r"(?<![0-9])[0-9]{5}(?![0-9])"))


def extract_town(simplified_col: str) -> Column:
    """Return the trailing word, ignoring the country suffix, or null if there is none."""
    return F.regexp_substr(
        simplified_col, F.lit(r"(?<!\p{L})\p{L}++(?=(, ?germany)*+$)")
    )


def extract_trigrams(simplified_col: str) -> Column:
    """Return the distinct letter trigrams, counting a word boundary as a letter."""
    padded = F.concat(F.lit(" "), simplified_col)
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(r"(?=([\p{L} ]\p{L}[\p{L} ,]))"))
    )


def extract_format_pattern(address: Column | str) -> Column:
    """Replace each run of words with ``a`` and each number with ``9``, e.g. ``a9, 9 a``."""
    words_masked = F.regexp_replace(address, r"[\p{L}\p{M}][\p{L}\p{M} ]*", "a")
    return F.regexp_replace(words_masked, "[0-9]+", "9")
