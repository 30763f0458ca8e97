"""Text helpers: Unicode-aware trimming and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, as a regular-expression class body.
WHITE_SPACE = r"\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TRIM_PATTERN = rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
# A word token: a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), TRIM_PATTERN, "")


def clean_label(c) -> Column:
    """A categorical label as compared: stripped and lower-cased."""
    return F.lower(strip(c))


def is_blank(c) -> Column:
    """True when the text is only white space (or empty)."""
    return strip(c) == F.lit("")


def tokens(c) -> Column:
    """Lower-cased word tokens of a text, in order; NULL text gives NULL."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
