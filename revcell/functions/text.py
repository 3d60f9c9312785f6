"""Text helpers with the exact character rules of the published outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by trimming: every code point from U+0000 to U+0020.
# Tabs and newlines go; no-break and ideographic spaces stay.
TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """Strip U+0000..U+0020 from both ends; null stays null."""
    return F.trim(_col(c), F.lit(TRIM_CHARS))


def is_blank(c) -> Column:
    """True when the value is empty after trimming (null for null)."""
    return trim_text(c) == F.lit("")


def utf8_length(c) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(c))


def code_points(c) -> Column:
    """Length in Unicode code points (Spark's `char_length`)."""
    return F.char_length(_col(c))
