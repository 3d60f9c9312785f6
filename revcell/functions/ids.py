"""Deterministic document ids of the reverse index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcell.functions.text import _col


def hex_md5_no_leading_zeros(text: Column) -> Column:
    """MD5 as lower-case hex without leading zeros ("0" if all zero)."""
    h = F.ltrim(F.md5(text), F.lit("0"))
    return F.when(h == F.lit(""), F.lit("0")).otherwise(h)


def document_id(key, label, value=None) -> Column:
    """Id of an index document.

    The hashed text is {"phonenum":"<key>","attriname":"<label>","attrivalue":"<x>"}
    in UTF-8, with no spaces and no escaping.  By default x is the label
    again, so every value of one attribute of one key shares an id; pass
    `value` to hash the value instead, giving one id per fact.
    """
    x = _col(label) if value is None else _col(value)
    text = F.concat(
        F.lit('{"phonenum":"'), _col(key),
        F.lit('","attriname":"'), _col(label),
        F.lit('","attrivalue":"'), x,
        F.lit('"}'),
    )
    return hex_md5_no_leading_zeros(text)
