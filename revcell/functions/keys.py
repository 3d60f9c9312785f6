"""Rules for phone-number keys.

Daily jobs keep a key when, once trimmed and stripped of '_', it is one or
more Unicode decimal digits; the key is published trimmed, separators kept.

The backfill uses '-' as the separator and rewrites keys to the canonical
18-character salted form "<last four digits>_<13-digit number>".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.text import _col, trim_text

# Whole-string match of one or more Unicode decimal digits (full-width
# digits included).
DIGITS = r"\A\p{Nd}+\z"


def digits_only(c) -> Column:
    return _col(c).rlike(DIGITS)


def daily_key_valid(trimmed) -> Column:
    """Daily key rule on an already trimmed key."""
    return digits_only(F.replace(_col(trimmed), F.lit("_"), F.lit("")))


def salted_key(t: Column) -> Column:
    """A trimmed legacy key in salted form; keys of other lengths than those
    of a number or a salted key stay as they are."""
    n = F.char_length(t)
    return (
        F.when(n == specs.CANONICAL_KEY_LENGTH, F.replace(t, F.lit("-"), F.lit("_")))
        .when(
            (n == specs.RAW_KEY_LENGTH) & t.startswith(specs.KEY_PREFIX),
            F.concat(F.substring(t, -specs.SALT_LENGTH, specs.SALT_LENGTH), F.lit("_"), t),
        )
        .otherwise(t)
    )


def backfill_key_outcome(raw) -> Column:
    """'not_numeric', 'bad_length' or 'ok' for a raw legacy key."""
    t = trim_text(raw)
    numeric = digits_only(F.replace(t, F.lit("-"), F.lit("")))
    return (
        F.when(~numeric, F.lit("not_numeric"))
        .when(F.char_length(salted_key(t)) != specs.CANONICAL_KEY_LENGTH, F.lit("bad_length"))
        .otherwise(F.lit("ok"))
    )


def backfill_key(raw) -> Column:
    """Canonical 18-character key of a raw legacy key, or null when the
    backfill rejects it."""
    t = trim_text(raw)
    numeric = digits_only(F.replace(t, F.lit("-"), F.lit("")))
    cand = salted_key(t)
    return F.when(numeric & (F.char_length(cand) == specs.CANONICAL_KEY_LENGTH), cand)


def salted_form(number) -> Column:
    """"<last four>_<number>" for a number."""
    n = _col(number)
    return F.concat(F.substring(n, -specs.SALT_LENGTH, specs.SALT_LENGTH), F.lit("_"), n)


CLEAN13 = r"\A861[0-9]{10}\z"


def key_class(raw) -> Column:
    """Form in which a key arrives: null, clean13, salted_underscore,
    salted_dash, other_digits or other (judged on the trimmed text)."""
    t = trim_text(raw)
    return (
        F.when(_col(raw).isNull(), F.lit("null"))
        .when(t.rlike(CLEAN13), F.lit("clean13"))
        .when(t.rlike(r"\A[0-9]{4}_861[0-9]{10}\z"), F.lit("salted_underscore"))
        .when(t.rlike(r"\A[0-9]{4}-861[0-9]{10}\z"), F.lit("salted_dash"))
        .when(t.rlike(r"\A[0-9]+\z"), F.lit("other_digits"))
        .otherwise(F.lit("other"))
    )
