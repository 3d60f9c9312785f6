"""Validation and canonicalisation of values by an Avro field type.

Each non-null value is rendered as text, trimmed (U+0000..U+0020) and
parsed as its field's type:

* string, bytes: the trimmed text, '' and 'null' included;
* boolean: null for '' or 'null'; true only for 'true' in any case;
* int, long: null for '' or 'null'; otherwise an optionally signed ASCII
  integer within range, else the job fails;
* float, double: null for '' or 'null'; otherwise a decimal or scientific
  number, else the job fails;
* null: always null;
* union: the first member giving a non-null value; a member that fails to
  parse fails the job without trying later members;
* record, map, enum, array, fixed: null for '' or 'null', else a failure.

The whole conversion is one Spark expression per field, chosen while the
plan is built; failures surface through `raise_error`, unless they are to be
set aside.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcell.sources.registry import type_kind

_INT = {"int": ("int", T.IntegerType()), "long": ("bigint", T.LongType())}
_FLOAT = {"float": ("float", T.FloatType()), "double": ("double", T.DoubleType())}
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?)\z"


def spark_type(avro_type: Any) -> T.DataType:
    """Spark type of a coerced value."""
    kind = type_kind(avro_type)
    if kind in ("string",):
        return T.StringType()
    if kind == "bytes":
        return T.BinaryType()
    if kind == "boolean":
        return T.BooleanType()
    if kind in _INT:
        return _INT[kind][1]
    if kind in _FLOAT:
        return _FLOAT[kind][1]
    if kind == "union":
        members = [m for m in avro_type if type_kind(m) != "null"]
        types = {spark_type(m).simpleString() for m in members}
        if len(types) == 1:
            return spark_type(members[0])
        return T.StringType()
    return T.StringType()


# Characters trimmed from values, as a SQL string literal body.
_TRIM_SQL = "".join(f"\\u{c:04x}" for c in range(0x21))


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _member(s: str, avro_type: Any, typed: bool) -> tuple[str, str]:
    """(value, failed) SQL expressions for trimmed text `s` (not null)
    under one type."""
    kind = type_kind(avro_type)
    blank = f"({s} = '' OR {s} = 'null')"
    if kind == "string":
        return s, "false"
    if kind == "bytes":
        return (f"encode({s}, 'UTF-8')" if typed else s), "false"
    if kind == "null":
        return "CAST(NULL AS STRING)", "false"
    if kind == "boolean":
        return f"CASE WHEN {blank} THEN CAST(NULL AS BOOLEAN) ELSE lower({s}) = 'true' END", "false"
    if kind in _INT:
        parsed = f"CASE WHEN {s} RLIKE {_sql_string(INTEGER_TEXT)} THEN try_cast({s} AS {_INT[kind][0]}) END"
        return f"CASE WHEN NOT {blank} THEN {parsed} END", f"(NOT {blank} AND ({parsed}) IS NULL)"
    if kind in _FLOAT:
        parsed = (f"CASE WHEN {s} RLIKE {_sql_string(DECIMAL_TEXT)} THEN "
                  f"try_cast(regexp_replace({s}, '[fFdD]$', '') AS {_FLOAT[kind][0]}) END")
        return f"CASE WHEN NOT {blank} THEN {parsed} END", f"(NOT {blank} AND ({parsed}) IS NULL)"
    if kind == "union":
        # A null member never yields a value and never fails, so it can be
        # dropped; a union left with one member is that member.
        members = [m for m in avro_type if type_kind(m) != "null"]
        if not members:
            return "CAST(NULL AS STRING)", "false"
        if len(members) == 1:
            return _member(s, members[0], typed)
        value, failed = "NULL", "false"
        for m in reversed(members):
            v, e = _member(s, m, typed)
            if not typed:
                v = f"CAST({v} AS STRING)"
            failed = f"CASE WHEN {e} THEN true WHEN ({v}) IS NOT NULL THEN false ELSE {failed} END"
            value = f"CASE WHEN {e} THEN NULL WHEN ({v}) IS NOT NULL THEN {v} ELSE {value} END"
        return value, failed
    # record, map, enum, array, fixed: only '' and 'null' convert (to null).
    return "CAST(NULL AS STRING)", f"NOT {blank}"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def coerce_column(raw, avro_type: Any, field: str, typed: bool = False, trimmed: bool = False,
                  on_error: str = "fail") -> Column:
    """Coerce one column (given by name) by an Avro type.  With `typed` the
    result has the type's Spark type (unions of mixed members become text);
    otherwise it is the canonical text stored in a cell.  The conversion is
    one SQL expression per field, which names the text several times: where
    a `select` before it trims the text, say so with `trimmed`.

    A value that does not convert fails the job, or gives null with `on_error`
    "null".  With "divert" the result is a struct of the `value` and the
    `rejected` text: exactly one is set where the value converts to something
    or fails, so both together account for the whole input."""
    if not isinstance(raw, str):
        raise TypeError("coerce_column takes a column name")
    if on_error not in ("fail", "null", "divert"):
        raise ValueError(f"unknown on_error {on_error!r}")
    c = _quoted(raw)
    s = c if trimmed else f"trim(BOTH '{_TRIM_SQL}' FROM CAST({c} AS STRING))"
    value, failed = _member(s, avro_type, typed)
    target = (spark_type(avro_type) if typed else T.StringType()).simpleString()
    null = f"CAST(NULL AS {target})"
    msg = _sql_string(f"cannot convert field '{field}' of type {type_kind(avro_type)}: '")
    bad = f"CAST(raise_error(concat({msg}, {s}, '\\'')) AS {target})" if on_error == "fail" else null
    good = f"CASE WHEN {c} IS NULL THEN {null} WHEN {failed} THEN {bad} ELSE CAST({value} AS {target}) END"
    if on_error != "divert":
        return F.expr(good)
    return F.expr(f"named_struct('value', {good}, 'rejected', CASE WHEN {c} IS NOT NULL AND {failed} THEN {s} END)")


def conversion_fails(raw: str, avro_type: Any) -> Column:
    """True when a non-null value cannot be converted (for error reports
    that must not fail)."""
    c = _quoted(raw)
    s = f"trim(BOTH '{_TRIM_SQL}' FROM CAST({c} AS STRING))"
    _, failed = _member(s, avro_type, False)
    return F.expr(f"{c} IS NOT NULL AND {failed}")
