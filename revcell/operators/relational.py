"""Relational building blocks: null and key filters, deduplication,
positional unions, renames, unpivoting and schema projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcell.functions.keys import daily_key_valid
from revcell.functions.text import trim_text


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of the columns is null (empty strings pass)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def filter_numeric_key(df: DataFrame, key: str, separator: str = "_") -> DataFrame:
    """Keep rows whose trimmed key, once `separator` is removed, is one or
    more decimal digits.  The key column itself is not changed."""
    t = trim_text(key)
    if separator == "_":
        return df.where(daily_key_valid(t))
    return df.where(F.replace(t, F.lit(separator), F.lit("")).rlike(r"\A\p{Nd}+\z"))


def filter_key_width(df: DataFrame, key: str, width: int = 18) -> DataFrame:
    """Keep rows whose key has exactly `width` characters."""
    return df.where(F.char_length(F.col(key)) == width)


def union_sources(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; duplicates across sources survive."""
    return reduce(DataFrame.unionByName, dfs)


def rename_columns(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Select `keep` columns as they are, then each (old, new) pair as new."""
    return df.select(*[F.col(c) for c in keep], *[F.col(old).alias(new) for old, new in mapping])


def unpivot_attributes(
    df: DataFrame,
    ids: Sequence[str],
    attrs: Sequence[tuple[str, str]],
    name_col: str = "attriname",
    value_col: str = "attrivalue",
) -> DataFrame:
    """Turn attribute columns into rows: for each (label, column) pair one
    row (ids..., label, value as text) per non-null value.  One scan of the
    table serves every attribute."""
    labels = [label for label, _ in attrs]
    if len(set(labels)) != len(labels):
        raise ValueError("labels must be unique within one unpivot")
    wide = df.select(*[F.col(c) for c in ids], *[F.col(c).cast("string").alias(label) for label, c in attrs])
    long = wide.unpivot(list(ids), labels, name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def project_by_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select fields in order, each read from the column named like the field
    trimmed and lower-cased and output under the field's own spelling.  A
    field with no such column fails the job."""
    cols = set(df.columns)
    missing = [f for f in fields if f.strip().lower() not in cols]
    if missing:
        raise ValueError(f"no column for schema fields {missing}")
    return df.select(*[F.col(f.strip().lower()).alias(f) for f in fields])
