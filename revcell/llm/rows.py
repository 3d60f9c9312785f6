"""Join to rows of unknown columns without clashes of names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_rows(frame: DataFrame) -> DataFrame:
    """The frame as one column, ``row``."""
    return frame.select(F.struct(*[F.col(f"`{c}`") for c in frame.columns]).alias("row"))


def with_columns(frame: DataFrame, columns: Sequence[str], new: Mapping[str, Column]) -> DataFrame:
    """The columns of ``row`` in their order, with new ones in the place of
    those of the same name, or at the end."""
    kept = [new.get(c, F.col("row")[c]).alias(c) for c in columns]
    return frame.select(*kept, *[value.alias(c) for c, value in new.items() if c not in columns])
