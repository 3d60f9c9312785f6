"""Single steps of the loads, each applied on its own to whole tables.

Every function here runs one building block (a scan, a filter, the
unpivot, trimming, key salting, epoch conversion, ids, cells) over the
source tables, so a step can be checked, timed or reused without running a
whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.ids import document_id
from revcell.functions.keys import salted_key
from revcell.functions.text import trim_text
from revcell.functions.time import epoch_seconds
from revcell.operators.cells import to_cells
from revcell.operators.relational import (
    filter_key_width,
    filter_numeric_key,
    rename_columns,
    require_not_null,
    union_sources,
    unpivot_attributes,
)
from revcell.plans.index import resolve_day
from revcell.sources.tables import scan_day as _scan_day
from revcell.sources.tables import scan_table as _scan_table

ACCOUNT_ATTRIBUTES = [(a.label, a.column) for a in specs.DAILY_ATTRIBUTES if a.table == "s_vid"]


def scan_table(spark: SparkSession, root: str, table: str = "s_vid") -> DataFrame:
    """All rows of one table."""
    return _scan_table(spark, root, table)


def scan_day(spark: SparkSession, root: str, day: str | None = None, table: str = "s_vid") -> DataFrame:
    """One day partition of a daily table (default: the newest)."""
    day = resolve_day(spark, root, day, [table])
    return _scan_day(_scan_table(spark, root, table), day)


def rename_legacy_profile(spark: SparkSession, root: str) -> DataFrame:
    """The legacy profile under today's column names."""
    df = _scan_table(spark, root, "legacy_profile")
    return rename_columns(df, list(specs.PROFILE_CELL_COLUMNS) + [(specs.LEGACY_TIME, specs.TIME)], keep=[specs.KEY])


def unpivot_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account attributes of s_vid as (phonenum, time, day, attriname,
    attrivalue) rows, one per non-null value."""
    df = _scan_table(spark, root, "s_vid")
    return unpivot_attributes(df, [specs.KEY, specs.TIME, specs.DAY], ACCOUNT_ATTRIBUTES)


def rows_with_keys(spark: SparkSession, root: str, table: str = "s_vid") -> DataFrame:
    """Rows of a table whose key is not null (empty keys pass)."""
    return require_not_null(_scan_table(spark, root, table), [specs.KEY])


def rows_with_numeric_keys(spark: SparkSession, root: str, table: str = "s_vid") -> DataFrame:
    """Rows whose trimmed key is digits apart from '_' (the daily rule)."""
    return filter_numeric_key(require_not_null(_scan_table(spark, root, table), [specs.KEY]), specs.KEY, "_")


def canonical_width_keys(spark: SparkSession, root: str) -> DataFrame:
    """Legacy profile rows whose salted key has the canonical width."""
    df = _scan_table(spark, root, "legacy_profile").where(F.col(specs.KEY).isNotNull())
    keyed = filter_numeric_key(df, specs.KEY, "-").withColumn("canonical_key", salted_key(trim_text(specs.KEY)))
    return filter_key_width(keyed, "canonical_key", specs.CANONICAL_KEY_LENGTH)


def distinct_rows(spark: SparkSession, root: str, table: str = "s_vid") -> DataFrame:
    """A table without exact repeats (nulls equal)."""
    return _scan_table(spark, root, table).distinct()


def union_legacy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Both legacy account tables under today's names, one after the other,
    repeats across them kept."""
    frames = [
        rename_columns(_scan_table(spark, root, t), list(cols) + [(specs.LEGACY_TIME, specs.TIME)], keep=[specs.KEY])
        for t, cols in specs.ACCOUNT_COLUMNS.items()
    ]
    return union_sources(frames)


def trimmed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """s_vid with the key and every account value trimmed of U+0000..U+0020."""
    df = _scan_table(spark, root, "s_vid")
    cols = [specs.KEY] + [c for _, c in ACCOUNT_ATTRIBUTES]
    return df.select(*[trim_text(c).alias(c) for c in cols], specs.TIME, specs.DAY)


def legacy_epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Legacy profile keys with their update time in whole epoch seconds."""
    df = _scan_table(spark, root, "legacy_profile")
    return df.select(specs.KEY, specs.LEGACY_TIME, epoch_seconds(specs.LEGACY_TIME).alias("seconds"))


def account_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Attribute-mode and value-mode ids of every account value of s_vid."""
    long = unpivot_accounts(spark, root)
    key = trim_text(specs.KEY)
    value = trim_text("attrivalue")
    return long.where(F.col(specs.KEY).isNotNull()).select(
        key.alias("phonenum"), "attriname", value.alias("attrivalue"),
        document_id(key, F.col("attriname")).alias("id"),
        document_id(key, F.col("attriname"), value).alias("value_id"),
    )


def hardware_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every s_hardware row of every day as text cells (no coercion, no
    key check), the key cell holding the raw key."""
    df = _scan_table(spark, root, "s_hardware")
    values = [(c, F.col(c)) for c in df.columns if c != specs.DAY]
    return to_cells(df, F.col(specs.KEY), "s_hardware", values)
