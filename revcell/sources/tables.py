"""Scans of the source tables.

Tables live under one root folder as `<root>/<name>.parquet` (a file or a
folder of files, optionally Hive-partitioned by `day`), or in the catalog:
a root of the form `catalog:<database>` reads `<database>.<name>` through
`spark.table`.  Reads are lazy so
Catalyst pushes filters and column pruning into the Parquet scan; a day
filter on a Hive-partitioned table prunes to that partition.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcell import specs
from revcell.sources.storage import list_names


def table_path(root: str, table: str) -> str:
    return os.path.join(root, f"{table}.parquet")


CATALOG_PREFIX = "catalog:"


def scan_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """All of one table.  The day is text, also where folders named by day
    would make Spark read it as a number."""
    if root.startswith(CATALOG_PREFIX):
        return spark.table(f"{root[len(CATALOG_PREFIX):]}.{table}")
    frame = spark.read.parquet(table_path(root, table))
    if dict(frame.dtypes).get(specs.DAY, "string") == "string":
        return frame
    fields = [T.StructField(f.name, T.StringType()) if f.name == specs.DAY else f for f in frame.schema.fields]
    return spark.read.schema(T.StructType(fields)).parquet(table_path(root, table))


def scan_day(df: DataFrame, day: str, day_col: str = specs.DAY) -> DataFrame:
    """Rows of one day partition, matched by string equality on the day
    column (a literal, so it reaches the scan as a pushed or partition
    filter)."""
    return df.where(F.col(day_col) == F.lit(str(day)))


def scan_days(df: DataFrame, first: str, last: str, day_col: str = specs.DAY) -> DataFrame:
    """Rows of the day partitions first..last inclusive (yyyyMMdd strings
    compare in date order)."""
    return df.where(F.col(day_col).between(F.lit(str(first)), F.lit(str(last))))


def calendar_days(first: str, last: str) -> list[str]:
    """Every day first..last inclusive, present in a table or not."""
    start, end = (dt.datetime.strptime(str(d), "%Y%m%d") for d in (first, last))
    return [f"{start + dt.timedelta(days=i):%Y%m%d}" for i in range((end - start).days + 1)]


def days_present(spark: SparkSession, root: str, tables: Iterable[str]) -> DataFrame:
    """Days present in any of the tables, as a DataFrame of one `day` column."""
    frames = [scan_table(spark, root, t).select(specs.DAY) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def partition_days(spark: SparkSession, root: str, table: str) -> list[str] | None:
    """The days of a table partitioned by day, from the catalog's partitions
    or the names of its folders: neither data nor files are listed.  None for
    other tables."""
    if root.startswith(CATALOG_PREFIX):
        name = f"{root[len(CATALOG_PREFIX):]}.{table}"
        if [c.name for c in spark.catalog.listColumns(name) if c.isPartition] != [specs.DAY]:
            return None
        parts = [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    else:
        parts = list_names(spark, table_path(root, table))
    days = [part.split("=", 1)[1] for part in parts if part.startswith(f"{specs.DAY}=")]
    return sorted(d for d in days if d != "__HIVE_DEFAULT_PARTITION__") if days else None


def table_days(spark: SparkSession, root: str, table: str) -> list[str]:
    """Every day a table has, one short text each."""
    days = partition_days(spark, root, table)
    if days is None:
        found = scan_table(spark, root, table).select(specs.DAY).distinct().where(F.col(specs.DAY).isNotNull())
        days = sorted(row[0] for row in found.collect())
    return days


def day_range(spark: SparkSession, root: str, tables: Iterable[str]) -> tuple[str | None, str | None]:
    """First and last day partitions present in the tables.  For tables
    partitioned by day this comes from their partitions' names; otherwise from
    one aggregate over the `day` column."""
    tables = list(tables)
    listed = [partition_days(spark, root, t) for t in tables]
    if None not in listed:
        days = [day for one in listed for day in one]
        return min(days), max(days)
    frames = [scan_table(spark, root, t).select(specs.DAY) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    row = out.agg(F.min(specs.DAY).alias("lo"), F.max(specs.DAY).alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def latest_day(spark: SparkSession, root: str, tables: Iterable[str]) -> str | None:
    """The newest day partition present in the tables: the default day of a
    daily run."""
    return day_range(spark, root, tables)[1]


def table_buckets(spark: SparkSession, table: str) -> int:
    """Bucket count of a catalog table (from its metadata)."""
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if r["col_name"] == "Num Buckets":
            return int(r["data_type"])
    raise ValueError(f"{table} is not bucketed")
