"""Everything held on given phone numbers, for requests of access."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell import specs
from revcell.operators.relational import union_sources, unpivot_attributes
from revcell.sources.tables import scan_table

TABLES = (*specs.DAILY_TABLES, *specs.LEGACY_TABLES, "subscriber_records")
_FULL_WIDTH = "".join(chr(0xFF10 + i) for i in range(10))


def number_of(key: Column) -> Column:
    """The 13-digit number a key stands for, by its digits alone: as it is,
    behind a salt of its last four digits, or without the country code; else
    null."""
    digits = F.regexp_replace(F.translate(key, _FULL_WIDTH, "0123456789"), "[^0-9]", "")
    length, salt = F.char_length(digits), specs.SALT_LENGTH
    salted = (length == specs.RAW_KEY_LENGTH + salt) & (F.left(digits, F.lit(salt)) == F.right(digits, F.lit(salt)))
    return (F.when(length == specs.RAW_KEY_LENGTH, digits)
            .when(salted, F.right(digits, F.lit(specs.RAW_KEY_LENGTH)))
            .when(length == specs.RAW_KEY_LENGTH - 2, F.concat(F.lit(specs.KEY_PREFIX[:2]), digits)))


def subject_access_report(spark: SparkSession, root: str, numbers: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Every value held on the requested numbers (default: all that end in 00)
    in the attribute tables and the cell store: (number, source, field, value,
    rows).  `numbers` is a list or a DataFrame with a column `number`.  Rows of
    other numbers are dropped before their columns become rows."""
    if numbers is not None and not isinstance(numbers, DataFrame):
        numbers = spark.createDataFrame([(n,) for n in numbers], "number string")

    def requested(table: str, key: str) -> DataFrame:
        rows = scan_table(spark, root, table).withColumn("number", number_of(F.col(key)))
        if numbers is None:
            return rows.where(F.col("number").endswith("00"))
        return rows.join(numbers.select("number").distinct(), "number", "left_semi")

    found = []
    for table in TABLES:
        rows = requested(table, specs.KEY)
        fields = [c for c, kind in rows.dtypes if kind == "string" and c not in (specs.KEY, specs.DAY, "number")]
        found.append(unpivot_attributes(rows, ["number"], [(c, c) for c in fields], "field", "value").select(
            "number", F.lit(table).alias("source"), "field", "value"))
    found.append(requested("cell_store", "row_key").where(F.col("value").isNotNull()).select(
        "number", F.lit("cell_store").alias("source"), F.concat_ws(".", "family", "qualifier").alias("field"), "value"))
    return union_sources(found).groupBy("number", "source", "field", "value").agg(F.count(F.lit(1)).alias("rows"))
