"""Corrected days, values that do not fit the schema, days by partition, and
distinct counts kept by day."""

import tempfile

import pytest
from pyspark.sql import functions as F

from revcell import specs
from revcell.operators.coerce import coerce_column
from revcell.plans import index, wide
from revcell.plans.sql import load
from revcell.sources import tables
from revcell.sources.registry import latest_schemas


def by_day(spark, source):
    root = tempfile.mkdtemp()
    for table in specs.DAILY_TABLES:
        tables.scan_table(spark, source, table).write.partitionBy("day").parquet(f"{root}/{table}.parquet")
    return root


def test_good_and_diverted_values_add_up(spark):
    given = ["1", " +007 ", "x", "99999999999", "", "null", None, "1.5"]
    frame = spark.createDataFrame([(v,) for v in given], "v string")
    coerce = lambda on_error: [r[0] for r in frame.select(coerce_column("v", ["null", "int"], "v", on_error=on_error)).collect()]
    assert coerce("null") == ["1", "7", None, None, None, None, None, None]
    assert [tuple(r) for r in coerce("divert")] == [
        ("1", None), ("7", None), (None, "x"), (None, "99999999999"), (None, None), (None, None), (None, None), (None, "1.5")]
    with pytest.raises(Exception, match="cannot convert field 'v'"):
        coerce("fail")


def test_nothing_is_rejected_where_all_values_fit(spark, sf0001):
    newest = {name: schema.version for name, schema in latest_schemas(spark, sf0001, specs.DAILY_TABLES).items()}
    found = wide.load_day_with_rejects(spark, sf0001, versions=newest)
    assert found.where("rejected").isEmpty()
    rows = lambda frame: {tuple(r) for r in frame.select("row_key", "family", "qualifier", "value").collect()}
    assert rows(found) == rows(wide.daily_wide_column(spark, sf0001))


def test_days_come_from_partitions(spark, sf0001, monkeypatch):
    days = tables.table_days(spark, sf0001, "s_vid")
    root = by_day(spark, sf0001)
    spark.sql("create database if not exists by_day")
    spark.read.parquet(f"{root}/s_vid.parquet").withColumn("day", F.col("day").cast("string")).write.partitionBy("day").saveAsTable("by_day.s_vid")
    monkeypatch.setattr(tables, "scan_table", None)  # no data is looked at
    for place in (root, "catalog:by_day"):
        assert tables.table_days(spark, place, "s_vid") == days
        assert tables.day_range(spark, place, ["s_vid"]) == (days[0], days[-1])
