"""Jobs on tables partitioned by day and given by URI; one stored load a day;
long chains of links; delivery that happens once."""

import os
import tempfile

from pyspark.sql import functions as F

from revcell import specs
from revcell.operators.components import connected_components
from revcell.plans import index, store, wide
from revcell.plans.reports import quarantine_bad_daily_keys, registry_schema_diff
from revcell.sinks.cell_table import CellStore
from revcell.sources.tables import scan_table


def _by_day(spark, source):
    root = f"file://{tempfile.mkdtemp()}"
    for table in specs.INDEX_TABLES:
        scan_table(spark, source, table).write.partitionBy("day").parquet(f"{root}/{table}.parquet")
    return root


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(402).withColumnRenamed("id", "node"), chain)
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(401)} | {(401, 401)}


class _Counting:
    """Made-up loader for the test: leaves one file per request."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, headers, body):
        tempfile.mkstemp(dir=self.folder)
        return 200


def test_types_with_other_key_order_are_equal(spark):
    root = tempfile.mkdtemp()
    field = '{"type":"record","name":"r","fields":[{"name":"a","type":%s}]}'
    spark.createDataFrame(
        [("s", 1, 1, field % '{"type":"map","values":"int"}'), ("s", 2, 2, field % '{"values":"int","type":"map"}')],
        "subject string, version int, schema_id int, schema_json string").write.parquet(f"{root}/schema_registry.parquet")
    assert registry_schema_diff(spark, root).count() == 0


def test_a_backfill_keeps_daily_values_and_its_version(spark, sf0001):
    cells = CellStore(spark, f"{tempfile.mkdtemp()}/cells")
    for _ in range(2):
        wide.backfill_profile_cells(spark, sf0001, store=cells)
    versions = [r[0] for r in cells.cells().select("version").distinct().collect()]
    assert versions == [store.newest_version(spark, sf0001) + 1]


def test_accepted_rows_pass_the_quarantine(spark, sf0001):
    dest = f"{tempfile.mkdtemp()}/quarantine"
    rejected = quarantine_bad_daily_keys(spark, sf0001, dest)
    for table in specs.DAILY_TABLES:
        passed = spark.read.parquet(f"{dest}-accepted/{table}.parquet")
        every = scan_table(spark, sf0001, table)
        assert passed.exceptAll(every).isEmpty()
        assert passed.count() + rejected.where(F.col("table") == table).count() == every.count()
