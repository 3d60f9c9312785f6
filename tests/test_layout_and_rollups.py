"""Partitioned table layouts, the schema/table check and the component
roll-up against a brute-force computation."""

import os
import tempfile

from revcell.plans import index, reports
from revcell.plans.sql import load
from revcell.sources import tables


def test_partitioned_tables_prune_and_list_days(spark, sf0001):
    root = tempfile.mkdtemp(prefix="revcell-layout-")
    for t in ("s_hardware", "s_profile", "s_vid"):
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).write.partitionBy("day").parquet(
            os.path.join(root, f"{t}.parquet"))
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        assert tables.partition_days(spark, root, "s_vid") is not None
        lo, hi = tables.day_range(spark, sf0001, ["s_vid", "s_hardware", "s_profile"])
        assert tables.day_range(spark, root, ["s_vid", "s_hardware", "s_profile"]) == (lo, hi)
        docs = index.daily_documents(spark, root, "20240310")
        plan = docs._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
        got = sorted(map(tuple, docs.select(*sorted(docs.columns)).collect()))
        want = index.daily_reverse_index(spark, sf0001, "20240310")
        assert got == sorted(map(tuple, want.select(*sorted(want.columns)).collect()))
    finally:
        spark.conf.unset("spark.sql.sources.partitionColumnTypeInference.enabled")


def test_schema_table_mismatch(spark, sf001):
    got = {tuple(r) for r in reports.schema_table_mismatch(spark, sf001).collect()}
    assert got == {("s_hardware", 3, "IMEI ", "respelled"), ("s_profile", 2, "Name", "respelled")}
