"""Reverse-index jobs against their reference SQL and edge cases."""


from revcell.plans import index
from revcell.plans.sql import load
from tests.conftest import assert_same_rows


def test_backfill_reverse_index_matches_sql(spark, sf001):
    assert_same_rows(index.backfill_reverse_index(spark, sf001), load("backfill_reverse_index"), sf001)


def test_daily_index_reads_one_partition(spark, sf001):
    plan = index.daily_documents(spark, sf001, day="20240310")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "EqualTo(day,20240310)" in plan
