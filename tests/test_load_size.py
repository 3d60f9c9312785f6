"""What loads of many days and the latest view shuffle."""

import pytest
from pyspark.sql import functions as F

from revcell.operators.cells import distinct_cells, latest_by_row, latest_cells, side_by_side, to_cells
from revcell.plans import store
from revcell.sinks.loads import LoadTable


@pytest.mark.parametrize("job", [store.catch_up_missed_days, store.backfill_then_daily_cells])
def test_first_load_shuffles_rows_once_before_they_become_cells(spark, sf0001, monkeypatch, job):
    plans = []
    replace = LoadTable.replace

    def seen(self, rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(self, rows, *args)

    monkeypatch.setattr(LoadTable, "replace", seen)
    job(spark, sf0001)
    shuffles = [line for line in plans[0].split("\n\n")[0].splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "rangepartitioning" in shuffles[0]


def test_distinct_cells_equal_the_cells_of_each_row(spark):
    rows = spark.createDataFrame(
        [("1", "a", None, "d1"), ("1", "a", "", "d1"), ("1", "a", None, "d2"), ("1", "b", "x", "d1"), (None, "a", "x", "d1"),
         ("2", None, None, None), ("2", None, None, None)], "k string, p string, q string, day string")
    values = [("k", F.col("k")), ("p", F.col("p")), ("value", F.col("q"))]
    found = distinct_cells(side_by_side(rows, F.col("k"), "f", values, ["day"]), ["day"])
    wanted = to_cells(rows, F.col("k"), "f", values, ["day"]).distinct()
    assert found.columns == wanted.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))


@pytest.mark.parametrize("most", [1, 100])
def test_latest_view_by_row_equals_the_view_by_cell(spark, most):
    cells = spark.createDataFrame(
        [("1", "f", "a", 1, "x"), ("1", "f", "a", 2, ""), ("1", "f", "a", 2, "é"), ("1", "f", "A", 1, "y"), ("1", "g", "a", 1, "z"),
         ("2", "f", None, 1, "n"), ("2", "f", "b", 3, None), (None, "f", "b", 1, "m")],
        "row_key string, family string, qualifier string, version bigint, value string")
    found = latest_by_row(cells, most)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, latest_cells(cells).collect()))
    assert latest_by_row(cells.where("false"), most).count() == 0
