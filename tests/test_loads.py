"""Loads are replaced as a whole: no row of an earlier attempt stays."""

import tempfile

import pytest

from revcell.plans import index
from revcell.sinks.cell_table import CellStore
from revcell.sinks.loads import LoadTable

CELL = "row_key string, family string, qualifier string, value string"


def cells(spark, *rows):
    return spark.createDataFrame([*rows], CELL)


def test_a_repeated_load_leaves_exactly_its_rows(spark):
    stored = CellStore(spark, f"{tempfile.mkdtemp()}/cells")
    stored.write_load(cells(spark, ("k", "a", "q", "other")), 4)
    for rows in ([("k", "a", "q", "1"), ("k", "b", "q", "1")], [("k", "a", "q", "2")], [], [("k", "c", "q", "3")]):
        found = stored.write_load(cells(spark, *rows), 5)
        assert sorted(tuple(r) for r in found.select("row_key", "family", "qualifier", "value").collect()) == rows
        assert {tuple(r) for r in stored.cells().collect()} == {
            ("k", "a", "q", 4, "other"), *((*r[:3], 5, r[3]) for r in rows)}


def test_jobs_that_share_a_version_keep_to_their_family(spark):
    stored = CellStore(spark, f"{tempfile.mkdtemp()}/cells")
    stored.write_load(cells(spark, ("k", "a", "q", "1")), 5, family="a")
    stored.write_load(cells(spark, ("k", "b", "q", "1")), 5, family="b")
    assert stored.write_load(cells(spark), 5, family="a").count() == 0
    assert [r.family for r in stored.cells().collect()] == ["b"]


def test_a_failed_write_changes_nothing(spark):
    table = LoadTable(spark, f"{tempfile.mkdtemp()}/loads")
    assert table.read() is None and table.loads() == {}
    table.replace(spark.sql("select 'a b=c/d' as load, 1 as n"))
    with pytest.raises(Exception):
        table.replace(spark.sql("select 'a b=c/d' as load, cast(raise_error('made up for the test') as int) as n"))
    assert [tuple(r) for r in table.read().collect()] == [("a b=c/d", 1)]
    table.replace(spark.sql("select 'e' as load, 2 as n"), lambda load: True)
    assert [tuple(r) for r in table.read().collect()] == [("e", 2)]
    assert len(table.superseded()) == 2
