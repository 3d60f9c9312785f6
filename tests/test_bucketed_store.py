"""A store kept in buckets: each day's load gives the full latest view while
only the load is shuffled."""

from collections import Counter

from revcell.plans import store


def rows(frame):
    return Counter(map(tuple, frame.select(*store.STORE_COLUMNS).collect()))


def test_merge_reads_the_store_without_an_exchange(spark, sf0001):
    store.save_bucketed_store(store.stored_cells(spark, sf0001), "compacted_store", buckets=8)
    load = store.with_version(store.day_cells(spark, sf0001, "20240315"), store.day_load_version("20240315"))
    plan = store.merge_into_bucketed_store(spark, "compacted_store", load)._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "compacted_store" in line)
    # The store's scan feeds the join directly: no exchange above it.
    assert "Bucketed: true" in plan[at] and "Exchange" not in plan[at - 1]


def test_days_build_on_each_other(spark, sf0001, monkeypatch):
    expected, loads = [], store.new_job_dir(spark, "day-by-day")
    days = ("20240313", "20240314", "20240315")
    for day in days:
        expected.append(rows(store.upsert_cell_store(spark, sf0001, day, loads_path=loads)))
    upsert = lambda day: rows(store.upsert_cell_store(spark, sf0001, day, table="daily_cells", buckets=8))
    assert upsert(days[0]) == expected[0]
    # From now on nothing but the last view and the day is read.
    monkeypatch.setattr(store, "stored_cells", lambda spark, root: spark.createDataFrame([], store._STORE_SCHEMA))
    assert [upsert(day) for day in days[1:]] == expected[1:]
    assert upsert(days[2]) == expected[2]  # a repeated day changes nothing
    versions = [store.day_load_version(day) for day in days]
    views = store._bucketed_views(spark, "daily_cells")
    assert sorted(views) == [(versions[0], 0), (versions[1], 0), (versions[2], 0), (versions[2], 1)]
    assert {store.table_buckets(spark, view) for view in views.values()} == {8}
