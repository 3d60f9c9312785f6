"""Properties of the jobs that reference SQL cannot state: exact byte
layouts, round trips, brute-force comparisons and replay laws."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revcell.functions.ids import document_id
from revcell.functions.keys import backfill_key, daily_key_valid
from revcell.functions.text import trim_text
from revcell.functions.time import epoch_seconds
from revcell.operators.cells import latest_cells
from revcell.plans import index, store
from revcell.plans.sql import load
from revcell.sinks.cell_table import CellStore
from revcell.sources.storage import new_job_dir


# --- expressions ---------------------------------------------------------

def test_key_rules(spark):
    raw = ["8610000000001", " 8610000000001 ", "0001-8610000000001", "0001_8610000000001",
           "000000000000000001", "861-000000001", "8620000000001", "10000000001", "7",
           "+8610000000001", "___", "", "１２３", None]
    df = spark.createDataFrame([(r,) for r in raw], "k string")
    got = df.select(daily_key_valid(trim_text("k")).alias("d"), backfill_key("k").alias("b")).collect()
    daily = dict(zip(raw, [r.d for r in got]))
    back = dict(zip(raw, [r.b for r in got]))
    assert daily["8610000000001"] and daily[" 8610000000001 "] and daily["0001_8610000000001"]
    assert not daily["0001-8610000000001"] and not daily["+8610000000001"] and not daily["___"] and not daily[""]
    assert daily["１２３"]
    assert back["8610000000001"] == back[" 8610000000001 "] == "0001_8610000000001"
    assert back["0001-8610000000001"] == "0001_8610000000001"
    assert back["0001_8610000000001"] is None
    assert back["000000000000000001"] == "000000000000000001"
    assert back["861-000000001"] == "0001_861-000000001"
    assert back["8620000000001"] is None and back["10000000001"] is None and back["7"] is None
    assert back[None] is None


def test_document_ids(spark):
    df = spark.createDataFrame([("0001_8610000000001", "Ann"), ("0004_8610000000004", "x"),
                                ("0001_8610000000001", "Bea")], "k string, v string")
    rows = df.select(document_id(F.col("k"), F.lit("Name")).alias("a"),
                     document_id(F.col("k"), F.lit("Name"), F.col("v")).alias("b")).collect()
    assert rows[0].a == "2bdcc0512d937bc876d6d09cf1f6934f"
    assert rows[1].a == "10d8d3833f2ee58e9e27aa036754469"
    assert rows[0].b == "25d76782a0562422043a7367a221f7d7"
    assert rows[2].b == "c1067631a41c37c16b10c8ecfe91e33a"


def test_epoch_seconds(spark):
    df = spark.sql("SELECT TIMESTAMP'1969-12-31 23:59:58.5' AS t UNION ALL "
                   "SELECT TIMESTAMP'2024-01-14 23:47:57.999688' UNION ALL SELECT CAST(NULL AS TIMESTAMP)")
    assert [r[0] for r in df.select(epoch_seconds("t")).collect()] == [-1, 1705276077, None]


# --- cells ---------------------------------------------------------------

def test_latest_cells_keeps_older_values_and_ignores_order(spark):
    cells = spark.createDataFrame(
        [("r", "f", "x", 1, "old"), ("r", "f", "y", 1, "kept"), ("r", "f", "x", 2, "new"),
         ("r", "f", "z", 3, "a"), ("r", "f", "z", 3, "b")],
        "row_key string, family string, qualifier string, version bigint, value string")
    got = {r.qualifier: (r.version, r.value) for r in latest_cells(cells).collect()}
    assert got == {"x": (2, "new"), "y": (1, "kept"), "z": (3, "b")}
    again = {r.qualifier: (r.version, r.value) for r in latest_cells(cells.union(cells).orderBy(F.rand())).collect()}
    assert again == got


def test_compaction_is_idempotent(spark, sf001):
    once = store.compact_cell_store(spark, sf001)
    twice = latest_cells(once)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.select(*once.columns).collect()))


def test_rerun_after_stopped_load_equals_one_load(spark, sf001):
    day = "20240315"
    version = store.day_load_version(day)
    full = store.upsert_cell_store(spark, sf001, day, version)
    expected = Counter(map(tuple, full.collect()))
    loads = new_job_dir(spark, "stopped")
    part = store.day_cells(spark, sf001, day).where(F.pmod(F.xxhash64("row_key", "qualifier"), F.lit(3)) == 0)
    CellStore(spark, loads).write_load(part, version)
    first = store.rerun_day_load(spark, sf001, loads, day, version)
    assert Counter(map(tuple, first.collect())) == expected
    second = store.rerun_day_load(spark, sf001, loads, day, version)
    assert Counter(map(tuple, second.collect())) == expected
    stored = CellStore(spark, loads).cells()
    dup = stored.groupBy("row_key", "family", "qualifier", "version", "value").count().where("count > 1").count()
    assert dup == 0


def test_catch_up_equals_day_by_day(spark, sf001):
    days = ["20240310", "20240311", "20240312"]
    base = store.day_load_version(days[0])
    caught = store.catch_up_missed_days(spark, sf001, days[0], days[-1], base)
    loads = new_job_dir(spark, "day-by-day")
    for i, d in enumerate(days):
        latest = store.upsert_cell_store(spark, sf001, d, base + i, loads_path=loads)
    assert Counter(map(tuple, caught.collect())) == Counter(map(tuple, latest.collect()))


# --- conforming, Avro and routing ---------------------------------------


def _read_varint(buf, i):
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            break
    return (result >> 1) ^ -(result & 1), i


def _decode_documents(payload: bytes, n: int):
    """Decoder for the index record (id, phonenum, attriname, attrivalue:
    strings; date: long), written for this test from the Avro spec."""
    out, i = [], 0
    for _ in range(n):
        rec = []
        for _ in range(4):
            ln, i = _read_varint(payload, i)
            rec.append(payload[i:i + ln].decode("utf-8"))
            i += ln
        v, i = _read_varint(payload, i)
        rec.append(v)
        out.append(tuple(rec))
    assert i == len(payload)
    return out


# --- linked entities -----------------------------------------------------


# --- publish -------------------------------------------------------------


class _FileWriter:
    """A made-up external store for the test: appends flushed puts to a file."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.txt")
        self.buffer = []

    def put(self, row_key, family, cells):
        self.buffer.append((row_key, family, list(cells)))

    def flush(self):
        assert 0 < len(self.buffer) <= 50
        with open(self.path, "a", encoding="utf-8") as f:
            for rk, fam, cells in self.buffer:
                for q, version, v in cells:
                    f.write(repr((rk, fam, q, version, v)) + "\n")
        self.buffer = []

    def close(self):
        assert not self.buffer


def test_erasing_a_long_list_matches_a_short_one(spark, sf0001):
    short = store.cells_without(spark, sf0001, ("8610000000000",))
    # Made-up numbers that are not in the store, to push the list past the literal-filter size.
    filler = tuple(f"86199{i:08d}" for i in range(10_001))
    long = store.cells_without(spark, sf0001, ("8610000000000",) + filler)
    assert "Join" in long._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, short.collect())) == Counter(map(tuple, long.collect()))


def test_value_ids_identify_facts(spark, sf001):
    docs = index.daily_reverse_index_value_ids(spark, sf001)
    per_id = docs.groupBy("id").agg(F.count_distinct("phonenum", "attriname", "attrivalue").alias("facts"))
    assert per_id.where("facts != 1").count() == 0
    per_fact = docs.groupBy("phonenum", "attriname", "attrivalue").agg(F.count_distinct("id").alias("ids"))
    assert per_fact.where("ids != 1").count() == 0


def test_snapshot_at_the_newest_version_equals_compaction(spark, sf001):
    newest = store.newest_version(spark, sf001)
    snap = store.store_snapshot_as_of(spark, sf001, newest)
    assert Counter(map(tuple, snap.collect())) == Counter(map(tuple, store.latest_view(spark, sf001).collect()))
    assert store.store_snapshot_as_of(spark, sf001, 0).count() == 0


def test_late_row_counts_add_up(spark, sf001):
    from revcell.plans import reports

    rep = reports.late_row_report(spark, sf001)
    bad = rep.where(F.col("null_time") + F.col("late") + F.col("future") + F.col("on_time") != F.col("rows"))
    assert rep.count() > 0 and bad.count() == 0


def test_salt_bucket_shares_sum_to_one(spark, sf001):
    from revcell.plans import reports

    shares = [r.share for r in reports.salt_bucket_balance(spark, sf001).collect()]
    assert shares and abs(sum(shares) - 1.0) < 1e-9
