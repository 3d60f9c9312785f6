"""Jobs over the wide-column cell store: loads, the latest view, snapshots,
compaction, erasure and store reports.

The store's latest view keeps, per (row_key, family, qualifier), the
highest version and its value, ties going to the greatest value in UTF-8
byte order.  It is a plain aggregate, combined map-side, so a row key that
holds a large share of all cells does not overload one task.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.ids import document_id
from revcell.functions.keys import CLEAN13, salted_form
from revcell.functions.text import trim_text
from revcell.operators.cells import CELL_KEY, STORE_COLUMNS, latest_cells, with_version
from revcell.plans import wide
from revcell.plans.index import resolve_day
from revcell.sinks.cell_table import CellStore
from revcell.sources.storage import new_job_dir
from revcell.sources.tables import calendar_days, day_range, days_present, scan_table, table_buckets

STORE_TABLE = "cell_store"
DAY_MS = 86_400_000


def stored_cells(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, STORE_TABLE).select(*STORE_COLUMNS)


day_load_version = wide.day_load_version


newest_version = wide.newest_version


def _store(spark: SparkSession, root: str, loads_path: str | None, name: str) -> CellStore:
    return CellStore(spark, loads_path or new_job_dir(spark, name), [stored_cells(spark, root)])


# --- reads of the existing store -------------------------------------------

def latest_view(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every stored cell (keys compared exactly; empty
    values are values)."""
    return latest_cells(stored_cells(spark, root))


_STORE_SCHEMA = "row_key string, qualifier string, version bigint, value string, family string"


def _rewrite(spark: SparkSession, cells: DataFrame, dest: str | None, name: str) -> DataFrame:
    dest = dest or new_job_dir(spark, name)
    cells.write.mode("overwrite").partitionBy("family").parquet(dest)
    return spark.read.schema(_STORE_SCHEMA).parquet(dest).select(*STORE_COLUMNS)


def compact_cell_store(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Rewrite the store at `dest` (default: a new folder under the shared
    folder) keeping only the newest version of every cell, partitioned by
    family, and return the written table.  Compacting the result again
    returns it unchanged."""
    return _rewrite(spark, latest_view(spark, root), dest, "compacted-store")


def store_snapshot_as_of(spark: SparkSession, root: str, moment_ms: int | None = None) -> DataFrame:
    """The store as it stood at `moment_ms`: per cell the newest version not
    later than that moment.  Defaults to 30 days before the newest load."""
    if moment_ms is None:
        moment_ms = newest_version(spark, root) - 30 * DAY_MS
    return latest_cells(stored_cells(spark, root).where(F.col("version") <= F.lit(int(moment_ms))))


def entity_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each entity's current row per family: the latest value of every
    qualifier of a row key gathered into one map.  A group holds at most one
    entry per qualifier, so its size is bounded by the family's schema."""
    latest = latest_view(spark, root)
    return latest.groupBy("row_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"),
        F.count(F.lit(1)).cast("int").alias("n_cells"),
        F.max("version").alias("last_version"),
    )


def stale_row_keys(spark: SparkSession, root: str, cutoff_ms: int | None = None) -> DataFrame:
    """Entities (row_key, family) whose newest version is before the cut-off
    (default: 60 days before the newest load), with that version and their
    number of distinct qualifiers."""
    if cutoff_ms is None:
        cutoff_ms = newest_version(spark, root) - 60 * DAY_MS
    per_cell = stored_cells(spark, root).groupBy(*CELL_KEY).agg(F.max("version").alias("v"))
    per_row = per_cell.groupBy("row_key", "family").agg(
        F.max("v").alias("last_version"), F.count(F.lit(1)).alias("cells")
    )
    return per_row.where(F.col("last_version") < F.lit(int(cutoff_ms)))


def cell_volume_by_family(spark: SparkSession, root: str, limit_bytes: int = specs.MAX_CELL_BYTES) -> DataFrame:
    """Size of the current store per family: row keys, latest cells, their
    value bytes, the largest cell and the cells above the store's limit."""
    latest = latest_view(spark, root).withColumn("bytes", F.octet_length("value"))
    return latest.groupBy("family").agg(
        F.count_distinct("row_key").alias("row_keys"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("bytes").cast("bigint").alias("value_bytes"),
        F.max("bytes").cast("int").alias("max_cell_bytes"),
        F.count(F.when(F.col("bytes") > F.lit(limit_bytes), 1)).alias("over_limit"),
    )


# Cells that become index attributes when the index is rebuilt from the
# store: (family, qualifier, label).
STORE_INDEX_MAP = (
    ("s_hardware", "imei", "imei"),
    ("s_hardware", "IMEI", "imei"),
    ("s_hardware", "imsi", "imsi"),
    ("s_profile", "idcard", "idNum"),
    ("s_profile", "bankcard", "bankCard"),
    ("s_profile", "platenum", "plateNum"),
    ("s_profile", "name", "Name"),
    ("s_vid", "wx", "weixinNick"),
    ("s_vid", "qq", "qq"),
    ("s_vid", "taobao", "taobaoNick"),
    ("s_vid", "weibo", "weiboNick"),
    ("s_vid", "email", "email"),
)


def index_from_cell_store(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild index documents from the store's latest values: one document
    per mapped cell, date = the latest 'time' cell of the same row and
    family when it is an ASCII integer, else 0."""
    latest = latest_view(spark, root)
    label = F.create_map(*[x for f, q, l in STORE_INDEX_MAP for x in (F.lit(f"{f}\u0000{q}"), F.lit(l))])
    row = Window.partitionBy("row_key", "family")
    time_text = F.max(F.when(F.col("qualifier") == F.lit("time"), F.col("value"))).over(row)
    with_time = latest.where(
        F.col("family").isin([f for f, _, _ in STORE_INDEX_MAP]) & F.col("qualifier").isin([q for _, q, _ in STORE_INDEX_MAP] + ["time"])
    ).select(
        "row_key", "value", "qualifier",
        label[F.concat(F.col("family"), F.lit("\u0000"), F.col("qualifier"))].alias("label"),
        time_text.alias("t"),
    ).where(F.col("label").isNotNull())
    date = F.when(F.col("t").rlike(r"\A[+-]?[0-9]+\z"), F.col("t").try_cast("bigint"))
    return with_time.select(
        F.col("row_key").alias("phonenum"),
        F.col("label").alias("attriname"),
        trim_text("value").alias("attrivalue"),
        document_id(F.col("row_key"), F.col("label")).alias("id"),
        F.coalesce(date, F.lit(0).cast("bigint")).alias("date"),
    )


def store_key_form_report(spark: SparkSession, root: str) -> DataFrame:
    """Numbers stored under both their 13-digit form and their salted
    18-character form, with the cells under each and the families."""
    per_key = stored_cells(spark, root).groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("family").alias("fams")
    )
    plain = per_key.where(F.col("row_key").rlike(r"\A861[0-9]{10}\z")).select(
        F.col("row_key").alias("number"), F.col("n").alias("cells_plain"), F.col("fams").alias("fp")
    )
    salted = per_key.where(F.col("row_key").rlike(r"\A[0-9]{4}_861[0-9]{10}\z")).select(
        F.col("row_key").alias("salted_key"), F.col("n").alias("cells_salted"), F.col("fams").alias("fs")
    )
    joined = plain.join(salted, salted_form(F.col("number")) == F.col("salted_key"))
    return joined.select(
        "number", "salted_key", "cells_plain", "cells_salted",
        F.array_sort(F.array_distinct(F.concat("fp", "fs"))).alias("families"),
    )


def erase_entities(spark: SparkSession, root: str, numbers=("8610000000000",), dest: str | None = None) -> DataFrame:
    """Rewrite the store at `dest` (default: a new folder under the shared
    folder) without the given 13-digit numbers and return it."""
    return _rewrite(spark, cells_without(spark, root, numbers), dest, "erased-store")


def cells_without(spark: SparkSession, root: str, numbers=("8610000000000",)) -> DataFrame:
    """Every stored row except those of the given 13-digit numbers, in their
    plain or salted form (exact text), all families and versions."""
    covered = sorted({k for n in numbers for k in (n, n[-specs.SALT_LENGTH:] + "_" + n)})
    cells = stored_cells(spark, root)
    keys = spark.createDataFrame([(k,) for k in covered], "row_key string")
    return cells.join(keys, "row_key", "left_anti")


def merge_store_key_forms(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Rewrite the store at `dest` (default: a new folder under the shared
    folder) with plain 13-digit row keys salted, so a number's cells are one row,
    and return it.  Cells that hold their own row key follow it.  All versions
    stay; where both forms bring one version of a cell, the greatest value
    does.  Running it on its own result changes nothing."""
    plain = F.col("row_key").rlike(CLEAN13)
    own = plain & (F.col("qualifier") == specs.KEY) & (F.col("value") == F.col("row_key"))
    cells = stored_cells(spark, root).select(
        F.when(plain, salted_form("row_key")).otherwise(F.col("row_key")).alias("row_key"), "family", "qualifier", "version",
        F.when(own, salted_form("row_key")).otherwise(F.col("value")).alias("value"))
    merged = cells.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value"))
    return _rewrite(spark, merged, dest, "merged-store")


# --- loads ------------------------------------------------------------------

def day_cells(spark: SparkSession, root: str, day: str) -> DataFrame:
    return wide.daily_cell_set(spark, root, day)


def write_cell_store(spark: SparkSession, root: str, day: str | None = None, version: int | None = None,
                     loads_path: str | None = None) -> DataFrame:
    """Append one day's distinct wide-column cells to the cell table at one
    load version (default: end of the day in epoch milliseconds).  Returns
    the appended rows, read back from the table."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    version = day_load_version(day) if version is None else int(version)
    store = CellStore(spark, loads_path or new_job_dir(spark, "cell-loads"))
    return store.write_load(day_cells(spark, root, day), version)


def upsert_cell_store(spark: SparkSession, root: str, day: str | None = None, version: int | None = None,
                      loads_path: str | None = None, table: str | None = None, buckets: int = 200) -> DataFrame:
    """Append one day's cells at `version` to the store, then publish
    the latest view over the existing cells and the load as a store of its own.

    A daily run names the same `table` each time.  Its views are catalog tables
    `<table>_<version>`, bucketed by cell: the first is built from all stored
    cells, each later one from the newest view below its version, and only the
    day's cells are shuffled.  A repeated day starts from the same view again and
    adds a table `<table>_<version>_<run>`.  Views stay until their owner drops them."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    version = day_load_version(day) if version is None else int(version)
    store = _store(spark, root, loads_path, "cell-loads")
    if table is None:
        store.write_load(day_cells(spark, root, day), version, read_back=False)
        return _rewrite(spark, store.latest(), None, "latest-cells")
    views = _bucketed_views(spark, table)
    before = [view for view in views if view[0] < version]
    load = store.write_load(day_cells(spark, root, day), version)
    merged = merge_into_bucketed_store(spark, views[max(before)], load) if before else store.latest()
    run = sum(at == version for at, _ in views)
    name = f"{table}_{version}" + (f"_{run}" if run else "")
    return _save_bucketed(merged, name, table_buckets(spark, views[max(before)]) if before else buckets, "error")


def _bucketed_views(spark: SparkSession, table: str) -> dict[tuple[int, int], str]:
    """The views of a bucketed store by version and run."""
    database, _, name = table.rpartition(".")
    found = {}
    for one in spark.catalog.listTables(database or None, f"{name}_*"):
        parts = one.name.removeprefix(f"{name.lower()}_").split("_")
        if len(parts) < 3 and all(part.isdigit() for part in parts):
            found[int(parts[0]), int(parts[1]) if parts[1:] else 0] = f"{database}.{one.name}".lstrip(".")
    return found


def rerun_day_load(spark: SparkSession, root: str, loads_path: str, day: str | None = None,
                   version: int | None = None) -> DataFrame:
    """Restart a day's load that stopped part way: the load is written
    again at the stopped load's version, replacing whatever part of it was
    stored, and the latest view is returned.  Running it again changes
    nothing."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    version = day_load_version(day) if version is None else int(version)
    store = _store(spark, root, loads_path, "cell-loads")
    store.write_load(day_cells(spark, root, day), version, read_back=False)
    return store.latest()


def catch_up_missed_days(spark: SparkSession, root: str, first: str | None = None, last: str | None = None,
                         base_version: int | None = None, loads_path: str | None = None) -> DataFrame:
    """Load every day first..last (default: all days present) into the store
    in ascending order, day D at base_version + (D - first) in days
    (default base: end of the first day in epoch milliseconds), and return
    the store's latest view.  All days are written by one job, each day's
    cells to its own version partition: the same store as loading the days
    one after another."""
    lo, hi = day_range(spark, root, specs.DAILY_TABLES)
    first = lo if first is None else str(first)
    last = hi if last is None else str(last)
    base_version = day_load_version(first) if base_version is None else int(base_version)
    store = _store(spark, root, loads_path, "cell-loads")
    cells = wide.daily_cells_by_day(spark, root, first, last)
    offset = F.datediff(F.to_date(specs.DAY, "yyyyMMdd"), F.to_date(F.lit(first), "yyyyMMdd"))
    store.write_load(cells.select("row_key", "family", "qualifier",
                                  (F.lit(base_version) + offset).cast("bigint").alias("version"), "value"),
                     read_back=False, versions=range(base_version, base_version + len(calendar_days(first, last))),
                     laid_out=True)
    return store.latest()


def backfill_then_daily_cells(spark: SparkSession, root: str, base_version: int | None = None,
                              loads_path: str | None = None) -> DataFrame:
    """Full rebuild: the existing cells, then the legacy backfill (profile
    and account cells) at base_version (default: newest stored + 1), then
    every day present in the daily tables in ascending order, the i-th day
    (from 1) at base_version + i.  Publishes the latest view as a store of its own
    and returns it."""
    base_version = newest_version(spark, root) + 1 if base_version is None else int(base_version)
    store = _store(spark, root, loads_path, "cell-loads")
    store.write_load(with_version(wide.legacy_cells(spark, root), base_version), read_back=False,
                     versions=[base_version], laid_out=True)
    lo, hi = day_range(spark, root, specs.DAILY_TABLES)
    if lo is not None:
        cells = wide.daily_cells_by_day(spark, root, lo, hi)
        # One row per day present: a small table, numbered in day order.
        days = days_present(spark, root, specs.DAILY_TABLES)
        pos = days.select(specs.DAY, F.row_number().over(Window.orderBy(specs.DAY)).alias("i"))
        versioned = cells.join(F.broadcast(pos), specs.DAY).select(
            "row_key", "family", "qualifier", (F.lit(base_version) + F.col("i")).cast("bigint").alias("version"), "value")
        store.write_load(versioned, read_back=False, laid_out=True)
    return _rewrite(spark, store.latest(), None, "latest-cells")


def daily_change_capture(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Cells a day would add or change compared with the store's current
    values: 'added' where the cell has no current value, 'changed' where
    the value differs.  Cells equal to the current value give no row."""
    new = wide.daily_cell_set(spark, root, day)
    current = latest_view(spark, root).select(*CELL_KEY, F.col("value").alias("old_value"))
    joined = new.join(current, list(CELL_KEY), "left")
    changed = joined.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("value")))
    return changed.select(
        *CELL_KEY, "old_value", F.col("value").alias("new_value"),
        F.when(F.col("old_value").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
    )


# --- bucketed compacted store ---------------------------------------------

def save_bucketed_store(cells: DataFrame, table: str, buckets: int) -> None:
    """Save the latest view of `cells` as a catalog table bucketed (and
    sorted) by the cell key.  Later merges read it without a shuffle: only
    the incoming load is redistributed to the table's buckets."""
    _save_bucketed(latest_cells(cells), table, buckets, "overwrite")


def _save_bucketed(cells: DataFrame, table: str, buckets: int, mode: str) -> DataFrame:
    (cells.write.mode(mode).format("parquet")
     .bucketBy(buckets, *CELL_KEY).sortBy(*CELL_KEY).saveAsTable(table))
    return cells.sparkSession.table(table)


def merge_into_bucketed_store(spark: SparkSession, table: str, load: DataFrame) -> DataFrame:
    """Latest view of a bucketed compacted store after one load (cells with
    a version).  The load is reduced to its latest cells and hash
    partitioned to the table's buckets; the table side is read bucket by
    bucket, so the store itself is never shuffled.  Per cell the higher
    (version, value) wins, as in the full latest view."""
    base = spark.table(table)
    buckets = table_buckets(spark, table)
    # Same hash and bucket count as the table: the join then needs no
    # exchange on the table side.
    new = latest_cells(load.repartition(buckets, *CELL_KEY)).select(
        *CELL_KEY, F.col("version").alias("nv"), F.col("value").alias("nval"))
    joined = base.join(new, list(CELL_KEY), "full_outer")
    old = F.struct(F.col("version").alias("v"), F.col("value").alias("x"))
    inc = F.struct(F.col("nv").alias("v"), F.col("nval").alias("x"))
    best = (F.when(F.col("nv").isNull(), old).when(F.col("version").isNull(), inc)
            .otherwise(F.greatest(old, inc)))
    return joined.select(*CELL_KEY, best.alias("b")).select(
        *CELL_KEY, F.col("b.v").alias("version"), F.col("b.x").alias("value"))
