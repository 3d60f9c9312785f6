"""Wide-column jobs: per-entity cells, one family per subject.

Daily loads read one day of each daily table through its latest registered
schema, validate keys and canonicalise values by the schema's types.  The
backfill loads the legacy profile and account tables under salted
18-character keys, renaming legacy columns to today's names.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.keys import backfill_key, backfill_key_outcome, daily_key_valid
from revcell.functions.text import trim_text
from revcell.functions.time import epoch_seconds
from revcell.operators.cells import distinct_cells, side_by_side, to_cells
from revcell.operators.coerce import coerce_column
from revcell.operators.relational import project_by_fields, union_sources
from revcell.plans.index import resolve_day
from revcell.sinks.cell_table import CellStore
from revcell.sinks.loads import LoadTable
from revcell.sources.registry import RecordSchema, latest_schemas, schemas_of
from revcell.sources.storage import Workspace, ensure_checkpoint_dir, new_job_dir
from revcell.sources.tables import scan_day, scan_days, scan_table


def _valid_texts(rows: DataFrame, schema: RecordSchema, extra=()) -> DataFrame:
    """The schema's fields as trimmed text, of rows whose trimmed key is
    numeric (ignoring '_')."""
    key = trim_text(F.col(f"`{schema.key.name}`"))
    return rows.where(daily_key_valid(key)).select(
        *[trim_text(F.col(f"`{f.name}`").cast("string")).alias(f.name) for f in schema.fields], *extra)


def schema_cells(rows: DataFrame, schema: RecordSchema, family: str, extra=(), form=to_cells) -> DataFrame:
    """Cells of rows already projected to the schema's fields: the key cell
    (field 0 = trimmed key) and one cell per non-null coerced value.  Rows
    whose trimmed key is not numeric (ignoring '_') give no cells.  With
    `form=side_by_side` the rows are not taken apart yet."""
    key = F.col(f"`{schema.key.name}`")
    values = [(schema.key.name, key)] + [
        (f.name, coerce_column(f.name, f.type, f.name, trimmed=True)) for f in schema.fields[1:]
    ]
    return form(_valid_texts(rows, schema, extra), key, family, values, extra=extra)


def checked_cells(rows: DataFrame, schema: RecordSchema, family: str) -> DataFrame:
    """As `schema_cells`, but values that do not convert come as cells of their
    own, with `rejected` true and the text as it arrived, instead of failing
    the job."""
    key = F.col(f"`{schema.key.name}`")
    # The first character tells stored from rejected values, so one unpivot serves both.
    values = [(f"+{schema.key.name}", key)]
    for f in schema.fields[1:]:
        checked = coerce_column(f.name, f.type, f.name, trimmed=True, on_error="divert")
        values += [(f"+{f.name}", checked["value"]), (f"-{f.name}", checked["rejected"])]
    cells = to_cells(_valid_texts(rows, schema), key, family, values)
    return cells.select("row_key", "family", F.substring("qualifier", 2, 2**31 - 1).alias("qualifier"), "value",
                        F.col("qualifier").startswith("-").alias("rejected"))


def day_schema_rows(spark: SparkSession, root: str, table: str, schema: RecordSchema, day: str) -> DataFrame:
    df = scan_day(scan_table(spark, root, table), day).where(F.col(specs.KEY).isNotNull())
    return project_by_fields(df, schema.names())


def daily_cells(spark: SparkSession, root: str, day: str, schemas: dict[str, RecordSchema], tables=specs.DAILY_TABLES) -> DataFrame:
    """Cells of one day of the daily tables (not yet deduplicated)."""
    frames = []
    for t in tables:
        if t not in schemas:
            raise ValueError(f"no registered schema for {t}")
        frames.append(schema_cells(day_schema_rows(spark, root, t, schemas[t], day), schemas[t], t))
    return union_sources(frames)


def daily_cells_by_day(spark: SparkSession, root: str, first: str, last: str, tables=specs.DAILY_TABLES) -> DataFrame:
    """Distinct cells of every day first..last with their `day`, laid out by
    family and day."""
    schemas = latest_schemas(spark, root, tables)
    frames = []
    for t in tables:
        s = schemas[t]
        df = scan_days(scan_table(spark, root, t), first, last).where(F.col(specs.KEY).isNotNull())
        rows = df.select(*[F.col(f.column).alias(f.name) for f in s.fields], F.col(specs.DAY).alias("__day"))
        frames.append(schema_cells(rows, s, t, extra=["__day"], form=side_by_side))
    return distinct_cells(union_sources(frames), ["__day"]).withColumnRenamed("__day", specs.DAY)


def day_load_version(day: str) -> int:
    """Default version of the load of one day: epoch milliseconds of the
    end of that day (00:00 UTC of the next day)."""
    d = dt.datetime.strptime(str(day), "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    return int((d + dt.timedelta(days=1)).timestamp() * 1000)


def newest_version(spark: SparkSession, root: str) -> int:
    """Highest version in the stored cells (one aggregate value)."""
    return scan_table(spark, root, "cell_store").agg(F.max("version")).first()[0] or 0


def version_above_stored(spark: SparkSession, root: str) -> int:
    """Version of a load with no day of its own: it outranks the stored cells
    but no later daily load, and a rerun gets it again."""
    return newest_version(spark, root) + 1


def to_cell_store(spark: SparkSession, cells: DataFrame, store: CellStore | None, version: int,
                  family: str | None = None) -> DataFrame:
    """Write distinct cells as one load of the cell store (default: a new
    load folder under the shared folder) and return the written cells."""
    store = store or CellStore(spark, new_job_dir(spark, "cell-loads"))
    return store.write_load(cells, version, family=family).select("row_key", "family", "qualifier", "value")


def daily_wide_column(spark: SparkSession, root: str, day: str | None = None, store: CellStore | None = None,
                      version: int | None = None) -> DataFrame:
    """One day of the four daily tables written to the cell store as one
    load (default version: end of the day); returns the written cells.  See
    `daily_cell_set` for the cells."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    version = day_load_version(day) if version is None else int(version)
    return to_cell_store(spark, daily_cell_set(spark, root, day), store, version)


def daily_cell_set(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """One day of s_vid, s_hardware, s_profile and s_passwd as distinct
    cells, family = table name.  Each table is read through its latest
    registered schema (fields matched to columns by trimmed lower-case
    name, key = field 0); rows with a null or non-numeric key are skipped;
    values are validated and canonicalised by type, and a value that
    cannot be converted fails the job.  Row-level deduplication is implied
    by the final distinct over cells, so the plan has one shuffle."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    schemas = latest_schemas(spark, root, specs.DAILY_TABLES)
    return daily_cells(spark, root, day, schemas).distinct()


def load_day_with_rejects(spark: SparkSession, root: str, day: str | None = None,
                          versions: Mapping[str, int] | None = None, store: CellStore | None = None,
                          rejects: LoadTable | None = None, version: int | None = None) -> DataFrame:
    """One day of the daily tables written to the cell store although some
    values do not fit the schema: those go to a table of rejects, one load a
    day, and cost none of the row's other cells.

    `versions` names the schema version of each table (default: its lowest);
    fields that the table lacks give nothing.  Values are checked in one
    pass.  Returns the stored cells (`rejected` false) and the rejected
    values (true), each once."""
    day = resolve_day(spark, root, day, specs.DAILY_TABLES)
    frames = []
    for table, schema in schemas_of(spark, root, specs.DAILY_TABLES, versions).items():
        columns = scan_table(spark, root, table).columns
        present = replace(schema, fields=tuple(f for f in schema.fields if f.column in columns))
        if schema.key in present.fields:
            frames.append(checked_cells(day_schema_rows(spark, root, table, present, day), present, table))
    checked = Workspace(spark, "checked-cells").save(union_sources(frames).distinct())
    version = day_load_version(day) if version is None else int(version)
    stored = to_cell_store(spark, checked.where("not rejected"), store, version)
    rejects = rejects or LoadTable(spark, new_job_dir(spark, "rejected-values"))
    rejects.replace(checked.where("rejected").drop("rejected").withColumn("load", F.lit(day)), day.__eq__)
    return stored.withColumn("rejected", F.lit(False)).unionByName(
        rejects.read(day.__eq__).drop("load").withColumn("rejected", F.lit(True)))


def project_by_registry_schema(spark: SparkSession, root: str, day: str | None = None, subject: str = "s_profile") -> DataFrame:
    """One day of a daily table through its latest schema: the schema's
    fields in its order and spelling, values unchanged, exact duplicate
    rows removed."""
    day = resolve_day(spark, root, day, [subject])
    schema = latest_schemas(spark, root, [subject])[subject]
    return day_schema_rows(spark, root, subject, schema, day).distinct()


def coerce_day_by_schema(spark: SparkSession, root: str, day: str | None = None, subject: str = "s_profile") -> DataFrame:
    """One day of a daily table typed by its latest schema: distinct
    projected rows with valid keys, key trimmed, every other field converted
    to its type (strings trimmed; '' and 'null' become null for numbers).
    A value that does not convert fails the job."""
    day = resolve_day(spark, root, day, [subject])
    schema = latest_schemas(spark, root, [subject])[subject]
    rows = day_schema_rows(spark, root, subject, schema, day).distinct()
    key = trim_text(F.col(f"`{schema.key.name}`"))
    return rows.where(daily_key_valid(key)).select(
        key.alias(schema.key.name),
        *[coerce_column(f.name, f.type, f.name, typed=True).alias(f.name) for f in schema.fields[1:]],
    )


def day_table_to_cells(spark: SparkSession, root: str, day: str | None = None, table: str = "s_hardware") -> DataFrame:
    """One day of a daily table as text cells without schema coercion: one
    cell per non-null column (day excluded), the key cell holding the
    trimmed key, other values as stored; distinct cells."""
    day = resolve_day(spark, root, day, [table])
    df = scan_day(scan_table(spark, root, table), day)
    key = trim_text(F.col(specs.KEY))
    df = df.where(F.col(specs.KEY).isNotNull() & daily_key_valid(key))
    values = [(c, key if c == specs.KEY else F.col(c)) for c in df.columns if c != specs.DAY]
    return to_cells(df, key, table, values).distinct()


# --- backfill ------------------------------------------------------------

def _legacy_cells(df: DataFrame, columns, family: str, form=to_cells) -> DataFrame:
    key = backfill_key(F.col(specs.KEY))
    values = [(specs.KEY, key)] + [(q, F.col(c)) for c, q in columns] + [
        (specs.TIME, epoch_seconds(specs.LEGACY_TIME))
    ]
    rows = df.where(F.col(specs.KEY).isNotNull() & key.isNotNull())
    return form(rows, key, family, values)


def backfill_profile_cells(spark: SparkSession, root: str, store: CellStore | None = None,
                           version: int | None = None) -> DataFrame:
    """The legacy profile cells (see `profile_cells`) written to the cell
    store as one load (default version: one above the stored cells); returns the written cells."""
    version = version_above_stored(spark, root) if version is None else version
    return to_cell_store(spark, profile_cells(spark, root), store, version, specs.PROFILE_FAMILY)


def backfill_account_cells(spark: SparkSession, root: str, store: CellStore | None = None,
                           version: int | None = None) -> DataFrame:
    """The legacy account cells (see `account_cells`) written to the cell
    store as one load (default version: one above the stored cells); returns the written cells."""
    version = version_above_stored(spark, root) if version is None else version
    return to_cell_store(spark, account_cells(spark, root), store, version, specs.ACCOUNT_FAMILY)


def profile_cells(spark: SparkSession, root: str) -> DataFrame:
    """All legacy profile history as distinct cells of family s_profile
    under canonical salted keys; legacy names become today's (capital ->
    asset, carnum -> platenum, id -> idcard); values are stored untrimmed;
    time is the update time in whole epoch seconds."""
    return _profile_history(spark, root).distinct()


def account_cells(spark: SparkSession, root: str) -> DataFrame:
    """Both legacy account tables, aligned to today's column names, as
    distinct cells of family s_vid under canonical salted keys."""
    return _account_history(spark, root).distinct()


def legacy_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cells of `profile_cells` and `account_cells`, laid out by family."""
    return distinct_cells(union_sources([_profile_history(spark, root, side_by_side),
                                         _account_history(spark, root, side_by_side)]))


def _profile_history(spark: SparkSession, root: str, form=to_cells) -> DataFrame:
    df = scan_table(spark, root, "legacy_profile")
    return _legacy_cells(df, specs.PROFILE_CELL_COLUMNS, specs.PROFILE_FAMILY, form)


def _account_history(spark: SparkSession, root: str, form=to_cells) -> DataFrame:
    return union_sources([
        _legacy_cells(scan_table(spark, root, t), [(c, c if c == q else q) for c, q in cols], specs.ACCOUNT_FAMILY, form)
        for t, cols in specs.ACCOUNT_COLUMNS.items()
    ])



ALIGNED_ACCOUNT_COLUMNS = (
    "phonenum", "qq", "wx", "weibo", "email", "jd", "alipay", "taobao",
    "website", "webaccount", "appname", "appaccount",
)


def aligned_account_rows(spark: SparkSession, root: str, time_name: str = "time") -> DataFrame:
    frames = []
    for t, cols in specs.ACCOUNT_COLUMNS.items():
        df = scan_table(spark, root, t)
        frames.append(df.select(
            F.lit(t).alias("source"), F.col(specs.KEY),
            *[F.col(c).alias(q) for c, q in cols],
            F.col(specs.LEGACY_TIME).alias(time_name),
        ))
    return union_sources(frames)


def aligned_legacy_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Both legacy account tables under today's names as one table with a
    `source` column, rows with a null key dropped and duplicates removed
    within each source only (the source is part of the row)."""
    rows = aligned_account_rows(spark, root).where(F.col(specs.KEY).isNotNull())
    return rows.distinct().select("source", *ALIGNED_ACCOUNT_COLUMNS, "time")


def legacy_keys(spark: SparkSession, root: str) -> DataFrame:
    frames = [scan_table(spark, root, t).select(F.col(specs.KEY)) for t in specs.LEGACY_TABLES]
    return union_sources(frames).where(F.col(specs.KEY).isNotNull())


def backfill_key_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw legacy key with its canonical salted form, or the
    reason the backfill rejects it ('not_numeric', 'bad_length')."""
    raw = legacy_keys(spark, root).distinct()
    return raw.select(
        F.col(specs.KEY).alias("raw_key"),
        backfill_key(specs.KEY).alias("canonical_key"),
        backfill_key_outcome(specs.KEY).alias("outcome"),
    )


def assign_cell_batches(spark: SparkSession, root: str, day: str | None = None, batch_size: int = 10000) -> DataFrame:
    """Write batches of one day's wide-column records: a record is one
    (family, row_key) with all its cells, and a batch holds at most
    `batch_size` records.  Records are hashed into about
    records / batch_size buckets, then numbered within a bucket in
    (family, row_key) order, so the assignment is the same on every run
    and no task sorts more than a bucket."""
    cells = daily_cell_set(spark, root, day)
    records = cells.groupBy("family", "row_key").agg(F.count(F.lit(1)).alias("cells"))
    return batch_records(records, batch_size)


def batch_records(records: DataFrame, batch_size: int, order=("family", "row_key")) -> DataFrame:
    """Reproducible batch ids for records with a unique `order`.  The
    records are checkpointed once, so sizing the buckets and numbering the
    records read the same materialised rows instead of recomputing them."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ensure_checkpoint_dir(records.sparkSession)
    records = records.checkpoint()
    n = records.count()
    buckets = max(1, math.ceil(n / batch_size))
    from pyspark.sql import Window

    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets))
    w = Window.partitionBy("bucket").orderBy(*order)
    ranked = records.withColumn("bucket", bucket).withColumn("rn", F.row_number().over(w) - 1)
    # (bucket, chunk) -> bucket + buckets * chunk is one-to-one.
    chunk = F.floor(F.col("rn") / F.lit(batch_size)).cast("bigint")
    batch = F.col("bucket").cast("bigint") + F.lit(buckets).cast("bigint") * chunk
    return ranked.select(*records.columns, batch.alias("batch"))
