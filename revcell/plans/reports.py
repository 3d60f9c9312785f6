"""Data-quality and monitoring reports over the source tables, the
backfill's key handling and the schema registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcell import specs
from revcell.functions.keys import backfill_key, daily_key_valid, key_class
from revcell.functions.text import code_points, trim_text, utf8_length
from revcell.functions.time import day_start_seconds, epoch_seconds
from revcell.operators.relational import union_sources
from revcell.plans import index, wide
from revcell.sources.registry import field_rows, latest_rows, registry_table
from revcell.sources.tables import scan_table

SOURCE_TABLES = specs.DAILY_TABLES + specs.LEGACY_TABLES


def _text_columns(df: DataFrame) -> list[str]:
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in (specs.KEY, specs.DAY)
    ]


def _tagged_keys(spark: SparkSession, root: str, tables) -> DataFrame:
    return union_sources([
        scan_table(spark, root, t).select(F.lit(t).alias("table"), F.col(specs.KEY)) for t in tables
    ])


def key_quality_report(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Forms in which keys arrive, per table: rows and distinct trimmed keys
    per (key_class, padded)."""
    keys = _tagged_keys(spark, root, tables)
    return key_quality_counts(keys)


def key_quality_counts(keys: DataFrame) -> DataFrame:
    t = trim_text(specs.KEY)
    tagged = keys.select(
        "table",
        key_class(specs.KEY).alias("key_class"),
        F.when(F.col(specs.KEY).isNotNull(), t != F.col(specs.KEY)).alias("padded"),
        t.alias("t"),
    )
    return tagged.groupBy("table", "key_class", "padded").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("t").alias("distinct_keys")
    )


def attribute_fill_rates(spark: SparkSession, root: str, tables=SOURCE_TABLES) -> DataFrame:
    """Per text column of every source table: rows, nulls, blanks, the word
    null, filled values, distinct trimmed values and the longest value."""
    frames = []
    for t in tables:
        df = scan_table(spark, root, t)
        cols = _text_columns(df)
        wide_ = df.select(*[F.col(c) for c in cols])
        long = wide_.unpivot([], cols, "column", "value").select(F.lit(t).alias("table"), "column", "value")
        frames.append(long)
    values = union_sources(frames)
    s = trim_text("value")
    agg = values.groupBy("table", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(s == F.lit(""), 1)).alias("blanks"),
        F.count(F.when(F.lower(s) == F.lit("null"), 1)).alias("null_words"),
        F.count_distinct(s).alias("distinct_values"),
        F.max(code_points("value")).cast("int").alias("max_length"),
    )
    return agg.select(
        "table", "column", "rows", "nulls", "blanks", "null_words",
        (F.col("rows") - F.col("nulls") - F.col("blanks") - F.col("null_words")).alias("filled"),
        "distinct_values", "max_length",
    )


def late_row_report(spark: SparkSession, root: str, tables=specs.DAILY_TABLES) -> DataFrame:
    """Per daily table and day partition: rows with no time, observed before
    the day, at or after its end, or on time, and the largest lag in days."""
    rows = union_sources([
        scan_table(spark, root, t).select(F.lit(t).alias("table"), F.col(specs.DAY), F.col(specs.TIME))
        for t in tables
    ])
    start = day_start_seconds(specs.DAY)
    end = start + F.lit(86400)
    tm = F.col(specs.TIME)
    late = tm < start
    future = tm >= end
    lag_days = F.ceil((start - tm) / F.lit(86400))
    agg = rows.groupBy("table", specs.DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(tm.isNull(), 1)).alias("null_time"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(future, 1)).alias("future"),
        F.max(F.when(late, lag_days)).cast("int").alias("max_lag_days"),
    )
    return agg.select(
        "table", "day", "rows", "null_time", "late", "future",
        (F.col("rows") - F.col("null_time") - F.col("late") - F.col("future")).alias("on_time"),
        "max_lag_days",
    )


CROSS_COLUMNS = wide.ALIGNED_ACCOUNT_COLUMNS + ("updatetime",)


def cross_source_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Aligned account rows present in both legacy account tables (all 13
    columns equal, nulls equal), with their row count in each."""
    rows = wide.aligned_account_rows(spark, root, time_name="updatetime")
    agg = rows.groupBy(*CROSS_COLUMNS).agg(
        F.count(F.when(F.col("source") == F.lit("legacy_usernames"), 1)).alias("n_first"),
        F.count(F.when(F.col("source") == F.lit("legacy_usernames2"), 1)).alias("n_second"),
    )
    return agg.where((F.col("n_first") > 0) & (F.col("n_second") > 0))


def backfill_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical keys reached from two or more distinct raw legacy keys,
    with the raw keys (sorted) and the rows behind them.  Rows are counted
    per raw key first, so a hot key collapses before the shuffle."""
    per_raw = wide.legacy_keys(spark, root).groupBy(specs.KEY).agg(F.count(F.lit(1)).alias("n"))
    mapped = per_raw.select(F.col(specs.KEY).alias("raw"), backfill_key(specs.KEY).alias("canonical_key"), "n")
    agg = mapped.where(F.col("canonical_key").isNotNull()).groupBy("canonical_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_raw"),
        F.array_sort(F.collect_list("raw")).alias("raw_keys"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    return agg.where(F.col("n_raw") >= 2)


def document_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Backfill ids shared by documents with different values, or shorter
    than 32 characters."""
    docs = index.backfill_documents(spark, root)
    agg = docs.groupBy("id").agg(
        F.min("phonenum").alias("phonenum"),
        F.min("attriname").alias("attriname"),
        F.count(F.lit(1)).alias("n_documents"),
        F.count_distinct("attrivalue").alias("n_values"),
    )
    out = agg.withColumn("id_length", F.char_length("id").cast("int"))
    return out.where((F.col("n_values") >= 2) | (F.col("id_length") < 32))


def salt_bucket_balance(spark: SparkSession, root: str) -> DataFrame:
    """Backfill documents per two-digit salt prefix, with distinct keys and
    the share of all documents."""
    docs = index.backfill_documents(spark, root)
    agg = docs.groupBy(F.substring("phonenum", 1, 2).alias("bucket")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct("phonenum").alias("keys")
    )
    # One row per bucket (at most 100), so a window over all of them is small.
    total = F.sum("documents").over(Window.partitionBy())
    return agg.select("bucket", "documents", "keys", (F.col("documents") / total).cast("double").alias("share"))


def top_keys_by_rows(spark: SparkSession, root: str, k: int = 10, tables=SOURCE_TABLES) -> DataFrame:
    """The k heaviest trimmed keys of each table, with their share of the
    table's rows that have a key.  Ranking runs first inside hash buckets of
    keys, keeping k per bucket, so no task ranks a whole table."""
    keys = _tagged_keys(spark, root, tables).where(F.col(specs.KEY).isNotNull())
    counts = keys.groupBy("table", trim_text(specs.KEY).alias("phonenum")).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("phonenum").asc()]
    bucketed = counts.withColumn("bucket", F.pmod(F.xxhash64("phonenum"), F.lit(64)))
    local = bucketed.withColumn("r", F.row_number().over(Window.partitionBy("table", "bucket").orderBy(*order)))
    cands = local.where(F.col("r") <= k).drop("bucket", "r")
    totals = counts.groupBy("table").agg(F.sum("rows").alias("total"))
    ranked = cands.withColumn("rank", F.row_number().over(Window.partitionBy("table").orderBy(*order)).cast("int"))
    top = ranked.where(F.col("rank") <= k).join(totals, "table")
    return top.select("table", "rank", "phonenum", "rows", (F.col("rows") / F.col("total")).cast("double").alias("share"))


def oversized_values(spark: SparkSession, root: str, limit_bytes: int = 1000, tables=SOURCE_TABLES) -> DataFrame:
    """Values longer than `limit_bytes` in UTF-8, per (table, column, value),
    with rows holding them and distinct raw keys.  The length filter runs
    before the shuffle."""
    frames = []
    for t in tables:
        df = scan_table(spark, root, t)
        cols = _text_columns(df)
        long = df.select(F.col(specs.KEY), *[F.col(c) for c in cols]).unpivot([specs.KEY], cols, "column", "value")
        frames.append(long.where(utf8_length("value") > F.lit(limit_bytes)).select(
            F.lit(t).alias("table"), "column", "value", specs.KEY))
    big = union_sources(frames)
    return big.groupBy("table", "column", "value").agg(
        F.first(utf8_length("value")).cast("int").alias("bytes"),
        F.first(code_points("value")).cast("int").alias("chars"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(specs.KEY).alias("keys"),
    ).select("table", "column", "value", "bytes", "chars", "rows", "keys")


def legacy_time_anomalies(spark: SparkSession, root: str, future_after: str = "2024-03-01 00:00:00") -> DataFrame:
    """Legacy update times that become misleading epoch seconds: missing,
    exactly at the epoch, before it, or after `future_after` (UTC)."""
    limit_us = int(dt.datetime.fromisoformat(future_after).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    rows = union_sources([
        scan_table(spark, root, t).select(F.lit(t).alias("table"), F.col(specs.KEY), F.col(specs.LEGACY_TIME))
        for t in specs.LEGACY_TABLES
    ])
    us = F.unix_micros(F.col(specs.LEGACY_TIME).cast("timestamp"))
    kind = (
        F.when(F.col(specs.LEGACY_TIME).isNull(), F.lit("null"))
        .when(us == 0, F.lit("epoch"))
        .when(us < 0, F.lit("before_epoch"))
        .when(us > F.lit(limit_us), F.lit("future"))
    )
    secs = epoch_seconds(specs.LEGACY_TIME)
    tagged = rows.select("table", kind.alias("kind"), specs.KEY, secs.alias("s")).where(F.col("kind").isNotNull())
    return tagged.groupBy("table", "kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(specs.KEY).alias("keys"),
        F.min("s").alias("min_seconds"),
        F.max("s").alias("max_seconds"),
    )


def latest_registry_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every subject's latest schema as an ordered field list."""
    latest = latest_rows(registry_table(spark, root))
    fields = field_rows(latest)
    typ = F.col("type")
    members = F.from_json(typ, "array<string>")
    nullable = F.when(typ.startswith("["), F.array_contains(members, "null")).otherwise(F.lit(False))
    return fields.select(
        "subject", "version", "schema_id", F.col("position").cast("int").alias("position"), "field",
        F.lower(F.trim("field")).alias("column"), "type", F.coalesce(nullable, F.lit(False)).alias("nullable"),
    )


def _json_value(column: str):
    """A JSON text with the keys of every object in one order."""
    return F.to_json(F.parse_json(column))


def registry_schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Fields added, removed or retyped between consecutive registered
    versions of each subject (matched by exact name; order changes alone
    give no row)."""
    reg = registry_table(spark, root).select("subject", "version", "schema_id", "schema_json").distinct()
    versions = reg.select("subject", "version").distinct()
    nxt = versions.withColumn("to_version", F.lead("version").over(Window.partitionBy("subject").orderBy("version")))
    pairs = nxt.where(F.col("to_version").isNotNull()).withColumnRenamed("version", "from_version")
    fields = field_rows(reg).select("subject", "version", "field", "type")
    old = pairs.join(fields.withColumnRenamed("version", "from_version").withColumnRenamed("type", "old_type"),
                     ["subject", "from_version"])
    new = pairs.join(fields.withColumnRenamed("version", "to_version").withColumnRenamed("type", "new_type"),
                     ["subject", "to_version"])
    both = old.join(new, ["subject", "from_version", "to_version", "field"], "full_outer")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(_json_value("old_type") != _json_value("new_type"), F.lit("retyped"))
    )
    out = both.select(
        "subject", F.col("from_version").cast("int"), F.col("to_version").cast("int"), "field",
        change.alias("change"), "old_type", "new_type",
    )
    return out.where(F.col("change").isNotNull())


def schema_table_mismatch(spark: SparkSession, root: str, tables=specs.DAILY_TABLES) -> DataFrame:
    """Per daily table against its latest schema: fields with no column,
    columns no field reads (day aside), and fields that match only after
    trimming or lower-casing."""
    cols = spark.createDataFrame(
        [(t, c) for t in tables for c in scan_table(spark, root, t).columns if c != specs.DAY],
        "subject string, col string",
    )
    fields = field_rows(latest_rows(registry_table(spark, root))).where(F.col("subject").isin(list(tables)))
    fields = fields.select("subject", "version", "field", F.lower(F.trim("field")).alias("key"))
    matched = fields.join(cols, (fields.subject == cols.subject) & (fields.key == cols.col), "left").select(
        fields.subject, "version", "field", cols.col.alias("col")
    )
    missing = matched.where(F.col("col").isNull()).select(
        "subject", "version", F.col("field").alias("name"), F.lit("missing_column").alias("issue"))
    respelled = matched.where(F.col("col").isNotNull() & (F.col("col") != F.col("field"))).select(
        "subject", "version", F.col("field").alias("name"), F.lit("respelled").alias("issue"))
    versions = fields.select("subject", "version").distinct()
    unmapped = (
        cols.join(fields, (fields.subject == cols.subject) & (fields.key == cols.col), "left_anti")
        .join(versions, "subject")
        .select("subject", "version", F.col("col").alias("name"), F.lit("unmapped_column").alias("issue"))
    )
    return missing.unionByName(respelled).unionByName(unmapped).select(
        "subject", F.col("version").cast("int"), "name", "issue")


def quarantine_rows(spark: SparkSession, root: str, tables=specs.DAILY_TABLES) -> DataFrame:
    """Daily rows the daily jobs reject, with the reason ('null_key' or
    'not_numeric'), every repeat kept."""
    rows = union_sources([
        scan_table(spark, root, t).select(F.lit(t).alias("table"), specs.DAY, specs.KEY, specs.TIME)
        for t in tables
    ])
    reason = (
        F.when(F.col(specs.KEY).isNull(), F.lit("null_key"))
        .when(~daily_key_valid(trim_text(specs.KEY)), F.lit("not_numeric"))
    )
    return rows.select("table", "day", "phonenum", reason.alias("reason"), "time").where(F.col("reason").isNotNull())


def accepted_daily_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of a daily table the daily jobs accept, unchanged."""
    df = scan_table(spark, root, table)
    return df.where(F.col(specs.KEY).isNotNull() & daily_key_valid(trim_text(specs.KEY)))


def quarantine_bad_daily_keys(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Write every rejected daily row to a quarantine table (partitioned by
    table) and return the written rows.  Accepted rows pass on unchanged, to
    `<dest>-accepted/<table>.parquet`, which the daily jobs can read."""
    from revcell.sources.storage import new_job_dir

    dest = dest or new_job_dir(spark, "quarantine")
    for table in specs.DAILY_TABLES:
        accepted_daily_rows(spark, root, table).write.mode("overwrite").parquet(f"{dest}-accepted/{table}.parquet")
    rows = quarantine_rows(spark, root)
    rows.write.mode("overwrite").partitionBy("table").parquet(dest)
    back = spark.read.schema("phonenum string, day string, reason string, time bigint, table string").parquet(dest)
    return back.select("table", "day", "phonenum", "reason", "time")


def dedupe_day_rows(spark: SparkSession, root: str, table: str = "s_vid", dest: str | None = None) -> DataFrame:
    """Write a copy of a daily table without exact repeats, partitioned by
    day, and return it.  Values are compared as stored."""
    from revcell.sources.storage import new_job_dir

    dest = dest or new_job_dir(spark, f"dedup-{table}")
    df = scan_table(spark, root, table)
    df.distinct().hint("rebalance", specs.DAY).write.mode("overwrite").partitionBy(specs.DAY).parquet(dest)
    return spark.read.schema(df.schema).parquet(dest).select(*df.columns)


def reconcile_index_and_cells(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Keys of one day that reached only the index or only the wide-column
    store.  Both key sets are tagged and combined in one aggregate."""
    day = index.resolve_day(spark, root, day, specs.DAILY_TABLES)
    idx = index.daily_documents(spark, root, day).select(F.col("phonenum"), F.lit(1).alias("bit"))
    cells = wide.daily_cell_set(spark, root, day).select(F.col("row_key").alias("phonenum"), F.lit(2).alias("bit"))
    mask = idx.unionByName(cells).groupBy("phonenum").agg(F.bit_or("bit").alias("m"))
    return mask.where(F.col("m") != 3).select(
        "phonenum", F.when(F.col("m") == 1, F.lit("index")).otherwise(F.lit("wide")).alias("only_in"))


def index_volume_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Per day and label: documents, distinct keys, values and ids."""
    docs = index.all_day_documents(spark, root)
    return docs.groupBy("day", "attriname").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("phonenum").alias("keys"),
        F.count_distinct("attrivalue").alias("values"),
        F.count_distinct("id").alias("ids"),
    )


DRIFT_QUALIFIERS = ("name", "bankcard", "platenum", "idcard")


def legacy_daily_profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Legacy profile values against the daily profile for the same salted
    key and field: both value sets (sorted) and whether they are the same,
    overlap or differ."""
    legacy = wide.profile_cells(spark, root).where(F.col("qualifier").isin(list(DRIFT_QUALIFIERS)))
    legacy = legacy.select("row_key", "qualifier", trim_text("value").alias("value")).where(F.col("value") != "")
    prof = scan_table(spark, root, "s_profile")
    t = trim_text(specs.KEY)
    key = (
        F.when(t.rlike(r"\A861[0-9]{10}\z"), F.concat(F.substring(t, -4, 4), F.lit("_"), t))
        .when(t.rlike(r"\A[0-9]{4}_[0-9]{13}\z"), t)
    )
    daily = prof.select(key.alias("row_key"), *[F.col(c) for c in DRIFT_QUALIFIERS]).where(F.col("row_key").isNotNull())
    daily = daily.unpivot(["row_key"], list(DRIFT_QUALIFIERS), "qualifier", "raw").select(
        "row_key", "qualifier", trim_text("raw").alias("value")
    ).where(F.col("value").isNotNull() & (F.col("value") != ""))
    lsets = legacy.distinct().groupBy("row_key", "qualifier").agg(F.array_sort(F.collect_list("value")).alias("legacy_values"))
    dsets = daily.distinct().groupBy("row_key", "qualifier").agg(F.array_sort(F.collect_list("value")).alias("daily_values"))
    both = lsets.join(dsets, ["row_key", "qualifier"])
    common = F.size(F.array_intersect("legacy_values", "daily_values"))
    status = (
        F.when((common == F.size("legacy_values")) & (common == F.size("daily_values")), F.lit("same"))
        .when(common > 0, F.lit("overlap"))
        .otherwise(F.lit("different"))
    )
    return both.select("row_key", "qualifier", "legacy_values", "daily_values", status.alias("status"))


def coercion_error_report(spark: SparkSession, root: str, tables=specs.DAILY_TABLES) -> DataFrame:
    """Stored values of each daily table that a registered schema version
    cannot convert, over all days: one row per (subject, version, field,
    raw value) with the rows holding it.  Fields with no column give one row
    with a null value and 0 rows.

    Each table is scanned once: every (version, field) check of the table is
    evaluated on the same row, failing values are emitted by one generator,
    and a single aggregate counts them."""
    from revcell.operators.coerce import conversion_fails
    from revcell.sources.registry import registry_schemas

    schemas = [s for s in registry_schemas(spark, root, tables)]
    failures, absent = [], []
    for t in tables:
        df = scan_table(spark, root, t)
        cols = set(df.columns)
        checks = []
        for s in sorted((s for s in schemas if s.subject == t), key=lambda s: s.version):
            for f in s.fields[1:]:
                if f.column not in cols:
                    absent.append((t, s.version, f.name))
                    continue
                fails = conversion_fails(f.column, f.type)
                checks.append(F.when(fails, F.struct(
                    F.lit(s.version).alias("version"), F.lit(f.name).alias("field"),
                    F.col(f.column).cast("string").alias("raw_value"))))
        if not checks:
            continue
        hits = df.select(F.explode(F.array(*checks)).alias("h")).where(F.col("h").isNotNull())
        failures.append(hits.select(F.lit(t).alias("subject"), "h.version", "h.field", "h.raw_value"))
    schema = "subject string, version int, field string, raw_value string, rows bigint"
    out = spark.createDataFrame([(t, v, f, None, 0) for t, v, f in absent], schema)
    if failures:
        counted = union_sources(failures).groupBy("subject", "version", "field", "raw_value").agg(
            F.count(F.lit(1)).alias("rows"))
        out = counted.select("subject", F.col("version").cast("int"), "field", "raw_value", "rows").unionByName(out)
    return out


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def value_case_variants(spark: SparkSession, root: str) -> DataFrame:
    """Index values of one label that differ only in ASCII letter case
    (for example e-mail addresses typed differently), over all days: per
    (label, case-folded value) with two or more spellings, the spellings,
    documents and distinct numbers.  Such values split one fact into
    several documents and ids."""
    docs = index.all_day_documents(spark, root).where(F.col("attrivalue") != "")
    folded = F.translate("attrivalue", _UPPER, _UPPER.lower())
    agg = docs.groupBy("attriname", folded.alias("folded_value")).agg(
        F.count_distinct("attrivalue").alias("variants"),
        F.count(F.lit(1)).alias("documents"),
        F.count_distinct("phonenum").alias("keys"),
    )
    return agg.where(F.col("variants") >= 2)


def cell_version_depth(spark: SparkSession, root: str) -> DataFrame:
    """How many versions the store keeps per cell, per family: cells by
    number of stored versions, to plan compaction."""
    per_cell = scan_table(spark, root, "cell_store").groupBy("row_key", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("versions"))
    return per_cell.groupBy("family", "versions").agg(F.count(F.lit(1)).alias("cells"))
