"""Reverse-index jobs: one document per (key, attribute, value, time).

A document is (phonenum, attriname, attrivalue, id, date).  Daily runs read
one day partition of the hardware, profile and account tables; the backfill
reads the three legacy tables whole and salts keys to the canonical
18-character form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.ids import document_id
from revcell.functions.keys import salted_form
from revcell.functions.time import epoch_seconds
from revcell.operators.documents import BACKFILL_KEYS, DAILY_KEYS, DOCUMENT_COLUMNS, index_documents, index_facts
from revcell.sinks.index_table import DocumentTable
from revcell.sources.storage import new_job_dir
from revcell.sources.tables import calendar_days, day_range, latest_day, scan_day, scan_days, scan_table


def _daily_tables(spark: SparkSession, root: str, attrs, day_filter) -> dict[str, DataFrame]:
    return {t: day_filter(scan_table(spark, root, t)) for t in {a.table for a in attrs}}


def resolve_day(spark: SparkSession, root: str, day: str | None, tables=specs.INDEX_TABLES) -> str:
    """The day to run: the given one, else the newest day present."""
    if day is not None:
        return str(day)
    d = latest_day(spark, root, tables)
    if d is None:
        raise ValueError("no day partitions present")
    return d


def daily_documents(spark: SparkSession, root: str, day: str, attrs=specs.DAILY_ATTRIBUTES, id_mode="attribute") -> DataFrame:
    tables = _daily_tables(spark, root, attrs, lambda df: scan_day(df, day))
    facts = index_facts(tables, attrs, DAILY_KEYS)
    return index_documents(facts, DAILY_KEYS, id_mode=id_mode)


def to_index_sink(spark: SparkSession, documents: DataFrame, sink: DocumentTable | None, load: str) -> DataFrame:
    """Write documents as one load of the index sink (default: a document
    table in a new folder under the shared folder) and return the written
    documents."""
    sink = sink or DocumentTable(spark, new_job_dir(spark, "index"))
    sink.write(documents, load, count=False)
    return sink.read(load)


def daily_reverse_index(spark: SparkSession, root: str, day: str | None = None,
                        sink: DocumentTable | None = None) -> DataFrame:
    """One day's index documents from s_hardware, s_profile and s_vid (11
    attributes), written to the index sink.  Per attribute, rows of the day
    with a non-null key and value are deduplicated as stored; keys and
    values are then trimmed, keys that are not numeric (ignoring '_') are
    dropped, date is the observation time or 0, and the id hashes key and
    label.  `day` defaults to the newest day present.  Returns the written
    documents."""
    day = resolve_day(spark, root, day)
    return to_index_sink(spark, daily_documents(spark, root, day), sink, str(day))


def daily_reverse_index_value_ids(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The daily documents with ids that hash the trimmed value instead of
    the label: two documents share an id exactly when they share key,
    attribute and value."""
    return daily_documents(spark, root, resolve_day(spark, root, day), id_mode="value")


def range_documents(spark: SparkSession, root: str, first: str, last: str, attrs=specs.DAILY_ATTRIBUTES) -> DataFrame:
    """Daily documents of every day first..last with a `day` column;
    deduplication stays per day and per attribute."""
    tables = _daily_tables(spark, root, attrs, lambda df: scan_days(df, first, last))
    facts = index_facts(tables, attrs, DAILY_KEYS, extra_ids=[specs.DAY])
    return index_documents(facts, DAILY_KEYS, extra=[specs.DAY])


def all_day_documents(spark: SparkSession, root: str) -> DataFrame:
    """Daily documents of every day partition present, with `day`."""
    tables = {t: scan_table(spark, root, t) for t in specs.INDEX_TABLES}
    facts = index_facts(tables, specs.DAILY_ATTRIBUTES, DAILY_KEYS, extra_ids=[specs.DAY])
    return index_documents(facts, DAILY_KEYS, extra=[specs.DAY])


def range_reverse_index(spark: SparkSession, root: str, first: str | None = None, last: str | None = None,
                        sink: DocumentTable | None = None) -> DataFrame:
    """Catch-up rebuild of the daily index for days first..last inclusive
    (default: every day present), one pass over the tables, written to the
    index sink.  Late rows stay with the day partition they sit in."""
    if first is None or last is None:
        lo, hi = day_range(spark, root, specs.INDEX_TABLES)
        first = lo if first is None else first
        last = hi if last is None else last
    docs = range_documents(spark, root, str(first), str(last))
    sink = sink or DocumentTable(spark, new_job_dir(spark, "index"))
    # The same loads as of daily runs, so no day is stored twice.
    return sink.write_days(docs, calendar_days(first, last) if first else []).select(docs.columns)


def backfill_reverse_index(spark: SparkSession, root: str, sink: DocumentTable | None = None) -> DataFrame:
    """The backfill documents (see `backfill_documents`) written to the
    index sink; returns the written documents."""
    return to_index_sink(spark, backfill_documents(spark, root), sink, "backfill")


def backfill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Index documents for all history from legacy_profile, legacy_usernames
    and legacy_usernames2 (16 attribute entries).  Per entry, rows are
    deduplicated as stored; keys are trimmed, must be digits apart from
    '-', and are salted to "<last four>_<13 digits>" (18 characters, other
    lengths dropped); date is the update time in whole epoch seconds, 0
    when missing."""
    tables = {t: scan_table(spark, root, t) for t in specs.LEGACY_TABLES}
    facts = index_facts(tables, specs.BACKFILL_ATTRIBUTES, BACKFILL_KEYS, time_col=specs.LEGACY_TIME)
    return index_documents(facts, BACKFILL_KEYS, date=epoch_seconds(specs.LEGACY_TIME))


#: Times above this are milliseconds.
LARGEST_SECONDS = 100_000_000_000


def full_reverse_index(spark: SparkSession, root: str, sink: DocumentTable | None = None) -> DataFrame:
    """The complete index: the facts of legacy history and of every day, each
    once, written to the index sink; returns the written documents.

    Plain daily keys are salted, so a number has one key whatever its source.  A
    fact's date is its latest observation in seconds, 0 if it never had one, and
    its id hashes the value, so no fact overwrites another.  The one shuffle
    aggregates facts by key, label and value."""
    # Repeats don't change a fact, so nothing is deduplicated before the aggregate.
    every = lambda rows: rows
    legacy = index_documents(
        index_facts({t: scan_table(spark, root, t) for t in specs.LEGACY_TABLES}, specs.BACKFILL_ATTRIBUTES,
                    BACKFILL_KEYS, time_col=specs.LEGACY_TIME, dedupe=every),
        BACKFILL_KEYS, date=epoch_seconds(specs.LEGACY_TIME))
    daily = index_documents(
        index_facts({t: scan_table(spark, root, t) for t in specs.INDEX_TABLES}, specs.DAILY_ATTRIBUTES, DAILY_KEYS, dedupe=every),
        DAILY_KEYS)
    plain = (F.char_length("phonenum") == specs.RAW_KEY_LENGTH) & F.col("phonenum").startswith(specs.KEY_PREFIX)
    daily = daily.withColumn("phonenum", F.when(plain, salted_form("phonenum")).otherwise(F.col("phonenum")))
    seconds = F.when(F.col("date") > LARGEST_SECONDS, F.floor(F.col("date") / 1000)).otherwise(F.col("date"))
    facts = legacy.unionByName(daily).groupBy("phonenum", "attriname", "attrivalue").agg(
        F.coalesce(F.max(F.when(F.col("date") != 0, seconds)), F.lit(0)).cast("bigint").alias("date"))
    documents = facts.withColumn("id", document_id("phonenum", "attriname", "attrivalue"))
    return to_index_sink(spark, documents.select(*DOCUMENT_COLUMNS), sink, "full")
