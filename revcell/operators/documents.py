"""Reverse-index documents: one per (key, attribute, value, time)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcell import specs
from revcell.functions.ids import document_id
from revcell.functions.keys import backfill_key, daily_key_valid
from revcell.functions.text import trim_text
from revcell.operators.relational import union_sources, unpivot_attributes
from revcell.specs import Attribute

DOCUMENT_COLUMNS = ("phonenum", "attriname", "attrivalue", "id", "date")

# Key policies of the two index jobs: (valid raw key, published key, and
# whether the published key is computed before the shuffle).  The backfill's
# salted key is computed once, next to the raw key it derives from, and
# carried through the deduplication; the daily key is a plain trim, done
# after it.
KeyPolicy = tuple[Callable, Callable, bool]
DAILY_KEYS: KeyPolicy = (lambda raw: daily_key_valid(trim_text(raw)), lambda raw: trim_text(raw), False)
BACKFILL_KEYS: KeyPolicy = (lambda raw: backfill_key(raw).isNotNull(), lambda raw: backfill_key(raw), True)
PUBLISHED_KEY = "published_key"


def index_facts(
    tables: dict[str, DataFrame],
    attrs: Sequence[Attribute],
    key_policy: KeyPolicy,
    time_col: str = specs.TIME,
    extra_ids: Sequence[str] = (),
    dedupe: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
) -> DataFrame:
    """Distinct (entry, raw key, raw value, time, extra ids...) facts.

    Per attribute-map entry, rows with a non-null key and value are
    deduplicated on their stored (key, value, time): trimming comes later,
    so values equal only after trimming stay separate.  Every table is
    scanned once and unpivoted; one distinct over (entry, ...) across all
    tables gives exactly the per-entry deduplication with a single shuffle.
    Rows failing the key rule are dropped before the shuffle (the rule reads
    only the raw key, so it commutes with the distinct).  Streams pass
    `dedupe=DataFrame.dropDuplicates` to keep the seen facts as state.
    """
    valid, publish, early = key_policy
    frames = []
    by_table: dict[str, list[tuple[int, Attribute]]] = {}
    for i, a in enumerate(attrs):
        by_table.setdefault(a.table, []).append((i, a))
    for table, entries in by_table.items():
        df = tables[table]
        ids = [specs.KEY, time_col, *extra_ids]
        if early:
            df = df.withColumn(PUBLISHED_KEY, publish(F.col(specs.KEY))).where(F.col(PUBLISHED_KEY).isNotNull())
            ids.append(PUBLISHED_KEY)
        else:
            df = df.where(F.col(specs.KEY).isNotNull() & valid(F.col(specs.KEY)))
        # Unpivot under the entry number so labels may repeat across tables.
        long = unpivot_attributes(df, ids, [(f"e{i}", a.column) for i, a in entries], "entry", "value")
        frames.append(long)
    facts = dedupe(union_sources(frames))
    label_of = F.create_map(*[x for i, a in enumerate(attrs) for x in (F.lit(f"e{i}"), F.lit(a.label))])
    return facts.withColumn("attriname", label_of[F.col("entry")]).drop("entry")


def index_documents(
    facts: DataFrame,
    key_policy: KeyPolicy,
    time_col: str = specs.TIME,
    id_mode: str = "attribute",
    extra: Sequence[str] = (),
    date=None,
) -> DataFrame:
    """Shape facts into documents: published key, label, trimmed value,
    id, and date = time (0 when null).  `date` overrides the date
    expression (the backfill converts timestamps to epoch seconds)."""
    _, publish, early = key_policy
    key = F.col(PUBLISHED_KEY) if early else publish(F.col(specs.KEY))
    value = trim_text("value")
    if id_mode == "attribute":
        doc_id = document_id(key, F.col("attriname"))
    elif id_mode == "value":
        doc_id = document_id(key, F.col("attriname"), value)
    else:
        raise ValueError(f"unknown id mode {id_mode!r}")
    return facts.select(
        key.alias("phonenum"),
        F.col("attriname"),
        value.alias("attrivalue"),
        doc_id.alias("id"),
        F.coalesce(F.col(time_col).cast("bigint") if date is None else date, F.lit(0).cast("bigint")).alias("date"),
        *[F.col(c) for c in extra],
    )
