"""Wide-column cells and the store's latest view.

A cell is (row_key, family, qualifier, value), text throughout; stored
cells add a `version` (epoch milliseconds of the load).  The latest view
keeps, per (row_key, family, qualifier), the highest version and its value,
ties going to the greatest value in UTF-8 byte order (Spark's string
order), so the result does not depend on input order and replays change
nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")
STORE_COLUMNS = ("row_key", "family", "qualifier", "version", "value")
CELL_KEY = ("row_key", "family", "qualifier")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def to_cells(df: DataFrame, key: Column, family, values: Sequence[tuple[str, Column]],
             extra: Sequence[str] = ()) -> DataFrame:
    """One text cell per non-null value: `values` pairs a qualifier with a
    Column of the input.  Rows with a null key give no cells.  `family` is
    a literal name or a Column; `extra` columns are carried along.

    The values are unpivoted under their qualifier names, so the qualifier
    column comes straight out of the unpivot (an Expand in the plan)."""
    fam = F.lit(family) if isinstance(family, str) else family
    ids = ["row_key", "family", *extra]
    quals = [q for q, _ in values]
    direct = len(set(quals)) == len(quals) and not set(quals) & set(ids)
    names = quals if direct else [f"c{i}" for i in range(len(values))]
    wide = df.select(
        key.alias("row_key"),
        fam.alias("family"),
        *[F.col(c) for c in extra],
        *[v.cast("string").alias(n) for n, (_, v) in zip(names, values)],
    )
    long = wide.unpivot(ids, [F.col(_quote(n)) for n in names], "qualifier" if direct else "slot", "value")
    kept = long.where(F.col("value").isNotNull() & F.col("row_key").isNotNull())
    if direct:
        return kept if not extra else kept.select("row_key", "family", "qualifier", "value", *extra)
    qualifier = F.create_map(*[x for i, q in enumerate(quals) for x in (F.lit(f"c{i}"), F.lit(q))])
    return kept.select("row_key", "family", qualifier[F.col("slot")].alias("qualifier"), "value", *extra)


def side_by_side(df: DataFrame, key: Column, family: str, values: Sequence[tuple[str, Column]],
                 extra: Sequence[str] = ()) -> DataFrame:
    """The rows that `to_cells` would take apart, each with all its qualifiers
    and texts in two arrays.  `distinct_cells` makes cells of them."""
    return df.select(
        key.alias("row_key"), F.lit(family).alias("family"), *[F.col(c) for c in extra],
        F.array(*[F.lit(q) for q, _ in values]).alias("qualifier"),
        F.array(*[v.cast("string") for _, v in values]).alias("value"),
    ).where(F.col("row_key").isNotNull())


def distinct_cells(rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The distinct cells of rows `side_by_side`, with their `extra` columns.

    Rows are several times smaller than their cells, so they are shuffled
    before they are taken apart, once: by family, `extra` columns and a hash of
    the row key.  Equal cells meet in one partition, and a partition holds few
    families and days, so the cells can be written by these as they are."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["family", *extra, "place"]
    near = rows.withColumn("place", F.xxhash64("row_key")).repartitionByRange(parts, *place)
    # An unpivot would hide from the planner that equal cells are together.
    cells = near.select("row_key", *place, F.inline(F.arrays_zip("qualifier", "value")))
    return cells.where(F.col("value").isNotNull()).distinct().select("row_key", "family", "qualifier", "value", *extra)


def latest_cells(cells: DataFrame) -> DataFrame:
    """Latest view of versioned cells.  A plain aggregate (partial before
    the shuffle), so a hot row key's many versions collapse map-side."""
    best = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("b"))
    return best.select(*CELL_KEY, F.col("b.version").alias("version"), F.col("b.value").alias("value"))


def latest_by_row(cells: DataFrame, most: int = 100) -> DataFrame:
    """The same view as `latest_cells`.  Where the cells have at most `most`
    different qualifiers, a row's newest cells are shuffled side by side, under
    one copy of its key, instead of cell by cell."""
    names = [row[0] for row in cells.select("qualifier").distinct().limit(most + 1).collect()]
    if not 0 < len(names) <= most:
        return latest_cells(cells)
    best = cells.groupBy("row_key", "family").agg(*[
        F.max(F.when(F.col("qualifier").eqNullSafe(F.lit(name)), F.struct("version", "value"))).alias(f"c{i}")
        for i, name in enumerate(names)])
    found = F.array(*[F.struct(F.lit(name).alias("qualifier"), F.col(f"c{i}").alias("b")) for i, name in enumerate(names)])
    return best.select("row_key", "family", F.inline(found)).where(F.col("b").isNotNull()).select(
        *CELL_KEY, F.col("b.version").alias("version"), F.col("b.value").alias("value"))


def with_version(cells: DataFrame, version) -> DataFrame:
    v = version if isinstance(version, Column) else F.lit(int(version))
    return cells.select("row_key", "family", "qualifier", v.cast("bigint").alias("version"), "value")
