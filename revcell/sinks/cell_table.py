"""The wide-column store as a versioned cell table.

Stored cells are (row_key, family, qualifier, version, value).  A store is
zero or more read-only base tables (for example an existing snapshot) plus
a table of loads, one per version and family.  Writing a version again replaces
it as a whole, so a load that stopped part way or held wrong rows is repaired
by running it again, and no cell ever holds two copies of one version.
"""

from __future__ import annotations

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell.operators.cells import STORE_COLUMNS, latest_by_row, latest_cells, with_version
from revcell.sinks.loads import LoadTable

# The latest view sorts all cells that a task reads.  Cells take about ten times
# more room there than in files, so files are kept small: Spark counts each as
# 4 MB more than it has, and a task gets a few millions of cells at most.
FILE_CELLS = 100_000


class CellStore:
    def __init__(self, spark: SparkSession, loads_path: str, bases: Sequence[DataFrame] = ()):
        self.spark = spark
        self.loads = LoadTable(spark, loads_path)
        self.bases = list(bases)

    def cells(self) -> DataFrame:
        """Every stored version of every cell."""
        frames = [b.select(*STORE_COLUMNS) for b in self.bases]
        loads = self.loads.read()
        if loads is not None:
            frames.append(loads.select(*STORE_COLUMNS))
        if not frames:
            raise ValueError("empty store")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def write_load(self, cells: DataFrame, version=None, read_back: bool = True, family: str | None = None,
                   versions: Container[int] = (), laid_out: bool = False) -> DataFrame | None:
        """Write distinct cells at `version`, in place of all that it held, or
        of one `family` where several jobs share a version.  Without a version
        the cells' own `version` column counts; `versions` then lists all
        versions to replace, so that those without cells are emptied, and
        `laid_out` says that few versions and families share a partition.  Returns
        the cells now stored there (or None with `read_back=False`)."""
        if version is not None:
            rows = with_version(cells.select("row_key", "family", "qualifier", "value").distinct(), version)
            versions = [int(version)]
        else:
            # Each task would write a file for every version.  A load of one
            # version goes out as the exchange of its distinct left it.
            rows = cells.select(*STORE_COLUMNS)
            if not laid_out:
                rows = rows.hint("rebalance", "version", "family")

        def replaced(load: str) -> bool:
            at, of = load.split("-", 1)
            return int(at) in versions and family in (None, of)

        self.loads.replace(rows.withColumn("load", F.concat_ws("-", "version", "family")), replaced, FILE_CELLS)
        return self.loads.read(replaced).select(*STORE_COLUMNS) if read_back else None

    def latest(self) -> DataFrame:
        return latest_by_row(self.cells())

    def as_of(self, moment_ms: int) -> DataFrame:
        return latest_cells(self.cells().where(F.col("version") <= F.lit(int(moment_ms))))
