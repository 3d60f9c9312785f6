"""A table written load by load, where a load is always replaced as a whole.

Every write goes to a folder of its own.  A manifest then names the folder of
each load, and readers follow the newest manifest.  So a load that is written
again leaves exactly its new rows, also when it is empty or has fewer
partitions; until the new manifest stands, readers see the old load complete.

Each manifest lists all loads, so a table should hold thousands of them, not
millions.  Folders that no manifest needs any more stay: see `superseded`.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcell.sources.storage import create_text, list_names, read_text


class LoadTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _newest(self) -> tuple[int, dict]:
        """The newest manifest and its number; 0 before the first write."""
        folder = f"{self.path}/_manifest"
        number = max((int(n) for n in list_names(self.spark, folder) if n.isdigit()), default=0)
        return number, json.loads(read_text(self.spark, f"{folder}/{number}")) if number else {"loads": {}}

    def loads(self) -> dict[str, str]:
        """Every load that has rows, with its folder below the table's."""
        return self._newest()[1]["loads"]

    def superseded(self) -> list[str]:
        """Folders of writes that hold no current load, for the table's owner
        to remove once no reader uses them."""
        used = {folder.split("/")[0] for folder in self.loads().values()}
        return [f"{self.path}/{n}" for n in list_names(self.spark, self.path) if n.startswith("write=") and n not in used]

    def replace(self, rows: DataFrame, old: Callable[[str], bool] = lambda load: False, file_rows: int = 0) -> None:
        """Write rows, each to the load that its text column `load` names, in
        place of what these loads held.  Present loads for which `old` is true
        are replaced as well: without rows of their own they are empty then.
        Files hold at most `file_rows` rows (0: any number)."""
        folder = f"write={uuid.uuid4().hex[:12]}"
        rows.write.option("maxRecordsPerFile", file_rows).partitionBy("load").parquet(f"{self.path}/{folder}")
        names = [name for name in list_names(self.spark, f"{self.path}/{folder}") if name.startswith("load=")]
        written = {unquote(name.removeprefix("load=")): f"{folder}/{name}" for name in names}
        schema = rows.schema.jsonValue()
        while True:  # another load may be published at the same moment
            number, known = self._newest()
            kept = {load: at for load, at in known["loads"].items() if not old(load)}
            text = json.dumps({"schema": schema, "loads": kept | written}, ensure_ascii=False)
            if create_text(self.spark, f"{self.path}/_manifest/{number + 1}", text):
                return

    def read(self, wanted: Callable[[str], bool] = lambda load: True) -> DataFrame | None:
        """The rows of all loads, or of those wanted; None before the first
        write."""
        number, manifest = self._newest()
        if not number:
            return None
        schema = T.StructType.fromJson(manifest["schema"])
        paths = [f"{self.path}/{folder}" for load, folder in sorted(manifest["loads"].items()) if wanted(load)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        return found.select(*[F.col(f"`{name}`") for name in schema.names])
